"""Personalized PageRank whose cost scales with the subgraph reached from the seed nodes.

The full graph is only scanned and filtered. Iterations run on the links fetched so far, and more
are fetched when a walk is about to leave that subgraph. Multi-seed walks that grow to cover much
of the graph fall back to ``BlockWalks``.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.functions.numeric import sum_or_zero
from lexweave.lineage import SizedFrame, pin_afresh, pin_measured, checkpoint_with_size
from lexweave.operators.graph.blocks import BlockWalks
from lexweave.operators.graph.links import (
    MESSAGES_PER_ROW,
    MESSAGES_PER_TASK,
    split_adjacency_rows,
)
from lexweave.operators.graph.push import (
    ConvergenceError,
    RandomWalk,
    estimate_steps_per_checkpoint,
)
from lexweave.operators.joins import lookup_join
from lexweave.operators.skew import KEY_WEIGHT, SALT, HotKeys
from lexweave.session import (
    SHUFFLE_PARTITIONS,
    create_empty_df,
    get_hot_key_threshold,
    create_iterative_session,
    bind_to_session,
    choose_num_partitions,
)

# A new node that exceeds the push threshold by this factor will soon activate more new nodes.
SPREADING_PRESSURE = 4
# Load the full graph once the walks exceed both this node count and this fraction of the graph,
# to avoid further scans.
FEW_NODES = 2_000
WHOLE_GRAPH_SHARE = 0.1
HOT_KEY_BYTES = 64


class FrontierStats(NamedTuple):
    """Hot keys, and the maximum pressure (residual per edge) among newly reached nodes.

    ``missed`` is the maximum during the steps just attempted; ``waiting`` is the maximum after them.
    """

    hot: HotKeys
    missed: float
    waiting: float


class LocalWalks:
    """Independent walks, keyed by the ``run`` columns, over an incrementally fetched subgraph.

    ``mass`` bounds the sum of a run's absolute residuals. A node with more than ``mass / epsilon``
    edges can never push, so its links are dropped. A single-seed run has a mass of 1, so its size
    is bounded by the walk parameters. Only these runs are processed within a single task.
    Multi-seed runs may be keyed by at most one integer column.
    """

    def __init__(
        self,
        adjacency: DataFrame,
        walk: RandomWalk,
        mass: float,
        run: Sequence[str] = (),
    ):
        if walk.epsilon <= 0:
            raise ValueError("a personalized walk needs an epsilon above 0")
        self._adjacency = adjacency
        self._walk = walk
        self._run = list(run)
        self._max_degree = math.ceil(mass / walk.epsilon) + 1
        self._run_fits_task = bool(run) and mass <= 1
        self._home = adjacency.sparkSession
        self._session = create_iterative_session(adjacency.sparkSession, 1)
        self._part_edges = get_hot_key_threshold(self._home)
        self._degrees = self._nothing("node string, degree long")
        self._links = self._nothing("node string, targets array<string>, part long")
        self._has_all_links = False

        # Part 0 of a node has no links. It carries the node's own updated score and residual.
        self._n_parts = F.ceil(F.col("degree") / self._part_edges)
        is_self_message = F.col("part") == 0
        abs_residual = F.abs("r")
        self._parts = F.when(
            walk.pushes, F.sequence(F.lit(0), self._n_parts)
        ).otherwise(F.lit([0]))
        self._message = [
            *run,
            F.coalesce("target", "node").alias("node"),
            *walk.amounts(is_self_message),
            F.when(is_self_message, walk.pressure).alias("pressure"),
            F.when(F.isnull("degree"), F.greatest("unserved", abs_residual)).alias(
                "unserved"
            ),
        ]
        self._is_restless = abs_residual > walk.threshold
        self._sender = F.when(self._is_restless, F.col("node"))
        self._target = F.explode_outer("targets")
        self._blank_notes = dict.fromkeys(
            ["pressure", "unserved"], F.lit(None).cast("double")
        )
        self._sums = [F.sum(name).alias(name) for name in ("p", "r")]
        self._sums += [F.max(name).alias(name) for name in self._blank_notes]

    def settle(self, state: DataFrame) -> DataFrame:
        """Iterate until no node can push, and return the run keys, ``node``, ``p`` and ``r``.

        Several steps run speculatively at once. A node whose links have not been fetched records
        its largest residual in ``unserved``. If it should have pushed, the steps are retried with
        its links, so the result matches pushing on the full graph.

        Raises ``ConvergenceError`` if the step limit is exceeded.
        """
        threshold = self._walk.threshold
        initial = checkpoint_with_size(state)
        self._resize(initial.n_rows)
        state = bind_to_session(self._session, initial.frame)
        completed_steps = 0
        planned_steps = 1
        frontier = self._look_around(state.withColumns(self._blank_notes))
        n_rows = initial.n_rows
        metric_exprs = {name: F.max(name) for name in self._blank_notes}
        while True:
            if self._needs_blocks:
                return self._settle_in_blocks(state, n_rows, completed_steps)
            # Allow one extra step, which may be needed just to confirm convergence.
            planned_steps = min(
                planned_steps if self._is_small else 1,
                self._walk.max_steps + 1 - completed_steps,
            )
            checkpoint_fn = pin_measured if self._is_small else pin_afresh
            candidate, metrics = checkpoint_fn(
                self._advance(state, planned_steps, frontier.hot), **metric_exprs
            )
            self._resize(candidate.n_rows)
            may_lack_links = (
                planned_steps == 1 or (metrics["unserved"] or 0) > threshold
            )
            needs_refresh = not self._is_small or (
                may_lack_links and not self._has_all_links
            )
            next_frontier = (
                self._look_around(candidate.frame)
                if needs_refresh
                else FrontierStats(frontier.hot, 0, 0)
            )
            if next_frontier.missed > threshold:
                continue
            state = candidate.frame
            n_rows = candidate.n_rows
            frontier = next_frontier
            completed_steps = completed_steps + planned_steps
            if (metrics["pressure"] or 0) <= threshold:
                return bind_to_session(self._home, state.drop(*self._blank_notes))
            if completed_steps > self._walk.max_steps:
                raise ConvergenceError(
                    f"PageRank has not converged after {completed_steps - 1} steps"
                )
            is_expanding = (
                frontier.waiting > SPREADING_PRESSURE * threshold
                and not self._has_all_links
            )
            planned_steps = (
                1
                if is_expanding
                else estimate_steps_per_checkpoint(metrics["pressure"] / threshold)
            )

    def with_targets(self, pushed_df: DataFrame) -> DataFrame:
        """Join rows whose ``node`` has pushed to each of that node's ``targets`` rows."""
        if self._needs_blocks:
            return pushed_df.join(
                split_adjacency_rows(self._adjacency).hint("merge"), "node"
            )
        degrees, links = (
            table.view(lambda df: bind_to_session(self._home, df))
            for table in (self._degrees, self._links)
        )
        part = F.explode(F.sequence(F.lit(1), self._n_parts))
        parts = lookup_join(pushed_df, degrees, ["node"]).withColumn("part", part)
        return lookup_join(parts, links, ["node", "part"]).drop("degree", "part")

    @cached_property
    def _n_graph_rows(self) -> int:
        return self._adjacency.count()

    @property
    def _is_small(self) -> bool:
        return self._links.is_small and self._degrees.is_small

    @property
    def _needs_blocks(self) -> bool:
        return self._has_all_links and not self._run_fits_task

    def _settle_in_blocks(
        self, state: DataFrame, n_rows: int, completed_steps: int
    ) -> DataFrame:
        threshold = self._walk.threshold
        run = F.col(*self._run) if self._run else F.lit(0)
        walks = BlockWalks.of(self._adjacency, state.withColumn("run", run), n_rows)
        converged = walks.settle(
            self._walk,
            lambda n_steps, p, r, pressure: pressure / threshold,
            completed_steps,
        )
        keys = [F.col("run").alias(name) for name in self._run]
        return bind_to_session(self._home, converged.select(*keys, "node", "p", "r"))

    def _advance(self, state: DataFrame, n_steps: int, hot_keys: HotKeys) -> DataFrame:
        """Run ``n_steps`` push steps, or one salted step if the links cannot be broadcast.

        With broadcast links, a single-seed run stays in its partition, while multi-seed runs
        shuffle their messages by run and node. Otherwise, only rows with a residual above the
        threshold are shuffled for the join with the links.
        """
        state = state.withColumns(self._blank_notes)
        tables = [self._degrees, self._links]
        tables = [
            table.hinted() if self._is_small else hot_keys.copy(table.frame)
            for table in tables
        ]
        tables = [table.withColumnRenamed("node", "sender") for table in tables]
        if self._is_small:
            state = state.repartition(*self._run) if self._run_fits_task else state
            for _ in range(n_steps):
                state = self._push(state, *tables, ["sender"])
            return state
        salted = hot_keys.split(
            state.filter(self._is_restless), by=F.xxhash64(*self._run, "node")
        )
        pushed_df = self._push(salted, *tables, ["sender", SALT])
        return self._add_up(pushed_df.unionByName(state.filter(~self._is_restless)))

    def _push(
        self, state: DataFrame, degrees: DataFrame, links: DataFrame, join_keys: list
    ) -> DataFrame:
        """Run one push step. Inactive rows have a null ``sender``, so they skip both lookups."""
        parts = state.withColumn("sender", self._sender).join(
            degrees, join_keys, "left"
        )
        parts = parts.withColumn("part", F.explode(self._parts))
        messages = parts.join(links, [*join_keys, "part"], "left").withColumn(
            "target", self._target
        )
        return self._add_up(
            messages.filter("part = 0 OR target IS NOT NULL").select(self._message)
        )

    def _add_up(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy(*self._run, "node").agg(*self._sums)

    def _look_around(self, state: DataFrame) -> FrontierStats:
        """Detect hot nodes by estimated message count, and fetch links for new nodes if needed."""
        threshold = self._walk.threshold
        is_new = F.isnull("degree")
        is_hot = F.col(KEY_WEIGHT) > self._part_edges
        node_stats = state.groupBy("node").agg(
            F.max("unserved").alias("before"),
            F.max(F.abs("r")).alias("now"),
            F.count_if(self._is_restless).alias("n_runs"),
            (F.sum(F.abs("r")) / threshold).alias("affordable"),
        )
        # Salting distributes runs. Within a run, a node's links are already split into parts.
        messages_per_run = F.least(F.col("degree") + 1, F.lit(self._part_edges))
        weight = F.least(F.col("n_runs") * messages_per_run, "affordable").cast("long")
        with_degrees = node_stats.join(self._degrees.hinted(), "node", "left")
        new_or_hot, metrics = pin_measured(
            with_degrees.withColumn(KEY_WEIGHT, weight).filter(is_new | is_hot),
            highest=F.max(F.when(is_new, F.greatest("before", "now"))),
            n_hot=F.count_if(is_hot),
            hot_bytes=sum_or_zero(
                F.when(is_hot, F.octet_length("node") + HOT_KEY_BYTES)
            ),
        )
        weights = new_or_hot.frame.filter(is_hot).select(
            F.struct("node").alias("_key"), KEY_WEIGHT
        )
        hot_keys = HotKeys(
            ["node"],
            self._part_edges,
            SizedFrame(weights, metrics["n_hot"], metrics["hot_bytes"]),
        )
        if self._has_all_links or (metrics["highest"] or 0) <= threshold:
            return FrontierStats(hot_keys, 0, 0)
        new_nodes = new_or_hot.view(
            lambda df: df.filter(is_new).select("node", "before", "now")
        )
        return FrontierStats(hot_keys, *self._fetch(new_nodes))

    def _fetch(self, new_nodes: SizedFrame) -> tuple[float, float]:
        """Fetch links for new nodes and return their maximum pressure ``before`` and ``now``.

        When falling back to ``BlockWalks``, nothing is fetched, so both are reported as infinite.
        """
        adjacency = self._adjacency
        known_links = bind_to_session(self._home, self._links.frame)
        n_reached = self._degrees.n_rows + new_nodes.n_rows
        if n_reached > FEW_NODES and n_reached > WHOLE_GRAPH_SHARE * self._n_graph_rows:
            self._has_all_links, known_links = True, known_links.limit(0)
            if self._needs_blocks:
                return math.inf, math.inf
        else:
            sources = new_nodes.view(
                lambda df: bind_to_session(self._home, df.select("node").toDF("src"))
            )
            adjacency = lookup_join(adjacency, sources, ["src"], "left_semi")
        links = checkpoint_with_size(
            split_adjacency_rows(adjacency)
            .withColumn("part", F.lit(1))
            .union(known_links)
        )
        self._links = links.view(lambda df: bind_to_session(self._session, df))

        edge_counts = self._links.frame.select("node", F.size("targets").alias("size"))
        for nodes in (self._degrees.frame.select("node"), new_nodes.frame):
            edge_counts = edge_counts.unionByName(nodes, allowMissingColumns=True)
        residuals = [F.max(name).alias(name) for name in ("before", "now")]
        degrees, metrics = pin_afresh(
            edge_counts.groupBy("node").agg(
                sum_or_zero("size").alias("degree"), *residuals
            ),
            largest=F.max("degree"),
            before=F.max(F.try_divide("before", "degree")),
            now=F.max(F.try_divide("now", "degree")),
        )
        self._degrees = degrees.view(lambda df: df.select("node", "degree"))
        if metrics["largest"] > min(self._max_degree, self._part_edges):
            self._tame_hubs()
        return metrics["before"] or 0, metrics["now"] or 0

    def _tame_hubs(self) -> None:
        """Drop links of nodes that can never push, and hash the other hubs' links into parts."""
        with_degrees = lookup_join(self._links.frame, self._degrees, ["node"])
        part = F.pmod(F.xxhash64("targets", F.spark_partition_id()), self._n_parts) + 1
        eligible_links = with_degrees.filter(F.col("degree") <= self._max_degree)
        self._links, _ = pin_afresh(
            eligible_links.select("node", "targets", part.alias("part"))
        )

    def _resize(self, n_rows: int) -> None:
        n_messages = max(n_rows, self._links.n_rows) * MESSAGES_PER_ROW
        n_partitions = choose_num_partitions(self._home, n_messages, *MESSAGES_PER_TASK)
        self._session.conf.set(SHUFFLE_PARTITIONS, n_partitions)

    def _nothing(self, schema: str) -> SizedFrame:
        return SizedFrame(create_empty_df(self._session, schema), 0, 0)
