"""Personalized PageRank for many start nodes, run in batches that keep walk state task-local.

The graph is partitioned by node once. In each round, every batch requests the adjacency lists of
some nodes, then reruns its unfinished walks from scratch on all links fetched so far. A walk is
finished when no node with unfetched links could have pushed, so it matches a run on the full graph.
Only requests and responses are shuffled, so the cost per walk is independent of graph size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import SizedFrame, checkpoint_frame, checkpoint_with_metrics
from lexweave.operators.graph.arrays import dictionary_encode, offsets, spans
from lexweave.operators.graph.links import MESSAGES_PER_ROW, MESSAGES_PER_TASK
from lexweave.operators.graph.push import SCORE_DECIMALS, ConvergenceError, RandomWalk
from lexweave.operators.joins import union_all
from lexweave.operators.skew import KEY_WEIGHT, SALT, HotKeys, count_hot_keys
from lexweave.session import (
    get_hot_key_threshold,
    create_iterative_session,
    bind_to_session,
    choose_num_partitions,
)

# Upper bound on the edges used by the walks in one batch. Typical usage is much lower.
EDGES_PER_BATCH = 2**24
BATCHES_PER_TASK = 4
MIN_WALKS_PER_TASK = 50
# Prefetch links for nodes within this factor of the push threshold, to reduce the number of rounds.
FORESIGHT = 1.5
# Records are packed into arrays between rounds. Responses use LISTS_PER_BATCH arrays per batch;
# other records use arrays of up to LIST_LENGTH elements.
LISTS_PER_BATCH = 16
LIST_LENGTH = 4096

_LINK = "struct<node: string, degree: long, targets: array<string>>"
_LINKS = f"array<{_LINK}>"
_STATE = "start_node: string, node: string, p: double, r: double"
_RANKING = (
    "start_node: string, rank: int, node: string, p: double, degree: long, n_back: long"
)


@dataclass(frozen=True)
class BatchedWalks:
    """Runs one walk per distinct node in ``starts``, on a graph with ``n_graph_rows`` rows."""

    adjacency: DataFrame
    n_graph_rows: int
    starts: SizedFrame
    walk: RandomWalk

    @classmethod
    def if_worthwhile(
        cls, adjacency: DataFrame, starts: SizedFrame, walk: RandomWalk
    ) -> BatchedWalks | None:
        """Return None if a walk could exceed a batch or the workload doesn't justify indexing."""
        if starts.n_rows < 2 or walk.max_edges > EDGES_PER_BATCH:
            return None
        n_graph_rows = adjacency.count()
        is_worthwhile = starts.n_rows * walk.max_edges >= n_graph_rows
        return cls(adjacency, n_graph_rows, starts, walk) if is_worthwhile else None

    def states(self, pushed_only: bool) -> DataFrame:
        """Return ``p`` and ``r`` per ``start_node`` and reached (or only pushed) ``node``."""
        return self._settle(
            _WalkBatch.pushed_state if pushed_only else _WalkBatch.state, _STATE
        )

    def rankings(self) -> DataFrame:
        """Rank each ``start_node``'s pushed nodes: the start first, then by descending ``p``.

        ``n_back`` counts how many of a node's ``degree`` edges lead to a smaller ``rank``.
        """
        return self._settle(_WalkBatch.ranking, _RANKING)

    def _settle(self, result_fn: Callable, result_fields: str) -> DataFrame:
        """Run all walks to convergence and extract ``result_fields`` with ``result_fn``."""
        spark = self.adjacency.sparkSession
        walk = self.walk
        n_walks = self.starts.n_rows
        max_walks_per_task = int(BATCHES_PER_TASK * EDGES_PER_BATCH / walk.max_edges)
        n_tasks = choose_num_partitions(
            spark, n_walks, MIN_WALKS_PER_TASK, max_walks_per_task
        )
        session = create_iterative_session(spark, n_tasks)
        n_batches = n_tasks * BATCHES_PER_TASK
        n_partitions = choose_num_partitions(
            spark, self.n_graph_rows * MESSAGES_PER_ROW, *MESSAGES_PER_TASK
        )
        index = _AdjacencyIndex.of(
            self.adjacency, walk, n_batches, max(n_tasks, n_partitions)
        )

        def run_round(rows: pa.Table) -> pa.Table:
            return _run_batch_round(rows, walk, result_fn)

        schema = (
            "batch int, is_stuck boolean, n_waiting long, finished array<long>, "
            f"settled array<struct<{result_fields}>>, "
            "wanted array<struct<node: string, r: double>>"
        )
        batch_id = F.pmod(F.xxhash64("start_node"), F.lit(n_batches)).cast("int")
        requests = bind_to_session(session, self.starts.frame).select(
            batch_id, "start_node", F.lit(1.0)
        )
        requests = requests.toDF("batch", "node", "r")
        requests = requests.withColumn("node", F.col("node").cast("string"))
        starts = checkpoint_frame(
            requests.select("batch", F.array("node").alias("starts")).repartition(
                "batch"
            )
        )
        inputs = starts.withColumn("finished", F.lit(None).cast("array<long>"))
        progress, results = None, []
        while True:
            inputs = inputs.unionByName(
                checkpoint_frame(index.answer(requests)), allowMissingColumns=True
            )
            rows = (
                inputs.unionByName(progress, allowMissingColumns=True)
                if results
                else inputs
            )
            output, metrics = checkpoint_with_metrics(
                rows.groupBy("batch").applyInArrow(run_round, schema),
                is_stuck=F.bool_or("is_stuck"),
                n_waiting=F.sum("n_waiting"),
            )
            if metrics["is_stuck"]:
                raise ConvergenceError(
                    f"PageRank has not converged after {walk.max_steps} steps"
                )
            results.append(output.select(F.inline("settled")))
            if not metrics["n_waiting"]:
                return bind_to_session(spark, union_all(results))
            requests = output.select("batch", F.inline("wanted"))
            progress = output.select("batch", "finished").dropna().repartition("batch")


@dataclass(frozen=True)
class _AdjacencyIndex:
    """Lookup table of each ``node``'s ``degree`` and, unless it can never push, its ``targets``.

    Hot nodes, whose responses to all batches would overload one task, have salted ``copies``.
    """

    rows: DataFrame
    hot: HotKeys
    copies: DataFrame | None
    threshold: float

    @classmethod
    def of(
        cls, adjacency: DataFrame, walk: RandomWalk, n_batches: int, n_partitions: int
    ) -> _AdjacencyIndex:
        spark = adjacency.sparkSession
        n_targets = F.array_size("targets")
        non_empty = adjacency.filter(n_targets > 0).select(
            F.col("src").alias("node"), "targets"
        )
        unpushable_nodes = count_hot_keys(
            non_empty, ["node"], n_targets, math.ceil(1 / walk.epsilon) + 1
        )
        usable_targets = F.when(F.isnull(KEY_WEIGHT), F.col("targets")).alias("targets")
        rows = checkpoint_frame(
            unpushable_nodes.tag(
                bind_to_session(
                    create_iterative_session(spark, n_partitions), non_empty
                )
            )
            .select("node", n_targets.alias("degree"), usable_targets)
            .repartition("node")
            .groupBy("node")
            .agg(
                F.sum("degree").alias("degree"),
                F.flatten(F.collect_list("targets")).alias("targets"),
            )
            .sortWithinPartitions("node")
        )
        max_load = get_hot_key_threshold(spark)
        load = F.least(n_targets, F.lit(max_load)).cast("long") * n_batches
        hot_keys = count_hot_keys(
            rows.filter(n_targets > max_load / n_batches), ["node"], load, max_load
        )
        copies = hot_keys.copy(rows).filter(F.col(SALT) > 0).repartition("node", SALT)
        return cls(
            rows,
            hot_keys,
            checkpoint_frame(copies) if hot_keys else None,
            walk.threshold,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Fetch ``links`` per ``batch``, omitting targets of nodes far below the push threshold."""
        salted = self.hot.split(requests, by=F.col("batch"))
        joined = salted.filter(F.col(SALT) == 0).join(self.rows, "node", "left")
        if self.hot:
            joined_copies = salted.filter(F.col(SALT) > 0).join(
                self.copies, ["node", SALT]
            )
            joined = joined.unionByName(joined_copies)
        may_push = FORESIGHT * F.col("r") > self.threshold * F.col("degree")
        link = F.struct(
            "node", F.coalesce("degree", F.lit(0)), F.when(may_push, F.col("targets"))
        )
        return (
            joined.select("batch", link.cast(_LINK).alias("link"))
            .repartition("batch")
            .groupBy("batch", F.pmod(F.xxhash64("link.node"), F.lit(LISTS_PER_BATCH)))
            .agg(F.collect_list("link").alias("links"))
            .select("batch", "links")
        )


class _WalkBatch:
    """Walks on the fetched subgraph. A slot is a (walk, node) pair; start slots come first."""

    def __init__(self, starts: pa.ChunkedArray, links: pa.ChunkedArray):
        sources, degrees, target_lists = links.flatten()
        self.names, (self.nodes, sources, self._targets) = dictionary_encode(
            starts, sources, pc.list_flatten(target_lists)
        )
        sizes = pc.list_value_length(target_lists).fill_null(0).to_numpy()
        # Nodes not yet requested default to degree 1, since they may have as few as one edge.
        self._degrees = np.ones(len(self.names), np.int64)
        self._degrees[sources] = degrees.to_numpy()
        self._first_targets = np.full(len(self.names), -1)
        self._first_targets[sources[sizes > 0]] = offsets(sizes)[:-1][sizes > 0]

        self.n_walks = len(starts)
        self.walks = np.arange(self.n_walks)
        self.p, self.r = np.zeros(self.n_walks), np.ones(self.n_walks)
        self._divisors = self._usable_degrees(self.nodes)
        self._first_edges = np.full(self.n_walks, -1)
        self._edge_slots = np.empty(0, np.intp)
        self._keys, self._key_slots = (
            self.walks * len(self.names) + self.nodes,
            self.walks,
        )

    def run(self, walk: RandomWalk) -> np.ndarray:
        """Push until convergence and return the walks still active at the step limit."""
        for _ in range(walk.max_steps):
            active = np.flatnonzero(self.r / self._divisors > walk.threshold)
            if not len(active):
                break
            if len(unexpanded := active[self._first_edges[active] < 0]):
                self._add_edges(unexpanded)
            residuals, (degrees, target_slots) = self.r[active], self._edges(active)
            self.p[active] += walk.alpha * residuals
            self.r[active] = walk.stays * residuals
            np.add.at(
                self.r,
                target_slots,
                (walk.leaves * residuals / degrees).repeat(degrees),
            )
        return self.walks[self.r / self._divisors > walk.threshold]

    def unserved(self) -> np.ndarray:
        """Return the residual per edge of slots with unfetched links, which never decreases."""
        degrees = self._degrees[self.nodes]
        is_unfetched = np.isinf(self._divisors) & (degrees > 0)
        return np.divide(self.r, degrees, out=np.zeros_like(self.r), where=is_unfetched)

    def state(self, slots: np.ndarray) -> dict:
        return {
            "start_node": self.names.take(self.nodes[self.walks[slots]]),
            "node": self.names.take(self.nodes[slots]),
            "p": self.p[slots],
            "r": self.r[slots],
        }

    def pushed_state(self, slots: np.ndarray) -> dict:
        return self.state(slots[self.p[slots] > 0])

    def ranking(self, slots: np.ndarray) -> dict:
        slots = slots[self.p[slots] > 0]
        sort_columns = {
            "walk": self.walks[slots],
            "follows_start": slots >= self.n_walks,
            "score": -np.floor(self.p[slots] * 10.0**SCORE_DECIMALS + 0.5),
            "node": self.names.take(self.nodes[slots]),
        }
        sort_keys = [(name, "ascending") for name in sort_columns]
        slots = slots[pc.sort_indices(pa.table(sort_columns), sort_keys).to_numpy()]
        positions = np.arange(len(slots))
        walks = self.walks[slots]
        ranks = np.full(len(self.p), len(slots) + 1, np.int32)
        ranks[slots] = positions - walks.searchsorted(walks) + 1
        (degrees, target_slots), state = self._edges(slots), self.state(slots)
        is_back_edge = ranks[target_slots] < ranks[slots].repeat(degrees)
        return {
            "start_node": state["start_node"],
            "rank": ranks[slots],
            "node": state["node"],
            "p": state["p"],
            "degree": degrees,
            "n_back": np.bincount(
                positions.repeat(degrees)[is_back_edge], minlength=len(slots)
            ),
        }

    def _edges(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        degrees = self._degrees[self.nodes[slots]]
        return degrees, self._edge_slots[spans(self._first_edges[slots], degrees)]

    def _usable_degrees(self, nodes: np.ndarray) -> np.ndarray:
        return np.where(self._first_targets[nodes] < 0, np.inf, self._degrees[nodes])

    def _add_edges(self, slots: np.ndarray) -> None:
        """Look up or allocate target slots for ``slots`` that are pushing for the first time."""
        degrees = self._degrees[self.nodes[slots]]
        n_names = len(self.names)
        targets = self._targets[spans(self._first_targets[self.nodes[slots]], degrees)]
        keys = self.walks[slots].repeat(degrees) * n_names + targets
        keys, edge_keys = np.unique(keys, return_inverse=True)
        positions = self._keys.searchsorted(keys)
        is_new = self._keys.take(positions, mode="clip") != keys
        walks, nodes = np.divmod(keys[is_new], n_names)
        target_slots = self._key_slots.take(positions, mode="clip")
        target_slots[is_new] = len(self.r) + np.arange(len(nodes))
        self._keys = np.insert(self._keys, positions[is_new], keys[is_new])
        self._key_slots = np.insert(
            self._key_slots, positions[is_new], target_slots[is_new]
        )

        self._first_edges[slots] = len(self._edge_slots) + offsets(degrees)[:-1]
        self._first_edges = np.r_[self._first_edges, np.full(len(nodes), -1)]
        self._edge_slots = np.r_[self._edge_slots, target_slots[edge_keys]]
        self._divisors = np.r_[self._divisors, self._usable_degrees(nodes)]
        self.walks, self.nodes = np.r_[self.walks, walks], np.r_[self.nodes, nodes]
        self.p, self.r = (
            np.r_[values, np.zeros(len(nodes))] for values in (self.p, self.r)
        )


def _run_batch_round(rows: pa.Table, walk: RandomWalk, result_fn: Callable) -> pa.Table:
    """Run one round of a batch's unfinished walks.

    Return this round's results (``settled``), the indices of all completed walks (``finished``)
    and the nodes to fetch next (``wanted``).
    """
    all_starts = pc.list_flatten(rows["starts"]).sort()
    walk_ids = np.arange(len(all_starts))
    running_ids = np.setdiff1d(walk_ids, pc.list_flatten(rows["finished"]).to_numpy())
    starts = all_starts.take(running_ids)
    links = pc.list_flatten(rows["links"])
    batch = _WalkBatch(starts, links if len(starts) else links[:0])
    unconverged_walks = batch.run(walk)
    residual_per_edge = batch.unserved()
    is_waiting = np.zeros(batch.n_walks, bool)
    is_waiting[batch.walks[residual_per_edge > walk.threshold]] = True

    finished_slots = np.flatnonzero(~is_waiting[batch.walks])
    may_push = (FORESIGHT * residual_per_edge > walk.threshold) & (
        batch.r > walk.threshold
    )
    request_slots = np.flatnonzero(is_waiting[batch.walks] & may_push)
    max_residuals = np.zeros(len(batch.names))
    np.maximum.at(max_residuals, batch.nodes[request_slots], batch.r[request_slots])
    to_fetch = np.flatnonzero(max_residuals)
    finished_ids = np.setdiff1d(walk_ids, running_ids[is_waiting])
    parts = [
        {
            "is_stuck": [not is_waiting[unconverged_walks].all()],
            "n_waiting": [int(is_waiting.sum())],
            "finished": pa.ListArray.from_arrays([0, len(finished_ids)], finished_ids),
        },
        {"settled": _to_list_array(result_fn(batch, finished_slots))},
        {
            "wanted": _to_list_array(
                {"node": batch.names.take(to_fetch), "r": max_residuals[to_fetch]}
            )
        },
    ]
    output = pa.concat_tables(map(pa.table, parts), promote_options="default")
    return output.add_column(0, "batch", pa.repeat(rows["batch"][0], len(output)))


def _to_list_array(columns: dict) -> pa.ListArray:
    records = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    bounds = [0, *range(LIST_LENGTH, len(records), LIST_LENGTH), len(records)]
    return pa.ListArray.from_arrays(bounds, records)
