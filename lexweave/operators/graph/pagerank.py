"""Personalized, per-label and global PageRank."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexweave.lineage import (
    checkpoint_frame,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from lexweave.operators.graph.batches import BatchedWalks
from lexweave.operators.graph.blocks import BlockWalks
from lexweave.operators.graph.links import PartitionedAdjacency
from lexweave.operators.graph.local import LocalWalks
from lexweave.operators.graph.push import SCORE_DECIMALS, PushSolver, RandomWalk
from lexweave.operators.graph.structure import edges, out_degrees
from lexweave.operators.joins import lookup_join
from lexweave.operators.labels import label_array
from lexweave.operators.ranking import top_rows
from lexweave.session import bind_to_session

# Decimal places used when comparing scores across labels.
LABEL_SCORE_DECIMALS = 9


def push_once(adjacency: DataFrame, state: DataFrame, walk: RandomWalk) -> DataFrame:
    """Run one push step and return the updated ``node``, ``p`` and ``r``."""
    links = PartitionedAdjacency.of(adjacency)
    next_state = PushSolver(links, walk).step(
        bind_to_session(links.rows.sparkSession, state)
    )
    return bind_to_session(state.sparkSession, checkpoint_frame(next_state))


class UnbatchedWalks:
    """Alternative to ``BatchedWalks`` for walks that are too few or too large to batch."""

    def __init__(self, adjacency: DataFrame, seeds: DataFrame, walk: RandomWalk):
        self._runs = seeds.select("start_node", F.col("start_node").alias("node"))
        self._walks = LocalWalks(adjacency, walk, mass=1, run=["start_node"])

    def states(self, pushed_only: bool) -> DataFrame:
        converged = self._walks.settle(_init_state(self._runs))
        return converged.filter(F.col("p") > 0) if pushed_only else converged

    def rankings(self) -> DataFrame:
        run_window = Window.partitionBy("start_node")
        rank_window = run_window.orderBy(
            F.col("node") != F.col("start_node"), *by_descending_score()
        )
        # Prepend each node to its own targets so that incoming edges can look up its rank.
        endpoint = F.posexplode(F.array_prepend("targets", F.col("node"))).alias(
            "place", "end"
        )
        is_edge, rank = F.col("place") > 0, F.col("rank")
        endpoint_rank = F.max(F.when(~is_edge, rank)).over(
            Window.partitionBy("start_node", "end")
        )
        return (
            self._walks.with_targets(self.states(pushed_only=True))
            .withColumn("rank", F.dense_rank().over(rank_window))
            .select("start_node", "rank", "node", "p", endpoint)
            .withColumn("end_rank", endpoint_rank)
            .groupBy("start_node", "rank", "node", "p")
            .agg(
                F.count_if(is_edge).alias("degree"),
                F.count_if(F.col("end_rank") < rank).alias("n_back"),
            )
        )


def personalized_runs(
    adjacency: DataFrame, seeds: DataFrame, walk: RandomWalk
) -> BatchedWalks | UnbatchedWalks:
    """Create one walk per distinct ``start_node``, batched if their count and size warrant it."""
    distinct_seeds = checkpoint_with_size(seeds.select("start_node").distinct())
    batched = BatchedWalks.if_worthwhile(adjacency, distinct_seeds, walk)
    return batched or UnbatchedWalks(adjacency, distinct_seeds.frame, walk)


def personalized_pagerank(
    adjacency: DataFrame, seeds: DataFrame, walk: RandomWalk, pushed_only: bool = False
) -> DataFrame:
    """Compute ``p`` and ``r`` for every ``node`` reached from each distinct ``start_node``.

    ``p`` is 0 for nodes that never pushed. All seeds are processed in the same Spark stages. The
    nodes that push for one seed have fewer than ``1 / (alpha * epsilon)`` edges in total, so the
    row count per seed is bounded by the walk parameters, regardless of graph size.
    ``pushed_only`` excludes the far more numerous nodes that only received residual mass.
    """
    return personalized_runs(adjacency, seeds, walk).states(pushed_only)


def sample_subgraph(
    adjacency: DataFrame, seeds: DataFrame, walk: RandomWalk
) -> tuple[DataFrame, DataFrame]:
    """Return the subgraph induced by nodes that push in a joint run from all ``start_node``s.

    The first DataFrame has each ``node`` and its score ``p``; the second has ``src`` and ``dst``.
    """
    nodes = checkpoint_with_size(
        seeds.select(F.col("start_node").alias("node")).distinct()
    )
    walks = LocalWalks(adjacency, walk, mass=nodes.n_rows)
    scores = checkpoint_with_size(
        walks.settle(_init_state(nodes.frame)).filter("p > 0").select("node", "p")
    )
    outgoing_edges = edges(
        walks.with_targets(scores.frame).withColumnRenamed("node", "src")
    )
    internal_edges = lookup_join(
        outgoing_edges, scores.renamed(node="dst"), ["dst"], "left_semi"
    )
    return scores.frame, internal_edges.select("src", "dst")


def by_descending_score() -> list:
    """Return sort expressions for descending score, breaking ties by node name."""
    return [F.desc(F.round("p", SCORE_DECIMALS)), "node"]


def related_pages(
    adjacency: DataFrame, requests: DataFrame, walk: RandomWalk, k: int
) -> DataFrame:
    """Return the top ``k`` pages by score for each ``request_id``, excluding its ``start_node``."""
    scored = personalized_pagerank(adjacency, requests, walk, pushed_only=True).filter(
        "node != start_node"
    )
    top_pages = top_rows(scored.drop("r"), by_descending_score(), k, ["start_node"])
    return lookup_join(requests, top_pages, ["start_node"]).select(
        "request_id", "rank", "node", "p"
    )


def update_pagerank(
    state: DataFrame, known_links: DataFrame, new_links: DataFrame, walk: RandomWalk
) -> DataFrame:
    """Incrementally update ``node``, ``p`` and ``r`` after adding ``new_links`` to ``known_links``.

    A scored node with new links has pushed too much mass along its old edges and none along the
    new ones. The difference is applied to the residuals, which may become negative, and pushing
    resumes from that state (Zhang, Lofgren and Goel, 2016).
    """
    graph = known_links.withColumn("is_known", F.lit(True)).unionByName(
        new_links.withColumn("is_known", F.lit(False))
    )
    scored = state.filter(F.col("p") != 0).select(F.col("node").alias("src"), "p")
    scored_links = checkpoint_frame(lookup_join(graph, scored, ["src"]))
    n_targets = F.size("targets")
    degrees = scored_links.groupBy("src").agg(
        F.sum(n_targets).alias("new_degree"),
        F.sum(F.when(F.col("is_known"), n_targets)).alias("old_degree"),
    )
    pushed_mass = F.col("p") * walk.leaves / walk.alpha
    old_edge_mass = F.when(
        F.col("is_known"), pushed_mass / F.col("old_degree")
    ).otherwise(0.0)
    corrections = lookup_join(
        scored_links, degrees.filter("new_degree > old_degree"), ["src"]
    ).select(
        F.explode("targets").alias("node"),
        F.lit(0.0).alias("p"),
        (pushed_mass / F.col("new_degree") - old_edge_mass).alias("r"),
    )
    corrected, metrics = checkpoint_with_metrics(
        state.select("node", "p", "r")
        .unionByName(corrections)
        .groupBy("node")
        .agg(F.sum("p").alias("p"), F.sum("r").alias("r")),
        mass=F.sum(F.abs("r")),
    )
    return (
        LocalWalks(graph, walk, metrics["mass"] or 0)
        .settle(corrected)
        .filter("p != 0 OR r != 0")
    )


def global_pagerank(
    adjacency: DataFrame, walk: RandomWalk, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``p`` for every ``node`` with outgoing edges, restarting uniformly over those nodes.

    Each score has a relative error of at most ``tolerance``; the walk's ``epsilon`` is ignored.
    Mass that flows to dangling nodes (those without outgoing edges) is lost.
    """
    # A non-lazy walk with a higher restart probability reaches the same scores in fewer steps.
    restart_prob = walk.alpha / (1 - walk.stays)
    non_lazy_walk = replace(walk, alpha=restart_prob, epsilon=0.0, laziness=0.0)

    def compute_error_ratio(
        n_steps: int, p: np.ndarray, r: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        # If no score would grow by more than a fraction x in the next step, then every score is
        # within a fraction x * n_steps of its limit.
        return n_steps * restart_prob * r[p > 0] / (tolerance * p[p > 0])

    nodes = checkpoint_with_size(
        out_degrees(adjacency).select(F.lit(0).alias("run"), "node")
    )
    converged = BlockWalks.of(adjacency, _init_state(nodes.frame), nodes.n_rows).settle(
        non_lazy_walk, compute_error_ratio
    )
    scored = bind_to_session(
        adjacency.sparkSession,
        checkpoint_frame(converged.filter("p > 0").select("node", "p")),
    )
    return scored.select(
        "node", (F.col("p") / scored.agg(F.count("*")).scalar()).alias("p")
    )


def propagate_labels(
    adjacency: DataFrame, documents: DataFrame, labels: Sequence[str], walk: RandomWalk
) -> DataFrame:
    """Return the top-scoring ``label`` and its ``p`` for each ``node`` that pushed.

    Each label has its own walk, seeded with a residual of 1 on every page with that label.
    Ties go to the label that comes first in ``labels``.
    """
    label_col = F.explode(F.array_intersect("labels", label_array(labels))).alias(
        "label"
    )
    label_index = F.array_position(label_array(labels), F.col("label")).cast("int") - 1
    pages = documents.select(F.col("doc_id").alias("node"), label_col)
    seeds = checkpoint_with_size(
        pages.select(label_index.alias("place"), "node").distinct()
    )
    walks = LocalWalks(adjacency, walk, mass=seeds.n_rows, run=["place"])
    scored = walks.settle(_init_state(seeds.frame)).filter(F.col("p") > 0)
    sort_key = F.struct(-F.round("p", LABEL_SCORE_DECIMALS), "place", "p")
    top_labels = scored.groupBy("node").agg(F.min(sort_key).alias("best"))
    return top_labels.select(
        "node", label_array(labels)[F.col("best.place")].alias("label"), "best.p"
    )


def _init_state(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"p": F.lit(0.0), "r": F.lit(1.0)})
