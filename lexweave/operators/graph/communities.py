"""Local community detection using minimum-conductance sweep cuts of personalized PageRank.

Each window partition covers one start node's pushed nodes, which have fewer than
``1 / (alpha * epsilon)`` edges in total regardless of graph size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexweave.functions.hints import evaluate_once
from lexweave.lineage import checkpoint_frame
from lexweave.operators.graph.pagerank import personalized_runs
from lexweave.operators.graph.push import RandomWalk
from lexweave.operators.joins import lookup_join


def sweep_conductance(
    adjacency: DataFrame, starts: DataFrame, walk: RandomWalk
) -> DataFrame:
    """Compute ``volume``, ``boundary`` and ``conductance`` per prefix of each start's ranking.

    The start node ranks first, followed by the other pushed nodes by descending ``p``. Each node
    adds its degree to the volume. It changes the boundary by -1 per edge to an earlier node and
    +1 per other edge, which counts the edges leaving the prefix if the graph is undirected.
    """
    prefix_window = Window.partitionBy("start_node").orderBy("rank")
    return checkpoint_frame(
        personalized_runs(adjacency, starts, walk)
        .rankings()
        .select(
            "start_node",
            "rank",
            "node",
            "p",
            F.sum("degree").over(prefix_window).alias("volume"),
            F.sum(F.col("degree") - 2 * F.col("n_back"))
            .over(prefix_window)
            .alias("boundary"),
        )
        .withColumn("conductance", F.col("boundary") / F.col("volume"))
    )


def members(sweeps: DataFrame, max_volume: int | None = None) -> DataFrame:
    """Return the sweep rows of each start's minimum-conductance prefix, the shortest on ties.

    An entire connected component has conductance 0, so set ``max_volume`` to keep the
    community local when the walk covers its whole component.
    """
    if max_volume is not None:
        sweeps = sweeps.filter(F.col("volume") <= max_volume)
    best = F.min(F.struct("conductance", "rank")).over(Window.partitionBy("start_node"))
    return sweeps.withColumn("best", best).filter("rank <= best.rank").drop("best")


def find_communities(
    adjacency: DataFrame, requests: DataFrame, walk: RandomWalk
) -> DataFrame:
    """For each ``request_id``, find the community of its ``start_node`` within ``max_volume``.

    Requests with the same start node share one run. If the start never pushes or no prefix fits,
    ``nodes`` is empty and the metrics are null.
    """
    prefix = F.struct("rank", "node", "volume", "boundary", "conductance")
    rankings = (
        sweep_conductance(adjacency, requests, walk)
        .groupBy("start_node")
        .agg(F.sort_array(F.collect_list(prefix)).alias("prefixes"))
    )
    max_volume = F.col("max_volume")
    candidates = F.filter(
        "prefixes", lambda x: max_volume.isNull() | (x["volume"] <= max_volume)
    )
    best_length = F.array_position(
        "fitting.conductance", F.array_min("fitting.conductance")
    )
    best = F.try_element_at("fitting", F.col("length"))
    return (
        lookup_join(requests, rankings, ["start_node"], "left")
        .select("request_id", evaluate_once(candidates).alias("fitting"))
        .withColumn("length", best_length.cast("int"))
        .select(
            "request_id",
            F.coalesce(F.slice("fitting.node", 1, "length"), F.array()).alias("nodes"),
            *[best[name].alias(name) for name in ("volume", "boundary", "conductance")],
        )
    )


def describe_communities(communities: DataFrame, documents: DataFrame) -> DataFrame:
    """Count community ``nodes`` per ``request_id`` and ``label``.

    ``share`` is relative to the community's nodes that have at least one label.
    """
    pages = checkpoint_frame(
        communities.select("request_id", F.explode("nodes").alias("node"))
    )
    doc_labels = documents.select(F.col("doc_id").alias("node"), "labels")
    member_docs = lookup_join(
        doc_labels, pages.select("node").distinct(), ["node"], "left_semi"
    )
    page_labels = member_docs.select(
        "node", F.explode("labels").alias("label")
    ).distinct()
    request_window = Window.partitionBy("request_id")
    return (
        lookup_join(pages, page_labels, ["node"])
        .withColumn("page_no", F.dense_rank().over(request_window.orderBy("node")))
        .withColumn("n_labelled", F.max("page_no").over(request_window))
        .groupBy("request_id", "label")
        .agg(
            F.count("*").alias("n_pages"),
            (F.count("*") / F.max("n_labelled")).alias("share"),
        )
    )
