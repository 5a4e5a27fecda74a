"""PageRank and community detection jobs for adjacency list files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame
from lexweave.operators.graph import communities
from lexweave.operators.graph.pagerank import global_pagerank, sample_subgraph
from lexweave.operators.graph.push import RandomWalk
from lexweave.operators.graph.structure import to_adjacency
from lexweave.sources import formats
from lexweave.sources.folders import validate_output_path
from lexweave.sources.writers import write_adjacency, write_node_scores


def community_job(
    spark: SparkSession,
    graph: str,
    start_node: str,
    output: str,
    walk: RandomWalk = RandomWalk(),
    max_volume: int | None = None,
    drop_malformed: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the community around ``start_node`` as ``node TAB score`` lines.

    ``walk`` specifies alpha, epsilon and the step limit.
    """
    validate_output_path(spark, output, replace)
    adjacency = formats.read_records(spark, graph, formats.adjacency, drop_malformed)
    seed_df = spark.range(1).select(F.lit(start_node).alias("start_node"))
    sweep = communities.sweep_conductance(adjacency, seed_df, walk)
    members = communities.members(sweep, max_volume).select("node", "p")
    write_node_scores(members, output, replace)
    return members


def sample_job(
    spark: SparkSession,
    graph: str,
    start_nodes: Sequence[str] | DataFrame,
    output: str,
    walk: RandomWalk = RandomWalk(),
    drop_malformed: bool = False,
) -> DataFrame:
    """Extract the subgraph of nodes pushed in a single PageRank run seeded by all ``start_nodes``.

    ``start_nodes`` is a list or a single-column DataFrame. Writes node scores to ``output/scores``
    and the induced edges to ``output/graph`` as adjacency lists. The output directory must be
    unused. Returns ``node``, ``target``, ``n_edges`` and the node's score ``p``; ``target`` is null
    for nodes with no outgoing edges in the sample.
    """
    validate_output_path(spark, output, replace=False)
    if not isinstance(start_nodes, DataFrame):
        start_nodes = spark.createDataFrame(list(start_nodes), "string")
    adjacency = formats.read_records(spark, graph, formats.adjacency, drop_malformed)
    scores, edges = sample_subgraph(adjacency, start_nodes.toDF("start_node"), walk)
    edges = checkpoint_frame(edges)
    write_node_scores(scores, f"{output}/scores")
    write_adjacency(to_adjacency(edges), f"{output}/graph")
    edge_counts = edges.groupBy("src", "dst").count().toDF("node", "target", "n_edges")
    scored_edges = scores.join(edge_counts, "node", "left").fillna(0, "n_edges")
    return scored_edges.select("node", "target", "n_edges", "p")


def pagerank_job(
    spark: SparkSession,
    graph: str,
    output: str,
    walk: RandomWalk = RandomWalk(),
    tolerance: float = 1e-3,
    drop_malformed: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the PageRank of every node with outgoing edges as ``node TAB score`` lines."""
    validate_output_path(spark, output, replace)
    adjacency = formats.read_records(spark, graph, formats.adjacency, drop_malformed)
    scores = global_pagerank(adjacency, walk, tolerance)
    write_node_scores(scores, output, replace)
    return scores
