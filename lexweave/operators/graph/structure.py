"""Edges, degrees and derived graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_with_size
from lexweave.operators.grouping import collect_chunks
from lexweave.operators.joins import lookup_join


def edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one ``src``, ``dst`` row per edge."""
    return adjacency.select("src", F.explode("targets").alias("dst"))


def to_adjacency(edges_df: DataFrame) -> DataFrame:
    """Group edges into adjacency lists of bounded length; high-degree nodes span multiple rows."""
    return collect_chunks(edges_df, ["src"], "dst", "targets")


def nodes(adjacency: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the source or destination of an edge."""
    endpoints = F.explode(F.array_append("targets", F.col("src"))).alias("node")
    return adjacency.filter(F.size("targets") > 0).select(endpoints).distinct()


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """Return the ``degree`` of every ``node`` that has outgoing edges."""
    by_source = adjacency.groupBy(F.col("src").alias("node"))
    return by_source.agg(F.sum(F.size("targets")).alias("degree")).filter(
        F.col("degree") > 0
    )


def in_degrees(adjacency: DataFrame) -> DataFrame:
    """Return the ``in_degree`` of every ``node`` that has incoming edges."""
    return (
        edges(adjacency)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.count("*").alias("in_degree"))
    )


def symmetrize(adjacency: DataFrame) -> DataFrame:
    """Return the undirected simple graph's edges in both directions; ``is_added`` marks new ones."""
    both_directions = F.stack(
        F.lit(2), "src", "dst", F.lit(False), "dst", "src", F.lit(True)
    )
    return (
        edges(adjacency)
        .filter(F.col("src") != F.col("dst"))
        .select(both_directions.alias("src", "dst", "is_added"))
        .groupBy("src", "dst")
        .agg(F.every("is_added").alias("is_added"))
    )


def induced_edges(adjacency: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in the ``node`` column of ``nodes_df``."""
    subgraph_nodes = checkpoint_with_size(nodes_df.select("node"))
    outgoing_edges = edges(
        lookup_join(adjacency, subgraph_nodes.renamed(node="src"), ["src"], "left_semi")
    )
    internal_edges = lookup_join(
        outgoing_edges, subgraph_nodes.renamed(node="dst"), ["dst"], "left_semi"
    )
    return internal_edges.select("src", "dst")
