"""PageRank and community detection on the link graph.

Plans that write files take an ``output`` directory, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, scratch_folder
from lexweave.operators.graph import communities, components, pagerank, structure
from lexweave.operators.graph.push import RandomWalk
from lexweave.operators.grouping import merge_chunks
from lexweave.sources.tables import (
    load_adjacency,
    load_documents,
    load_labels,
    load_table,
)
from lexweave.sources.writers import write_adjacency, write_node_scores

FINE_WALK = RandomWalk(epsilon=1e-5)
COMMUNITY_WALK = RandomWalk(epsilon=1e-4)
LABEL_WALK = RandomWalk(epsilon=1e-3)
COARSE_WALK = RandomWalk(epsilon=0.1)
N_RELATED_PAGES = 10


def load_first_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request with the lowest ID, which provides the seed page for single-seed plans."""
    return (
        load_table(spark, data_dir, "community_requests").orderBy("request_id").limit(1)
    )


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each page with outgoing links."""
    return structure.out_degrees(load_adjacency(spark, data_dir))


def page_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's connected component and its size.

    Useful for distinguishing disconnected clusters from communities.
    """
    return components.describe_components(load_adjacency(spark, data_dir))


def first_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores and residuals after one push step, with all residuals initialized to 1."""
    adjacency = load_adjacency(spark, data_dir)
    state = structure.nodes(adjacency).withColumns({"p": F.lit(0.0), "r": F.lit(1.0)})
    return pagerank.push_once(adjacency, state, COARSE_WALK)


def personalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for one seed page, with the residuals that bound its error.

    The score is null for nodes that were never pushed.
    """
    seed = load_first_request(spark, data_dir)
    state = pagerank.personalized_pagerank(
        load_adjacency(spark, data_dir), seed, FINE_WALK
    )
    return state.select("node", F.nullif("p", F.lit(0.0)).alias("p"), "r")


def conductance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conductance of each sweep prefix to locate the seed's community boundary."""
    seed = load_first_request(spark, data_dir)
    return communities.sweep_conductance(
        load_adjacency(spark, data_dir), seed, FINE_WALK
    ).drop("start_node")


def community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the seed page's local community with their scores."""
    seed = load_first_request(spark, data_dir)
    sweep = communities.sweep_conductance(
        load_adjacency(spark, data_dir), seed, COMMUNITY_WALK
    )
    return communities.members(sweep).select("node", "p")


def community_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the edges within the seed page's community and write them as adjacency lists."""
    edges = structure.induced_edges(
        load_adjacency(spark, data_dir), community(spark, data_dir)
    )
    edges = checkpoint_frame(edges)
    write_adjacency(
        structure.to_adjacency(edges), output or scratch_folder(spark, "subgraph")
    )
    return edges


def undirected_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each page's neighbours in the undirected graph and write them as adjacency lists."""
    edges = checkpoint_frame(structure.symmetrize(load_adjacency(spark, data_dir)))
    adjacency = checkpoint_frame(structure.to_adjacency(edges))
    write_adjacency(adjacency, output or scratch_folder(spark, "undirected"))
    added_counts = (
        edges.filter("is_added").groupBy("src").agg(F.count("*").alias("n_added"))
    )
    neighbours = merge_chunks(adjacency, ["src"], "targets").join(
        added_counts, "src", "left"
    )
    return neighbours.fillna(0, "n_added").toDF("node", "neighbours", "n_added")


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 related pages for each request."""
    requests = load_table(spark, data_dir, "community_requests")
    adjacency = load_adjacency(spark, data_dir)
    return pagerank.related_pages(adjacency, requests, COMMUNITY_WALK, N_RELATED_PAGES)


def requested_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the local community for each request, subject to the request's volume limit."""
    requests = load_table(spark, data_dir, "community_requests")
    return communities.find_communities(
        load_adjacency(spark, data_dir), requests, COMMUNITY_WALK
    )


def community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of page labels in each requested community."""
    documents = load_documents(spark, data_dir, "train_docs")
    return communities.describe_communities(
        requested_communities(spark, data_dir), documents
    )


def propagated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for each test page using only the link graph.

    Each label's training pages seed a PageRank run, and the highest-scoring label is assigned.
    """
    training, test = (
        load_documents(spark, data_dir, name) for name in ("train_docs", "test_docs")
    )
    predictions = pagerank.propagate_labels(
        load_adjacency(spark, data_dir),
        training,
        load_labels(spark, data_dir),
        LABEL_WALK,
    )
    pages = test.select("doc_id").distinct()
    return pages.join(predictions.withColumnRenamed("node", "doc_id"), "doc_id", "left")


def global_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write global PageRank, to within 0.1%, for all pages with outgoing links."""
    scores = pagerank.global_pagerank(load_adjacency(spark, data_dir), RandomWalk())
    write_node_scores(scores, output or scratch_folder(spark, "pagerank"))
    return scores
