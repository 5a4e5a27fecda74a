"""Group near-duplicate embeddings using an inverted multi-index.

Each vector is assigned to its nearest cell and probes as many nearby cells as the target recall
requires. Candidate pairs are verified by exact cosine similarity. Tasks return link counts and
spanning trees instead of pairs. Exact duplicates and the cores of dense clusters are counted up
front, so that a skewed group neither dominates the codebooks nor needs pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_metrics
from lexweave.llm.arrays import lengths_to_offsets, list_parent_indices
from lexweave.llm.crowds import DenseClusters
from lexweave.llm.documents import bounded_sample
from lexweave.llm.meetings import (
    BLOCK_PAIR_COLUMNS,
    assign_block_pairs,
    balanced_block_rows,
    block_pair_masks,
)
from lexweave.llm.multi_index import (
    MultiIndex,
    random_vectors_at_cosine,
    to_unit_vectors,
)
from lexweave.operators.graph.components import connected_components, local_roots
from lexweave.operators.joins import lookup_join

LINK_RESULT_SCHEMA = "node long, n_links long, root long"
BLOCKING_COLUMNS = ["label", "width"]
PAYLOAD_COLUMNS = ["node", "n_copies", "embedding"]
MIN_SIDE, MAX_SIDE = 16, 2**15
SAMPLE_ROWS_PER_CODEWORD = 16
BLOCK_ROWS = 4096
ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for embedding deduplication.

    Vectors are linked if their similarity is at least ``cosine``, and ``recall`` is the target
    fraction of links to find. Codebooks are fitted on a sample of at most ``max_sample_values``
    scalar values, and sized so that a cell holds about ``cell_rows`` vectors of the most common
    label. Recall is measured for ``n_recall_queries`` sampled vectors, by brute force against all
    rows. The same number of vectors seeds dense cluster detection.
    """

    cosine: float = 0.98
    recall: float = 0.999
    cell_rows: int = 128
    max_sample_values: int = 4_000_000
    n_recall_queries: int = 2_000


@dataclass(frozen=True)
class Sample:
    """Sampled unit vectors, resized to the dimension of the largest (label, width) group.

    ``kinds`` holds their blocking keys, ``is_whole`` flags those that were neither truncated nor
    padded, and ``n_largest`` is the row count of the largest group.
    """

    units: np.ndarray
    kinds: np.ndarray
    is_whole: np.ndarray
    n_largest: int


@dataclass(frozen=True)
class SearchPlan:
    """A fitted index, the number of cells to probe per vector, and the measured recall."""

    index: MultiIndex
    n_visits: int
    measured_recall: float


def find_embedding_duplicates(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` marks rows
    with that id. Input rows ``(vec_id, embedding, label)`` are compared only if they have the same
    label and dimension. A row has no links and is its own component if its id, label or vector is
    null, or if the vector is empty, all zeros or contains a null, infinity or NaN. Duplicate rows
    are linked to each other. No link is below the similarity threshold. Other columns are ignored.
    """
    content_cols = [F.col("label"), F.col("embedding")]
    digest = F.struct(F.xxhash64(*content_cols), F.xxhash64(F.lit(1), *content_cols))
    hashed_df = embeddings.select(
        "vec_id", *content_cols, F.when(_is_valid_embedding(), digest).alias("digest")
    )
    distinct_df = (
        hashed_df.filter(F.isnotnull("digest"))
        .groupBy("digest", "label")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("n_copies"),
        )
    )
    node_cols = {"width": F.size("embedding"), "node": F.monotonically_increasing_id()}
    vectors, metrics = checkpoint_with_metrics(
        distinct_df.withColumns(node_cols), n_vectors=F.count("*")
    )
    links = checkpoint_frame(_links(vectors, metrics["n_vectors"], config))

    components = connected_components(links.select("node", "root").toDF("a", "b"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = lookup_join(degrees, components, ["node"])
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
    duplicates = checkpoint_frame(
        lookup_join(
            vectors.drop("embedding", *BLOCKING_COLUMNS), linked_nodes, ["node"], "left"
        )
        .withColumns({"n_links": n_links, "component": F.coalesce("component", "node")})
        .filter(F.col("n_links") > 0)
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup_join(duplicates, component_ids, ["component"])
    assignments = assignments.select("digest", "n_links", "component_id")
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return lookup_join(
        hashed_df.select("vec_id", "digest"), assignments, ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def plan_search(
    vectors: DataFrame,
    n_vectors: int,
    config: EmbeddingDedupConfig,
    sample: Sample | None = None,
) -> SearchPlan:
    """Fit an index to distinct, valid ``(label, width, embedding)`` rows and tune the probe count.

    The target recall must hold both for links found by brute force and for synthetic neighbours
    exactly at the similarity threshold, since the sampled vectors may have few real neighbours.
    """
    sample = sample or _draw_sample(vectors, n_vectors, config)
    unit_vectors = sample.units
    truncated_df = _truncate_vectors(vectors, sample.units.shape[1])
    codebook_size = min(
        max(MIN_SIDE, math.isqrt(sample.n_largest // config.cell_rows)), MAX_SIDE
    )
    index = MultiIndex.fit(
        unit_vectors,
        max(1, min(codebook_size, len(unit_vectors) // SAMPLE_ROWS_PER_CODEWORD)),
    )

    queries = unit_vectors[: config.n_recall_queries]
    blocking_keys = sample.kinds[: len(queries)]
    count_neighbours = partial(
        _count_neighbours_by_rank,
        index=index,
        queries=queries,
        kinds=blocking_keys,
        cosine=config.cosine,
    )
    rank_counts = (
        truncated_df.mapInArrow(count_neighbours, "rank long, n long")
        .groupBy("rank")
        .sum("n")
        .orderBy("rank")
    )
    ranks, counts = np.array(rank_counts.collect(), np.int64).reshape(-1, 2).T
    anchors = np.resize(unit_vectors, (config.n_recall_queries, index.width))
    neighbour_cells = index.nearest_cells(
        random_vectors_at_cosine(anchors, config.cosine), 1
    )[:, 0]
    rank_at_recall = partial(np.quantile, q=config.recall, method="inverted_cdf")
    observed_rank = rank_at_recall(ranks, weights=counts) if len(ranks) else 0
    n_probes = (
        int(
            max(
                observed_rank,
                rank_at_recall(index.visit_ranks(anchors, neighbour_cells)),
            )
        )
        + 1
    )
    return SearchPlan(
        index, n_probes, 1 - counts[ranks >= n_probes].sum() / max(1, counts.sum())
    )


def _draw_sample(
    vectors: DataFrame, n_vectors: int, config: EmbeddingDedupConfig
) -> Sample:
    largest_group = (
        vectors.groupBy(BLOCKING_COLUMNS)
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    limit = config.max_sample_values // largest_group.width
    truncated_df = _truncate_vectors(vectors, largest_group.width)
    sample = bounded_sample(
        truncated_df, n_vectors, max(1, limit), F.xxhash64("kind", "vector")
    ).toArrow()
    unit_vectors = np.vstack(
        [
            to_unit_vectors(chunk, largest_group.width)
            for chunk in sample["vector"].chunks
        ]
    )
    has_same_width = sample["width"].to_numpy() == largest_group.width
    return Sample(
        unit_vectors, sample["kind"].to_numpy(), has_same_width, largest_group["count"]
    )


def _truncate_vectors(vectors: DataFrame, width: int) -> DataFrame:
    return vectors.select(
        _blocking_key(), "width", F.slice("embedding", 1, width).alias("vector")
    )


def _blocking_key() -> Column:
    return F.xxhash64(*BLOCKING_COLUMNS).alias("kind")


def _is_valid_embedding() -> Column:
    # Spark sorts NaN above infinity.
    max_value = F.array_max("embedding")
    min_value = F.array_min("embedding")
    is_finite = (max_value < math.inf) & (min_value > -math.inf)
    has_no_nulls = F.isnotnull(F.get(F.sort_array("embedding"), 0))
    has_id_and_label = F.isnotnull("vec_id") & F.isnotnull("label")
    return (
        has_id_and_label
        & has_no_nulls
        & is_finite
        & ((max_value != 0) | (min_value != 0))
    )


def _count_neighbours_by_rank(
    batches: Iterator[pa.RecordBatch],
    index: MultiIndex,
    queries: np.ndarray,
    kinds: np.ndarray,
    cosine: float,
) -> Iterator[pa.RecordBatch]:
    """Count the queries' true neighbours by the probe rank of the cell that contains them."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            chunk = batch.slice(start, ROWS_PER_BATCH)
            unit_vectors = to_unit_vectors(chunk["vector"], index.width)
            similarities = queries @ unit_vectors.T
            is_link = (similarities >= cosine) & (similarities < 1 - 1e-12)
            query, neighbour = np.nonzero(
                is_link & (kinds[:, None] == chunk["kind"].to_numpy())
            )
            probe_keys = (
                query * index.side**2
                + index.nearest_cells(unit_vectors, 1)[neighbour, 0]
            )
            probe_keys, counts = np.unique(probe_keys, return_counts=True)
            query, cells = np.divmod(probe_keys, index.side**2)
            yield pa.record_batch(
                {"rank": index.visit_ranks(queries[query], cells), "n": counts}
            )


def _links(
    vectors: DataFrame, n_vectors: int, config: EmbeddingDedupConfig
) -> DataFrame:
    """Return each linked node's link count and spanning tree root, per core or block pair."""
    if not n_vectors:
        return vectors.select("node", "node", "node").toDF("node", "n_links", "root")
    sample = _draw_sample(vectors, n_vectors, config)
    unit_vectors = sample.units[sample.is_whole]
    blocking_keys = sample.kinds[sample.is_whole]
    clusters = DenseClusters.find(
        unit_vectors, blocking_keys, config.cosine, config.n_recall_queries
    )
    if not clusters:
        return _search_index(vectors, n_vectors, config, sample)

    clustered_df = vectors.withColumn("place", _assign_dense_cluster(clusters))
    non_core_df, metrics = checkpoint_with_metrics(
        clustered_df.filter("NOT place.in_core").drop("place"), n=F.count("*")
    )
    core_links = _dense_cluster_links(clustered_df, n_vectors, config.cosine)
    return (
        core_links.union(_search_index(non_core_df, metrics["n"], config))
        if metrics["n"]
        else core_links
    )


def _assign_dense_cluster(clusters: DenseClusters) -> Column:
    @F.arrow_udf("struct<in_core: boolean, crowds: array<long>>")
    def assign_clusters(embeddings: pa.Array, kinds: pa.Array) -> pa.Array:
        in_core, is_member = clusters.place(
            to_unit_vectors(embeddings, clusters.width), kinds.to_numpy()
        )
        cluster_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(is_member.sum(axis=1)), np.nonzero(is_member)[1]
        )
        return pa.StructArray.from_arrays(
            [pa.array(in_core), cluster_ids], ["in_core", "crowds"]
        )

    return assign_clusters("embedding", _blocking_key())


def _dense_cluster_links(
    clustered_df: DataFrame, n_vectors: int, cosine: float
) -> DataFrame:
    """Count links within each core by aggregation, and core-to-border links by exact similarity."""
    cluster_id = F.explode("place.crowds").alias("crowd")
    is_passive = F.col("place.in_core")
    members = checkpoint_frame(
        clustered_df.select(
            cluster_id, "width", *PAYLOAD_COLUMNS, is_passive.alias("passive")
        )
    )
    core_members = members.filter("passive").select("crowd", "node", "n_copies")
    core_stats = core_members.groupBy("crowd").agg(
        F.sum("n_copies").alias("n"), F.min("node").alias("root")
    )
    n_links = (F.col("n") - F.col("n_copies")).alias("n_links")
    intra_core_links = lookup_join(core_members, core_stats, ["crowd"]).select(
        "node", n_links, "root"
    )

    def verify(block_pair: pa.Table) -> pa.Table:
        accumulator = _LinkAccumulator(block_pair, cosine)
        in_core = block_pair["passive"].to_numpy()
        for query_mask, candidate_mask in block_pair_masks(block_pair):
            candidate_rows = np.flatnonzero(candidate_mask & in_core)
            for query_rows in _batch_rows(np.flatnonzero(query_mask & ~in_core)):
                accumulator.compare(query_rows, candidate_rows)
        return accumulator.table()

    block_rows = balanced_block_rows(clustered_df.sparkSession, n_vectors, BLOCK_ROWS)
    return intra_core_links.union(
        _verify_block_pairs(members, ["crowd"], block_rows, verify)
    )


def _search_index(
    vectors: DataFrame,
    n_vectors: int,
    config: EmbeddingDedupConfig,
    sample: Sample | None = None,
) -> DataFrame:
    """Find links between the vectors by approximate nearest neighbour search."""
    spark = vectors.sparkSession
    plan = plan_search(vectors, n_vectors, config, sample)
    index = plan.index

    # Probe only from lower to higher cell ids, so that each pair is compared once.
    @F.arrow_udf("array<int>")
    def get_probe_cells(embeddings: pa.Array) -> pa.Array:
        cells = index.nearest_cells(
            to_unit_vectors(embeddings, index.width), plan.n_visits
        )
        probe_mask = cells >= cells[:, :1]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)), cells[probe_mask]
        )

    # Group the cells of a grid row into tiles that fit in a block, to reduce row replication.
    block_rows = balanced_block_rows(spark, n_vectors, BLOCK_ROWS)
    cells_per_tile = min(index.side, max(1, BLOCK_ROWS // config.cell_rows))
    tiles = F.array_distinct(
        F.transform("cells", lambda cell: F.floor(cell / cells_per_tile))
    )
    cells = get_probe_cells("embedding").alias("cells")
    probes = (
        checkpoint_frame(vectors.select(*BLOCKING_COLUMNS, *PAYLOAD_COLUMNS, cells))
        .withColumn("tile", F.explode(tiles))
        .withColumn(
            "passive", F.floor(F.col("cells")[0] / cells_per_tile) != F.col("tile")
        )
    )

    def verify(block_pair: pa.Table) -> pa.Table:
        return _verify_block_pair(block_pair, cells_per_tile, config.cosine)

    return _verify_block_pairs(probes, [*BLOCKING_COLUMNS, "tile"], block_rows, verify)


def _verify_block_pairs(
    df: DataFrame, group_cols: Sequence[str], block_rows: int, verify: Callable
) -> DataFrame:
    assigned_df = assign_block_pairs(df, group_cols, F.lit(1 / block_rows))
    partition_cols = [*group_cols, *BLOCK_PAIR_COLUMNS]
    # Repartition explicitly: reusing a join's partitioning would leave a skewed group in one task.
    return (
        assigned_df.repartition(*partition_cols)
        .groupBy(partition_cols)
        .applyInArrow(verify, LINK_RESULT_SCHEMA)
    )


def _verify_block_pair(
    block_pair: pa.Table, cells_per_tile: int, cosine: float
) -> pa.Table:
    accumulator = _LinkAccumulator(block_pair, cosine)
    nodes = block_pair["node"].to_numpy()
    masks = block_pair_masks(block_pair)
    cell_lists = block_pair["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    lengths = cell_lists.value_lengths().to_numpy()
    parent_rows = list_parent_indices(lengths)
    primary_cells = cells[lengths_to_offsets(lengths)[:-1]]
    for cell in np.unique(
        primary_cells[primary_cells // cells_per_tile == block_pair["tile"][0].as_py()]
    ):
        probing_rows = parent_rows[cells == cell]
        for query_mask, candidate_mask in masks:
            candidate_rows = np.flatnonzero(candidate_mask & (primary_cells == cell))
            for query_rows in _batch_rows(probing_rows[query_mask[probing_rows]]):
                pair_mask = (primary_cells[query_rows, None] != cell) | (
                    nodes[query_rows, None] < nodes[candidate_rows]
                )
                accumulator.compare(query_rows, candidate_rows, pair_mask)
    return accumulator.table()


def _batch_rows(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + ROWS_PER_BATCH]
        for start in range(0, len(rows), ROWS_PER_BATCH)
    )


class _LinkAccumulator:
    """Accumulates the verified links of one block pair as per-node counts and a spanning forest."""

    def __init__(self, block_pair: pa.Table, cosine: float):
        self._units = to_unit_vectors(
            block_pair["embedding"].combine_chunks(), block_pair["width"][0].as_py()
        )
        self._nodes = block_pair["node"].to_numpy()
        self._n_copies = block_pair["n_copies"].to_numpy()
        self._n_links = np.zeros(len(block_pair), np.int64)
        self._roots = np.arange(len(block_pair))
        self._cosine = cosine

    def compare(
        self,
        query_rows: np.ndarray,
        candidate_rows: np.ndarray,
        pair_mask: np.ndarray | bool = True,
    ):
        is_link = pair_mask & (
            self._units[query_rows] @ self._units[candidate_rows].T >= self._cosine
        )
        if is_link.any():
            self._n_links[query_rows] += is_link @ self._n_copies[candidate_rows]
            self._n_links[candidate_rows] += self._n_copies[query_rows] @ is_link
            (query, candidate), roots = np.nonzero(is_link), self._roots
            self._roots = local_roots(
                len(roots), roots[query_rows[query]], roots[candidate_rows[candidate]]
            )[roots]

    def table(self) -> pa.Table:
        columns = {
            "node": self._nodes,
            "n_links": self._n_links,
            "root": self._nodes[self._roots],
        }
        return pa.table(columns).filter(self._n_links > 0)
