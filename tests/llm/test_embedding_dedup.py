import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lexweave.llm.crowds import DenseClusters
from lexweave.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_embedding_duplicates,
    plan_search,
)
from lexweave.llm.multi_index import MultiIndex, random_vectors_at_cosine
from tests.brute_force import min_reachable_nodes
from tests.compare import assert_rows, total_shuffle_write_bytes
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def units(seed: int, n_vectors: int, dim: int = 32) -> np.ndarray:
    vectors = np.random.default_rng(seed).standard_normal((n_vectors, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_threshold_vectors():
    """Build pairs and a dense cluster that straddle the cosine threshold, plus exact duplicates."""
    base_vectors = units(1, 900)
    cluster = base_vectors[0] + 0.14 * units(2, 700)
    above_threshold = random_vectors_at_cosine(base_vectors[:400], 0.981)
    below_threshold = random_vectors_at_cosine(base_vectors[400:], 0.979)
    vectors = np.vstack(
        [base_vectors, above_threshold, below_threshold, cluster, [cluster[0]] * 50]
    )
    labels = np.r_[np.tile(np.arange(900) % 2, 2), np.zeros(750, int)]
    return (
        vectors,
        labels,
        [
            (vec_id, *row)
            for vec_id, row in enumerate(zip(vectors.tolist(), labels.tolist()))
        ],
    )


def test_cells_are_probed_by_ascending_distance():
    sample = units(0, 200, 7)
    index = MultiIndex.fit(sample, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = np.argsort(((sample[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    assert np.array_equal(index.nearest_cells(sample, 25), expected)
    assert np.array_equal(index.nearest_cells(sample, 3), expected[:, :3])
    assert set(index.visit_ranks(sample, expected[:, 6])) == {6}


def test_finds_duplicates_with_high_recall_and_no_false_positives(spark):
    vectors, labels, rows = make_near_threshold_vectors()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    components = min_reachable_nodes(
        range(len(rows)), np.argwhere(np.triu(adjacency)).tolist()
    )
    actual = (
        find_embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA))
        .orderBy("vec_id")
        .toPandas()
    )
    degrees = adjacency.sum(axis=1)
    component_ids = np.array([*components.values()])
    assert (
        actual.n_links <= degrees
    ).all() and actual.n_links.sum() >= 0.99 * degrees.sum()
    assert actual.n_links[degrees == 1].mean() >= 0.98
    assert (component_ids[actual.component_id] == component_ids).all() and (
        actual.component_id == component_ids
    ).mean() > 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_higher_recall_probes_more_cells_without_full_scan(spark):
    rows = make_near_threshold_vectors()[2][:1800]
    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA).withColumn(
        "width", F.size("embedding")
    )
    loose_plan, strict_plan = (
        plan_search(vectors_df, len(rows), EmbeddingDedupConfig(recall=recall))
        for recall in (0.9, 0.999)
    )
    assert loose_plan.measured_recall >= 0.9 and strict_plan.measured_recall >= 0.999
    assert loose_plan.n_visits < strict_plan.n_visits < strict_plan.index.side**2 / 8


def test_cluster_cores_are_cliques_with_no_edges_beyond_the_border():
    centroids = np.vstack([units(3, 3), random_vectors_at_cosine(units(3, 1), 0.97)])
    vectors = centroids.repeat(300, axis=0) + np.resize(
        [0.02, 0.1, 0.2], (1200, 1)
    ) * units(4, 1200)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(1200) % 2
    clusters = DenseClusters.find(vectors, labels, 0.98, n_seeds=1200)
    in_core, is_near = clusters.place(vectors, labels)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    assert len(clusters) == 6
    for near_mask in is_near.T:
        core_mask = near_mask & in_core
        assert core_mask.sum() >= 50 and adjacency[core_mask][:, core_mask].all()
        assert not adjacency[core_mask][:, ~near_mask].any()


def test_dense_cluster_with_border_and_duplicates_matches_brute_force(
    spark, at_both_sizes
):
    noise_scales = np.resize([0.02, 0.05, 0.19], (900, 1))
    cluster = units(5, 1) + noise_scales * units(6, 900)
    vectors = np.vstack([cluster, cluster[:30], units(7, 300)])
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    components = min_reachable_nodes(
        range(len(rows)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    assert_rows(
        find_embedding_duplicates(table(spark, rows, EMBEDDINGS_SCHEMA)),
        [
            (i, int(adjacency[i].sum()) - 1, min_id, i == min_id)
            for i, min_id in components.items()
        ],
    )


def test_core_vectors_are_shuffled_only_once(spark):
    cluster = units(8, 1) + 0.05 * units(9, 20_000)
    vectors_df = table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(cluster.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    bytes_before = total_shuffle_write_bytes(spark)
    # Cap the sample: it is also shuffled, and by default would cover this entire small table.
    result_df = find_embedding_duplicates(
        vectors_df, EmbeddingDedupConfig(max_sample_values=cluster.size // 20)
    )
    assert_rows(
        result_df.groupBy("n_links", "component_id").count(), [(19_999, 0, 20_000)]
    )
    assert total_shuffle_write_bytes(spark) - bytes_before < 2 * cluster.nbytes


def test_invalid_and_incompatible_vectors_are_not_matched(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    unmatched = [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    unmatched += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1), (25, [3.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    assert_rows(
        find_embedding_duplicates(
            with_conflicting_columns(
                table(spark, rows + unmatched + duplicates, EMBEDDINGS_SCHEMA)
            )
        ),
        [(i, 0, i, True) for i, *_ in rows + unmatched]
        + [(i, 3, 30, i == 30) for i, *_ in duplicates],
    )
