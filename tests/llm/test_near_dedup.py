import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexweave.llm import near_dedup, setsketch
from lexweave.llm.arrays import mix64, lengths_to_offsets
from lexweave.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from lexweave.session import settings_changed
from tests.brute_force import min_reachable_nodes
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)


def get_shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    shingles = [get_shingles(text, shingle_size) for _, text in rows]
    nodes = [
        (doc_id, i)
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingles[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if 100 * len(shingles[a[1]] & shingles[b[1]])
        >= threshold_pct * len(shingles[a[1]] | shingles[b[1]])
    ]
    components = min_reachable_nodes(nodes, edges)
    for i, (doc_id, _) in enumerate(rows):
        component_id, _ = components.get((doc_id, i), (doc_id, i))
        yield doc_id, len(shingles[i]), component_id, component_id == doc_id


def sketches(*sets):
    hashed_sets = [mix64(np.array(values, np.uint64) + 1) for values in sets]
    return setsketch.sketch(
        np.concatenate(hashed_sets),
        lengths_to_offsets([len(hashes) for hashes in hashed_sets]),
    )


@given(st.lists(st.text("aAbé \n\0", max_size=60), min_size=1), st.integers(1, 5))
def test_hashed_shingle_counts_match_exact_counts(texts, shingle_size):
    _, offsets = NearDedupConfig(words=shingle_size).shingle_sets(pa.array(texts))
    assert np.diff(offsets).tolist() == [
        len(get_shingles(text, shingle_size)) for text in texts
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right, singleton, empty, union = sketches(
        range(900), range(500, 5000), [7000], [], [*range(5000), 7000]
    )
    assert np.array_equal(
        setsketch.merge(setsketch.merge(left, right), singleton), union
    )
    assert not empty.any()


def test_registers_of_disjoint_sets_rarely_collide():
    registers = sketches(*(range(start, start + 50) for start in range(0, 100_000, 50)))
    assert (registers[1:] == registers[:-1]).mean() < 1 / 2000


@pytest.mark.parametrize(
    ("size", "shared"), [(20, 19), (200, 100), (200, 178), (2000, 400)]
)
def test_joint_estimate_is_unbiased_and_does_not_prune_true_matches(size, shared):
    starts = range(0, 300 * 10_000, 10_000)
    jaccard = shared / (2 * size - shared)
    left, right = (
        sketches(*(range(start + shift, start + shift + size) for start in starts))
        for shift in (0, size - shared)
    )
    likelihood = setsketch.JointLikelihood(
        left, right, np.full(300, size), np.full(300, size)
    )
    assert likelihood.estimate().mean() == pytest.approx(jaccard, abs=0.01)
    assert likelihood.estimate().std() < 1.15 * np.sqrt(jaccard * (1 - jaccard) / 128)
    assert likelihood.may_reach(0.8, 1e-6).mean() == (jaccard >= 0.8)


def test_threshold_is_exact_and_matches_are_grouped_transitively(spark):
    words = generate_text(0, 40).split()
    rows = [
        (doc_id, " ".join(words[: size + 2]))
        for doc_id, size in enumerate([13, 17, 20, 23, 28])
    ]
    result_df = find_near_duplicates(table(spark, rows), NearDedupConfig(3, 0.85))
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(0, 0), (1, 1), (2, 1), (3, 1), (4, 4)],
    )


def test_dense_cluster_near_threshold_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    base_text = generate_text(1, 150)
    rng = random.Random(0)
    texts = [replace_random_words(base_text, 1 + seed % 6, seed) for seed in range(120)]
    texts += [
        replace_random_words(text, 2, 500 + seed)
        for seed, text in enumerate(texts[:60])
    ]
    texts += [texts[5].upper()] * 100 + [
        generate_text(seed, 30) for seed in range(2, 30)
    ]
    rows = list(zip(rng.sample(range(9999), len(texts)), texts))
    expected = list(brute_force_near_dedup(rows, 3, 85))
    assert 40 < len({component_id for _, _, component_id, _ in expected}) < 150
    assert_rows(
        find_near_duplicates(table(spark, rows), NearDedupConfig(3, 0.85)), expected
    )


def test_skewed_hub_join_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    members_df = spark.range(2001).selectExpr(
        "id AS node", "0L AS hub", "20L AS n_shingles"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_changed(spark, shuffle_join_conf):
        pairs_df = near_dedup._pair_with_hubs(members_df, members_df.drop("hub"))
        rows = pairs_df.select(
            "one.node", "other.node", F.spark_partition_id()
        ).collect()
    assert sorted(row[:2] for row in rows) == [(node, 0) for node in range(1, 2001)]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_salted_hub_join_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    rows = [
        (i, replace_random_words(generate_text(i % 2, 150), 1 + i % 3, i))
        for i in range(100)
    ]
    assert_rows(
        find_near_duplicates(table(spark, rows)), brute_force_near_dedup(rows, 5, 80)
    )


def test_edge_case_rows_match_brute_force(spark, as_if_large):
    rows = make_edge_case_documents()
    rows += [
        (10, rows[3][1] + " more"),
        (11, generate_text(8, 41)),
        (12, generate_text(9, 40)),
        (13, ""),
    ]
    assert_rows(
        find_near_duplicates(with_conflicting_columns(table(spark, rows))),
        brute_force_near_dedup(rows, 5, 80),
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [*make_edge_case_documents(), (11, generate_text(8, 41)), (2, "")]
    deduped_df = drop_near_duplicates(with_conflicting_columns(table(spark, rows)))
    assert_rows(deduped_df.select("doc_id", "text"), [*rows[:6], *rows[7:12], (2, "")])
    corpus.assert_extra_columns_preserved(deduped_df)
