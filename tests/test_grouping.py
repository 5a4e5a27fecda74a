"""Test list and map aggregations, folds, ranking and heavy hitters on skewed keys."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lexweave.operators import folds, grouping, python_folds
from lexweave.operators.folds import Fold, fold_unordered, fold_in_order
from lexweave.operators.heavy_hitters import heavy_hitters
from lexweave.operators.python_folds import PythonFold
from lexweave.operators.ranking import add_global_rank, top_rows
from lexweave.plans.relational import COUNT_SUMMARY_FOLD, RECENCY_FOLD
from lexweave.session import settings_changed
from tests.compare import assert_rows, get_executed_plan

_rng = random.Random(1)
KEYS = ["hot", "hot", "", None, *"abcdef"]
ROWS = [("hot", 1960, 5)] * 60 + [
    (_rng.choice(KEYS), _rng.randrange(1960, 1964), _rng.randrange(90))
    for _ in range(300)
]


@pytest.fixture
def rows(spark):
    # Use small Arrow batches so that groups span batch boundaries.
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield spark.createDataFrame(ROWS, "k string, year int, n long")


@pytest.fixture
def many_partitions(spark):
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def group_ordered_values() -> dict:
    groups = defaultdict(list)
    for key, _, n in sorted(ROWS, key=lambda row: row[1:]):
        groups[key].append(n)
    return groups


def test_chunks_are_bounded_and_merge_into_complete_lists(rows, as_if_large):
    chunks = grouping.collect_chunks(rows, ["k"], "n", "values")
    assert chunks.agg(F.max(F.size("values"))).first()[0] < 20
    expected = [(key, sorted(values)) for key, values in group_ordered_values().items()]
    assert_rows(grouping.merge_chunks(chunks, ["k"], "values"), expected)


def test_collected_lists_preserve_nulls(spark):
    df = spark.createDataFrame([(1, 2), (1, None), (1, None)], "k int, v int")
    lists = grouping.merge_chunks(
        grouping.collect_chunks(df, ["k"], "v", "all"), ["k"], "all"
    )
    assert_rows(lists, [(1, [None, None, 2])])


def test_merge_maps_sums_values_by_key_and_counts_empty_maps(spark):
    maps = [("a", {1: 2, 3: 0}), ("a", {1: 5}), ("a", {}), ("b", {})]
    df = spark.createDataFrame(maps, "k string, m map<int,long>")
    merged = grouping.merge_maps(df, ["k"], "m")
    assert_rows(merged, [("a", 3, [(1, 7), (3, 0)]), ("b", 1, [])])


def test_ordered_fold_processes_all_values_in_order(
    rows, at_both_sizes, many_partitions, monkeypatch
):
    def concat_to_struct(*parts):
        return F.struct(F.concat(*parts).alias("text"))

    monkeypatch.setattr(folds, "PIECE_BITS", (2, 33))
    concat_fold = Fold(
        lambda: concat_to_struct(F.lit("")),
        lambda summary, n: concat_to_struct(summary.text, n, F.lit(",")),
        lambda summary, other: concat_to_struct(summary.text, other.text),
    )
    expected = [
        (key, "".join(f"{n}," for n in values))
        for key, values in group_ordered_values().items()
    ]
    assert_rows(fold_in_order(rows, ["k"], ["year"], "n", concat_fold), expected)


def test_recency_fold_matches_reference_at_both_scales(
    rows, at_both_sizes, many_partitions
):
    groups = group_ordered_values().items()
    running_scores = {
        key: list(accumulate(map(float, values), lambda acc, n: 0.9 * acc + n))
        for key, values in groups
    }
    actual = fold_in_order(
        rows, ["k"], ["year"], "n", replace(RECENCY_FOLD, cut_at=["year"])
    )
    assert_rows(
        actual,
        [
            (key, len(scores), scores[-1], max(scores))
            for key, scores in running_scores.items()
        ],
    )


@pytest.mark.parametrize("order", [[], ["n"], ["pub_year", "k"]])
def test_fold_rejects_ordering_incompatible_with_merge(rows, order):
    with pytest.raises(ValueError, match="ordered by pub_year"):
        fold_in_order(rows, ["k"], order, "n", RECENCY_FOLD)


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_unordered_fold_is_independent_of_partitioning(
    rows, n_partitions, at_both_sizes
):
    expected = [
        (key, len(values), float(sum(values)), sorted(values)[:-4:-1])
        for key, values in group_ordered_values().items()
    ]
    assert_rows(
        fold_unordered(rows.repartition(n_partitions), ["k"], "n", COUNT_SUMMARY_FOLD),
        expected,
    )


def _extend(summary: tuple, other: tuple) -> tuple:
    summary[0].extend(other[0])
    return summary


APPEND_FOLD = PythonFold(
    "seen array<long>", lambda: ([],), lambda summary, n: _extend(summary, ([n],))
)


@pytest.mark.parametrize("merge", [None, _extend])
def test_python_fold_step_can_mutate_accumulator(
    rows, merge, at_both_sizes, many_partitions
):
    actual = python_folds.fold_in_order(
        rows, ["k"], ["year"], "n", replace(APPEND_FOLD, merge=merge)
    )
    assert_rows(actual, group_ordered_values().items())


def test_unordered_python_fold_requires_merge_function(rows):
    actual = python_folds.fold_combined(
        rows, ["k"], "n", replace(APPEND_FOLD, merge=_extend)
    )
    expected = [(key, sorted(values)) for key, values in group_ordered_values().items()]
    assert_rows(actual.select("k", F.sort_array("seen")), expected)
    with pytest.raises(ValueError, match="merge"):
        python_folds.fold_combined(rows, ["k"], "n", APPEND_FOLD)


def test_global_rank_is_consecutive_across_partitions(spark, many_partitions):
    scores = spark.range(5000).withColumn("score", F.expr("if(id % 3 = 0, 7, id % 50)"))
    sorted_rows = sorted(scores.collect(), key=lambda row: (-row.score, row.id))
    ranked = add_global_rank(scores, [F.desc("score"), "id"])
    assert ranked.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows(ranked, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)])


def test_top_rows_applies_limit_before_shuffle(rows):
    assert "TakeOrderedAndProject" in get_executed_plan(top_rows(rows, ["n"], 2))
    top_df = top_rows(rows.select("k", "n"), [F.desc("n")], 1, ["k"])
    assert "row_number(), 1, Partial" in get_executed_plan(top_df)
    assert_rows(
        top_df,
        [(key, max(values), 1) for key, values in group_ordered_values().items()],
    )


def test_top_rows_applies_large_limit_before_group_shuffle(spark):
    top_df = top_rows(
        spark.range(40_000).withColumn("k", F.col("id") % 2),
        [F.desc("id")],
        5000,
        ["k"],
    )
    _, pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(k#\d+L, \d", get_executed_plan(top_df)
    )
    assert "<= 5000)" in pre_shuffle_plan
    assert_rows(top_df, [(n, n % 2, 20_000 - n // 2) for n in range(30_000, 40_000)])


def test_heavy_hitters_satisfy_error_bounds(spark, rows):
    rng = random.Random(2)
    weighted_rows = [
        (int(rng.paretovariate(0.4)) % 10**6, rng.randrange(9)) for _ in range(4000)
    ]
    exact_counts = Counter()
    for key, weight in weighted_rows:
        exact_counts[key] += weight
    threshold = 0.05 * exact_counts.total()

    df = spark.createDataFrame(weighted_rows, "k long, n long").coalesce(2)
    estimates = dict(heavy_hitters(df, ["k"], "n", 0.05).collect())
    assert {
        key for key, n in exact_counts.items() if n >= threshold
    } <= estimates.keys()
    assert all(exact_counts[key] >= 0.75 * threshold for key in estimates)
    assert all(
        0 <= exact_counts[key] - estimate <= threshold / 4
        for key, estimate in estimates.items()
    )
    assert any(estimate < exact_counts[key] for key, estimate in estimates.items())


def test_zero_weights_yield_no_heavy_hitters(rows):
    assert heavy_hitters(rows.withColumn("n", F.lit(0)), ["k"], "n", 0.1).isEmpty()
