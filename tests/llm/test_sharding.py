import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexweave.llm.sharding import shard_by_bytes, write_shards
from tests.compare import assert_rows, get_executed_plan, to_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)


def validate_and_get_shard_sizes(sharded_df, expected_rows) -> Counter:
    """Return bytes per shard, asserting that each row appears once and slots are contiguous."""
    actual_rows = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(
        expected_rows
    )
    for row in actual_rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(0)
    return [
        (i, "copy " * 6 if i % 3 == 0 else f"é{i}" * rng.randint(1, 9))
        for i in range(6000)
    ]


def test_shards_are_balanced_despite_duplicate_skew(spark, skewed):
    sizes = validate_and_get_shard_sizes(
        shard_by_bytes(table(spark, skewed), 16, task_bytes=4000), skewed
    )
    target_size = sizes.total() / 16
    assert sorted(sizes) == list(range(16))
    assert all(abs(size - target_size) <= 56 for size in sizes.values())


def test_shard_sizes_respect_loose_tolerance(spark, skewed):
    sizes = validate_and_get_shard_sizes(
        shard_by_bytes(table(spark, skewed), 5, tolerance=0.05), skewed
    )
    assert all(
        size == pytest.approx(sizes.total() / 5, rel=0.1) for size in sizes.values()
    )


def test_shards_are_sorted_by_custom_key(spark, skewed):
    sharded_df = shard_by_bytes(table(spark, skewed), 4, key=3000 - F.col("doc_id"))
    rows = to_sorted_rows(sharded_df.select("shard", "slot", "doc_id"))
    assert [doc_id for *_, doc_id in sorted(rows)] == list(range(5999, -1, -1))


def test_plan_has_one_shuffle_and_no_python_udfs(spark, skewed):
    plan = get_executed_plan(shard_by_bytes(table(spark, skewed), 4))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("n_shards", [1, 16])
def test_assigns_a_slot_to_every_edge_case_row(spark, n_shards):
    sharded_df = shard_by_bytes(
        with_conflicting_columns(table(spark, make_edge_case_documents())), n_shards
    )
    assert set(
        validate_and_get_shard_sizes(sharded_df, make_edge_case_documents())
    ) <= set(range(n_shards))
    assert_extra_columns_preserved(sharded_df, but=["shard", "slot"])


def test_write_shards_round_trips_and_rejects_overwrite(spark, skewed, tmp_path):
    sharded_df = shard_by_bytes(table(spark, skewed[:200]), 3)
    write_shards(sharded_df, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path)).select(sharded_df.columns),
        to_sorted_rows(sharded_df),
    )
    with pytest.raises(FileExistsError):
        write_shards(sharded_df, str(tmp_path))
