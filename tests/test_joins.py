import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lexweave.operators import joins
from lexweave.operators.skew import SALT, count_hot_keys, estimate_hot_keys
from tests.compare import assert_rows, get_executed_plan, to_sorted_rows


@pytest.fixture
def skewed(spark):
    keys = [0] * 40 + [None] * 20 + [1, 1, 2, 9]
    return spark.createDataFrame([(key, "row") for key in keys], "k int, v string")


@pytest.fixture
def table(spark):
    rows = [(0, ""), (0, "b"), (1, "c"), (5, "d"), (None, "e")]
    return spark.createDataFrame(rows, "k int, w string")


@pytest.mark.parametrize("how", joins.LOOKUP_JOIN_TYPES)
def test_lookup_join_matches_native_join(skewed, table, how, at_both_sizes):
    assert_rows(
        joins.lookup_join(skewed, table, ["k"], how),
        to_sorted_rows(skewed.join(table, "k", how)),
    )


def test_small_table_uses_broadcast_join_without_shuffle(skewed, table):
    plan = get_executed_plan(joins.lookup_join(skewed, table, ["k"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_table_uses_salted_join(skewed, table, as_if_large):
    plan = get_executed_plan(joins.lookup_join(skewed, table, ["k"]))
    assert any(
        "Exchange hashpartitioning" in line and SALT in line
        for line in plan.splitlines()
    )


@pytest.mark.parametrize("how", joins.LOOKUP_JOIN_TYPES)
def test_many_hot_keys_are_joined_in_one_pass(spark, as_if_large, how):
    df = spark.range(1, 500).selectExpr("nullif(int(sqrt(id)), 20) AS k", "id")
    lookup_df = (
        spark.range(3, 300).selectExpr("int(id) AS k", "-id AS w").filter("k != 21")
    )
    joined_df = joins.lookup_join(df, lookup_df, ["k"], how)
    assert get_executed_plan(joined_df).count("Range (1, 500") == 1 + (how == "right")
    assert_rows(joined_df, to_sorted_rows(df.join(lookup_df, "k", how)))


def test_lookup_join_rejects_full_outer_join(skewed, table):
    with pytest.raises(ValueError, match="how must be"):
        joins.lookup_join(skewed, table, ["k"], "full")


def test_only_hot_keys_are_salted_in_proportion_to_frequency(skewed, table):
    hot_keys = count_hot_keys(skewed, ["k"], F.lit(1), capacity=10)
    assert hot_keys.total_weight == 64
    replica_counts = hot_keys.copy(table.select("k").distinct()).groupBy("k").count()
    assert_rows(replica_counts, [(0, 4), (None, 2), (1, 1), (5, 1)])


def test_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(6_000_000).select(F.expr("if(id % 3 = 0, -1, id)").alias("k"))
    hot_keys = estimate_hot_keys(df, ["k"])
    counts_by_salt = (
        hot_keys.split(df.filter("k < 9"), by=F.spark_partition_id())
        .groupBy("k", SALT)
        .count()
    )
    assert hot_keys.weights.n_rows == 1
    assert counts_by_salt.filter("k = -1").count() > 1


def test_three_way_join_fans_out_duplicates_and_drops_unmatched_keys(spark):
    def make_keyed_df(name, *keys):
        return spark.createDataFrame([(key, name) for key in keys], ["k", name])

    joined_df = joins.join_all(
        [
            make_keyed_df("a", 1, 1),
            make_keyed_df("b", 1, 1, 2),
            make_keyed_df("c", 1, 2),
        ],
        ["k"],
    )
    assert_rows(joined_df, [(1, "a", "b", "c")] * 4)


def test_union_distinct_deduplicates_zero_and_null(spark):
    inputs = [
        spark.createDataFrame(values, "int") for values in ([0, 0, None], [None, 2])
    ]
    assert_rows(joins.union_distinct(inputs), [(0,), (None,), (2,)])


def test_attach_scalars_follows_scalar_subquery_semantics(spark):
    df = spark.range(2)
    side_df = spark.range(7, 9).toDF("s")
    result_df = joins.attach_scalars(
        df, side_df.limit(0), side_df.filter("s = 7").toDF("t")
    )
    assert_rows(result_df, [(0, None, 7), (1, None, 7)])
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        joins.attach_scalars(df, side_df).collect()


def test_attach_rows_preserves_row_count(spark):
    df = spark.range(2)
    side_df = spark.createDataFrame([(2,), (1,)], "s int")
    assert_rows(
        joins.attach_rows(df, side_df, "all"), [(0, [(1,), (2,)]), (1, [(1,), (2,)])]
    )
    assert_rows(joins.attach_rows(df, side_df.limit(0), "all"), [(0, []), (1, [])])


def test_attach_rows_rejects_oversized_side_input(spark):
    with pytest.raises(ValueError, match="lookup_join"):
        joins.attach_rows(spark.range(1), spark.range(10**6), "all")
