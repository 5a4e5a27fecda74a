"""Aggregations that collect rows into arrays and maps by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.operators.skew import estimate_hot_keys
from lexweave.session import get_hot_key_threshold

CHUNK_SIZE = 10_000


def collect_chunks(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into sorted arrays of bounded length, keeping nulls and duplicates.

    A key with more than about ``CHUNK_SIZE`` values is split into several rows, built by different
    tasks and flagged with ``is_split``. Store or write this form when keys may be arbitrarily hot.
    """
    hot_keys = estimate_hot_keys(
        df, keys, min(CHUNK_SIZE, get_hot_key_threshold(df.sparkSession))
    )
    nulls = F.array_repeat(F.lit(None), F.count_if(F.isnull(value_col)).cast("int"))
    values = F.concat(nulls, F.sort_array(F.collect_list(value_col))).alias(output_col)
    unsplit_df = (
        hot_keys.without(df).groupBy(*keys).agg(values, F.lit(False).alias("is_split"))
    )
    # Round-robin assignment also spreads equal values. Sorting first keeps retries deterministic.
    position = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    split_df = (
        hot_keys.only(df)
        .sortWithinPartitions(*keys, value_col)
        .withColumn("_page", F.pmod(position, hot_keys.n_salts))
        .groupBy(*keys, "_page")
        .agg(values, F.lit(True).alias("is_split"))
    )
    return unsplit_df.unionByName(split_df.drop("_page"))


def merge_chunks(chunks: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Merge ``collect_chunks`` output into one sorted array per key, shuffling only split keys.

    Each merged array is a single value, so it must fit within Spark's 2 GB row size limit.
    """
    merged_values = F.sort_array(F.flatten(F.collect_list(array_col))).alias(array_col)
    merged_df = chunks.filter("is_split").groupBy(*keys).agg(merged_values)
    return chunks.filter("NOT is_split").select(*keys, array_col).unionByName(merged_df)


def sum_into_map(
    df: DataFrame,
    keys: Sequence[str],
    map_key_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Build one map per group, from each ``map_key_col`` value to the sum of ``value_col``.

    Values are pre-aggregated, so a group holds one row per map entry regardless of its input size.
    """
    entries = df.groupBy(*keys, map_key_col).agg(F.sum(value_col).alias(value_col))
    sorted_entries = F.sort_array(F.collect_list(F.struct(map_key_col, value_col)))
    return entries.groupBy(*keys).agg(
        F.map_from_entries(sorted_entries).alias(output_col)
    )


def merge_maps(df: DataFrame, keys: Sequence[str], map_col: str) -> DataFrame:
    """Merge each group's maps by summing values per map key, and count the maps in ``n_maps``."""
    entries = (
        df.select(
            *keys, F.posexplode_outer(map_col).alias("_place", "_entry", "_value")
        )
        .groupBy(*keys, "_entry")
        .agg(
            F.sum("_value").alias("_value"),
            F.count_if(F.coalesce("_place", F.lit(0)) == 0).alias("_maps_begun"),
        )
    )
    entry = F.when(F.isnotnull("_entry"), F.struct("_entry", "_value"))
    return entries.groupBy(*keys).agg(
        F.sum("_maps_begun").alias("n_maps"),
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(map_col),
    )
