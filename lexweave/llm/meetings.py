"""Split pairwise comparisons within a group into block pairs, bounding task size for any group."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.operators.joins import lookup_join

BLOCK_PAIR_COLUMNS = ["low_block", "high_block"]
MIN_BLOCK_ROWS = 128


def balanced_block_rows(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Choose a block size up to ``max_rows``, aiming to fit two blocks in a shuffle partition."""
    half_partition_rows = n_rows // (
        2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(max_rows, max(half_partition_rows, MIN_BLOCK_ROWS))


def assign_block_pairs(
    df: DataFrame, group_keys: Sequence[str], row_weight: Column
) -> DataFrame:
    """Replicate rows into block pairs, keyed by ``group_keys`` and ``BLOCK_PAIR_COLUMNS``.

    ``df`` must have ``node`` and ``passive`` columns. ``row_weight`` is the fraction of a block
    that a row occupies. A group that fits in one block yields a single block pair; larger groups
    are split into blocks that are compared pairwise. Passive rows need not be compared with each
    other, so the cost is linear in their count. Any other two rows in a group are paired exactly
    once.
    """
    active_weight = F.sum(F.when(~F.col("passive"), row_weight))
    passive_weight = F.sum(F.when(F.col("passive"), row_weight).otherwise(0))
    block_counts = df.groupBy(*group_keys).agg(
        F.ceil(active_weight).alias("n_active"),
        F.when(active_weight + passive_weight > 1, F.ceil(passive_weight))
        .otherwise(0)
        .alias("n_passive"),
        F.count("*").alias("n_rows"),
    )
    block_counts = block_counts.filter(
        (F.col("n_active") > 0) & (F.col("n_rows") > 1)
    ).drop("n_rows")

    n_active = F.col("n_active")
    n_passive = F.col("n_passive")
    node_hash = F.xxhash64("node")
    in_passive_block = F.col("passive") & (n_passive > 0)
    block = F.when(in_passive_block, n_active + F.pmod(node_hash, n_passive)).otherwise(
        F.pmod(node_hash, n_active)
    )
    n_replicas = F.when(in_passive_block, n_active).otherwise(n_active + n_passive)
    replicated = (
        lookup_join(df, block_counts, group_keys)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return replicated.select(
        *df.columns, "block", low.alias("low_block"), high.alias("high_block")
    )


def block_pair_masks(block_pair: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return row masks for the two sides of a block pair, in both orders if the blocks differ."""
    low_mask, high_mask = (
        block_pair["block"].to_numpy() == block_pair[name][0].as_py()
        for name in BLOCK_PAIR_COLUMNS
    )
    is_same_block = block_pair["low_block"][0] == block_pair["high_block"][0]
    return (
        [(low_mask, high_mask)]
        if is_same_block
        else [(low_mask, high_mask), (high_mask, low_mask)]
    )
