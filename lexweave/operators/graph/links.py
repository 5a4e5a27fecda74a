"""Adjacency lists partitioned once for repeated joins, so that later joins shuffle only state.

A high-degree node's targets are split across salts, and its state is replicated to each salt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame
from lexweave.operators.skew import KEY_WEIGHT, SALT, HotKeys, count_hot_keys
from lexweave.session import (
    get_hot_key_threshold,
    create_iterative_session,
    bind_to_session,
    choose_num_partitions,
)

MAX_TARGETS_PER_ROW = 4096

# Minimum and maximum number of messages a task should process per step.
MESSAGES_PER_TASK = (50_000, 2_000_000)
# Typical fan-out of a state row, in messages or new rows, over the next steps.
MESSAGES_PER_ROW = 10


@dataclass(frozen=True)
class PartitionedAdjacency:
    """Rows of ``node``, ``degree`` and a chunk of ``targets``. ``is_head`` marks one row per node.

    The rows are bound to a session from ``create_iterative_session``, which preserves their
    partitioning.
    """

    rows: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, adjacency: DataFrame) -> PartitionedAdjacency:
        spark = adjacency.sparkSession
        by_node = adjacency.withColumnRenamed("src", "node")
        hubs = count_hot_keys(
            by_node, ["node"], F.size("targets"), get_hot_key_threshold(spark)
        )
        session = create_iterative_session(
            spark, choose_num_partitions(spark, hubs.total_weight, *MESSAGES_PER_TASK)
        )
        rows = bind_to_session(session, split_adjacency_rows(adjacency))
        if not hubs:
            # The window that computes the degrees also partitions the rows by node.
            return cls(
                checkpoint_frame(_with_degrees(rows).sortWithinPartitions("node")), hubs
            )
        non_hub_rows = _with_degrees(hubs.without(rows)).withColumn(SALT, F.lit(0))
        salted = non_hub_rows.unionByName(_salt_hub_rows(rows, hubs)).repartition(
            "node", SALT
        )
        return cls(checkpoint_frame(salted.sortWithinPartitions("node", SALT)), hubs)

    def attach(self, state: DataFrame) -> DataFrame:
        """Left-join state to adjacency rows. Unmatched state gets null links, once per salt."""
        if self.hubs:
            return self.hubs.copy(state).join(self.rows, ["node", SALT], "left")
        return state.join(self.rows, "node", "left")

    @property
    def is_original(self) -> Column:
        """True for exactly one of the rows that ``attach`` produces from each state row."""
        return F.coalesce("is_head", F.col(SALT) == 0 if self.hubs else F.lit(True))


def split_adjacency_rows(adjacency: DataFrame) -> DataFrame:
    """Split each ``node``'s ``targets`` into non-empty chunks of bounded size, one per row."""
    chunk_size = min(MAX_TARGETS_PER_ROW, get_hot_key_threshold(adjacency.sparkSession))
    chunk_starts = F.explode(F.sequence(F.lit(1), F.size("targets"), F.lit(chunk_size)))
    return (
        adjacency.filter(F.size("targets") > 0)
        .withColumn("start", chunk_starts)
        .select(
            F.col("src").alias("node"),
            F.slice("targets", "start", chunk_size).alias("targets"),
        )
    )


def _with_degrees(rows: DataFrame) -> DataFrame:
    node_window = Window.partitionBy("node")
    return rows.select(
        "node",
        "targets",
        F.sum(F.size("targets")).over(node_window).alias("degree"),
        (F.row_number().over(node_window.orderBy("node")) == 1).alias("is_head"),
    )


def _salt_hub_rows(rows: DataFrame, hubs: HotKeys) -> DataFrame:
    """Distribute each hub's targets across its salts and add a head row with null targets."""
    degree = F.col(KEY_WEIGHT).alias("degree")
    salt = F.pmod(F.xxhash64("targets", F.spark_partition_id()), hubs.n_salts).alias(
        SALT
    )
    salted = hubs.only(rows).select(
        "node", "targets", degree, F.lit(False).alias("is_head"), salt
    )
    head_rows = hubs.weights.frame.select(
        "_key.node", degree, F.lit(True).alias("is_head"), F.lit(0).alias(SALT)
    )
    return salted.unionByName(head_rows, allowMissingColumns=True)
