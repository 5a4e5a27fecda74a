"""Sort and rank rows without shuffling the whole DataFrame into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, order_by: Order, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, overall or per group, with a 1-based ``rank``.

    A local top-k runs first, so each group's task receives at most ``k`` rows per input partition.
    """

    def select_top_k(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    if not group_cols:
        return select_top_k(df.orderBy(*order_by).limit(k), [])
    local_top_k = select_top_k(
        df.withColumn("_origin", F.spark_partition_id()), [*group_cols, "_origin"]
    )
    return select_top_k(local_top_k.drop("_origin", "rank"), group_cols)


def add_global_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive, 1-based, 64-bit ``rank`` ordered by ``order_by``.

    After a distributed sort, each range partition is numbered independently and offset by the row
    count of the preceding partitions. The offset table has one row per partition.
    """
    sorted_df = checkpoint_frame(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_rank = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_sizes.select(
        "_range", (last_rank - F.col("last_id")).alias("_shift")
    )
    rank = F.col("_id") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, rank.alias("rank")
    )
