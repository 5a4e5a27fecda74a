"""Read and write text files with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, pin_measured
from lexweave.sources.folders import resolve_save_mode

# Sortable struct column that identifies a line's input split by file path and block offset.
ORIGIN = "origin"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into a ``line`` column, stripping LF, CRLF or CR endings."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_lines_with_origin(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with the ``ORIGIN`` column required by ``assign_line_ids``."""
    origin = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return spark.read.text(path).select(
        F.col("value").alias("line"), origin.alias(ORIGIN)
    )


def assign_line_ids(df: DataFrame, start_id: int = 0) -> tuple[DataFrame, int]:
    """Replace ``ORIGIN`` with a consecutive ``line_id`` and return the result and its row count.

    The input must not have been shuffled. IDs are ordered by file name and position in the file,
    regardless of how Spark splits the files. Only one row per input split is shuffled.
    """
    indexed = checkpoint_frame(
        df.withColumn("line_id", F.monotonically_increasing_id())
    )
    splits = indexed.groupBy(ORIGIN).agg(
        F.count("*").alias("n"), F.max("line_id").alias("last_id")
    )
    offset = F.sum("n").over(Window.orderBy(ORIGIN)) - 1 + start_id - F.col("last_id")
    offsets, metrics = pin_measured(
        splits.withColumn("_shift", offset), n_lines=F.sum("n")
    )
    joined = indexed.join(offsets.hinted().select(ORIGIN, "_shift"), ORIGIN)
    numbered = joined.withColumn("line_id", F.col("line_id") + F.col("_shift"))
    return numbered.drop(ORIGIN, "_shift"), metrics["n_lines"] or 0


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Read each ``line`` and its ``feed`` from the ``feed=NAME`` partitions under ``root``."""
    reader = spark.read.schema("value string, feed string").option("basePath", root)
    if not spark.read.text(root).inputFiles():
        return spark.createDataFrame([], "feed string, line string")
    # Spark writes an empty feed name to the default partition, which is read back as null.
    feed = F.coalesce("feed", F.lit("")).alias("feed")
    return reader.text(root).select(feed, F.col("value").alias("line"))


def tab_separated(*fields: Column | str) -> Column:
    """Join fields with tabs, without quoting or escaping. Nulls become empty fields."""
    columns = [F.col(field) if isinstance(field, str) else field for field in fields]
    return F.concat_ws(
        "\t", *[F.coalesce(column.cast("string"), F.lit("")) for column in columns]
    )


def write_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Write the ``line`` expression for each row as UTF-8 text, partitioned by ``partition_by``."""
    mode = resolve_save_mode(df.sparkSession, folder, replace, partition_by)
    lines = df.select(*partition_by, line.alias("value"))
    lines.write.mode(mode).partitionBy(*partition_by).text(folder)
