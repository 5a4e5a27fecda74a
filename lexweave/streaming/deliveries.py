"""Streaming ingestion of file deliveries.

A delivery is a ``delivery=N`` partition of text files under a landing directory. Its files may
arrive one at a time. The last is a marker file named ``COMPLETE`` that contains one line of
arbitrary text; consumers that require complete deliveries wait for it.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexweave.sources.folders import list_dir, temporary_folder
from lexweave.sources.formats import LineFormat, parse
from lexweave.sources.lines import ORIGIN, assign_line_ids
from lexweave.sources.versions import VersionedTable

END_MARKER = "COMPLETE"
CLOSES = "closes_delivery"


def read_deliveries(
    spark: SparkSession,
    landing: str,
    line_format: LineFormat,
    drop_malformed: bool = False,
) -> DataFrame:
    """Stream typed records from incoming files, with ``delivery`` and ``ORIGIN`` columns.

    Each delivery's end marker produces an extra row, the only one where ``CLOSES`` is true.
    """
    raw_df = spark.readStream.schema("value string").text(f"{landing}/delivery=*")
    path = F.substring_index("_metadata.file_path", "delivery=", -1)
    delivery = F.substring_index(path, "/", 1).cast("int").alias("delivery")
    lines = raw_df.select(
        F.col("value").alias("line"),
        delivery,
        F.struct(delivery, path.alias("path"), "_metadata.file_block_start").alias(
            ORIGIN
        ),
        (F.col("_metadata.file_name") == END_MARKER).alias(CLOSES),
    )
    return parse(lines, line_format, drop_malformed, exempt=F.col(CLOSES))


class Consumer(ABC):
    """Updates the tables in ``folder`` from a stream or from batches passed to ``apply``."""

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str, /) -> None:
        """Process a batch idempotently. Retrying a ``tag`` only completes unfinished work."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that applies each micro-batch of a ``read_deliveries`` stream.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise
        it processes the available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(
                lambda df, batch_id: self._receive(df, f"batch{batch_id}")
            )
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _receive(self, batch_df: DataFrame, tag: str) -> None:
        self.apply(batch_df.filter(~F.col(CLOSES)).drop(CLOSES, ORIGIN), tag)


class DocumentConsumer(Consumer):
    """A consumer that requires ``line_id``. If absent, IDs are assigned from 0 in arrival order.

    Within a micro-batch, lines are ordered by delivery, file name and position in the file. A
    replayed micro-batch gets the same IDs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._n_lines = VersionedTable(spark, f"{folder}/n_lines", "n_lines long")

    def _receive(self, batch_df: DataFrame, tag: str) -> None:
        super()._receive(self._numbered(batch_df, tag), tag)

    def _numbered(self, df: DataFrame, tag: str) -> DataFrame:
        if "line_id" in df.columns:
            return df
        prior_versions = [
            version for version in self._n_lines.versions() if version.tag != tag
        ]
        start_id = (
            self._n_lines.read(prior_versions[-1:]).first().n_lines
            if prior_versions
            else 0
        )
        documents, n_new = assign_line_ids(df.filter(~F.col(CLOSES)), start_id)
        total = F.lit(start_id + n_new).cast("long").alias("n_lines")
        self._n_lines.replace(tag, df.sparkSession.range(0, 1, 1, 1).select(total))
        return documents.unionByName(
            df.filter(CLOSES).drop(ORIGIN), allowMissingColumns=True
        )


def each_part(df: DataFrame, partition_col: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(value, DataFrame)`` for each value of an integer column, in ascending order.

    The input is written once, partitioned by that column, to avoid rescanning a backlog for each
    value. The files are temporary, so the DataFrames are only valid during iteration.
    """
    spark = df.sparkSession
    prefix = f"{partition_col}="
    with temporary_folder(spark, "parts") as staging_dir:
        df.write.partitionBy(partition_col).parquet(staging_dir)
        partition_dirs = [
            name for name in list_dir(spark, staging_dir) if name.startswith(prefix)
        ]
        reader = spark.read.schema(df.drop(partition_col).schema)
        for value in sorted(int(name.removeprefix(prefix)) for name in partition_dirs):
            partition_df = reader.parquet(f"{staging_dir}/{prefix}{value}")
            yield value, partition_df.withColumn(partition_col, F.lit(value))


def iter_new_deliveries(
    df: DataFrame, table: VersionedTable
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the tag and rows of each ``delivery`` not yet in ``table``. The scan skips the rest."""
    tags = [
        version.tag
        for version in table.versions()
        if version.tag.startswith("delivery")
    ]
    applied = [int(tag.removeprefix("delivery")) for tag in tags]
    for delivery, delivery_df in each_part(
        df.filter(~F.col("delivery").isin(applied)), "delivery"
    ):
        yield f"delivery{delivery}", delivery_df
