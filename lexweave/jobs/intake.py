"""Validate landing data before downstream jobs consume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.sources import formats
from lexweave.sources.folders import resolve_save_mode
from lexweave.sources.lines import read_feeds, write_lines

FEED_FORMATS = {
    "docs": formats.document,
    "unigrams": formats.unigram,
    "bigrams": formats.bigram,
    "graph": formats.adjacency,
}


def with_malformed_reason(lines: DataFrame) -> DataFrame:
    """Return each non-empty ``line`` with its ``feed`` and failure ``reason`` (null if valid)."""
    reason = F.when(~F.col("feed").isin(*FEED_FORMATS), "unknown_feed")
    for feed, line_format in FEED_FORMATS.items():
        validation_error = formats.first_validation_error(line_format(F.col("fields")))
        reason = reason.when(F.col("feed") == feed, validation_error)
    return formats.with_fields(lines).select("feed", "line", reason.alias("reason"))


def quarantine_job(
    spark: SparkSession,
    landing: str,
    accepted: str,
    quarantine: str,
    replace: bool = False,
) -> DataFrame:
    """Split the lines under ``landing/feed=NAME`` into valid and malformed records.

    Valid lines are written unchanged to ``accepted/feed=NAME``. Malformed lines are written to the
    ``quarantine`` table with their failure reasons, and returned.
    """
    validated_df = with_malformed_reason(read_feeds(spark, landing))
    malformed_df = validated_df.filter(F.isnotnull("reason"))
    mode = resolve_save_mode(spark, quarantine, replace)
    write_lines(
        validated_df.filter(F.isnull("reason")),
        F.col("line"),
        accepted,
        ["feed"],
        replace,
    )
    malformed_df.write.mode(mode).parquet(quarantine)
    return spark.read.schema(malformed_df.schema).parquet(quarantine)
