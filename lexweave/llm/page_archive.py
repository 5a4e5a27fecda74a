"""Archive web pages as WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.llm.warc_source import read_warc, write_warc
from lexweave.operators.joins import lookup_join

# Profile URI that the WARC standard defines for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEDIA_TYPE = "text/html; charset=utf-8"
HTTP_HEAD = (
    f"HTTP/1.1 200 OK\r\nContent-Type: {MEDIA_TYPE}\r\nContent-Length: %d\r\n\r\n"
)
PAGE_ID = "Page-ID"
ORIGINAL_PAGE_ID = "Refers-To-Page-ID"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Among identical payloads of at least ``min_revisit_bytes``, rows with the smallest ``page_id``
    become response records, and the rest become revisit records with no payload. Null ids sort
    last, null HTML is treated as empty, and a null URL becomes ``about:blank``. Other columns are
    ignored. Only digests are aggregated, so a payload can have any number of duplicates.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("digest")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload"), digest)
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
        .select("digest", "original")
    )
    is_revisit = F.isnotnull("original") & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    headers = {
        PAGE_ID: F.col("page_id").cast("string"),
        ORIGINAL_PAGE_ID: F.when(is_revisit, F.col("original").cast("string")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    warc_date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = lookup_join(hashed_pages, originals, ["digest"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(HTTP_HEAD, F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, archive_dir)


def read_responses(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``record_id`` and ``payload`` from the response records."""
    columns = ["record_type", "record_id", "target_uri", "headers", "payload"]
    records = read_warc(spark, archive_dir, columns, F.col("record_type") == "response")
    return records.select(*_page(), "record_id", "payload")


def read_revisits(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read ``page_id`` and ``url`` from the revisit records, with metadata about each original.

    The original's ``record_id``, ``original_page_id``, ``payload_bytes`` and ``payload_digest``
    come from the revisit's headers, so no payload is decoded.
    """
    columns = [
        "record_type",
        "refers_to",
        "target_uri",
        "payload_digest",
        "headers",
        "http_head",
    ]
    content_length = F.regexp_extract(
        F.col("http_head").cast("string"), r"(?im)^content-length: *(\d+)", 1
    )
    return read_warc(
        spark, archive_dir, columns, F.col("record_type") == "revisit"
    ).select(
        *_page(),
        F.col("refers_to").alias("record_id"),
        _numeric_header(ORIGINAL_PAGE_ID).alias("original_page_id"),
        content_length.try_cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Restore the ``(page_id, url, html)`` rows, resolving each revisit to its original's HTML."""
    responses = read_responses(spark, archive_dir)
    revisits = read_revisits(spark, archive_dir)
    originals = lookup_join(
        responses, revisits.select("record_id").distinct(), ["record_id"]
    )
    payloads = originals.select("record_id", "payload").dropDuplicates(["record_id"])
    columns = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    resolved = lookup_join(revisits, payloads, ["record_id"])
    return responses.select(columns).union(resolved.select(columns))


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from page id and digest, so revisits can reference originals without a join."""
    md5_hex = F.md5(F.concat_ws(":", page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _numeric_header(header_name: str) -> Column:
    return F.col("headers")[header_name.lower()].try_cast("long")


def _page() -> list[Column]:
    return [_numeric_header(PAGE_ID).alias("page_id"), F.col("target_uri").alias("url")]
