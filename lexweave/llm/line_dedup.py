"""Line-level deduplication: remove lines that already appear in an earlier document.

Only hashes and positions are shuffled. The result is a compressed bitmap per document, which is
joined back to the documents to filter their text.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_size
from lexweave.llm.documents import (
    join_by_row_key,
    row_key,
    unique_column_name,
    sanitized_text,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_BITS = 64
HASH_COLUMNS = ["high", "low"]


def dedup_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and ``kept_text``.

    Existing columns with those names are replaced. Texts are split on line feeds; a null or empty
    text counts as one empty line. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least ``min_length`` characters is kept only in the smallest
    ``doc_id`` that contains it, where every occurrence is kept. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from deduplication.
    """
    bitmap_col = unique_column_name(documents, "keep")
    with_bitmaps = _with_bitmaps(documents, bitmap_col, min_length)
    lines = F.split(sanitized_text(), "\n")
    n_dropped = F.aggregate(
        bitmap_col, F.lit(0), lambda acc, entry: acc + F.bit_count(_dropped_bits(entry))
    )
    return with_bitmaps.withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
            "kept_text": F.coalesce(kept_text(F.col(bitmap_col)), sanitized_text()),
        }
    ).drop(bitmap_col)


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping all rows and columns. See ``dedup_lines``."""
    bitmap_col = unique_column_name(documents, "keep")
    with_bitmaps = _with_bitmaps(documents, bitmap_col, min_length)
    return with_bitmaps.withColumn(
        "text", F.coalesce(kept_text(F.col(bitmap_col)), "text")
    ).drop(bitmap_col)


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return the ``row`` key and ``keep`` bitmap of each document that has lines to drop.

    Bit ``i`` is set if line ``i`` is kept. The bitmap is run-length encoded in 64-bit words: each
    entry represents ``n_full`` all-ones words followed by the word ``bits``. All bits after the
    last entry are implicitly set.
    """
    word_index = F.floor(F.col("position") / WORD_BITS)
    bit_index = F.col("position") % WORD_BITS
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap_words = (
        _find_duplicate_lines(_line_hashes(documents, min_length))
        .repartition("row")
        .groupBy("row", word_index.cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit_mask)).alias("bits"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    )

    def encode_entry(current: Column, index: Column) -> Column:
        previous_word_index = F.coalesce(F.get("words", index - 1).word, F.lit(-1))
        return F.struct(
            (current.word - previous_word_index - 1).alias("n_full"),
            current.bits.alias("bits"),
        )

    return bitmap_words.select("row", F.transform("words", encode_entry).alias("keep"))


def kept_text(bitmap: Column) -> Column:
    """Return ``text`` with only the lines the bitmap keeps, or null if the bitmap is null."""

    def decode_entry(entry: Column) -> Column:
        return F.array_append(
            F.array_repeat(F.lit(0).cast("long"), entry.n_full), _dropped_bits(entry)
        )

    def filter_lines(drop_mask: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            word = F.coalesce(
                F.get(drop_mask, (position / WORD_BITS).cast("int")), F.lit(0)
            )
            return F.getbit(word, position % WORD_BITS) == 0

        return F.array_join(F.filter(F.split(sanitized_text(), "\n"), is_kept), "\n")

    # Pass the decoded bitmap as a lambda argument so it is evaluated once, not once per line.
    decoded = F.array(F.flatten(F.transform(bitmap, decode_entry)))
    return F.when(bitmap.isNotNull(), F.transform(decoded, filter_lines)[0])


def _dropped_bits(entry: Column) -> Column:
    return F.bitwise_not(entry.bits)


def _with_bitmaps(documents: DataFrame, bitmap_col: str, min_length: int) -> DataFrame:
    bitmaps = checkpoint_with_size(build_keep_bitmaps(documents, min_length))
    return join_by_row_key(documents, bitmaps.renamed(keep="value"), bitmap_col)


def _line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the 128-bit hash, row key and position of each line that meets ``min_length``."""
    lines = documents.filter(F.isnotnull("doc_id")).select(
        row_key().alias("row"), "text"
    )
    lines = lines.select(
        "row", F.posexplode(F.split(sanitized_text(), "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    # lower() is faster but also changes non-ASCII letters, so use it only on ASCII lines.
    normalized = F.when(
        F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    keyed_lines = lines.filter(F.length(trimmed) >= min_length).withColumn(
        "key", normalized
    )
    high = F.xxhash64("key")
    low = F.xxhash64(F.lit(1), "key")
    return keyed_lines.select(high.alias("high"), low.alias("low"), "row", "position")


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the ``row`` and ``position`` of lines whose hash first occurs in another document.

    The range partitioning key includes the document id, so a frequent line is spread over many
    partitions. A hash that spans partitions is the last hash of at least one of them, so it is
    enough to broadcast the first document id of each boundary hash: one row per partition.
    """
    sort_keys = [*HASH_COLUMNS, "row.doc_id", "position"]
    sorted_lines = checkpoint_frame(
        checkpoint_frame(lines)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Invert the id's bits so that max() selects the last hash with its smallest id.
    last_hash = F.max(
        F.struct(*HASH_COLUMNS, F.bitwise_not("row.doc_id").alias("flipped"))
    )
    boundary_hashes = (
        sorted_lines.withColumn("range", F.spark_partition_id())
        .groupBy("range")
        .agg(last_hash.alias("last"))
        .select("last.*")
        .groupBy(*HASH_COLUMNS)
        .agg(F.bitwise_not(F.max("flipped")).alias("first_id"))
    )
    first_id = F.coalesce("first_id", "row.doc_id")
    with_first_id = sorted_lines.join(
        F.broadcast(boundary_hashes), HASH_COLUMNS, "left"
    ).withColumn("first_id", first_id)
    return with_first_id.mapInArrow(
        _stream_duplicate_lines, lines.select("row", "position").schema
    )


def _stream_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan sorted lines once for duplicates, tracking only the current hash and its first id."""
    carry = np.empty((3, 0), np.int64)
    for batch in batches:
        n_carried = carry.shape[1]
        columns = np.hstack(
            [carry, [batch[name].to_numpy() for name in (*HASH_COLUMNS, "first_id")]]
        )
        is_new_hash = np.r_[True, (columns[:2, 1:] != columns[:2, :-1]).any(axis=0)]
        first_occurrences = columns[:, is_new_hash]
        first_ids = first_occurrences[2, np.cumsum(is_new_hash)[n_carried:] - 1]
        carry = first_occurrences[:, -1:]
        is_duplicate = batch["row"].field("doc_id").to_numpy() != first_ids
        yield batch.select(["row", "position"]).filter(is_duplicate)
