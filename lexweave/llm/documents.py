"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import SizedFrame
from lexweave.llm.arrays import slices_by_size

# Bytes of text processed at a time in Python, so that arrays stay small and fit in the CPU cache.
CHUNK_BYTES = 2**19
ROW_BYTES = 64


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def row_key() -> Column:
    """Build a composite key that sorts by ``doc_id`` and handles null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_row_key(
    documents: DataFrame, lookup: SizedFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` by left-joining a ``(row, value)`` table; unmatched rows get null."""
    join_key = unique_column_name(documents, "row")
    keyed_df = documents.drop(output_col).withColumn(join_key, row_key())
    return keyed_df.join(
        lookup.renamed(row=join_key, value=output_col).hinted(), join_key, "left"
    ).drop(join_key)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, chunk_bytes)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, as reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of complete, non-null texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts):
                yield func(texts[chunk])
            del texts
            release_memory()

    return F.arrow_udf(process_batches, return_type)(sanitized_text())


def bounded_sample(
    df: DataFrame, n_rows: int, limit: int, row_hash: Column
) -> DataFrame:
    """Sample at most ``limit`` of the ``n_rows`` rows in ``df`` by smallest 64-bit ``row_hash``.

    The sample is independent of partitioning. Rows are prefiltered to reduce the cost of the sort.
    """
    fraction = min(1.0, (2 * limit + 100) / max(n_rows, 1))
    max_hash = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    return df.filter(row_hash <= max_hash).orderBy(row_hash).limit(limit)
