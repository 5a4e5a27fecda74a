"""Detect documents that contain all or part of a benchmark item, verbatim or edited."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_size
from lexweave.llm.cgk import PartialMatchIndex, PassageIndex
from lexweave.llm.documents import (
    join_by_row_key,
    map_texts,
    row_key,
    unique_column_name,
    sanitized_text,
)
from lexweave.llm.words import hash_normalized_words
from lexweave.operators.joins import union_all

LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, end_word: int>>"
LEAK_FIELDS = {"item_id": pa.int64(), "distance": pa.int32(), "end_word": pa.int32()}


@dataclass(frozen=True)
class LeakageConfig:
    """Settings for benchmark leak detection.

    An item of n words matches any passage within ``edit_share * n`` word edits. Items shorter
    than ``min_words`` are skipped because they occur by chance. ``recall`` is the target for
    passages with the maximum allowed edits. Each index covers about ``block_bytes`` of the
    benchmark, which bounds the data sent to tasks; each additional block costs another pass.

    Quoting and line deduplication leave only parts of an item, so partial matches also count as
    leaks: ``part_words`` consecutive words, the same number of words from a span with an edit
    rate of at most ``edit_share``, or a verbatim line of at least ``line_words`` words.
    """

    edit_share: float = 0.2
    min_words: int = 5
    recall: float = 0.99
    block_bytes: int = 2 * 2**20
    part_words: int = 13
    line_words: int = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakageConfig = LeakageConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add or replace ``output_col`` with the benchmark items found anywhere in each document.

    Each entry has the ``item_id`` from ``benchmark (item_id, text)``, the exact word-level edit
    ``distance``, and ``end_word``, the exclusive word offset where the match ends. For partial
    matches, the distance includes the missing words. Entries are sorted and deduplicated.

    Matching ignores case, punctuation and whitespace. Null or empty documents and items never
    match; ids may be null or duplicated. Documents are not shuffled if the benchmark fits in one
    block.
    """
    if not 0 <= config.edit_share < 0.5:
        raise ValueError("edit_share must be at least 0 and below 0.5")
    if min(config.part_words, config.line_words) < 1:
        raise ValueError("part_words and line_words must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    )
    *earlier_blocks, last_block = _split_into_blocks(
        items.distinct(), config.block_bytes
    )
    if not earlier_blocks:
        return documents.withColumn(
            output_col, _deduplicate_and_sort(_find_block_leaks(last_block, config))
        )

    keyed_df = documents.select(row_key().alias("row"), "text")
    leak_dfs = [
        checkpoint_frame(
            keyed_df.select("row", F.explode(_find_block_leaks(block, config)))
        )
        for block in earlier_blocks
    ]
    leaks_by_row = (
        union_all(leak_dfs).groupBy("row").agg(F.collect_set("col").alias("value"))
    )
    joined_df = join_by_row_key(
        documents, checkpoint_with_size(leaks_by_row), output_col
    )
    leaks = F.concat(
        F.coalesce(output_col, F.array().cast(LEAKS_SCHEMA)),
        _find_block_leaks(last_block, config),
    )
    return joined_df.withColumn(output_col, _deduplicate_and_sort(leaks))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: LeakageConfig = LeakageConfig()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a match, leaving the other rows unchanged."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        find_leaks(documents, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _split_into_blocks(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    sized_items = checkpoint_with_size(items)
    n_blocks = max(1, math.ceil(sized_items.n_bytes / block_bytes))
    for block in range(n_blocks):
        yield sized_items.frame.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )


def _find_block_leaks(block: DataFrame, config: LeakageConfig) -> Column:
    items = block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    item_ids = items["item_id"].to_pylist()
    words = hash_normalized_words(items["text"].combine_chunks())
    passage_index = PassageIndex(
        words, config.min_words, config.edit_share, config.recall
    )
    lines = pc.split_pattern(items["text"].combine_chunks(), "\n")
    partial_index = PartialMatchIndex(
        words,
        hash_normalized_words(lines.flatten()),
        pc.list_parent_indices(lines).to_numpy(),
        max(config.part_words, config.min_words),
        max(config.line_words, config.min_words),
        config.edit_share,
        config.recall,
    )

    def search(texts: pa.Array) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        text_words = hash_normalized_words(texts)
        full_matches = passage_index.search(text_words)
        for match in full_matches + partial_index.further_matches(
            text_words, full_matches
        ):
            leaks[match.text].append((item_ids[match.item], match.distance, match.end))
        return pa.array(leaks, pa.list_(pa.struct(LEAK_FIELDS)))

    return map_texts(search, LEAKS_SCHEMA)


def _deduplicate_and_sort(leaks: Column) -> Column:
    return F.sort_array(F.array_distinct(leaks))
