"""Pack pieces of tokenized documents into training sequences with little padding."""

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_size
from lexweave.llm.packing_plan import Slot, plan_slots
from lexweave.llm.tokens import ID_TYPE
from lexweave.operators.ranking import add_global_rank


def pack_pieces(
    pieces: DataFrame, window: int, n_classes: int = 512, depth: int = 3
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece from ``tokenize_into_pieces``.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``window``
    token ids. Pieces are never split further. The plan uses only the length histogram (see
    ``plan_slots``), and the n-th piece by length is assigned the n-th planned position. Ranking
    uses a range-partitioned sort, so frequent lengths do not cause skew.

    Ties are broken by ``doc_id`` and ``start``, nulls first; duplicate pieces each get their own
    position. Existing ``sequence_id`` and ``offset`` columns are replaced, and all other columns
    are preserved.
    """
    piece = F.struct("*").alias("piece")
    checkpointed = checkpoint_frame(pieces.drop("sequence_id", "offset").select(piece))
    length = F.col("piece.length")
    length_or_zero = F.when(length.between(1, window), length).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for piece_length, n_pieces in (
        checkpointed.groupBy(length_or_zero).count().collect()
    ):
        histogram[piece_length] = n_pieces
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    slots = _slot_table(pieces.sparkSession, plan_slots(histogram, n_classes, depth))

    ranked = add_global_rank(checkpointed, [length, "piece.doc_id", "piece.start"])
    index_in_slot = F.col("rank") - F.col("first_rank")
    join_condition = (length == slots.length) & index_in_slot.between(
        0, slots.n_sequences * slots.repeats - 1
    )
    return ranked.join(F.broadcast(slots), join_condition).select(
        "piece.*",
        (
            slots.first_sequence + F.call_function("div", index_in_slot, slots.repeats)
        ).alias("sequence_id"),
        (slots["offset"] + index_in_slot % slots.repeats * length).alias("offset"),
    )


def pack_with_ids(pieces: DataFrame, window: int, **planning: int) -> DataFrame:
    """Return the same rows as ``pack_pieces``, for pieces too large to shuffle through its sort.

    The full rows are checkpointed once. Only their metadata is packed, and the resulting
    assignments are joined back.
    """
    piece = F.struct("*").alias("piece")
    piece_id = F.monotonically_increasing_id().alias("number")
    checkpointed = checkpoint_frame(
        pieces.drop("sequence_id", "offset").select(piece, piece_id)
    )
    metadata = checkpointed.select(
        "piece.doc_id", "piece.start", "piece.length", "number"
    )
    assignments = pack_pieces(metadata, window, **planning).select(
        "number", "sequence_id", "offset"
    )
    packed = checkpointed.join(checkpoint_with_size(assignments).hinted(), "number")
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, window: int) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` zero-padded to ``window`` tokens.

    ``doc_ids`` and ``lengths`` list the sequence's pieces in order, for building attention masks.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(token_ids, window * ID_TYPE.itemsize, F.lit(b"\0")).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _slot_table(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """Build a DataFrame of slots ordered by length, each with the rank of its first piece."""
    rows, first_rank = [], 1
    for slot in sorted(slots):
        rows.append([*slot, first_rank])
        first_rank += slot.n_sequences * slot.repeats
    row = F.explode(F.from_json(F.lit(json.dumps(rows)), "array<array<long>>")).alias(
        "row"
    )
    fields = [
        F.col("row")[i].alias(name)
        for i, name in enumerate([*Slot._fields, "first_rank"])
    ]
    return spark.range(0, 1, 1, 1).select(row).select(fields)
