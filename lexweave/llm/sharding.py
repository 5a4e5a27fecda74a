"""Partition documents into byte-balanced shards using histogram sort (Kale and Krishnan, 1993).

Each aggregation round counts the exact bytes below the candidate boundaries and refines those
still outside the tolerance. The documents are then shuffled once. No Python runs on the executors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame
from lexweave.llm.documents import row_key, unique_column_name
from lexweave.sources.folders import resolve_save_mode

ID_MASK = 2**24 - 1
MAX_PROBE_BITS = 8
PROBES_PER_ROUND = 2**16


class Bin(NamedTuple):
    """A histogram bin between two adjacent probes, with keys from ``low`` to ``high`` inclusive."""

    low: int
    high: int
    n_bytes: int
    n_rows: int


class KeyRange(NamedTuple):
    """A key range sorted by a single task, from ``low`` up to the start of the next range."""

    low: int
    shard: int
    first_slot: int


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def content_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent.

    The low bits come from ``doc_id``, so identical texts can still be split across shards.
    """
    text_hash = F.xxhash64("text").bitwiseAND(~ID_MASK)
    id_hash = F.xxhash64("doc_id")
    return text_hash.bitwiseOR(id_hash.bitwiseAND(ID_MASK))


def shard_by_bytes(
    documents: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    task_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, in integer ``key`` order.

    Each boundary is within ``tolerance`` (a fraction of the shard size in bytes) of its ideal
    offset, or else at the nearest gap between two keys, because rows with the same key are never
    split. With the default ``content_key``, that guarantee only covers rows with the same id and
    text. Null keys are treated as 0, and ties are broken by id. Small inputs may leave some shards
    empty.

    Each shard is sorted by roughly one task per ``task_bytes``. Existing ``shard`` and ``slot``
    columns are replaced. The input is read twice and must not change between reads.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key = content_key() if key is None else F.coalesce(key.cast("long"), F.lit(0))
    sizes = checkpoint_frame(
        documents.select(key.alias("key"), stored_size().alias("size"))
    )
    bins = _count_bins(sizes, F.shiftright("key", 64 - MAX_PROBE_BITS))
    total_bytes = sum(bin_.n_bytes for bin_ in bins)
    n_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_bytes = min(task_bytes, total_bytes // n_tasks + 1)
    targets = (
        [total_bytes * shard / n_shards for shard in range(1, n_shards)] if bins else []
    )
    while coarse_bins := _find_bins_to_refine(
        bins, targets, tolerance * total_bytes / n_shards, task_bytes
    ):
        bins = sorted({*bins, *_refine_bins(sizes, coarse_bins)} - {*coarse_bins})
    lower_bounds, shards, first_slots = zip(*_key_ranges(bins, targets, task_bytes))

    key_col = unique_column_name(documents, "key")
    range_col = unique_column_name(documents, "range")
    keyed = documents.withColumn(key_col, key).withColumn(
        range_col, _find_range_index(F.col(key_col), lower_bounds)
    )
    row_offset = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, row_key()))
        - 1
    )
    shard = _literal_array(shards)[F.col(range_col)].cast("int")
    slot = _literal_array(first_slots)[F.col(range_col)] + row_offset
    repartitioned = keyed.repartitionById(len(lower_bounds), range_col)
    return repartitioned.withColumns({"shard": shard, "slot": slot}).drop(
        key_col, range_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``shard_by_bytes`` output to an unused directory as Parquet, partitioned by shard."""
    mode = resolve_save_mode(sharded.sparkSession, output_dir, replace=False)
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.mode(mode).partitionBy("shard").parquet(output_dir)


def _count_bins(sizes: DataFrame, bin_key: Column) -> list[Bin]:
    totals = sizes.groupBy(bin_key).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(Bin(*row[1:]) for row in totals.collect())


def _find_bins_to_refine(
    bins: Sequence[Bin],
    targets: Sequence[float],
    tolerance_bytes: float,
    task_bytes: int,
) -> list[Bin]:
    """Return splittable bins that contain an unresolved shard boundary or exceed ``task_bytes``."""
    byte_offsets = [0, *accumulate(bin_.n_bytes for bin_ in bins)]
    coarse_bins = {bin_ for bin_ in bins if bin_.n_bytes > task_bytes}
    for target in targets:
        if (
            abs(byte_offsets[_nearest_boundary_index(byte_offsets, target)] - target)
            > tolerance_bytes
        ):
            coarse_bins.add(bins[bisect_right(byte_offsets, target) - 1])
    return sorted(bin_ for bin_ in coarse_bins if bin_.low < bin_.high)


def _refine_bins(sizes: DataFrame, coarse_bins: Sequence[Bin]) -> list[Bin]:
    """Split each coarse bin at evenly spaced probes and aggregate the resulting bins."""
    probe_bits = min(
        MAX_PROBE_BITS, max(1, (PROBES_PER_ROUND // len(coarse_bins)).bit_length() - 1)
    )
    shifts = [
        max(0, (bin_.low ^ bin_.high).bit_length() - probe_bits) for bin_ in coarse_bins
    ]
    lower_bounds = [bin_.low for bin_ in coarse_bins]
    upper_bounds = [bin_.high for bin_ in coarse_bins]
    bin_index = F.col("bin")
    binned_sizes = sizes.withColumn(
        "bin", _find_range_index(F.col("key"), lower_bounds)
    ).filter(
        F.col("key").between(lower_bounds[0], _literal_array(upper_bounds)[bin_index])
    )
    key_prefix = F.call_function(
        "shiftright", F.col("key"), _literal_array(shifts)[bin_index].cast("int")
    )
    return _count_bins(binned_sizes, F.struct(bin_index, key_prefix))


def _nearest_boundary_index(byte_offsets: Sequence[int], target: float) -> int:
    right = bisect_right(byte_offsets, target)
    return (
        right - 1
        if target - byte_offsets[right - 1] <= byte_offsets[right] - target
        else right
    )


def _key_ranges(
    bins: Sequence[Bin], targets: Sequence[float], task_bytes: int
) -> list[KeyRange]:
    """Merge the bins of each shard into ranges of up to ``task_bytes``."""
    byte_offsets = [0, *accumulate(bin_.n_bytes for bin_ in bins)]
    splitters = [_nearest_boundary_index(byte_offsets, target) for target in targets]
    ranges, n_bytes, slot = [], 0, 0
    for bin_index, bin_ in enumerate(bins):
        shard = bisect_right(splitters, bin_index)
        if not ranges or shard != ranges[-1].shard:
            slot = 0
        if slot == 0 or n_bytes + bin_.n_bytes > task_bytes:
            ranges.append(KeyRange(bin_.low, shard, slot))
            n_bytes = 0
        n_bytes = n_bytes + bin_.n_bytes
        slot = slot + bin_.n_rows
    return ranges or [KeyRange(0, 0, 0)]


def _find_range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search for the index of the last lower bound <= ``key``, or 0 if there is none."""
    bounds = _literal_array(lower_bounds)
    steps = F.lit(
        [2**power for power in reversed(range(len(lower_bounds).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _literal_array(values: Sequence[int]) -> Column:
    """Build an array that constant-folds to one literal, avoiding an expression per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
