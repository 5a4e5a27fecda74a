"""Per-key folds using Python functions, for logic that ``folds`` cannot express with Columns.

Spark partitions and sorts the rows, then streams them through the fold in Arrow batches. Groups
are never materialized in memory, but every value incurs a Python call.
"""

from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from lexweave.operators.folds import validate_fold_order, count_and_sort_rows
from lexweave.operators.skew import estimate_hot_keys

Step = Callable[[tuple, Any], tuple]


@dataclass(frozen=True)
class PythonFold:
    """An aggregation whose accumulator is a tuple matching the DDL string ``schema``.

    ``start()`` creates a new accumulator per key, so ``step(acc, value)`` may mutate it in
    place before returning it. ``merge`` and ``cut_at`` work as in ``Fold``, but are optional.
    """

    schema: str
    start: Callable[[], tuple]
    step: Step
    merge: Step | None = None
    cut_at: Sequence[str] = ()

    def add_copies(self, acc: tuple, value_and_count: tuple[Any, int]) -> tuple:
        """Add a value ``count`` times in O(log count) steps using repeated doubling."""
        value, count = value_and_count
        total = self.step(self.start(), value)
        for bit in f"{count:b}"[1:]:
            total = self.merge(total, deepcopy(total))
            if bit == "1":
                total = self.step(total, value)
        return self.merge(acc, total)


def fold_combined(
    df: DataFrame, keys: Sequence[str], value_col: str, fold: PythonFold
) -> DataFrame:
    """Fold each key's values in any order.

    Map-side aggregation reduces the shuffle to one accumulator per key and input partition,
    so hot keys cost no more than other keys.
    """
    if fold.merge is None:
        raise ValueError("a combined fold needs a merge function")
    # Sorting by hash is cheap, and collisions only produce extra partial aggregates.
    clustered = df.sortWithinPartitions(F.xxhash64(*keys))
    partial_aggs = _fold_runs(clustered, keys, F.col(value_col), fold, fold.step)
    return _fold_by_key(partial_aggs, keys, [], "_summary", fold, fold.merge)


def fold_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    fold: PythonFold,
) -> DataFrame:
    """Fold each key's values in ascending order of ``order_by``, then ``value_col``.

    With a merge function, hot keys are split into partial aggregates, as in ``folds.fold_in_order``.
    Without one, the fold is inherently sequential and each key streams through a single task.
    """
    validate_fold_order(order_by, fold.cut_at)
    order_by = [*order_by, value_col]
    hot_keys = estimate_hot_keys(df, keys) if fold.merge else None
    if not hot_keys:
        return _fold_by_key(df, keys, order_by, value_col, fold, fold.step)

    sorted_counts = count_and_sort_rows(
        hot_keys.only(df), [*keys, *order_by], value_col
    )
    partial_aggs = _fold_runs(
        sorted_counts, [*keys, *fold.cut_at], F.col("_copies"), fold, fold.add_copies
    )
    indexed_aggs = partial_aggs.withColumn("_piece", F.monotonically_increasing_id())
    merged = _fold_by_key(indexed_aggs, keys, ["_piece"], "_summary", fold, fold.merge)
    return _fold_by_key(
        hot_keys.without(df), keys, order_by, value_col, fold, fold.step
    ).unionByName(merged)


def _fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    fold: PythonFold,
    step: Step,
) -> DataFrame:
    """Repartition by key, sort and fold each group, and expand the accumulator into columns."""
    sorted_df = (
        df.repartition(*keys)
        .withColumn("_hash", F.xxhash64(*keys))
        .sortWithinPartitions("_hash", *keys, *order_by)
    )
    return _fold_runs(sorted_df, keys, F.col(value_col), fold, step).select(
        *keys, "_summary.*"
    )


def _fold_runs(
    sorted_df: DataFrame,
    keys: Sequence[str],
    value_col: Column,
    fold: PythonFold,
    step: Step,
) -> DataFrame:
    """Return one ``_summary`` for each run of consecutive rows with equal keys."""
    keys, init_acc = list(keys), fold.start
    acc_type = DataType.fromDDL(fold.schema)
    arrow_type = to_arrow_type(acc_type)

    def build_batch(run_keys: pa.RecordBatch, accs: list[tuple]) -> pa.RecordBatch:
        return run_keys.append_column("_summary", pa.array(accs, arrow_type))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, acc = None, init_acc()
        for batch in batches:
            row_keys = batch.select(keys)
            values = _to_python(batch["_value"])
            if current_key is None:
                current_key = row_keys[:1]
            lagged_keys = pa.concat_batches([current_key, row_keys])
            run_ends = _find_key_boundaries(lagged_keys)
            completed_accs = []
            for begin, end in pairwise([0, *run_ends]):
                completed_accs.append(reduce(step, values[begin:end], acc))
                acc = init_acc()
            acc = reduce(step, values[run_ends[-1] if run_ends else 0 :], acc)
            current_key = row_keys[-1:]
            if completed_accs:
                yield build_batch(lagged_keys.take(run_ends), completed_accs)
        if current_key is not None:
            yield build_batch(current_key, [acc])

    schema = StructType([sorted_df.schema[key] for key in keys]).add(
        "_summary", acc_type
    )
    return sorted_df.select(*keys, value_col.alias("_value")).mapInArrow(
        fold_partition, schema
    )


def _find_key_boundaries(keys: pa.RecordBatch) -> list[int]:
    """Return the indices of rows whose key differs from the next row's. Nulls compare equal."""
    codes = [
        pc.dictionary_encode(key, null_encoding="encode").indices
        for key in keys.columns
    ]
    return np.flatnonzero(
        np.diff([code.to_numpy() for code in codes]).any(axis=0)
    ).tolist()


def _to_python(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list, with structs as tuples."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(_to_python, values.flatten())))
    if pa.types.is_list(values.type) and not values.null_count:
        items = _to_python(values.values)
        offsets = _to_python(values.offsets)
        return [items[begin:end] for begin, end in pairwise(offsets)]
    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    return (
        values.to_numpy().tolist()
        if is_numeric and not values.null_count
        else values.to_pylist()
    )
