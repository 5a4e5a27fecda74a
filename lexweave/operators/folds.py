"""Per-key folds with custom Column functions, for logic that built-in aggregates cannot express.

They run in the JVM over bounded-length arrays. Use ``python_folds`` for Python functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.operators.skew import estimate_hot_keys

# monotonically_increasing_id holds the partition ID above a 33-bit row index. Right-shifting by
# these amounts first groups rows into chunks of 8,192, then merges each partition's chunks.
PIECE_BITS = (13, 33)


@dataclass(frozen=True)
class Fold:
    """A fold with a struct accumulator: ``start()`` creates it, ``step(acc, value)`` updates it.

    ``merge(left, right)`` must equal applying ``step`` to ``left`` for each value folded into
    ``right``. If ``cut_at`` is set, the fold must be ordered by exactly those columns, and
    ``merge`` may assume the rows of ``right`` are equal on them, so their values are ascending.
    """

    start: Callable[[], Column]
    step: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    cut_at: Sequence[str] = ()

    def add_copies(self, state: Column, value_count: Column) -> Column:
        """Add ``value_count.value`` to the state ``value_count.n`` times, using double-and-add."""
        single_state = self.step(self.start(), value_count["value"])

        def double_and_add(acc: Column, bit: Column) -> Column:
            doubled = self.merge(acc, acc)
            is_set = F.getbit(value_count["n"], bit) == 1
            return F.when(is_set, self.merge(doubled, single_state)).otherwise(doubled)

        bits = F.sequence(F.length(F.bin(value_count["n"])) - 1, F.lit(0))
        return F.aggregate(
            bits, self.start(), double_and_add, lambda acc: self.merge(state, acc)
        )


def fold_unordered(
    df: DataFrame, keys: Sequence[str], value: str, fold: Fold
) -> DataFrame:
    """Fold each key's values in any order, returning the accumulator fields as columns."""
    return fold_in_order(df, keys, [], value, fold)


def fold_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, fold: Fold
) -> DataFrame:
    """Fold each key's values by ascending ``order_by`` and value, returning the accumulator fields.

    For hot keys too large for one array, duplicate rows are reduced to counts before the shuffle.
    The rows are then split into contiguous chunks, folded in parallel and merged in order.
    """
    validate_fold_order(order_by, fold.cut_at)

    def build_agg(item_col: str, step: Callable, sort_cols: Sequence[str]) -> Column:
        items = F.collect_list(F.struct(*sort_cols, F.col(item_col).alias("_item")))
        ordered_items = F.sort_array(items) if sort_cols else items
        return F.aggregate(ordered_items["_item"], fold.start(), step).alias("_summary")

    hot_keys = estimate_hot_keys(df, keys)
    aggregated = (
        hot_keys.without(df).groupBy(*keys).agg(build_agg(value, fold.step, order_by))
    )
    if hot_keys:
        chunks = count_and_sort_rows(
            hot_keys.only(df), [*keys, *order_by, value], value
        )
        chunks = chunks.withColumn("_place", F.monotonically_increasing_id())
        levels = zip(PIECE_BITS, ("_copies", "_summary"), (fold.add_copies, fold.merge))
        for bits, item_col, step in levels:
            by_chunk = chunks.groupBy(*keys, *fold.cut_at, F.shiftright("_place", bits))
            chunks = by_chunk.agg(
                build_agg(item_col, step, ["_place"]), F.min("_place").alias("_place")
            )
        merged = chunks.groupBy(*keys).agg(
            build_agg("_summary", fold.merge, ["_place"])
        )
        aggregated = aggregated.union(merged)
    return aggregated.select(*keys, F.inline(F.array("_summary")))


def validate_fold_order(order_by: Sequence[str], cut_at: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``order_by`` differs from the ordering the fold's merge requires."""
    if cut_at and list(order_by) != list(cut_at):
        raise ValueError(f"this fold must be ordered by {', '.join(cut_at)}")


def count_and_sort_rows(
    df: DataFrame, order_by: Sequence[str], value: str
) -> DataFrame:
    """Deduplicate and globally sort rows, adding a ``_copies`` struct of ``value`` and ``n``."""
    order_by = list(dict.fromkeys(order_by))
    value_count = F.struct(F.col(value).alias("value"), F.count("*").alias("n"))
    return df.groupBy(*order_by).agg(value_count.alias("_copies")).orderBy(*order_by)
