"""Skew-aware equi-joins, side inputs and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import SizedFrame, checkpoint_with_size
from lexweave.operators.skew import SALT, Sampler, estimate_hot_keys

LOOKUP_JOIN_TYPES = ("inner", "left", "right", "left_semi", "left_anti")

# A side input embedded in every row must be much smaller than a broadcast table.
MAX_ATTACHED_BYTES = 16 * 2**20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    sample: Sampler | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per join key.

    The lookup table's size is measured first. A small one is broadcast, so ``df`` is not shuffled.
    A large one is joined in a single shuffle, salting the hot keys detected by sampling.
    If ``df`` is expensive to compute, pass a cheaper sampler as ``sample``.
    Null keys never match.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    join_keys = list(on)
    if isinstance(lookup, DataFrame):
        lookup = checkpoint_with_size(lookup)
    if how == "right":
        matched_keys = lookup_join(
            df.select(*join_keys), lookup, join_keys, "left_semi"
        ).distinct()
        unmatched = lookup.frame.join(matched_keys, join_keys, "left_anti")
        return lookup_join(df, lookup, join_keys).unionByName(
            unmatched, allowMissingColumns=True
        )
    if lookup.is_small:
        return df.join(lookup.hinted(), join_keys, how)

    hot_keys = estimate_hot_keys(df, join_keys, sample=sample)
    if not hot_keys:
        return df.join(lookup.frame, join_keys, how)
    salted = hot_keys.split(df, by=F.spark_partition_id())
    return salted.join(hot_keys.copy(lookup.frame), [*join_keys, SALT], how).drop(SALT)


def join_all(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Inner join any number of DataFrames on a shared join key."""
    return reduce(lambda acc, df: acc.join(df, list(on)), dfs)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames and deduplicate the result in a single shuffle."""
    return union_all(dfs).distinct()


def attach_scalars(df: DataFrame, *side_inputs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row.

    An empty side input adds nulls, and one with multiple rows fails the query.
    """
    for side_input in side_inputs:
        scalar_subquery = side_input.select(F.struct(*side_input.columns)).scalar()
        df = df.withColumn("_side", scalar_subquery).select(*df.columns, "_side.*")
    return df


def attach_totals(
    df: DataFrame, totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's totals to its rows; without ``group_cols``, ``totals`` is a single row."""
    return (
        lookup_join(df, totals, group_cols)
        if group_cols
        else attach_scalars(df, totals)
    )


def attach_rows(df: DataFrame, side_input: DataFrame, output_col: str) -> DataFrame:
    """Add an entire small DataFrame to every row, as an array of structs sorted by their fields.

    An empty side input adds an empty array. One larger than ``MAX_ATTACHED_BYTES`` raises
    ``ValueError``; use ``lookup_join`` instead.
    """
    sized_input = checkpoint_with_size(side_input)
    if sized_input.n_bytes > MAX_ATTACHED_BYTES:
        raise ValueError(
            f"{sized_input.n_bytes} bytes are too many for every row; use lookup_join"
        )
    sorted_rows = F.sort_array(F.collect_list(F.struct(*side_input.columns)))
    return df.withColumn(output_col, sized_input.frame.agg(sorted_rows).scalar())
