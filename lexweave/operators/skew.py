"""Mitigate data skew by detecting hot keys and salting only those keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lexweave.lineage import SizedFrame, checkpoint_with_size
from lexweave.session import get_hot_key_threshold

SALT = "_salt"
KEY_WEIGHT = "_key_weight"

# Expected number of sampled rows for a key exactly at the hot key threshold.
SAMPLE_HITS = 200

Sampler = Callable[[float], DataFrame]
"""A function that samples approximately the given fraction of rows."""


@dataclass(frozen=True)
class HotKeys:
    """Keys whose weight exceeds ``capacity``. Each gets ``ceil(weight / capacity)`` salts."""

    keys: Sequence[str]
    capacity: int
    weights: SizedFrame
    total_weight: int | None = None

    def __bool__(self) -> bool:
        return self.weights.n_rows > 0

    def tag(self, df: DataFrame) -> DataFrame:
        """Add ``KEY_WEIGHT``: the key's total weight for hot keys, otherwise null."""
        if not self:
            return df.withColumn(KEY_WEIGHT, F.lit(None).cast("long"))
        join_condition = F.struct(*self.keys) == F.col("_key")
        return df.join(self.weights.hinted(), join_condition, "left").drop("_key")

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with hot keys, tagged with ``KEY_WEIGHT``."""
        return self.tag(df).filter(F.isnotnull(KEY_WEIGHT))

    def without(self, df: DataFrame) -> DataFrame:
        """Filter out rows with hot keys."""
        return self.tag(df).filter(F.isnull(KEY_WEIGHT)).drop(KEY_WEIGHT)

    @property
    def n_salts(self) -> Column:
        """The number of salt values for a tagged row's key."""
        return F.coalesce(F.ceil(F.col(KEY_WEIGHT) / self.capacity), F.lit(1))

    def split(self, df: DataFrame, by: Column) -> DataFrame:
        """Add ``SALT`` from the integer ``by``, which must be deterministic across task retries."""
        return self.tag(df).withColumn(SALT, F.pmod(by, self.n_salts)).drop(KEY_WEIGHT)

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT`` value of its key."""
        salts = F.explode(F.sequence(F.lit(0), self.n_salts - 1))
        return self.tag(df).withColumn(SALT, salts).drop(KEY_WEIGHT)


def count_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column, capacity: int
) -> HotKeys:
    """Find keys whose total ``weight`` exceeds ``capacity``. Null is treated as a regular key."""
    observation = Observation()
    weights = (
        df.groupBy(*keys)
        .agg(F.sum(weight).cast("long").alias(KEY_WEIGHT))
        .observe(observation, F.sum(KEY_WEIGHT).alias("weight"))
        .filter(F.col(KEY_WEIGHT) > capacity)
        .select(F.struct(*keys).alias("_key"), KEY_WEIGHT)
    )
    return HotKeys(
        keys, capacity, checkpoint_with_size(weights), observation.get["weight"] or 0
    )


def estimate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    capacity: int | None = None,
    sample: Sampler | None = None,
) -> HotKeys:
    """Sample to find keys with over ``capacity`` rows (default: the session's hot key threshold).

    The estimate only affects how rows are partitioned, never which rows are processed.
    """
    capacity = capacity or get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, SAMPLE_HITS / capacity)
    sampled_df = (
        sample(fraction)
        if sample
        else df.select(*keys).sample(fraction=fraction, seed=0)
    )
    return count_hot_keys(sampled_df, keys, F.lit(1 / fraction), capacity)


def make_source_sampler(
    source: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Sampler:
    """Return a sampler that samples ``source`` first, so ``transform`` skips unsampled rows."""
    return lambda fraction: transform(source.sample(fraction=fraction, seed=0))
