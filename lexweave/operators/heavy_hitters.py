"""Heavy hitter detection without an exact count of every key.

Each task builds a Misra-Gries summary, and the summaries can be merged with no additional error
(Agarwal et al., 2012). Shuffle size therefore does not grow with the number of distinct keys.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lexweave.lineage import checkpoint_frame
from lexweave.operators.joins import attach_scalars


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], weight_col: str, share: float
) -> DataFrame:
    """Return all keys with at least ``share`` of the total weight, and none below 3/4 of that.

    Weights must be non-negative integers. ``n_estimate`` never exceeds a key's true weight, and
    underestimates it by at most ``share / 4`` of the total. These bounds are deterministic.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and at most at 1")
    keys, n_counters = list(keys), math.ceil(4 / share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, total = [], 0
        for batch in batches:
            total += int(batch["n_estimate"].to_numpy().sum())
            counters = [
                _prune_counters(
                    pa.concat_tables([*counters, pa.table(batch)]), keys, n_counters
                )
            ]
        for table in counters:
            # Emit the partition's total weight as a separate row.
            with_total = [table, pa.table({"total": [total]})]
            yield from pa.concat_tables(
                with_total, promote_options="default"
            ).to_batches()

    weighted = df.select(*keys, F.col(weight_col).cast("long").alias("n_estimate"))
    schema = weighted.schema.toNullable().add("total", LongType())
    summaries = checkpoint_frame(
        weighted.filter(F.col("n_estimate") > 0).mapInArrow(summarize_partition, schema)
    )
    estimates = summaries.groupBy(*keys).agg(F.sum("n_estimate").alias("n_estimate"))
    return (
        attach_scalars(estimates, summaries.agg(F.sum("total").alias("total")))
        .filter(F.col("n_estimate") >= 0.75 * share * F.col("total"))
        .drop("total")
    )


def _prune_counters(counters: pa.Table, keys: list[str], n_counters: int) -> pa.Table:
    """Sum counters by key, then decrement all equally until at most ``n_counters`` are positive."""
    summed = counters.group_by(keys, use_threads=False).aggregate(
        [("n_estimate", "sum")]
    )
    counts = summed["n_estimate_sum"].to_numpy()
    if len(counts) > n_counters:
        counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
    decremented = pa.table(
        [*summed.select(keys).columns, counts], schema=counters.schema
    )
    return decremented.filter(counts > 0)
