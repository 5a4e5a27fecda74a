"""Reliable checkpointing, so intermediate results survive executor loss.

All data is stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from lexweave.session import get_broadcast_threshold

WORD_BYTES = 8
ROW_OVERHEAD_BYTES = 24


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="lexweave-")
    if active_dir is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` once as a reliable checkpoint and truncate its lineage."""
    checkpoint_root(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    # Remove shuffle files now; otherwise they remain until GC and accumulate across iterations.
    frame.rdd.cleanShuffleDependencies()
    return checkpointed_df


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint_frame(frame.observe(observation, *metric_cols)), observation.get


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed DataFrame with size statistics, used to decide whether to broadcast it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint only if it fits the broadcast threshold."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> SizedFrame:
        """Apply a projection or filter, keeping the current size as an upper bound."""
        return replace(self, frame=transform(self.frame))

    def renamed(self, **new_names: str) -> SizedFrame:
        return self.view(lambda frame: frame.withColumnsRenamed(new_names))


def checkpoint_with_size(frame: DataFrame) -> SizedFrame:
    """Checkpoint ``frame`` and measure its size in the same pass."""
    return pin_measured(frame)[0]


def pin_measured(
    frame: DataFrame, **metrics: Column
) -> tuple[SizedFrame, dict[str, Any]]:
    """Checkpoint ``frame``, computing its size and any additional metrics in the same pass."""
    checkpointed_df, stats = checkpoint_with_metrics(
        frame, n_rows=F.count("*"), n_bytes=estimate_total_bytes(frame), **metrics
    )
    return SizedFrame(checkpointed_df, stats["n_rows"], stats["n_bytes"]), stats


def pin_afresh(
    frame: DataFrame, **metrics: Column
) -> tuple[SizedFrame, dict[str, Any]]:
    """Run ``pin_measured`` with fresh statistics, for a DataFrame iteratively joined to its source.

    A checkpoint inherits the optimizer's size estimate. Each such join squares the estimate until
    query planning stalls. Caching the rows first replaces the estimate with their actual size.
    """
    frame.persist()
    try:
        return pin_measured(frame, **metrics)
    finally:
        frame.unpersist()


def estimate_total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``frame`` in bytes."""
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + WORD_BYTES * len(frame.columns)).cast("long")
    for field in frame.schema:
        variable_bytes = _variable_width_bytes(frame[field.name], field.dataType)
        if variable_bytes is not None:
            row_bytes += F.coalesce(variable_bytes, F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _variable_width_bytes(column: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(column)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.array_size(column).cast("long") * WORD_BYTES
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.octet_length(F.to_json(column))
    return None
