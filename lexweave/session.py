"""Spark session defaults and library settings read from the session configuration."""

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES = "spark.lexweave.broadcastBytes"
HOT_KEY_ROWS = "spark.lexweave.hotKeyRows"
RETAINED_VERSIONS = "spark.lexweave.supersededVersions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Tuned for jobs with many short stages: cache generated code, reduce plan construction
# overhead, and let Spark clean up unreferenced checkpoints.
TUNING_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Iterative jobs run the same known plan in every iteration. Adaptive query execution would lose
# the partitioning at each checkpoint and replan every stage. The broadcast timeout is disabled
# because a broadcast may wait for entire iterations. Streams launch iterative jobs repeatedly,
# and artifact isolation would make each one reload generated code and start new Python workers.
ITERATIVE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.broadcastTimeout": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Prefixes of the config keys a cloned session inherits in addition to Spark SQL settings.
INHERITED_PREFIXES = ("spark.lexweave.", "fs.")


def session_builder(app_name: str = "lexweave") -> SparkSession.Builder:
    """Return a builder with ``TUNING_CONF``. The deployment sets the master, memory and paths."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONF)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes.

    Larger tables use a shuffle join. The default is 200 MiB, capped at 10% of the driver heap,
    where broadcasts are built.
    """
    if (configured := spark.conf.get(BROADCAST_BYTES, None)) is not None:
        return int(configured)
    driver_memory = spark.conf.get("spark.driver.memory", "1g").strip().lower()
    amount, unit = re.match(r"(\d+)([bkmgt]?)", driver_memory).groups()
    return min(200 * 2**20, int(amount) * 1024 ** "bkmgt".index(unit or "m") // 10)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "500000"))


def get_retained_versions(spark: SparkSession) -> int | None:
    """Return how many superseded table snapshots to retain, or None (the default) for all."""
    configured = spark.conf.get(RETAINED_VERSIONS, None)
    return None if configured is None else max(0, int(configured))


def choose_num_partitions(
    spark: SparkSession, size: int, min_size: int, max_size: int
) -> int:
    """Choose a partition count for data of the given ``size``.

    Use one partition per core, unless each would fall below ``min_size`` or exceed ``max_size``.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, size // min_size)
    return max(1, parallelism, math.ceil(size / max_size))


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``. ``spark`` is unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        if key.startswith(INHERITED_PREFIXES) or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def create_iterative_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a session that shuffles to ``n_partitions`` and keeps partitioning at checkpoints."""
    return clone_session(
        spark, {**ITERATIVE_CONF, SHUFFLE_PARTITIONS: str(n_partitions)}
    )


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to another session in the same application without evaluating it."""
    view_name = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema.

    Avoids ``createDataFrame``, which would make ``spark`` the active session.
    """
    return spark.sql(f"SELECT inline(array(cast(NULL AS struct<{schema}>))) LIMIT 0")


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
