"""Store DataFrames as Parquet tables and reuse them after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexweave.sources.folders import is_complete, resolve_save_mode


def store_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder``, overwriting any existing table, and read it back.

    ``df`` must not read from the table being overwritten. Use a ``VersionedTable`` for state
    that depends on its previous value.
    """
    spark = df.sparkSession
    df.write.mode(resolve_save_mode(spark, folder, replace=True)).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame], reuse: bool
) -> DataFrame:
    """Load the table in ``folder`` if ``reuse`` is set and the previous write completed.

    Otherwise, call ``compute`` and store the result. Reuse is opt-in because there is no
    staleness check: the caller must know whether the inputs have changed.
    """
    if reuse and is_complete(spark, folder):
        return spark.read.parquet(folder)
    return store_table(compute(), folder)
