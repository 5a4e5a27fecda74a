"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from lexweave.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within a relative ``tolerance``."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(sql, data_dir)
    types = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert actual.dtypes == types, f"found {actual.dtypes}, expected {types}"
    assert_rows(actual, to_sorted_rows(expected))


def assert_all_match_sql(
    spark: SparkSession,
    cases: dict[str, tuple],
    data_dir: str,
    spark_conf: dict[str, str],
) -> None:
    """Check named ``(query function, SQL)`` pairs concurrently, each in its own Spark session."""

    def check_case(query_fn, sql: str) -> None:
        session = spark.newSession()
        for name, value in spark_conf.items():
            session.conf.set(name, value)
        assert_matches_sql(query_fn(session, data_dir), sql, data_dir)

    assert cases
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_case, *case) for name, case in cases.items()}
    errors = {name: future.exception() for name, future in futures.items()}
    failures = [f"{name}: {error!r}" for name, error in errors.items() if error]
    assert not failures, "\n".join(failures)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("\n+- == Initial Plan ==")[0]


def capture_checkpoint_plans(monkeypatch, df: DataFrame) -> list[str]:
    """Patch ``checkpoint`` to append each DataFrame's physical plan to the returned list."""
    plans = []
    original_checkpoint = type(df).checkpoint

    def record_and_checkpoint(input_df: DataFrame) -> DataFrame:
        with redirect_stdout(io.StringIO()) as stdout:
            input_df.explain()
        plans.append(stdout.getvalue())
        return original_checkpoint(input_df)

    monkeypatch.setattr(type(df), "checkpoint", record_and_checkpoint)
    return plans


def total_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the application's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    floats = []

    def mask_floats(value):
        if isinstance(value, float):
            floats.append(value)
            return 0.0
        if isinstance(value, dict):
            value = list(value.values())
        return (
            [mask_floats(item) for item in value]
            if isinstance(value, (list, tuple))
            else value
        )

    return repr(mask_floats(row)), floats


def _is_close(left, right, tolerance: float) -> bool:
    left, right = (
        list(x.values()) if isinstance(x, dict) else x for x in (left, right)
    )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-4)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return left == right
