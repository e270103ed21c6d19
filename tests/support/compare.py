"""Compare a DataFrame with expected rows, or with the result of a DuckDB query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "landing_files",
    "manifest_rows",
    "manifest_uploads",
    "vcf_lines",
    "samples",
    "variants",
]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), repr(
        [f"{v + 0.0:.6g}" if isinstance(v, float) else None for v in row]
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame's rows match the expected rows, ignoring order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(
    dataset_dir: str, sql: str, tables: Iterable[str] = TABLES
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a dataset directory and return its Spark-style dtypes and rows."""
    with duckdb.connect() as conn:
        for table in tables:
            # Materialize the table because DuckDB skips NaN when it filters by Parquet statistics.
            path = Path(dataset_dir) / f"{table}.parquet"
            conn.sql(f"CREATE TABLE {table} AS FROM read_parquet('{path}')")
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    df: DataFrame, dataset_dir: str, sql: str, tables: Iterable[str] = TABLES
) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(dataset_dir, sql, tables)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows)
