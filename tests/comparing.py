"""Compare Spark results with DuckDB results or literal rows, ignoring row order."""

from __future__ import annotations

import datetime
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _get_column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def to_tuples(result: DataFrame | pyarrow.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(map(_strip_timezone, row.values())) for row in table.to_pylist()]


def to_multiset(result: DataFrame | pyarrow.Table | list[tuple]) -> Counter:
    return Counter(result if isinstance(result, list) else to_tuples(result))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, comparing doubles with a tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pyarrow.float64()
    ]
    actual_rows = to_multiset(actual.drop_columns(double_columns))
    expected_rows = to_multiset(expected.drop_columns(double_columns))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:5], missing[:5]) == ([], [])
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in double_columns
    ]
    for name in double_columns:
        expected_values = pytest.approx(
            expected.sort_by(sort_keys)[name].to_pylist(), rel=1e-9
        )
        assert actual.sort_by(sort_keys)[name].to_pylist() == expected_values
