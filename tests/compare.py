"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from blotterlake.plain_sql import prepend_dependency_ctes


def query_files(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the landed tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def query_silver(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the ``silver_rows`` CTE for ``data_dir`` and return its rows."""
    return query_files(
        data_dir, prepend_dependency_ctes(f"-- uses: silver_rows\n{sql}")
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the given key columns."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and allowing a small tolerance for floating-point values."""

    def get_sort_key(row: dict) -> str:
        return repr(
            sorted(
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            )
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=get_sort_key), sorted(expected, key=get_sort_key)
    ):
        if actual_row != expected_row:
            float_columns = [
                name for name, value in expected_row.items() if isinstance(value, float)
            ]
            assert actual_row == expected_row | {
                name: pytest.approx(expected_row[name], rel=1e-8, abs=1e-9)
                for name in float_columns
            }
