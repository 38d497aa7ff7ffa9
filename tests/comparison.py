"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clientbook.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    return tuple(repr(value) for value in row if not isinstance(value, float))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        # Allow for rounding error, since floating-point summation order is nondeterministic.
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        ]
        assert (
            not mismatches
        ), f"{mismatches} in the row that starts {tuple(actual_row)[:3]}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns == columns
    assert_same_rows(list(zip(*result_df.toArrow().to_pydict().values())), expected)
