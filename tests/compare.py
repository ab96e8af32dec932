"""Helpers for comparing query results with each other and with their reference SQL."""

import math
from pathlib import Path

import duckdb

from marketloom.sql_checks import build_check_sql
from tests.tables import TABLE_SCHEMAS

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def run_sql_check(name: str, data_dir: str):
    connection = duckdb.connect()
    for table, _ in TABLE_SCHEMAS.values():
        path = Path(data_dir) / f"{table}.parquet"
        connection.sql(
            f"create view {table} as from '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(build_check_sql(name))


def collect_rows(df, *columns) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
            if both_doubles
            else left == right
        )

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, name: str, data_dir: str) -> None:
    expected = run_sql_check(name, data_dir)
    columns = [
        (column, _SQL_TYPES.get(dtype, dtype.upper())) for column, dtype in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types))), columns
    assert_same_rows(collect_rows(df), expected.fetchall())
