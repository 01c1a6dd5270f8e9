"""Run a query's reference SQL on DuckDB and compare result sets."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from wattloom.sources.snapshot import TABLE_SCHEMAS


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(snapshot_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values, using rounded floats only to break ties."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    normalized = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    columns = [column.to_pylist() for column in normalized]
    return sorted(zip(*columns), key=_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def diff_results(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first difference between two results, ignoring row order. Return None if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            mismatches = {
                name: pair
                for name, *pair in zip(actual.column_names, actual_row, expected_row)
                if not _values_match(*pair)
            }
            return f"row {actual_row[:4]} has (found, expected) {mismatches}"
    return None
