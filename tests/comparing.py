"""Helpers for running report SQL in DuckDB and comparing result tables."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from tickerloom.sources.tables import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(table.location(data_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [_normalized_type_name(field.type) for field in actual.schema] == [
        _normalized_type_name(field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"
    assert actual.num_rows == expected.num_rows


def _normalized_type_name(dtype: pa.DataType) -> str:
    """Return the base type name without Arrow-specific details: offset width, time zone and list item name."""
    return re.match(r"(?:large_)?(\w+)", str(dtype))[1]


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by their non-float columns, casting timestamps to integers to ignore time zones."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        pa.table(columns, table.column_names).to_pylist(),
        key=lambda row: [repr(row[name]) for name in sort_columns],
    )


def _values_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected
