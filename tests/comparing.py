"""Helpers for comparing job output with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from pullcast.sources.schemas import TABLE_SCHEMAS


def run_sql(folder: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same schema and rows, in any row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == [
                _approx_if_float(value, tolerance) for value in expected_row
            ]


def _approx_if_float(value: object, tolerance: float) -> object:
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    """Return the rows sorted by non-float columns first, so that floating-point error cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(value: object) -> tuple:
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (0, value is None)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    rows = map(list, zip(*(column.to_pylist() for column in table.columns)))
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )
