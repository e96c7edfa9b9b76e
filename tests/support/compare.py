"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cardsieve.schemas import TABLE_SCHEMAS
from cardsieve.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple[Any, ...]]:
    def non_float_sort_key(row: tuple[Any, ...]) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(
        (tuple(row.values()) for row in table.to_pylist()),
        key=lambda row: (non_float_sort_key(row), repr(row)),
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
