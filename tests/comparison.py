"""Compare job output with the results DuckDB computes from the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from grantlens.definitions import resolve_dependencies, definitions
from grantlens.sources.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


class ExpectedResults:
    """Evaluates the SQL definitions against one data directory, materializing each relation once."""

    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.connection = connect(data_dir)

    def __getitem__(self, name: str) -> pa.Table:
        for relation in resolve_dependencies(name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {relation} AS {definitions()[relation]}"
            )
        return self.connection.table(name).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self[name].to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )
