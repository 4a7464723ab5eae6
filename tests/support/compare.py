"""Helpers for comparing results against expected rows and the reference SQL definitions."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from martwright.definitions import sql_definition
from martwright.sources import TABLES


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with decimals and dates as strings to simplify assertions."""
    collected = df.select(*columns or "*").collect()
    return sort_rows(
        tuple(
            str(value) if isinstance(value, Decimal | date) else value for value in row
        )
        for row in collected
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples, nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_reference_sql(
    source_dir: str, name: str, statement: str = "FROM defined"
) -> pa.Table:
    """Materialize reference query `name` as the DuckDB table `defined`, then run `statement`."""
    with duckdb.connect(config={"temp_directory": "", "memory_limit": "4GB"}) as conn:
        for table in TABLES:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        conn.execute(f"CREATE TABLE defined AS {sql_definition(name)}")
        return pa.table(conn.sql(statement))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def assert_matches_reference(df: DataFrame, source_dir: str, name: str) -> None:
    assert_same_table(df.toArrow(), run_reference_sql(source_dir, name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    float_columns = [
        column.name for column in actual.schema if column.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert to_tuples(actual.select(exact_columns)) == to_tuples(
        expected.select(exact_columns)
    )
    for column in float_columns:
        assert actual[column].is_null().equals(expected[column].is_null()), column
        expected_approx = pytest.approx(
            expected[column].drop_null().to_numpy(), rel=1e-9, abs=1e-9
        )
        assert actual[column].drop_null().to_numpy() == expected_approx, column
