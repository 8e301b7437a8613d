"""Helpers for comparing results with each other and with their SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import load_sql_definitions
from tallyhouse.schemas import TABLES


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by every column from left to right with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = [(field.name, field.type) for field in actual.schema]
    assert columns == [(field.name, field.type) for field in expected.schema], (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_cols = [
        name
        for name, _ in sorted(
            columns, key=lambda column: pa.types.is_floating(column[1])
        )
    ]
    for actual_row, expected_row in zip(
        to_sorted_rows(actual.select(sort_cols)),
        to_sorted_rows(expected.select(sort_cols)),
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_cols}: {actual_row} instead of {expected_row}"


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, folder: str | Path
) -> None:
    assert_tables_equal(result, run_sql(folder, load_sql_definitions()[name]))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
