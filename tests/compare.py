"""Helpers for comparing results regardless of row order, with a tolerance for floating-point columns only."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` and any `extra_tables` registered as views."""
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, table in extra_tables.items():
            db.register(name, table)
        return pa.table(db.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns in the same order and the same multiset of rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_cols:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif name in exact_cols:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"values differ in {name}"
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that a small DataFrame contains exactly the `expected` rows, in any order."""

    def sort_key(row: tuple) -> list[str]:
        return [
            str(round(value, 9) + 0.0 if isinstance(value, int | float) else value)
            for value in row
        ]

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, abs=1e-12) if isinstance(value, float) else value
            for value in row
        )

    assert sorted(map(tuple, actual.collect()), key=sort_key) == [
        with_float_tolerance(row) for row in sorted(expected, key=sort_key)
    ]
