"""Helpers for comparing DataFrames with DuckDB query results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stopclock.sources.schemas import INPUTS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in INPUTS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_types(data: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with sorted columns, casting timestamps to naive UTC and large_string to string."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return pa.string() if pa.types.is_large_string(data_type) else data_type

    return pa.table(
        {
            name: table[name].cast(normalize_type(table[name].type))
            for name in sorted(table.column_names)
        }
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats use a 1e-9 tolerance."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual, expected = (
        table.sort_by([(name, "ascending") for name in columns])
        for table in (actual, expected)
    )
    for name in columns:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if not _is_close(*pair):
                actual_row, expected_row = (
                    table.slice(index, 1).to_pylist() for table in (actual, expected)
                )
                raise AssertionError(
                    f"{name} differs: {actual_row} instead of {expected_row}"
                )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
