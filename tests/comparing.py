"""Helpers for comparing the rows and schemas of Spark and DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.expected import prepend_shared_ctes
from feedmart.sources.raw import TABLES


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def query_duckdb(data_dir: str | Path, query: str) -> list[dict]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, prepend_shared_ctes(query)).to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of ``table`` as sorted tuples."""
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    actual_table = _normalize_types(actual)
    expected_table = _normalize_types(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    for row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"


def _normalize_types(data: pa.Table | DataFrame) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        is_string = pa.types.is_large_string(data_type) or pa.types.is_string_view(
            data_type
        )
        return pa.string() if is_string else data_type

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
