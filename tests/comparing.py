"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = ("bronze_readings", "raw_lines", "api_responses", "job_runs", "declared_tests")

# Rounded metrics must match exactly. Other doubles may differ slightly because of summation order.
ROUNDED_PREFIXES = ("promedio_", "pico_", "maximo_", "minimo_")
JSON_COLUMNS = ("geo_shape", "geo_point_2d", "raw_text")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in an export."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_canonically(table: pa.Table) -> pa.Table:
    columns, exact_keys, float_keys = {}, {}, {}
    for name, column in zip(table.column_names, table.columns):
        if name in JSON_COLUMNS:
            column = pa.array(map(_canonical_json, column.to_pylist()), pa.string())
        elif pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        columns[name] = column
        if pa.types.is_floating(column.type):
            float_keys[name] = column
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | float_keys)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type) and not name.startswith(
            ROUNDED_PREFIXES
        ):
            is_equal = np.isclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            is_equal = (
                pc.equal(actual_column, expected_column).fill_null(False).to_numpy()
            )
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_column.is_null(), expected_column.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` is non-empty and matches the result of running ``sql`` on the export."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows
    assert_same_table(actual, expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions, or all columns, as sorted tuples. Timestamps are in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
