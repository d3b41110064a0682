"""Helpers for comparing query results with each other and with reference SQL results."""

import math
import os

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wakeline.plans.statements import load_statement
from wakeline.sources.inputs import SCHEMAS


def parametrize_queries(
    *queries: str, on: tuple[str, ...] = ("sample_dir", "awkward_dir")
):
    """Parametrize a test to receive the `result` of each query on each data directory fixture in `on`."""
    return pytest.mark.parametrize(
        ("query", "data"), [(query, data) for query in queries for data in on]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            # Load the tables first, because filters pushed down into a Parquet scan miss NaN values.
            conn.execute(
                f"CREATE TABLE {name} AS FROM '{os.path.join(data_dir, name)}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def run_reference_query(query: str, data_dir: str) -> pa.Table:
    return run_sql(load_statement(query), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that column names, normalized types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [(f.name, _normalized_type(f.type)) for f in actual.schema] == [
        (f.name, _normalized_type(f.type)) for f in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or f.type.num_fields)
    ]
    for actual_row, expected_row in zip(
        *(table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    ):
        if actual_row != expected_row:
            mismatches = {
                name: (actual_row[name], expected_row[name])
                for name in actual_row
                if not _values_match(actual_row[name], expected_row[name], tolerance)
            }
            assert (
                not mismatches
            ), f"{mismatches} in the row {[actual_row[name] for name, _ in sort_keys]}"


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by a unique key. Composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def _normalized_type(dtype: pa.DataType):
    """Normalize a type to ignore integer width, since DuckDB widens integer sums to decimals."""
    if pa.types.is_integer(dtype) or (pa.types.is_decimal(dtype) and dtype.scale == 0):
        return "integer"
    return [
        _normalized_type(dtype.field(i).type) for i in range(dtype.num_fields)
    ] or str(dtype)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 10) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _values_match(
            list(a.values()), list(b.values()), tolerance
        )
    return a == b
