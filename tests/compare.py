"""Helpers to run queries on each test dataset and compare results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def parametrize_queries(
    *queries: Callable, on: Sequence[str] = ("sample", "awkward", "empty")
) -> pytest.MarkDecorator:
    """Parametrize a test by query and dataset, for the ``result`` and ``data_dir`` fixtures.

    On the edge-case dataset (``awkward``), queries use the code paths for large inputs.
    """
    cases = [(query, dataset) for query in queries for dataset in on]
    ids = [f"{query.__name__}-{dataset}" for query, dataset in cases]
    return pytest.mark.parametrize("query, data", cases, ids=ids)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect and sort the rows. Timestamps become epoch microseconds and NaN becomes 'NaN'."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return normalize_rows(zip(*columns))


def normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to sorted tuples with NaN as 'NaN', matching ``collect_sorted_rows``."""
    normalized = (
        tuple("NaN" if value != value else value for value in row) for row in rows
    )
    return sorted(
        normalized, key=lambda row: [(type(value).__name__, value) for value in row]
    )


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles hold sums, so they get a tolerance."""
    actual = actual_df.toArrow()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    is_double = [pa.types.is_float64(dtype) for dtype in actual.schema.types]
    for ours, theirs in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert all(map(_same, ours, theirs, is_double)), f"{ours} != {theirs}"


def _same(ours: object, theirs: object, is_double: bool) -> bool:
    if is_double and isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
