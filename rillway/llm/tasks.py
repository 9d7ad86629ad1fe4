"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from rillway.session import new_workspace_path
from rillway.sources.files import Folder

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)
Columns = Sequence[Sequence]

_MAX_SLICE_BYTES = 3 * 2**20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_package_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's slices. It must yield columns matching ``schema``."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _iter_slices(batch)
        ):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker is reused across tasks and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of rows to columns matching ``schema``. An empty result emits no rows."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments and flatten the rows it yields."""

    def run(batch: pa.RecordBatch) -> Columns:
        inputs = zip(*(column.to_pylist() for column in batch.columns))
        return list(zip(*(row for values in inputs for row in func(*values))))

    return map_slices(df, run, schema)


def extend_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], added_ddl: str
) -> DataFrame:
    """Append the columns ``func`` computes from each full group. Group size must be bounded."""
    _ship_package(df.sparkSession)
    added_schema = DataType.fromDDL(added_ddl)
    arrow_fields = to_arrow_schema(added_schema)

    def run(group: pa.Table) -> pa.Table:
        for field, values in zip(arrow_fields, func(group)):
            group = group.append_column(field, pa.array(values, field.type))
        return group

    return df.groupBy(key).applyInArrow(run, StructType([*df.schema, *added_schema]))


def column_function(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies ``func`` to one slice at a time."""
    _ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(values: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for chunk in _iter_slices(values)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)


def _iter_slices(rows: Sliceable) -> Iterator[Sliceable]:
    """Recursively halve ``rows`` until each slice fits in ``_MAX_SLICE_BYTES`` or has one row."""
    if len(rows) > 1 and rows.nbytes > _MAX_SLICE_BYTES:
        yield from _iter_slices(rows[: len(rows) // 2])
        yield from _iter_slices(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_workspace_path(spark, "code"))
        folder.write_bytes("rillway-tasks.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/rillway-tasks.zip")
        _contexts_with_package.add(spark.sparkContext)
