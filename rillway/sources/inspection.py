"""Per-file schema and arrival order validation, run on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    explode,
    json_object_keys,
    lag,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from rillway.sources.files import Folder
from rillway.sources.topics import Location, SchemaMismatch, validate_schema, list_files

# URI schemes for which Arrow can read Parquet footers without extra dependencies.
_ARROW_SCHEMES = ("file:", "s3:", "gs:")


def validate_file_schemas(
    spark: SparkSession, location: Location, schema: StructType
) -> None:
    """Raise if any existing input file is missing a declared field.

    For Parquet files that Arrow can access, only footers are read; other files are scanned. A field
    is missing from a JSON file if no record has that key, so nulls must be written explicitly.
    """
    files = list_files(spark, location, schema)
    file_schema = location.stored_schema(schema)
    if location.format == "json":
        fields_df = _read_json_keys(spark, location)
    elif len(files) < 2 or location.format not in ("parquet", "orc", "avro"):
        return
    elif location.format == "parquet" and files[0].startswith(_ARROW_SCHEMES):
        fields_df = _read_footer_fields(
            spark.createDataFrame(pa.table({"file": files}))
        )
    else:
        fields_df = _read_populated_fields(spark, location, file_schema)

    missing_df = fields_df.select("file", _missing_fields(file_schema)).filter(
        "size(missing) > 0"
    )
    for file, names in missing_df.collect():
        if location.format == "json":
            raise SchemaMismatch(f"{file} lacks declared fields: {', '.join(names)}")
        # Read the file's schema to distinguish an all-null column from a missing one.
        expected_schema = StructType([file_schema[name] for name in names])
        validate_schema(
            spark, replace(location, path=unquote(file), aliases={}), expected_schema
        )


def with_schema_validation(
    stream: DataFrame, location: Location, schema: StructType, expects_files: bool
) -> DataFrame:
    """Add a check that fails any micro-batch containing a file with a missing declared field.

    The check is a plan branch that reads footers and emits no rows, so it can abort the write to
    any sink. It covers Parquet files that Arrow can access; other streams are returned unchanged.

    The checkpoint lists the source once per branch. A run that expects no new files therefore keeps
    an empty branch, so that either kind of run can resume from the other's checkpoint.
    """

    def raise_on_missing_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            raise ValueError(
                f"{row['file']} lacks declared fields: {', '.join(row['missing'])}"
            )
        return iter(())

    is_local = Folder(stream.sparkSession, location.path).is_on_local_disk()
    if location.format != "parquet" or not (
        is_local or location.path.startswith(_ARROW_SCHEMES)
    ):
        return stream
    # Derive both branches from the same DataFrame, or Spark would track them as two sources.
    source_df = stream.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    files_df = source_df.filter((col("_row") == 0) & lit(expects_files)).selectExpr(
        "_file AS file"
    )
    missing_df = _read_footer_fields(files_df).select(
        "file", _missing_fields(location.stored_schema(schema))
    )
    # Unlike ``raise_error``, this cannot be optimized away because of the job's own filters.
    validation_df = missing_df.filter("size(missing) > 0").mapInArrow(
        raise_on_missing_fields, stream.schema
    )
    return source_df.select(*stream.columns).union(validation_df)


def files_arrived_in_order(
    spark: SparkSession, location: Location, schema: StructType
) -> bool:
    """Return whether existing files have disjoint ``seq`` ranges and arrived in strict ``seq`` order.

    A file stream reads by modification time, so this makes any micro-batch boundary safe. Ranges
    come from Parquet footers where Arrow can access them; otherwise only ``seq`` is scanned. The
    global sort handles just one row per file.
    """
    file_schema = location.stored_schema(StructType([schema["seq"]]))
    df = spark.read.load(
        location.path, location.provider, file_schema, **location.options
    )
    seq_col = file_schema.names[0]
    paths = df.inputFiles()
    first_path = "".join(paths[:1])
    if (
        location.format == "parquet"
        and first_path.startswith(_ARROW_SCHEMES)
        and f"/{seq_col}=" not in first_path
    ):
        ranges_df = _read_footer_ranges(
            spark.createDataFrame(pa.table({"file": paths})), seq_col
        )
    else:
        mtime = col("_metadata.file_modification_time").alias("arrival")
        ranges_df = df.groupBy("_metadata.file_path", mtime).agg(
            F.min(seq_col).alias("first"), F.max(seq_col).alias("last")
        )
    seq_window = Window.orderBy("first")
    overlaps = lag("last").over(seq_window) >= col("first")
    out_of_order = lag("arrival").over(seq_window) >= col("arrival")
    return (
        ranges_df.select((overlaps | out_of_order).alias("is_astray"))
        .filter("is_astray")
        .isEmpty()
    )


def _missing_fields(file_schema: StructType) -> Column:
    """Return an array column of the declared fields missing from each file's ``fields``."""
    missing = array_except(lit(file_schema.names), "fields")
    # Partition columns are encoded in the file path, so they count as present.
    return array_except(missing, regexp_extract_all("file", lit(r"/(\w+)="))).alias(
        "missing"
    )


def _read_footer_fields(files_df: DataFrame) -> DataFrame:
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            resolved_uris = map(FileSystem.from_uri, batch["file"].to_pylist())
            fields = [
                pq.read_schema(path, filesystem=fs).names for fs, path in resolved_uris
            ]
            yield batch.append_column("fields", pa.array(fields, pa.list_(pa.string())))

    return files_df.mapInArrow(read_footers, "file string, fields array<string>")


def _read_footer_ranges(files_df: DataFrame, column: str) -> DataFrame:
    """Return each non-empty file's mtime (``arrival``, in ms) and an integer column's min and max.

    The column is scanned only in row groups that were written without statistics.
    """

    def iter_row_group_bounds(file: pq.ParquetFile) -> Iterator[int | None]:
        for index in range(file.num_row_groups):
            row_group = file.metadata.row_group(index)
            chunks = map(row_group.column, range(row_group.num_columns))
            for stats in (
                chunk.statistics for chunk in chunks if chunk.path_in_schema == column
            ):
                if stats and stats.has_min_max:
                    yield from (stats.min, stats.max)
                else:
                    yield from pc.min_max(
                        file.read_row_group(index, [column])[0]
                    ).as_py().values()

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(["arrival", "first", "last"], pa.int64()))
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with pq.ParquetFile(path, filesystem=fs) as file:
                if file.metadata.num_rows:
                    bounds = [
                        bound
                        for bound in iter_row_group_bounds(file)
                        if isinstance(bound, int)
                    ] or [None]
                    mtime_ms = fs.get_file_info(path).mtime_ns // 1_000_000
                    yield pa.record_batch(
                        [[mtime_ms], [min(bounds)], [max(bounds)]], schema=schema
                    )

    return files_df.mapInArrow(read_ranges, "arrival long, first long, last long")


def _read_json_keys(spark: SparkSession, location: Location) -> DataFrame:
    key_col = explode(json_object_keys("value")).alias("key")
    lines_df = spark.read.options(**location.options).text(location.path)
    keys_df = lines_df.select(col("_metadata.file_path").alias("file"), key_col)
    return keys_df.groupBy("file").agg(collect_set("key").alias("fields"))


def _read_populated_fields(
    spark: SparkSession, location: Location, file_schema: StructType
) -> DataFrame:
    df = spark.read.load(
        location.path, location.provider, file_schema, **location.options
    )
    populated_fields = array(
        *(when(count(name) > 0, name) for name in file_schema.names)
    )
    return df.groupBy(col("_metadata.file_path").alias("file")).agg(
        populated_fields.alias("fields")
    )
