"""Batch and streaming readers that load a record log with its declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rillway.sources.files import Folder

# Spark ships this file format in its core, but registers the short name only with spark-avro.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Hidden subdirectory for versioned tables, whose parts a plain file reader cannot interpret.
VERSIONS_DIR = "_versions"

_SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")

# Allowed (stored, declared) type widenings. Timestamps without a time zone are read as UTC.
_TYPE_WIDENINGS = ((IntegerType(), LongType()), (TimestampNTZType(), TimestampType()))


class SchemaMismatch(ValueError):
    """Raised when an input is missing a declared field or stores it with an incompatible type."""


@dataclass(frozen=True)
class Location:
    """A log's file or directory path, Spark format and format options.

    ``aliases`` maps column names in the files to their declared names.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, hash=False)
    aliases: Mapping[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def of(cls, location: str | Location) -> Location:
        """Coerce to a ``Location``, treating a plain path as Parquet."""
        return cls(location) if isinstance(location, str) else location

    def child(self, name: str) -> Location:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def with_defaults(self, **options: str) -> Location:
        return replace(self, options={**options, **self.options})

    def stored_schema(self, schema: StructType) -> StructType:
        """Return ``schema`` with the column names used in the files."""
        stored_names = {name: alias for alias, name in self.aliases.items()}
        columns = [
            StructField(stored_names.get(c.name, c.name), c.dataType) for c in schema
        ]
        return StructType(columns)

    @property
    def provider(self) -> str:
        """The Spark data source name for this format."""
        return AVRO_FORMAT if self.format == "avro" else self.format


def read_log(spark: SparkSession, location: Location, schema: StructType) -> DataFrame:
    """Read the current contents of ``location`` as a batch DataFrame."""
    validate_schema(spark, location, schema)
    stored_schema = location.stored_schema(schema)
    df = spark.read.load(
        location.path, location.provider, stored_schema, **location.options
    )
    return df.select(*stored_schema.names).toDF(*schema.names)


def stream_log(
    spark: SparkSession, location: Location, schema: StructType
) -> DataFrame:
    """Stream the files at ``location``, starting from the earliest regardless of file age."""
    validate_schema(spark, location, schema)
    stored_schema = location.stored_schema(schema)
    path = location.path
    if Folder(spark, path).is_file():
        # File streams accept only directories and globs, so use a glob matching just this file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    else:
        # Partition directories such as ``batch=N`` would add a column, possibly mid-stream.
        sample_path = "".join(list_files(spark, location, schema)[:1])
        if not any(f"/{name}=" in sample_path for name in stored_schema.names):
            location = location.with_defaults(recursiveFileLookup="true")
    options = location.with_defaults(maxFileAge="36500d").options
    df = spark.readStream.load(path, location.provider, stored_schema, **options)
    return df.select(*stored_schema.names).toDF(*schema.names)


def list_files(
    spark: SparkSession, location: Location, schema: StructType
) -> list[str]:
    """Return the sorted URIs of the files that Spark discovers at ``location``."""
    df = spark.read.load(location.path, location.provider, schema, **location.options)
    return sorted(df.inputFiles())


def validate_schema(
    spark: SparkSession, location: Location, schema: StructType
) -> None:
    """Raise if a log is missing a declared field, which Spark would silently fill with nulls.

    Checks one file's schema and skips text formats; ``inspection.validate_file_schemas`` covers
    the rest. An empty directory is valid, but one containing only data Spark would ignore is not.
    """
    if location.format not in _SELF_DESCRIBING_FORMATS:
        if not list_files(spark, location, schema):
            _require_empty(spark, location)
        return
    try:
        actual_schema = spark.read.load(
            location.path, location.provider, **location.options
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        _require_empty(spark, location)
        return
    actual_types = {column.name: column.dataType for column in actual_schema}
    mismatches = [
        column.simpleString()
        for column in location.stored_schema(schema)
        if not _is_compatible_type(actual_types.get(column.name), column.dataType)
    ]
    if mismatches:
        raise SchemaMismatch(
            f"{location.path} lacks declared fields: {', '.join(mismatches)}"
        )


def _require_empty(spark: SparkSession, location: Location) -> None:
    folder = Folder(spark, location.path)
    entries = (
        name for name in folder.names() if name == VERSIONS_DIR or name[0] not in "_."
    )
    if "pathGlobFilter" not in location.options and any(map(folder.size, entries)):
        raise SchemaMismatch(
            f"{location.path} is not empty, but has no files where Spark looks"
        )


def _is_compatible_type(stored: DataType | None, declared: DataType) -> bool:
    return stored == declared or (stored, declared) in _TYPE_WIDENINGS
