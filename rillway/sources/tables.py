"""Readers for the standard tables in a data directory, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillway.records import (
    ARCHIVE_SCHEMA,
    INPUT_TYPES,
    REGISTRY_SCHEMA,
    STORE_UPDATES_SCHEMA,
    STORES_SCHEMA,
    RecordType,
)
from rillway.session import run_in_parallel
from rillway.sources.topics import Location, read_log, stream_log

TABLE_SCHEMAS = {
    **{
        f"{record_type.topic}_events": record_type.schema for record_type in INPUT_TYPES
    },
    "stores": STORES_SCHEMA,
    "store_updates": STORE_UPDATES_SCHEMA,
    "topic_archive": ARCHIVE_SCHEMA,
    "record_schemas": REGISTRY_SCHEMA,
}


def table_location(data_dir: str, name: str) -> Location:
    return Location(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_log(spark, table_location(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_in_parallel(lambda name: read_table(spark, data_dir, name), names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_log(spark, table_location(data_dir, name), TABLE_SCHEMAS[name])


def read_topics(
    spark: SparkSession, data_dir: str, *record_types: RecordType
) -> dict[RecordType, DataFrame]:
    """Read the event log for each of the given record types."""
    names = [f"{record_type.topic}_events" for record_type in record_types]
    return dict(zip(record_types, read_tables(spark, data_dir, *names)))
