"""Builders for small test logs and streams. All names and values are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillway.records import RecordType
from rillway.sources.stored import StoredTable
from rillway.sources.topics import Location
from rillway.streaming.replay import LandingFolder

# 2024-01-01 00:00 UTC, in milliseconds
T0 = 1_704_067_200_000


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from a schema and rows. Timestamps are given as epoch microseconds."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_record(
    seq: int, *payload: object, key: str | None = "k", sent_ms: int = T0
) -> tuple:
    return (seq, key, sent_ms * 1_000, *payload)


def coupon(seq, at_ms, discount=10.0, product="lamp", sent_ms=None) -> tuple:
    """Build a coupon event at T0 + ``at_ms``. The send offset ``sent_ms`` defaults to ``at_ms``."""
    record_ms = T0 + (at_ms if sent_ms is None else sent_ms)
    return make_record(
        seq, T0 + at_ms, product, discount, key=f"c{seq}", sent_ms=record_ms
    )


def purchase(seq, at_ms, amount=25.0, product="lamp", sent_ms=None) -> tuple:
    """Build a purchase event at T0 + ``at_ms``. The send offset ``sent_ms`` defaults to ``at_ms``."""
    record_ms = T0 + (at_ms if sent_ms is None else sent_ms)
    return make_record(
        seq, T0 + at_ms, product, "Desk lamp", amount, key="order", sent_ms=record_ms
    )


def song(seq, artist, genre="folk", listener="ann", at_ms=0, seconds=100) -> tuple:
    return make_record(
        seq, "Tune", seconds, artist, "Album", genre, key=listener, sent_ms=T0 + at_ms
    )


def write_files_in_order(
    log_df: DataFrame, output_dir: Path, order: Sequence[int]
) -> Location:
    """Split the log by ``seq`` into files that a stream reads one per trigger, in the given order."""
    table = log_df.toArrow().sort_by("seq")
    chunk_size = -(-len(table) // len(order))
    output_dir.mkdir()
    for arrival_index, part in enumerate(order):
        pq.write_table(
            table.slice(part * chunk_size, chunk_size), output_dir / f"{part}.parquet"
        )
        os.utime(output_dir / f"{part}.parquet", (T0 // 1_000 + arrival_index,) * 2)
    return Location(str(output_dir), options={"maxFilesPerTrigger": "1"})


class Topic:
    """A file-backed topic that tests append to and jobs read as a stream."""

    def __init__(
        self, spark: SparkSession, landing_dir: Path, schema: RecordType | StructType
    ):
        self._spark = spark
        self._schema = schema.schema if isinstance(schema, RecordType) else schema
        self._inbox = LandingFolder(spark, str(landing_dir), self._schema)

    def send(self, *rows: Sequence) -> DataFrame:
        if rows:
            self._inbox.deliver(make_df(self._spark, self._schema, rows).coalesce(2))
        return self._inbox.stream()


@contextmanager
def failing_write(path: str) -> Iterator[None]:
    """Make writes to the stored table at ``path`` fail, and assert that the block raises."""
    original_write = StoredTable._write

    def fail_before_write(self: StoredTable, *args: object) -> bool:
        if Path(self.path).is_relative_to(path):
            raise OSError("simulated outage")
        return original_write(self, *args)

    with mock.patch.object(StoredTable, "_write", fail_before_write):
        with pytest.raises(Exception, match="simulated outage"):
            yield


@contextmanager
def failing_after_write(path: str) -> Iterator[None]:
    """Simulate a crash between a write to ``path`` and its checkpoint; assert the block raises."""
    original_write = StoredTable._write

    def fail_after_write(self: StoredTable, *args: object) -> bool:
        written = original_write(self, *args)
        if Path(self.path).is_relative_to(path):
            raise OSError("simulated crash")
        return written

    with mock.patch.object(StoredTable, "_write", fail_after_write):
        with pytest.raises(Exception, match="simulated crash"):
            yield
