"""Lookup tables that can change between micro-batches but stay consistent across retries.

Otherwise a batch that failed between two sink writes could route a record to both, or to neither.
A table's version therefore changes only before a batch that has not written any output yet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from rillway.operators.lookup import Lookup
from rillway.sources.stored import VersionedTable
from rillway.streaming.notes import BatchMetadataLog
from rillway.streaming.runner import CheckpointConfig

Wrapped = TypeVar("Wrapped")


class LiveLookup:
    """Provides each new micro-batch with the latest version of a table published by another job."""

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        wrap: Callable[[DataFrame], Lookup],
        progress: CheckpointConfig,
    ):
        self._open = partial(VersionedTable, spark, table_path)
        if self._open().last_batch() < 0:
            raise FileNotFoundError(f"no lookup has been published at {table_path}")
        self._wrap = wrap
        self._adopted = BatchMetadataLog(spark, progress.path("lookup_versions"))
        self._version = self._adopted.last_batch()
        self._lookup: Lookup | None = None

    def for_batch(self, batch_id: int, is_retry: bool) -> tuple[int, Lookup]:
        """Return the version and lookup for a batch. Each version is validated and logged once."""
        table = self._open()
        if not is_retry and table.last_batch() > self._version:
            self._version, self._lookup = table.last_batch(), None
            self._adopted.add(self._version, {"from_batch": batch_id})
        self._lookup = self._lookup or self._wrap(table.read_batches([self._version]))
        return self._version, self._lookup


class PinnedTable(Generic[Wrapped]):
    """A table supplied at job startup and snapshotted to the checkpoint directory before use."""

    def __init__(
        self, rows: DataFrame, wrap: Callable[[DataFrame], Wrapped], path: str
    ):
        # Fail fast if the table cannot be wrapped, before the job writes anything.
        wrap(rows)
        self._rows, self._wrap = rows, wrap
        self._copies = VersionedTable(rows.sparkSession, path)
        self._current: Wrapped | None = None

    def for_batch(self, is_retry: bool) -> Wrapped:
        if self._current is None:
            if is_retry:
                return self._wrap(self._copies.read())
            self._copies.replace(self._rows)
            self._current = self._wrap(self._copies.read())
        return self._current
