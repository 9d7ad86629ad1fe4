"""Keyed tables maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillway.sources.stored import VersionedTable

_SMALL_BATCH_BYTES = 32 * 2**10
_MAX_KEYS_TO_LIST = 1_000


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key and write cost proportional to the changes.

    ``merge`` reduces each key's rows to one, for example by taking the latest or summing them.
    It must be associative. An upsert writes only its own merged changes; readers merge those
    with the existing data. The table is compacted once there are more than ``compact_after``
    parts and the changes reach a quarter of the base size, which bounds write amplification by
    a constant factor.

    Files are sorted by their first column. If that is the key, selective reads can skip pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._compact_after = compact_after
        self._size = cache(self._folder.size)

    def upsert(
        self, changes_df: DataFrame, batch_id: int, merged: bool = False
    ) -> bool:
        """Upsert a batch idempotently. Set ``merged`` if it already has one row per key."""
        written = self.append(
            _sort_by_key(changes_df if merged else self._merge(changes_df)), batch_id
        )
        parts = self._current_parts(None)
        if len(parts) > self._compact_after:
            *delta_bytes, base_bytes = (self._size(part.name) for part in parts)
            if 4 * sum(delta_bytes) >= base_bytes:
                self.compact()
        return written

    def compact(self) -> None:
        self.replace(_sort_by_key(self.read()))

    def read(self, before_batch: int | None = None) -> DataFrame:
        parts = self._current_parts(before_batch)
        return self._merge(self._load(parts)) if len(parts) > 1 else self._load(parts)

    def rows_changed_by(self, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """Return the previous values of the rows that a stored batch changed."""
        previous_df = super().read(before_batch=batch_id)
        changes_df = self.read_batches([batch_id])
        if (
            sum(self._size(part.name) for part in self._batch_parts([batch_id]))
            <= _SMALL_BATCH_BYTES
        ):
            key_values = [
                key for (key,) in changes_df.select(keys[0]).take(_MAX_KEYS_TO_LIST + 1)
            ]
            if len(key_values) <= _MAX_KEYS_TO_LIST:
                previous_df = previous_df.filter(col(keys[0]).isin(key_values))
        return self._merge(previous_df.join(changes_df, list(keys), "left_semi"))


def _sort_by_key(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(df.columns[0])
