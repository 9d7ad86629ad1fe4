"""Deduplicate redelivered records, no matter how late they arrive.

A streaming ``dropDuplicates`` either keeps unbounded state, or needs a watermark and then drops
late records that are not duplicates. A table on shared storage avoids both problems.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    split,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType, TimestampType

from rillway.sources.files import Folder
from rillway.sources.stored import TablePart, StoredTable

# The hidden file that stores a part's min/max range.
_RANGE_COL = "_range"


class DeduplicationStore(StoredTable):
    """An append-only table for deduplicating each batch against all earlier batches.

    Rows never expire, but cost scales with the batch rather than the history. ``clustered_by``
    must be a non-null integer or timestamp column in ``keys`` that increases with arrival order.
    Only parts whose min/max range for that column overlaps the batch's are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        clustered_by: str,
    ):
        super().__init__(spark, path, schema)
        self._identity = keys
        self._column = col(clustered_by)
        self._is_time = isinstance(schema[clustered_by].dataType, TimestampType)
        self._ranges: dict[str, Sequence[int] | None] = {}

    def append(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Append ``df``, saving a batch's min/max range so that later runs need not scan for it."""
        observation = Observation()
        written = super().append(df.observe(observation, *self._ends()), batch_id)
        if written and batch_id is not None:
            low, high = observation.get.values()
            part_folder = Folder(self._spark, *self.batch_folders([batch_id]))
            part_folder.write_text(
                _RANGE_COL, json.dumps(None if low is None else (low, high))
            )
        return written

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of ``df`` whose key is in no earlier batch, using null-safe equality."""
        previous_parts = self._current_parts(batch_id)
        low, high = df.agg(*self._ends()).first() if previous_parts else (None, None)
        if low is None:
            return df
        self._recall([part for part in previous_parts if part.name not in self._ranges])
        self._measure(
            [part for part in previous_parts if part.name not in self._ranges]
        )
        overlapping_parts = [
            part
            for part in previous_parts
            if (part_range := self._ranges[part.name])
            and part_range[0] <= high
            and low <= part_range[1]
        ]
        bounds = [
            timestamp_micros(lit(bound)) if self._is_time else bound
            for bound in (low, high)
        ]
        seen_df = self._load(overlapping_parts).filter(self._column.between(*bounds))
        seen_df = seen_df.select(
            *(col(name).alias(f"_{name}") for name in self._identity)
        )
        join_conditions = [
            col(name).eqNullSafe(col(f"_{name}")) for name in self._identity
        ]
        return df.join(seen_df, join_conditions, "left_anti")

    def _ends(self) -> tuple[Column, Column]:
        position = unix_micros(self._column) if self._is_time else self._column
        return F.min(position), F.max(position)

    def _recall(self, parts: Sequence[TablePart]) -> None:
        """Cache the saved ranges. A part has none after compaction or a crash before the save."""
        for part in parts:
            if self._folder.exists(range_path := f"{self._places[part]}/{_RANGE_COL}"):
                self._ranges[part.name] = json.loads(self._folder.read_text(range_path))

    def _measure(self, parts: Sequence[TablePart]) -> None:
        """Compute and cache each part's range, or None if it is empty. Parts are immutable."""
        part_name = element_at(split("_metadata.file_path", "/"), -2)
        ranges = (
            self._load(parts).groupBy(part_name).agg(*self._ends()).collect()
            if parts
            else []
        )
        self._ranges.update(dict.fromkeys(part.name for part in parts))
        self._ranges.update({name: (low, high) for name, low, high in ranges})
