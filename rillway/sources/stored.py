"""Output tables with retry-safe appends and overwrites.

An output is an ordinary partitioned directory in which any Spark reader sees each row once. Every
write creates a *part*, ``batch=N``, which is staged under a hidden name and committed by rename. A
part either appends rows or replaces all earlier parts, which then move to the hidden ``_replaced``.

A failed write therefore leaves the table unchanged, a retried micro-batch is detected by its batch
ID, and no files are overwritten or deleted. Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rillway.session import run_in_parallel
from rillway.sources.files import Folder
from rillway.sources.topics import VERSIONS_DIR, Location

_PART_NAME_PATTERN = re.compile(r"batch=(\d+)?(?:-?r(\d+))?(-all)?")
_REPLACED = "_replaced"


class TablePart(NamedTuple):
    """The subdirectory created by one write.

    ``batch`` is -1 before the first batch; ``revision`` counts the writes since that batch.
    """

    batch: int
    revision: int
    replaces: bool

    @property
    def name(self) -> str:
        segments = {
            str(self.batch): self.batch >= 0,
            f"r{self.revision}": self.revision,
        }
        segments["all"] = self.replaces
        return "batch=" + "-".join(
            segment for segment, include in segments.items() if include
        )


class StoredTable:
    """A directory-backed output table. ``schema`` skips inference and allows reading an empty table.

    The directory listing is cached, so an instance sees its own writes but not later external ones.
    """

    _hides_replaced = True

    def __init__(
        self,
        spark: SparkSession,
        location: str | Location,
        schema: StructType | None = None,
    ):
        self._spark = spark
        self._location = Location.of(location)
        self._folder = Folder(spark, self._location.path)
        self._schema = schema
        self._has_written = False

    @property
    def path(self) -> str:
        return self._folder.path

    def append(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Append ``rows``. Skip the write and return False if ``batch_id`` is already committed."""
        return self._write(rows, False, batch_id)

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        return self._write(rows, True, batch_id, partition_by)

    def add_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the ``rows`` whose unique key (``key_cols``) is not already in the table.

        Existing keys are first semi-joined to the incoming rows, so a small backfill scans the key
        columns of a large table without shuffling them. ``rows`` is evaluated twice.
        """
        existing_keys = (
            self.read().select(*key_cols).join(rows, list(key_cols), "left_semi")
        )
        self.append(
            rows.join(existing_keys, list(key_cols), "left_anti").select(*rows.columns)
        )

    def compact(self) -> None:
        """Rewrite the table as a single part so that readers open fewer files."""
        self.replace(self.read())

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding ``before_batch``."""
        return self._load(self._current_parts(before_batch))

    def stream(self) -> DataFrame:
        """Read all parts as a stream. Intended for append-only tables."""
        location = self._location
        reader = self._spark.readStream.options(
            recursiveFileLookup=True, **location.options
        )
        return reader.load(
            self.path, location.provider, self._schema or self.read().schema
        )

    def read_batches(self, batch_ids: Collection[int]) -> DataFrame:
        """Read only the rows written by the given batches."""
        return self._load(self._batch_parts(batch_ids))

    def batch_folders(self, batch_ids: Collection[int]) -> list[str]:
        """Return the directory paths of the given batches."""
        return self._paths(self._batch_parts(batch_ids))

    def has_batch(self, batch_id: int) -> bool:
        return bool(self._batch_parts([batch_id]))

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max((part.batch for part in self._places), default=-1)

    def obsolete_folders(self) -> list[str]:
        """Return the paths of replaced parts that no retry needs, for retention cleanup."""
        last_batch_id = self.last_batch()
        retained_parts = (
            self._current_parts(None)
            + self._current_parts(last_batch_id)
            + self._batch_parts([last_batch_id])
        )
        return self._paths(sorted(self._places.keys() - retained_parts))

    def _write(
        self,
        rows: DataFrame,
        overwrite: bool,
        batch_id: int | None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        self._schema = self._schema or rows.schema
        if batch_id is None:
            last_part = max(self._places, default=TablePart(-1, 0, False))
            part = TablePart(last_part.batch, last_part.revision + 1, overwrite)
        elif self.has_batch(batch_id):
            return False
        else:
            part = TablePart(batch_id, 0, overwrite)
        staging_dir = f"_unfinished-{uuid.uuid4().hex}"
        writer = rows.write.options(**self._location.options).partitionBy(*partition_by)
        writer.save(f"{self.path}/{staging_dir}", self._location.provider)

        # Hide old parts before committing so readers never see duplicates. If an overwrite is
        # interrupted between the two steps, the next writer's first append restores them.
        if self._hides_replaced and (overwrite or not self._has_written):
            self._show_only([] if overwrite else self._current_parts(None))
        self._folder.rename(staging_dir, part.name)
        self._places[part] = part.name
        self._has_written = True
        return True

    def _show_only(self, parts: Collection[TablePart]) -> None:
        visible_parts = set(parts)
        for part, current_path in self._places.items():
            target_path = (
                part.name if part in visible_parts else f"{_REPLACED}/{part.name}"
            )
            if current_path != target_path:
                self._folder.create(_REPLACED)
                self._folder.rename(current_path, target_path)
                self._places[part] = target_path

    def _load(self, parts: Sequence[TablePart]) -> DataFrame:
        if not parts:
            if self._schema is None:
                raise FileNotFoundError(f"nothing is stored at {self.path}")
            return self._spark.createDataFrame([], self._schema).filter(lit(False))
        reader = self._spark.read.options(**self._location.options)
        return reader.load(self._paths(parts), self._location.provider, self._schema)

    @cached_property
    def _places(self) -> dict[TablePart, str]:
        """The path of each part, relative to the table directory."""
        return {
            TablePart(int(match[1] or -1), int(match[2] or 0), bool(match[3])): prefix
            + match[0]
            for prefix in ("", f"{_REPLACED}/")
            for match in filter(
                None, map(_PART_NAME_PATTERN.fullmatch, self._folder.names(prefix))
            )
        }

    def _paths(self, parts: Sequence[TablePart]) -> list[str]:
        return [f"{self.path}/{self._places[part]}" for part in parts]

    def _batch_parts(self, batch_ids: Collection[int]) -> list[TablePart]:
        candidates = (
            TablePart(batch_id, 0, overwrite)
            for batch_id in batch_ids
            for overwrite in (False, True)
        )
        return sorted(part for part in candidates if part in self._places)

    def _current_parts(self, before_batch: int | None) -> list[TablePart]:
        """Return the snapshot's parts, newest first, up to and including the latest overwrite."""
        parts = []
        for part in sorted(self._places, reverse=True):
            if before_batch is None or part.batch < before_batch:
                parts.append(part)
                if part.replaces:
                    break
        return parts


class VersionedTable(StoredTable):
    """A table that leaves replaced parts in place for concurrent readers.

    Parts are stored in a hidden directory so that a plain read does not combine all versions.
    """

    _hides_replaced = False

    def __init__(self, spark: SparkSession, location: str | Location):
        super().__init__(spark, Location.of(location).child(VERSIONS_DIR))


def replace_outputs(outputs: Mapping[str, DataFrame]) -> None:
    """Overwrite several output tables in parallel."""

    def replace_output(path: str) -> None:
        StoredTable(outputs[path].sparkSession, path).replace(outputs[path])

    run_in_parallel(replace_output, outputs)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet output without the ``batch`` partition column that a plain read would add."""
    if Folder(spark, path).exists("_spark_metadata"):
        return spark.read.parquet(path)
    return StoredTable(spark, path).read()
