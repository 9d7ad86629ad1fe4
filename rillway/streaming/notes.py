"""Micro-batch metadata persisted alongside a job's checkpoint."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from rillway.sources.files import Folder


class BatchMetadataLog:
    """A directory of JSON entries named by batch ID. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def add(self, batch_id: int, metadata: Any) -> None:
        if not self._folder.exists(str(batch_id)):
            self._folder.write_text(str(batch_id), json.dumps(metadata))

    def get(self, batch_id: int, default: Any = None) -> Any:
        if not self._folder.exists(str(batch_id)):
            return default
        return json.loads(self._folder.read_text(str(batch_id)))

    def last_batch(self) -> int:
        """Return the highest logged batch ID, or -1. Only this method lists the directory."""
        return max(map(int, filter(str.isdigit, self._folder.names())), default=-1)
