"""Temporary intermediate tables in shared storage, scoped to a single computation."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rillway.session import materialize_at
from rillway.sources.files import Folder

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to temporary storage and reads it back.

    The data survives executor loss but is deleted on exit. Use ``materialize`` for results that
    are needed after the ``with`` block.
    """
    with Folder.temporary(spark, label) as folder:
        table_ids = itertools.count()
        yield lambda df: materialize_at(df, f"{folder.path}/{next(table_ids)}")
