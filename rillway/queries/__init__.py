"""Queries that run each job and report end to end against a data directory.

A query is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs write
to a fresh workspace under ``spark.checkpoint.dir`` and the result is read back from there. Most
streaming queries replay the stored log in batches, stopping and resuming the job in between.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query defines it in
DuckDB's dialect. The tests use it as the reference implementation for that query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillway.queries import (
    clients,
    discounts,
    framed,
    logs,
    offers,
    purchases,
    sales,
    songs,
)


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (
            clients,
            sales,
            discounts,
            offers,
            purchases,
            songs,
            framed,
            logs,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
