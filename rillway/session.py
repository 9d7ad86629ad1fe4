"""SparkSession helpers: configuration, shared workspace paths, caching and parallel actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder. A cluster has to name one,
    because a folder on one machine would be invisible to the others and lost with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillway-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/rillway/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so the result survives executor loss."""
    return materialize_at(rows, new_workspace_path(rows.sparkSession, label))


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory and read them back, eagerly cleaning up shuffle files."""
    spark = rows.sparkSession
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so none waits on another's stragglers."""
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(make_inheritable(action), item) for item in items]
    return [future.result() for future in futures]
