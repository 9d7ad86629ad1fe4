"""Start streaming jobs from their checkpoints and report run metrics."""

from __future__ import annotations

import json
import logging
import threading
import weakref
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillway.session import run_in_parallel, is_local, settings
from rillway.sources.files import Folder
from rillway.sources.stored import StoredTable
from rillway.sources.topics import Location
from rillway.sources.upserts import UpsertTable
from rillway.streaming.notes import BatchMetadataLog

Choice = TypeVar("Choice")

# Counter names for jobs that manage state in their own tables.
RETAINED = "rows.retained"
EVICTED = "rows.evicted"
LATE = "rows.late"

_log = logging.getLogger(__name__)
_start_lock = threading.Lock()
# Maps each query to its session, checkpoint config and the last batch committed before it started.
_query_origins: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


class BatchOutput(Protocol):
    """A sink that stores micro-batches by batch ID."""

    path: str

    def append(self, df: DataFrame, batch_id: int) -> bool: ...

    def last_batch(self) -> int: ...


@dataclass(frozen=True)
class CheckpointConfig:
    """A job's checkpoint directory and trigger settings.

    A new directory starts at the earliest record; an existing one resumes. With ``every`` (such as
    ``"10 seconds"``) the job keeps running; without it, the job stops after the available input.
    ``state_partitions`` applies only to the first run, since saved state keeps its partitioning.
    """

    folder: str
    every: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether a job has ever run with this checkpoint."""
        return Folder(spark, self.path("checkpoint")).exists("metadata")

    def last_batch(self, spark: SparkSession) -> int:
        """Return the last committed batch ID, or -1."""
        return BatchMetadataLog(spark, self.path("checkpoint/commits")).last_batch()

    def add_counts(
        self, spark: SparkSession, batch_id: int, counts: Mapping[str, int]
    ) -> None:
        """Add a batch's counts to the job's saved totals. Idempotent across retries."""
        metadata_log = BatchMetadataLog(spark, self.path("counts"))
        totals = Counter(metadata_log.get(batch_id - 1))
        totals.update(counts)
        metadata_log.add(batch_id, totals)

    def counts(self, spark: SparkSession, through: int | None = None) -> Counter[str]:
        """Return totals across all runs, or ``through`` a batch. Safe while the job is running."""
        batch_id = self.last_batch(spark) if through is None else through
        return Counter(BatchMetadataLog(spark, self.path("counts")).get(batch_id))

    def remember(
        self, spark: SparkSession, name: str, compute: Callable[[], Choice]
    ) -> Choice:
        """Return a small saved value, computing it and persisting it as JSON on first use."""
        folder = Folder(spark, self.path("choices"))
        if not folder.exists(name):
            folder.write_text(name, json.dumps(compute()))
        return json.loads(folder.read_text(name))

    def require(self, spark: SparkSession, name: str, value: str) -> None:
        """Raise if ``value`` differs from the one that the checkpointed state depends on."""
        if (saved := self.remember(spark, name, lambda: value)) != value:
            raise ValueError(
                f"{self.folder} holds progress for the {name} {saved}, not {value}"
            )


@dataclass(frozen=True)
class RunReport:
    """Metrics for a run, aggregated over all its batches.

    ``observed`` holds the job's custom counters, such as ``coupons.skipped``.
    """

    batches: int
    rows_in_state: int
    rows_evicted: int
    rows_late: int
    observed: Mapping[str, int]

    @property
    def rows_left_out(self) -> int:
        """The number of rows the job skipped, not counting late rows."""
        return sum(n for name, n in self.observed.items() if name.endswith(".skipped"))


def start_append(
    stream: DataFrame, output: str | Location, progress: CheckpointConfig
) -> StreamingQuery:
    """Append every row to a built-in Spark sink. File sinks guarantee exactly-once writes."""
    sink = Location.of(output)
    if Folder(stream.sparkSession, f"{sink.path}/_spark_metadata").names():
        _require_checkpoint(stream.sparkSession, progress, sink.path)
    writer = stream.writeStream.format(sink.provider).options(
        path=sink.path, **sink.options
    )
    return _start_query(stream.sparkSession, writer, progress)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    outputs: Sequence[BatchOutput],
    progress: CheckpointConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``handle``, which writes to ``outputs``.

    A batch may be retried after a failure. If ``handle`` then returns False without reading it,
    the batch is written to a no-op sink, since Spark only updates its state when a batch is read.
    """
    for output in outputs:
        if output.last_batch() >= 0:
            _require_checkpoint(stream.sparkSession, progress, output.path)
        elif progress.last_batch(stream.sparkSession) >= 0:
            raise ValueError(
                f"{output.path} lacks the batches that {progress.folder} has passed"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if handle(batch_df, batch_id) is False:
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, progress)


def start_fan_out(
    stream: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    progress: CheckpointConfig,
    prepare: Callable[
        [DataFrame, int, bool], DataFrame
    ] = lambda df, batch_id, is_retry: df,
) -> StreamingQuery:
    """Write one stream to several output directories, each with its own transformation.

    After a failure between two writes, the retried batch goes only to the outputs that lack it.
    ``prepare`` is a shared transformation whose last argument is whether any output already has
    the batch. Its result is not cached, since rescanning a batch costs less than caching it.
    """
    transforms = {
        StoredTable(stream.sparkSession, path): transform
        for path, transform in outputs.items()
    }

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepare(
            batch_df, batch_id, any(table.has_batch(batch_id) for table in transforms)
        )
        run_in_parallel(
            lambda table: table.append(transforms[table](prepared_df), batch_id),
            transforms,
        )

    return start_batches(stream, write_outputs, list(transforms), progress)


def start_upserts(
    changes_df: DataFrame, table: UpsertTable, progress: CheckpointConfig
) -> StreamingQuery:
    """Merge an append-only stream of changes into ``table``."""
    return start_batches(changes_df, table.upsert, [table], progress)


def start_updates(
    agg_df: DataFrame, table: UpsertTable, progress: CheckpointConfig
) -> StreamingQuery:
    """Materialize a streaming aggregate in ``table``, with one upsert per changed key and batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> bool:
        return table.upsert(updates_df, batch_id, merged=True)

    return start_batches(agg_df, upsert_batch, [table], progress, mode="update")


def await_completion(query: StreamingQuery) -> RunReport:
    """Wait for a query to terminate and return its run report, raising if the query failed."""
    query.awaitTermination()
    spark, progress, baseline_batch_id = _query_origins[query]
    last_batch_id = progress.last_batch(spark)
    totals = progress.counts(spark, last_batch_id)
    baseline = progress.counts(spark, baseline_batch_id)
    observed = {
        name: count - baseline[name]
        for name, count in totals.items()
        if name != RETAINED
    }
    operators = query.lastProgress.stateOperators if query.lastProgress else []
    report = RunReport(
        batches=last_batch_id - baseline_batch_id,
        rows_in_state=totals[RETAINED]
        + sum(operator.numRowsTotal for operator in operators),
        rows_evicted=observed.pop(EVICTED, 0),
        rows_late=observed.pop(LATE, 0),
        observed=observed,
    )
    _log.log(logging.WARNING if report.rows_left_out else logging.INFO, "%s", report)
    return report


def await_batch(query: StreamingQuery, batch_id: int) -> None:
    """Wait until a running query has committed the given batch.

    ``processAllAvailable`` alone may return early if its poll began before the input arrived.
    """
    spark, progress, _ = _query_origins[query]
    query.processAllAvailable()
    while query.isActive and progress.last_batch(spark) < batch_id:
        query.processAllAvailable()


def link_previous_run(
    previous_query: StreamingQuery, query: StreamingQuery
) -> StreamingQuery:
    """Include ``previous_query``, an earlier run of the same job, in the report for ``query``."""
    _query_origins[query] = _query_origins[previous_query]
    return query


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, progress: CheckpointConfig
) -> StreamingQuery:
    origin = spark, progress, progress.last_batch(spark)
    trigger = (
        {"processingTime": progress.every} if progress.every else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", progress.path("checkpoint")).trigger(
        **trigger
    )
    # A query copies the session's settings at startup, so they can be restored immediately after.
    with _start_lock, settings(spark, _resolve_stream_settings(spark, progress)):
        query = writer.start()
    _query_origins[query] = origin
    return query


def _resolve_stream_settings(
    spark: SparkSession, progress: CheckpointConfig
) -> dict[str, str]:
    """Return the job's config overrides, plus defaults for keys that the session has not set."""
    # Unlike the default INT96, this timestamp encoding lets readers skip files by time.
    defaults = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    # Batches are cached only briefly, and compressing them costs more than it saves.
    defaults["spark.sql.inMemoryColumnarStorage.compressed"] = "false"
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        # RocksDB keeps state on disk, so it is not limited by the executors' heap.
        defaults[f"{_STATE_STORE_CONF_PREFIX}.providerClass"] = (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        )
        defaults[
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    if Folder(spark, progress.folder).is_on_local_disk():
        # On local disk the default checkpoint file manager spawns a process for every rename.
        # This one does not, and maintains its own checksums.
        defaults["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    resolved = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if progress.state_partitions:
        resolved["spark.sql.shuffle.partitions"] = str(progress.state_partitions)
    return resolved


def _require_checkpoint(
    spark: SparkSession, progress: CheckpointConfig, output_path: str
) -> None:
    """Raise if the checkpoint is new: batch IDs restart at 0, so an existing output skips them."""
    if not progress.has_started(spark):
        raise ValueError(
            f"{output_path} was written under other progress than {progress.folder}"
        )
