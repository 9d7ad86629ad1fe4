"""Replay stored logs as streams for catch-up, reprocessing or restart testing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from rillway.session import run_in_parallel
from rillway.sources.files import Folder
from rillway.sources.tables import TABLE_SCHEMAS, table_location
from rillway.sources.topics import Location, list_files, read_log, stream_log

REPLAY_ROWS_PER_CORE = "spark.rillway.replayRowsPerCore"

_MAX_REPLAY_BATCHES = 240


class LandingFolder:
    """A landing directory that receives batches of records and is read as a stream.

    Each batch is written under a hidden name and then renamed, so streams see it atomically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self.folder = Folder(spark, path)
        self.folder.create()

    def deliver(self, df: DataFrame) -> None:
        name = uuid.uuid4().hex
        df.write.parquet(f"{self.folder.path}/_{name}")
        self.folder.rename(f"_{name}", f"delivery=x{name}")

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path)


class LogReplay:
    """Replays stored logs in consecutive batches, split at shared values of their ``positions``.

    File order does not imply record order, so use this for jobs that need ordered input. The
    batch count is chosen to keep each batch within ``spark.rillway.replayRowsPerCore``, which lets
    a stateful job evict state incrementally. Each log is copied once regardless of the batch
    count. Pass ``cuts`` to set each batch's inclusive upper bound explicitly.

    Each iteration delivers the next batch and yields the logs' streams. A job that processes all
    available input at each step stops and resumes between batches.
    """

    def __init__(
        self,
        logs: Sequence[DataFrame],
        work_dir: str,
        positions: Sequence[Column],
        min_batches: int = 2,
        cuts: Sequence[int] | None = None,
    ):
        self._logs = logs
        self._cuts = (
            _compute_batch_boundaries(logs, positions, min_batches)
            if cuts is None
            else cuts
        )
        self._inboxes = [
            LandingFolder(
                log_df.sparkSession, f"{work_dir}/inbox-{index}", log_df.schema
            )
            for index, log_df in enumerate(logs)
        ]

        def stage_log(index: int) -> None:
            batched_df = logs[index].withColumn("turn", self.turn_of(positions[index]))
            batched_df.write.partitionBy("turn").parquet(
                f"{self._inboxes[index].folder.path}/_staged"
            )

        run_in_parallel(stage_log, range(len(logs)))

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def __iter__(self) -> Iterator[list[DataFrame]]:
        for batch_index in range(len(self)):
            self.deliver(batch_index)
            yield self.streams()

    def turn_of(self, position: Column) -> Column:
        """Return the index of the replay batch that contains ``position``."""
        cases = [
            when(position <= boundary, index)
            for index, boundary in enumerate(self._cuts)
        ]
        return coalesce(*cases, lit(len(self._cuts)))

    def deliver(self, batch_index: int) -> None:
        for log_df, landing in zip(self._logs, self._inboxes):
            if landing.folder.exists(f"_staged/turn={batch_index}"):
                landing.folder.rename(
                    f"_staged/turn={batch_index}", f"delivery={batch_index}"
                )
            else:
                landing.deliver(log_df.filter(lit(False)))

    def streams(self) -> list[DataFrame]:
        return [landing.stream() for landing in self._inboxes]

    def locations(self) -> list[Location]:
        """Return the landing locations, for jobs launched by name."""
        return [Location(landing.folder.path) for landing in self._inboxes]


def replay_log(log_df: DataFrame, work_dir: str) -> Iterator[DataFrame]:
    """Replay one log in ``seq`` order, yielding its stream after each batch is delivered."""
    for (stream,) in LogReplay([log_df], work_dir, [col("seq")]):
        yield stream


def stream_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    *tables: str,
    needed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[list[DataFrame]]:
    """Stream tables in place for an order-independent job: a subset of files first, then all.

    A lone input file cannot be split across runs, so its ``needed`` data is staged in ``work_dir``.
    """
    sources = [(table_location(data_dir, name), TABLE_SCHEMAS[name]) for name in tables]
    files = [list_files(spark, *source) for source in sources]
    if len(tables) == len(files[0]) == 1:
        yield from LogReplay(
            [needed(read_log(spark, *sources[0]))], work_dir, [col("seq")]
        )
        return
    first_uris = [
        uris[0] if len(uris) > min(index, 1) else "-"
        for index, uris in enumerate(files)
    ]
    for patterns in (
        [unquote(uri).rpartition("/")[2] for uri in first_uris],
        ["*"] * len(sources),
    ):
        yield [
            needed(
                stream_log(
                    spark, location.with_defaults(pathGlobFilter=pattern), schema
                )
            )
            for (location, schema), pattern in zip(sources, patterns)
        ]


def find_seq_for_timestamp(log_df: DataFrame, start: datetime) -> int | None:
    """Return the lowest ``seq`` recorded at or after ``start``, or None if the log ends earlier."""
    return log_df.filter(col("record_time") >= lit(start)).agg(F.min("seq")).first()[0]


def _compute_batch_boundaries(
    logs: Sequence[DataFrame], positions: Sequence[Column], min_batches: int
) -> list[int]:
    spark = logs[0].sparkSession
    positions_df = reduce(DataFrame.union, map(DataFrame.select, logs, positions)).toDF(
        "position"
    )
    fractions = ", ".join(
        f"{index} / {_MAX_REPLAY_BATCHES}" for index in range(_MAX_REPLAY_BATCHES)
    )
    row_count, quantiles = positions_df.selectExpr(
        "count(*)",
        f"percentile_approx(position, array({fractions}), {2 * _MAX_REPLAY_BATCHES})",
    ).first()
    rows_per_core = int(spark.conf.get(REPLAY_ROWS_PER_CORE, "1000000"))
    required_batches = math.ceil(
        row_count / (rows_per_core * spark.sparkContext.defaultParallelism)
    )
    num_batches = min(max(required_batches, min_batches), _MAX_REPLAY_BATCHES)
    return [
        quantiles[i * _MAX_REPLAY_BATCHES // num_batches] if row_count else 0
        for i in range(1, num_batches)
    ]
