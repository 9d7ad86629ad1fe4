"""State storage for stream-stream joins that never drop late records.

Spark's built-in stream-stream join drops records behind its watermark, lets one bad timestamp
advance that watermark permanently, and fixes its state partitioning on the first run. Here each
micro-batch is stored once and batch-joined with the stored batches that overlap its days.

Batches behind the retention horizon are logically evicted: on-time records never cause them to be
read. A record behind the horizon is late. It is written to a late-records output and its matches
are read from the evicted batches, so results never depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rillway.functions.clock import DAY_MS, floor_div
from rillway.sources.stored import StoredTable
from rillway.streaming.notes import BatchMetadataLog
from rillway.streaming.runner import EVICTED, LATE, RETAINED, CheckpointConfig

# The time column used for retention, in epoch milliseconds; null for skipped records.
RETENTION_TIME_COL = "place_ms"
# The topic of the sentinel row that marks the end of all input.
END_OF_INPUT = "end_of_input"

_NEVER_MS = 2**62
_SUSPICIOUS_TIME_JUMP_MS = 30 * DAY_MS

Interval = tuple[int, int]


class DayStats(NamedTuple):
    """The time range, row count and batch range stored for one topic and day."""

    topic: str
    first_ms: int
    last_ms: int
    rows: int
    first_batch: int
    last_batch: int

    def merged(self, later: DayStats) -> DayStats:
        bounds = min(self.first_ms, later.first_ms), max(self.last_ms, later.last_ms)
        return DayStats(
            self.topic,
            *bounds,
            self.rows + later.rows,
            self.first_batch,
            later.last_batch,
        )


@dataclass(frozen=True)
class RetentionPolicy:
    """Sets the retention horizon ``keep_ms`` behind stream time.

    Stream time follows the slowest topic, so a fast topic cannot make a slow one's records late.
    ``max_lag_ms`` caps its lag behind the fastest topic, so an idle topic cannot stall it.
    """

    keep_ms: int
    max_lag_ms: int | None = None

    def horizon_ms(self, topics: Sequence[str], days: Sequence[DayStats]) -> int:
        topic_times = [
            _estimate_stream_time_ms([day for day in days if day.topic == topic])
            for topic in topics
        ]
        no_lag_limit = self.max_lag_ms is None
        stream_time = (
            min(topic_times)
            if no_lag_limit
            else max(min(topic_times), max(topic_times) - self.max_lag_ms)
        )
        return stream_time - self.keep_ms


@dataclass(frozen=True)
class RetainedBatch:
    """A stored batch, with the horizon before and after it and access to all stored records."""

    number: int
    old_horizon_ms: int
    horizon_ms: int
    _new_days: Sequence[DayStats]
    _all_days: Sequence[DayStats]
    _records: StoredTable
    _cached: DataFrame | None

    def new(self, topic: str) -> DataFrame:
        return self._within(topic, self.spans(topic), {self.number})

    def spans(self, topic: str, padding_ms: int = 0) -> list[Interval]:
        """Return the time intervals of the topic's new records, widened by ``padding_ms``."""
        days = (day for day in self._new_days if day.topic == topic)
        return [(day.first_ms - padding_ms, day.last_ms + padding_ms) for day in days]

    def stored(
        self, topic: str, intervals: Sequence[Interval], with_new: bool = True
    ) -> DataFrame:
        """Return the topic's records in ``intervals``, possibly including some between them."""
        batch_ids = {
            batch_id
            for day in self._all_days
            if day.topic == topic
            and any(
                start <= day.last_ms and day.first_ms <= end for start, end in intervals
            )
            for batch_id in range(day.first_batch, day.last_batch + 1)
        }
        return self._within(
            topic, intervals, batch_ids if with_new else batch_ids - {self.number}
        )

    def _within(
        self, topic: str, intervals: Sequence[Interval], batch_ids: set[int]
    ) -> DataFrame:
        if not intervals:
            return self._records.read_batches([])
        start_ms = min(start for start, _ in intervals)
        end_ms = max(end for _, end in intervals)
        predicate = (col("topic") == topic) & col(RETENTION_TIME_COL).between(
            start_ms, end_ms
        )
        return self._read(batch_ids).filter(predicate)

    def _read(self, batch_ids: set[int]) -> DataFrame:
        if self._cached is None or self.number not in batch_ids:
            return self._records.read_batches(batch_ids)
        return self._records.read_batches(batch_ids - {self.number}).unionByName(
            self._cached
        )


class RetainedRecords:
    """Join state for several topics. Records need ``topic`` and ``RETENTION_TIME_COL`` columns.

    Each batch's metadata holds the horizon and one entry per topic and day, not per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress: CheckpointConfig,
        topics: Sequence[str],
        retention: RetentionPolicy,
    ):
        self._records = StoredTable(spark, progress.path("retained"))
        self._late = StoredTable(spark, progress.path("late"))
        self._notes = BatchMetadataLog(spark, progress.path("retained_days"))
        self._progress = progress
        self._topics = topics
        self._retention = retention

    def admit(
        self, batch_df: DataFrame, batch_id: int, is_cached: bool = False
    ) -> RetainedBatch:
        """Store a batch, write its late records, update the counters and advance the horizon.

        If ``is_cached`` is set, the batch is not read back from storage unless an earlier attempt
        already stored it, since that stored copy is the one later batches will join against.
        """
        is_first_attempt = self._records.append(batch_df, batch_id)
        cached_df = batch_df if is_cached and is_first_attempt else None
        incoming_df = (
            self._records.read_batches([batch_id]) if cached_df is None else cached_df
        )
        old_horizon, old_days = _read_batch_metadata(self._notes, batch_id - 1)
        is_late = col(RETENTION_TIME_COL) < old_horizon
        stats_df = incoming_df.groupBy(
            "topic", floor_div(col(RETENTION_TIME_COL), DAY_MS)
        ).agg(
            F.min(RETENTION_TIME_COL),
            F.max(RETENTION_TIME_COL),
            count("*"),
            count_if(is_late),
        )

        counts = Counter(
            {f"{t}s.{name}": 0 for t in self._topics for name in ("read", "skipped")}
        )
        days = {(day.topic, day.first_ms // DAY_MS): day for day in old_days}
        new_days, horizon = [], old_horizon
        for topic, date, first_ms, last_ms, row_count, late_count in stats_df.collect():
            if topic == END_OF_INPUT:
                horizon = _NEVER_MS
                continue
            counts.update({f"{topic}s.read": row_count, LATE: late_count})
            if date is None:
                counts[f"{topic}s.skipped"] += row_count
            else:
                new_days.append(
                    day := DayStats(
                        topic, first_ms, last_ms, row_count, batch_id, batch_id
                    )
                )
                days[topic, date] = (
                    days[topic, date].merged(day) if (topic, date) in days else day
                )
        all_days = sorted(days.values())
        horizon = max(horizon, self._retention.horizon_ms(self._topics, all_days))

        counts[RETAINED] = _count_retained_rows(
            horizon, all_days
        ) - _count_retained_rows(old_horizon, old_days)
        counts[EVICTED] = sum(day.rows for day in new_days) - counts[RETAINED]
        if counts[LATE]:
            self._late.append(
                incoming_df.filter(is_late).drop(RETENTION_TIME_COL), batch_id
            )
        self._notes.add(batch_id, (horizon, all_days))
        self._progress.add_counts(batch_df.sparkSession, batch_id, counts)
        return RetainedBatch(
            batch_id, old_horizon, horizon, new_days, all_days, self._records, cached_df
        )


def read_late_records(spark: SparkSession, progress: CheckpointConfig) -> DataFrame:
    """Return the records that arrived behind the horizon, each with its ``topic``."""
    schema = (
        StoredTable(spark, progress.path("retained"))
        .read()
        .drop(RETENTION_TIME_COL)
        .schema
    )
    return StoredTable(spark, progress.path("late"), schema).read()


def list_evicted_folders(spark: SparkSession, progress: CheckpointConfig) -> list[str]:
    """List the batch directories that only late records could need, even if a batch is retried.

    A retention policy may delete them while the job is stopped. Late records arriving afterwards
    are still reported as late, but will not match the deleted records.
    """
    metadata_log = BatchMetadataLog(spark, progress.path("retained_days"))
    last_batch_id = metadata_log.last_batch()
    horizon, days = _read_batch_metadata(metadata_log, last_batch_id - 1)
    live_batch_ids = [
        day.first_batch for day in days if day.last_ms >= horizon - DAY_MS
    ]
    return StoredTable(spark, progress.path("retained")).batch_folders(
        range(min([*live_batch_ids, last_batch_id]))
    )


def _read_batch_metadata(
    metadata_log: BatchMetadataLog, batch_id: int
) -> tuple[int, list[DayStats]]:
    horizon, days = metadata_log.get(batch_id, (-_NEVER_MS, []))
    return horizon, [DayStats(*day) for day in days]


def _count_retained_rows(horizon_ms: int, days: Sequence[DayStats]) -> int:
    return sum(day.rows for day in days if day.last_ms >= horizon_ms)


def _estimate_stream_time_ms(days: Sequence[DayStats]) -> int:
    """Estimate a topic's stream time as its latest timestamp, ignoring outliers.

    Larger jumps require more records: an average day's volume for a month, capped at twice that.
    A few producers with skewed clocks therefore cannot advance it, but real traffic does.
    """
    if not days:
        return -_NEVER_MS
    stream_time = days[0].last_ms
    accepted_rows = days[0].rows
    accepted_days = 1
    pending_rows = 0
    for day in days[1:]:
        pending_rows += day.rows
        jump_factor = min((day.last_ms - stream_time) / _SUSPICIOUS_TIME_JUMP_MS, 2)
        if pending_rows >= jump_factor * accepted_rows / accepted_days:
            accepted_rows = accepted_rows + pending_rows
            accepted_days = accepted_days + 1
            stream_time, pending_rows = day.last_ms, 0
    return stream_time
