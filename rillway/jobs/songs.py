"""Jobs that process the song log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rillway.operators.aggregates import count_by_key, max_by_key, sum_by_key
from rillway.plans import songs as plans
from rillway.sources.stored import StoredTable
from rillway.sources.upserts import UpsertTable
from rillway.streaming.replay import find_seq_for_timestamp
from rillway.streaming.runner import (
    CheckpointConfig,
    start_batches,
    start_updates,
    start_upserts,
)
from rillway.streaming.state import start_changelog


def start_artist_changelog(
    songs: DataFrame, output: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Append the artist's running count to ``output`` after every song."""
    return start_changelog(
        plans.select_plays(songs), "artist", plans.song_count_totals(), output, progress
    )


def backfill_artist_changelog(songs: DataFrame, output: str) -> None:
    """Rebuild the per-song changelog from the stored log."""
    StoredTable(songs.sparkSession, output).replace(plans.artist_changelog(songs))


def compact_changelog(changelog: DataFrame, table: str) -> None:
    """Restore the totals table from a stored changelog, without reading the song log."""
    StoredTable(changelog.sparkSession, table).replace(plans.restore_totals(changelog))


def start_artist_totals(
    songs: DataFrame, table: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Maintain song counts per artist in ``table``; see ``read_artist_totals``."""
    return start_updates(
        plans.count_songs_by_artist(songs), _totals(songs.sparkSession, table), progress
    )


def restart_artist_totals_at(
    songs: DataFrame,
    log: DataFrame,
    start_time: datetime,
    table: str,
    progress: CheckpointConfig,
) -> StreamingQuery:
    """Recount the ``songs`` stream from the offset its ``log`` had reached at ``start_time``.

    All records from that offset onward are counted, including late ones. Requires a new checkpoint
    and table, so those of earlier runs are left unchanged.
    """
    if progress.has_started(songs.sparkSession):
        raise ValueError(
            f"a replay needs new progress, but {progress.folder} is in use"
        )
    in_replay_range = col("seq") >= lit(find_seq_for_timestamp(log, start_time)).cast(
        "long"
    )
    return start_artist_totals(songs.filter(in_replay_range), table, progress)


def read_artist_totals(spark: SparkSession, table: str) -> DataFrame:
    """Read the current song counts per artist."""
    return _totals(spark, table).read()


def merge_song_load(songs: DataFrame, load_id: int, table: str) -> bool:
    """Merge an incremental load into the stored totals. Return False if it was already applied."""
    spark = songs.sparkSession
    totals = StoredTable(spark, table, plans.count_songs_by_artist(songs).schema)
    if not totals.has_batch(load_id) and load_id < totals.last_batch():
        raise ValueError(
            f"load {load_id} comes after load {totals.last_batch()}; numbers must rise"
        )
    return totals.replace(plans.merge_incremental_load(totals.read(), songs), load_id)


def start_hourly_counts(
    songs: DataFrame, table: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Maintain song counts per artist and hour in ``table``; see ``read_hourly_counts``.

    The windows never close, so a streaming aggregation could never evict state. Each batch's counts
    are added to the table instead, and the job needs no state of its own.
    """
    return start_upserts(
        plans.to_hourly_plays(songs),
        _hourly_counts_table(songs.sparkSession, table),
        progress,
    )


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the current song counts per artist and UTC hour."""
    return _hourly_counts_table(spark, table).read()


def start_sessions(
    songs: DataFrame, table: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Maintain each listener's sessions in ``table``; see ``read_sessions``.

    ``session_window`` would drop records older than the watermark. Instead, each batch's sessions
    are merged with the stored ones, so an arbitrarily late record can still merge two sessions.
    """
    sessions = _sessions_table(songs.sparkSession, table)
    return start_upserts(plans.to_single_song_sessions(songs), sessions, progress)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read all listening sessions, including those still open."""
    return _sessions_table(spark, table).read()


def start_genre_charts(
    songs: DataFrame,
    table: str,
    progress: CheckpointConfig,
    size: int = plans.CHART_SIZE,
) -> StreamingQuery:
    """Refresh the chart of each genre's most played artists in ``table`` after every batch.

    Counts never decrease, so only artists in the previous chart or the current batch need ranking.
    """
    key_cols = ["genre", "artist"]
    counts = count_by_key(songs, key_cols, "song_count")
    charts = StoredTable(songs.sparkSession, table, counts.schema)

    def refresh_charts(updated_counts: DataFrame, batch_id: int) -> bool:
        candidates = updated_counts.unionByName(charts.read(before_batch=batch_id))
        return charts.replace(
            plans.rank_top_artists(max_by_key(candidates, key_cols), size), batch_id
        )

    return start_batches(counts, refresh_charts, [charts], progress, mode="update")


def _totals(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, lambda df: max_by_key(df, ["artist"]))


def _hourly_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, lambda df: sum_by_key(df, ["artist", "window_start"])
    )


def _sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, plans.merge_sessions)
