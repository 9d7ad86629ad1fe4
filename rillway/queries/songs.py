"""Queries over ``song_events``."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rillway.functions.clock import SECOND_MS
from rillway.functions.text import fold_spelling
from rillway.jobs import songs as jobs
from rillway.operators.sketches import find_heavy_hitters
from rillway.plans import songs as plans
from rillway.session import new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_table, stream_table
from rillway.streaming.replay import stream_in_two_runs, replay_log
from rillway.streaming.runner import CheckpointConfig, await_completion

COMMIT_INTERVAL_MS = SECOND_MS
REPLAY_START = datetime(2025, 3, 17, tzinfo=UTC)
SECOND_LOAD_START = datetime(2025, 3, 24, tzinfo=UTC)
MIN_SONG_SECONDS = 30

# With this error bound, every artist with at least 0.5% of plays is reported and none under 0.4%.
HEAVY_HITTER_SHARE = 0.0045
HEAVY_HITTER_ERROR = 0.0004

ARTIST_TOTALS_SQL = """
SELECT artist, count(*) AS song_count FROM song_events WHERE artist IS NOT NULL GROUP BY artist
"""


def songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time song count per artist."""
    return plans.count_songs_by_artist(read_table(spark, data_dir, "song_events"))


def artist_totals_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-artist song counts from the song stream."""
    work = new_workspace_path(spark, "artist-totals")
    for songs in _stream_unordered(spark, data_dir, work, "artist"):
        await_completion(
            jobs.start_artist_totals(
                songs, f"{work}/totals", CheckpointConfig(f"{work}/progress")
            )
        )
    return jobs.read_artist_totals(spark, f"{work}/totals")


ARTIST_CHANGELOG_SQL = """
SELECT seq, artist, count(*) OVER (PARTITION BY artist ORDER BY seq) AS song_count
FROM song_events WHERE artist IS NOT NULL
"""


def artist_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream song events and emit the artist's updated running count for each event."""
    work = new_workspace_path(spark, "artist-changelog")
    for songs in replay_log(
        read_table(spark, data_dir, "song_events").select("seq", "artist"), work
    ):
        await_completion(
            jobs.start_artist_changelog(
                songs, f"{work}/counts", CheckpointConfig(f"{work}/progress")
            )
        )
    return read_output(spark, f"{work}/counts")


def artist_count_changelog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-event artist count changelog from the full log in one batch."""
    output_path = new_workspace_path(spark, "changelog-backfill")
    jobs.backfill_artist_changelog(
        read_table(spark, data_dir, "song_events"), output_path
    )
    return read_output(spark, output_path)


COMPACTED_CHANGELOG_SQL = """
WITH clocked AS (
  SELECT seq, artist, count(*) OVER (PARTITION BY artist ORDER BY seq) AS song_count,
         date_trunc('second', max(record_time) OVER (ORDER BY seq)) AS interval_start
  FROM song_events)
SELECT artist, interval_start, max(seq) AS seq, count(*) AS merged, max(song_count) AS song_count
FROM clocked WHERE artist IS NOT NULL GROUP BY artist, interval_start
"""


def artist_count_merged_updates(
    spark: SparkSession, data_dir: str, interval_ms: int = COMMIT_INTERVAL_MS
) -> DataFrame:
    """Compact the changelog to one update per artist and commit interval."""
    return plans.compact_changelog(
        read_table(spark, data_dir, "song_events"), interval_ms
    )


MERGED_LOADS_SQL = """
SELECT artist, count(*) FILTER (record_time < TIMESTAMPTZ '2025-03-24 00:00:00+00') AS count_before,
       count(*) AS song_count,
       CASE count_before WHEN 0 THEN 'inserted' WHEN song_count THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM song_events WHERE artist IS NOT NULL GROUP BY artist
"""


def artist_totals_incremental_merge(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Write totals for an initial load, then merge an incremental load without a full recount."""
    table_path = new_workspace_path(spark, "loaded-totals")
    songs = read_table(spark, data_dir, "song_events")
    is_new = col("record_time") >= lit(second_load_from)
    loads = {1: songs.filter(~is_new), 2: songs.filter(is_new)}
    # Submit the second load twice to simulate a scheduler retry.
    for load_id in (1, 2, 2):
        jobs.merge_song_load(loads[load_id], load_id, table_path)
    return read_output(spark, table_path)


TOTALS_SINCE_RESET_SQL = """
SELECT artist, count(*) AS song_count FROM song_events
WHERE artist IS NOT NULL AND seq >= (
  SELECT min(seq) FROM song_events WHERE record_time >= TIMESTAMPTZ '2025-03-17 00:00:00+00')
GROUP BY artist
"""


def artist_totals_replay_from_time(
    spark: SparkSession, data_dir: str, start: datetime = REPLAY_START
) -> DataFrame:
    """Reset the artist totals job to a timestamp and replay the stream from there."""
    work = new_workspace_path(spark, "replayed-totals")
    songs = stream_table(spark, data_dir, "song_events")
    log_df = read_table(spark, data_dir, "song_events")
    checkpoint = CheckpointConfig(f"{work}/progress")
    await_completion(
        jobs.restart_artist_totals_at(
            songs, log_df, start, f"{work}/totals", checkpoint
        )
    )
    return jobs.read_artist_totals(spark, f"{work}/totals")


HOURLY_COUNTS_SQL = """
SELECT artist, to_timestamp(floor(epoch(record_time) / 3600) * 3600) AS window_start,
       count(*) AS song_count
FROM song_events WHERE artist IS NOT NULL GROUP BY ALL
"""


def artist_hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per artist, updating past windows when late events arrive."""
    work = new_workspace_path(spark, "hourly-counts")
    for songs in _stream_unordered(spark, data_dir, work, "record_time", "artist"):
        await_completion(
            jobs.start_hourly_counts(
                songs, f"{work}/hours", CheckpointConfig(f"{work}/progress")
            )
        )
    return jobs.read_hourly_counts(spark, f"{work}/hours")


LISTENING_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, epoch_us(record_time) - epoch_us(lag(record_time) OVER by_time) AS gap
  FROM song_events WHERE record_key IS NOT NULL
  WINDOW by_time AS (PARTITION BY record_key ORDER BY record_time)),
numbered AS (
  SELECT *, count(*) FILTER (gap > 1800000000)
              OVER (PARTITION BY record_key ORDER BY record_time) AS session
  FROM gaps)
SELECT record_key, min(record_time) AS first_time, max(record_time) AS last_time,
       count(*) AS song_count, sum(greatest(duration, 0))::BIGINT AS total_seconds
FROM numbered GROUP BY record_key, session
"""


def listening_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize song events by listener, merging sessions that a late event connects."""
    work = new_workspace_path(spark, "sessions")
    for songs in _stream_unordered(
        spark, data_dir, work, "record_key", "record_time", "duration"
    ):
        await_completion(
            jobs.start_sessions(
                songs, f"{work}/sessions", CheckpointConfig(f"{work}/progress")
            )
        )
    return jobs.read_sessions(spark, f"{work}/sessions")


GENRE_CHARTS_SQL = """
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, artist))::INTEGER
         AS chart_position,
       artist, count(*) AS song_count
FROM song_events WHERE genre IS NOT NULL AND artist IS NOT NULL
GROUP BY genre, artist QUALIFY chart_position <= 10
"""


def top_artists_per_genre_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten artists per genre by play count."""
    work = new_workspace_path(spark, "charts")
    for songs in _stream_unordered(spark, data_dir, work, "artist", "genre"):
        await_completion(
            jobs.start_genre_charts(
                songs, f"{work}/charts", CheckpointConfig(f"{work}/progress")
            )
        )
    return read_output(spark, f"{work}/charts")


def custom_logic_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs with custom logic: normalize artist names and filter out very short songs."""
    songs = read_table(spark, data_dir, "song_events")
    return plans.count_by_artist_key(
        songs, col("duration") >= MIN_SONG_SECONDS, fold_spelling
    )


def heavy_artists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter artists using a sketch whose size is independent of artist cardinality."""
    songs = read_table(spark, data_dir, "song_events")
    return find_heavy_hitters(songs, "artist", HEAVY_HITTER_SHARE, HEAVY_HITTER_ERROR)


EXACT_AUDIENCES_SQL = """
SELECT artist, count(*) AS song_count, count(DISTINCT record_key) AS listeners
FROM song_events WHERE artist IS NOT NULL GROUP BY artist
"""


def artist_listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct listener count and exact song count per artist."""
    return plans.estimate_artist_audiences(read_table(spark, data_dir, "song_events"))


ALIAS_GROUPS_SQL = """
WITH RECURSIVE artists AS (
  SELECT artist, count(*) AS songs FROM song_events WHERE artist <> '' GROUP BY artist),
credits AS (
  SELECT DISTINCT artist, title, album, duration FROM song_events
  WHERE artist <> '' AND title <> '' AND album <> '' AND duration > 0),
links AS (
  SELECT DISTINCT a.artist AS one, b.artist AS other
  FROM credits a JOIN credits b USING (title, album, duration)),
reached(artist, member) AS (
  SELECT artist, artist FROM artists
  UNION
  SELECT artist, other FROM reached JOIN links ON member = one)
SELECT reached.artist, first(member ORDER BY songs DESC, member) AS group_artist,
       count(*) AS group_size, sum(songs)::BIGINT AS group_songs
FROM reached JOIN artists ON member = artists.artist GROUP BY reached.artist
"""


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate song counts across artist aliases linked by shared recordings."""
    return plans.find_alias_groups(read_table(spark, data_dir, "song_events"))


def _stream_unordered(
    spark: SparkSession, data_dir: str, work: str, *needed: str
) -> Iterator[DataFrame]:
    """Stream the song log in two runs, selecting only ``seq`` and the ``needed`` columns."""
    runs = stream_in_two_runs(
        spark,
        data_dir,
        work,
        "song_events",
        needed=lambda df: df.select("seq", *needed),
    )
    return (songs for (songs,) in runs)
