"""Song transformations: per-artist counts and changelogs, charts, sessions and artist aliases."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rillway.functions.clock import HOUR_MS, MINUTE_MS, floor_time
from rillway.operators.aggregates import (
    count_by_key,
    group_by_key,
    latest_by_key,
    top_by_key,
    drop_null_keys,
)
from rillway.operators.components import connected_components
from rillway.operators.keyed import map_records
from rillway.operators.running import Total, add_running_totals
from rillway.operators.sketches import estimate_distinct
from rillway.operators.skew import salted_join
from rillway.operators.spans import merge_intervals
from rillway.session import materialize

SESSION_GAP_MS = 30 * MINUTE_MS
CHART_SIZE = 10


def count_songs_by_artist(songs: DataFrame) -> DataFrame:
    """Count songs per artist over all time. Accepts a batch or streaming DataFrame."""
    return count_by_key(songs, ["artist"], "song_count")


def select_plays(songs: DataFrame) -> DataFrame:
    """Select the ``seq`` and ``artist`` columns needed for counting, dropping null artists."""
    return drop_null_keys(songs, ["artist"]).select("seq", "artist")


def song_count_totals() -> dict[str, Total]:
    """Define the running song count."""
    return {"song_count": Total.count()}


def artist_changelog(songs: DataFrame) -> DataFrame:
    """Emit the artist's updated count after each song, in arrival order."""
    return add_running_totals(
        select_plays(songs), ["artist"], ["seq"], song_count_totals()
    )


def restore_totals(changelog: DataFrame) -> DataFrame:
    """Rebuild artist totals from a changelog, tolerating duplicate and out-of-order updates."""
    latest = latest_by_key(
        changelog.select("artist", "seq", "song_count"), ["artist"], "seq"
    )
    return latest.withColumnRenamed("seq", "last_seq")


def compact_changelog(songs: DataFrame, interval_ms: int) -> DataFrame:
    """Build a compacted changelog with one update per artist and commit interval.

    Intervals use stream time (the maximum ``record_time`` seen so far), so a late record is
    assigned to the interval in which it arrived.
    """
    with_stream_time = add_running_totals(
        songs.select("seq", "artist", "record_time"),
        [],
        ["seq"],
        {"clock": Total.greatest(col("record_time"))},
    )
    updates = group_by_key(
        with_stream_time.withColumn(
            "interval_start", floor_time(col("clock"), interval_ms)
        ),
        ["artist", "interval_start"],
    ).agg(F.max("seq").alias("seq"), count("*").alias("merged"))
    totals = {"song_count": Total.sum(col("merged"))}
    return add_running_totals(
        materialize(updates, "merged-updates"), ["artist"], ["seq"], totals
    )


def merge_incremental_load(totals: DataFrame, songs: DataFrame) -> DataFrame:
    """Merge a batch of songs into the stored ``totals`` and report each artist's merge action."""
    combined = totals.selectExpr(
        "artist", "song_count AS stored", "0L AS loaded"
    ).unionByName(
        select_plays(songs).selectExpr("artist", "0L AS stored", "1L AS loaded")
    )
    stored_count = F.sum("stored")
    loaded_count = F.sum("loaded")
    action = (
        when(stored_count == 0, "inserted")
        .when(loaded_count == 0, "unchanged")
        .otherwise("updated")
    )
    return combined.groupBy("artist").agg(
        stored_count.alias("count_before"),
        (stored_count + loaded_count).alias("song_count"),
        action.alias("merge_action"),
    )


def count_by_artist_key(
    songs: DataFrame, condition: Column, key_func: Callable[[Column], Column]
) -> DataFrame:
    """Count the songs matching ``condition``, grouped by ``key_func`` applied to the artist.

    Songs are pre-aggregated by exact spelling, so ``key_func`` runs once per spelling and even a
    Python UDF is affordable. Null and empty keys are dropped.
    """
    # Predicate pushdown would move a filter on the key, and ``key_func`` with it, below the
    # aggregation. Exploding a zero- or one-element array drops the same rows without pushdown.
    non_empty_key = explode(array_remove(array(key_func(col("artist"))), ""))
    return (
        group_by_key(
            map_records(
                count_songs_by_artist(songs.filter(condition)),
                non_empty_key,
                "song_count",
            )
        )
        .agg(F.sum("song_count").alias("song_count"), count("*").alias("spellings"))
        .withColumnRenamed("record_key", "artist_key")
    )


def to_hourly_plays(songs: DataFrame) -> DataFrame:
    """Map each song to a count increment for its artist and UTC hour."""
    return drop_null_keys(songs, ["artist"]).select(
        "artist",
        floor_time(col("record_time"), HOUR_MS).alias("window_start"),
        lit(1).cast("long").alias("song_count"),
    )


def rank_top_artists(counts: DataFrame, top_n: int = CHART_SIZE) -> DataFrame:
    """Rank the ``top_n`` most played artists per genre, breaking ties by ascending name."""
    sort_order = [desc("song_count"), asc("artist")]
    ranked = top_by_key(counts, ["genre"], sort_order, top_n, "chart_position")
    return ranked.select("genre", "chart_position", "artist", "song_count")


def to_single_song_sessions(songs: DataFrame) -> DataFrame:
    """Convert each song with a known listener into a one-song session for ``merge_sessions``."""
    return drop_null_keys(songs, ["record_key"]).selectExpr(
        "record_key",
        "record_time AS first_time",
        "record_time AS last_time",
        "1L AS song_count",
        "greatest(duration, 0L) AS total_seconds",
    )


def merge_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge a listener's sessions that are at most ``gap_ms`` apart."""
    time_cols = ("first_time", "last_time")
    intervals = sessions.withColumns(
        {column: unix_micros(column) for column in time_cols}
    )
    merged = merge_intervals(intervals, "record_key", *time_cols, gap=gap_ms * 1_000)
    return merged.withColumns(
        {column: timestamp_micros(column) for column in time_cols}
    )


def estimate_artist_audiences(songs: DataFrame) -> DataFrame:
    """Return each artist's exact song count and approximate distinct listener count."""
    return group_by_key(songs, ["artist"]).agg(
        count("*").alias("song_count"),
        estimate_distinct(col("record_key")).alias("estimated_listeners"),
    )


def find_alias_groups(songs: DataFrame) -> DataFrame:
    """Group artist names that share a recording, directly or transitively.

    Each recording adds an edge from every name to one representative, rather than between all
    pairs. Each connected component is named after its most played member.
    """
    recording_key = ["title", "album", "duration"]
    songs_with_artist = songs.filter(col("artist") != "")
    credits = materialize(
        songs_with_artist.groupBy("artist", *recording_key).count(), "credits"
    )
    valid_credits = credits.filter("title != '' AND album != '' AND duration > 0").drop(
        "count"
    )
    shared_recordings = (
        valid_credits.groupBy(*recording_key)
        .agg(F.min("artist").alias("first_name"), count("*").alias("names"))
        .filter("names > 1")
    )
    edges = salted_join(valid_credits, shared_recordings, recording_key, "left").filter(
        "artist != first_name"
    )
    components = connected_components(edges, "artist", "first_name").withColumnRenamed(
        "node", "artist"
    )

    members = materialize(
        credits.groupBy("artist")
        .agg(F.sum("count").alias("songs"))
        .join(components, "artist", "left")
        .withColumn("root", coalesce("root", "artist")),
        "members",
    )
    groups = members.groupBy("root").agg(
        F.min(struct(-col("songs"), "artist"))["artist"].alias("group_artist"),
        count("*").alias("group_size"),
        F.sum("songs").alias("group_songs"),
    )
    return salted_join(members.drop("songs"), groups, ["root"], "left").drop("root")
