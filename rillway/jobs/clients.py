"""Streaming and backfill jobs for the client log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillway.operators.aggregates import sum_by_key, drop_null_keys
from rillway.plans import clients as plans
from rillway.sources.stored import StoredTable
from rillway.sources.topics import Location
from rillway.sources.upserts import UpsertTable
from rillway.streaming.runner import (
    CheckpointConfig,
    start_append,
    start_batches,
    start_upserts,
)
from rillway.streaming.state import RunningTotalsState

_CLIENT_KEY = ["record_key"]


def start_vip_filter(
    clients: DataFrame, output: str | Location, progress: CheckpointConfig
) -> StreamingQuery:
    """Append the VIP records of a client stream to ``output``."""
    return start_append(plans.vip_clients(clients), output, progress)


def backfill_vip_clients(clients: DataFrame, output: str) -> None:
    """Rebuild the VIP output from the stored log."""
    StoredTable(clients.sparkSession, output).replace(plans.vip_clients(clients))


def start_profile_table(
    clients: DataFrame, table: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Upsert each client's latest profile into ``table``; see ``read_profiles``."""
    return start_upserts(
        clients, _latest_records_table(clients.sparkSession, table), progress
    )


def read_profiles(spark: SparkSession, table: str) -> DataFrame:
    """Read the current profiles. Tombstones stay in storage so late records cannot undo deletes."""
    return plans.drop_tombstones(_latest_records_table(spark, table).read())


def start_vip_status_changes(
    clients: DataFrame, output: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Append a row to ``output`` whenever a client gains or loses VIP status."""
    spark = clients.sparkSession
    status_state = RunningTotalsState(
        spark, progress.path("statuses"), _CLIENT_KEY, plans.previous_status_totals()
    )
    sink = StoredTable(spark, output)

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        with_previous_status = status_state.advance(
            batch_df, batch_id, include_current=False
        )
        sink.append(plans.filter_status_changes(with_previous_status), batch_id)

    keyed_clients = drop_null_keys(clients, _CLIENT_KEY).drop("clientname", "age")
    return start_batches(keyed_clients, append_changes, [sink], progress)


def start_vip_counts_by_age(
    clients: DataFrame, table: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Maintain the current VIP client count per age band; see ``read_vip_counts_by_age``.

    Each micro-batch subtracts its clients from their previous bands and adds them to the new ones.
    """
    profiles_table = _latest_records_table(
        clients.sparkSession, progress.path("profiles")
    )
    counts_table = _band_counts_table(clients.sparkSession, table)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        profiles_table.upsert(batch_df, batch_id)
        old_profiles = profiles_table.rows_changed_by(batch_id, _CLIENT_KEY)
        new_profiles = plans.latest_records(
            old_profiles.unionByName(profiles_table.read_batches([batch_id]))
        )
        counts_table.upsert(
            plans.compute_vip_count_deltas(old_profiles, new_profiles), batch_id
        )

    stream = clients.select("record_key", "seq", "age", "vip")
    return start_batches(stream, upsert_counts, [counts_table], progress)


def read_vip_counts_by_age(spark: SparkSession, table: str) -> DataFrame:
    """Read the current counts for age bands with at least one VIP client."""
    return _band_counts_table(spark, table).read().filter("vip_count > 0")


def _latest_records_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, plans.latest_records)


def _band_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, lambda df: sum_by_key(df, ["age_band"]))
