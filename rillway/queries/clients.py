"""Queries over ``client_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs import clients as jobs
from rillway.session import new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_table
from rillway.streaming.replay import stream_in_two_runs, replay_log
from rillway.streaming.runner import CheckpointConfig, await_completion

VIP_CLIENTS_SQL = "SELECT * FROM client_events WHERE vip"


def vip_clients_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the client stream to VIP records."""
    workspace = new_workspace_path(spark, "vip-filter")
    for (clients,) in stream_in_two_runs(spark, data_dir, workspace, "client_events"):
        await_completion(
            jobs.start_vip_filter(
                clients, f"{workspace}/vip", CheckpointConfig(f"{workspace}/progress")
            )
        )
    return read_output(spark, f"{workspace}/vip")


def vip_clients_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the VIP output from the full client log in one batch."""
    output_path = new_workspace_path(spark, "vip-backfill")
    jobs.backfill_vip_clients(read_table(spark, data_dir, "client_events"), output_path)
    return read_output(spark, output_path)


_LATEST_RECORDS_SQL = """
SELECT * FROM client_events WHERE record_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY record_key)
"""

CURRENT_PROFILES_SQL = f"""
SELECT * FROM ({_LATEST_RECORDS_SQL})
WHERE clientname IS NOT NULL OR age IS NOT NULL OR vip IS NOT NULL
"""


def client_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the client stream as a table of current profiles using upserts and deletes."""
    workspace = new_workspace_path(spark, "profiles")
    for (clients,) in stream_in_two_runs(spark, data_dir, workspace, "client_events"):
        await_completion(
            jobs.start_profile_table(
                clients,
                f"{workspace}/profiles",
                CheckpointConfig(f"{workspace}/progress"),
            )
        )
    return jobs.read_profiles(spark, f"{workspace}/profiles")


VIP_STATUS_CHANGES_SQL = """
SELECT seq, record_key, record_time, CASE WHEN vip THEN 'gained' ELSE 'lost' END AS status_change
FROM client_events WHERE record_key IS NOT NULL
QUALIFY (vip IS TRUE) <> (lag(vip) OVER (PARTITION BY record_key ORDER BY seq) IS TRUE)
"""


def vip_status_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each time a client gains or loses VIP status, which the VIP filter does not track."""
    workspace = new_workspace_path(spark, "vip-changes")
    checkpoint = CheckpointConfig(f"{workspace}/progress")
    for clients in replay_log(read_table(spark, data_dir, "client_events"), workspace):
        await_completion(
            jobs.start_vip_status_changes(clients, f"{workspace}/changes", checkpoint)
        )
    return read_output(spark, f"{workspace}/changes")


VIP_COUNTS_BY_AGE_SQL = f"""
SELECT CASE WHEN age >= 0 THEN age // 10 * 10 ELSE -1 END AS age_band, count(*) AS vip_count
FROM ({_LATEST_RECORDS_SQL}) WHERE vip GROUP BY ALL
"""


def vip_count_by_age_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current VIP clients per age band, applying retractions on updates and deletes."""
    workspace = new_workspace_path(spark, "vip-ages")
    checkpoint = CheckpointConfig(f"{workspace}/progress")
    for (clients,) in stream_in_two_runs(spark, data_dir, workspace, "client_events"):
        await_completion(
            jobs.start_vip_counts_by_age(clients, f"{workspace}/counts", checkpoint)
        )
    return jobs.read_vip_counts_by_age(spark, f"{workspace}/counts")
