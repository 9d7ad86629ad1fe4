"""Queries that read only ``purchase_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs import purchases as jobs
from rillway.queries.discounts import MATCHING_PAIRS_SQL
from rillway.session import new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_table, stream_table
from rillway.streaming.replay import replay_log
from rillway.streaming.runner import CheckpointConfig, await_completion

PURCHASES_BY_PRODUCT_SQL = (
    "SELECT * REPLACE (productid AS record_key) FROM purchase_events"
)


def purchases_rekeyed_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the purchases keyed by product, for consumers that join or group on it."""
    output_path = new_workspace_path(spark, "by-product")
    jobs.republish_by_product(
        read_table(spark, data_dir, "purchase_events"), output_path
    )
    return read_output(spark, output_path)


DEDUPLICATED_PURCHASES_SQL = """
SELECT * FROM purchase_events WHERE seq IN (
  SELECT min(seq) FROM purchase_events
  GROUP BY record_key, record_time, timestamp_ms, productid, productdescription, amount)
"""


def purchase_resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases so that at-least-once delivery does not cause duplicate discounts."""
    work_dir = new_workspace_path(spark, "resend-filter")
    for purchases in replay_log(
        read_table(spark, data_dir, "purchase_events"), work_dir
    ):
        await_completion(
            jobs.start_resend_filter(
                purchases,
                f"{work_dir}/firsts",
                CheckpointConfig(f"{work_dir}/progress"),
            )
        )
    return read_output(spark, f"{work_dir}/firsts")


SLIDING_DEMAND_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT productid, to_timestamp((timestamp_ms // 60000 - back) * 60) AS window_start,
       count(*) AS purchase_count
FROM (SELECT *, unnest(range(5)) AS back FROM purchases WHERE NOT late) GROUP BY ALL
"""


def product_sliding_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product in five-minute windows that slide every minute."""
    work_dir = new_workspace_path(spark, "demand")
    purchases = stream_table(spark, data_dir, "purchase_events")
    await_completion(
        jobs.start_sliding_demand(
            purchases, f"{work_dir}/demand", CheckpointConfig(f"{work_dir}/progress")
        )
    )
    return jobs.read_sliding_demand(spark, f"{work_dir}/demand")
