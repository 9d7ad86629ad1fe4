"""Jobs that read only the purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from rillway.jobs.discounts import DEFAULT_TERMS, DiscountTerms
from rillway.operators.aggregates import deduplicate_keep_first, sum_by_key
from rillway.operators.keyed import payload_time, rekey
from rillway.plans.discounts import PRODUCT_COL, TIMESTAMP_COL, is_on_time
from rillway.sources.stored import StoredTable
from rillway.sources.upserts import UpsertTable
from rillway.streaming.runner import CheckpointConfig, start_batches
from rillway.streaming.seen import DeduplicationStore


def republish_by_product(purchases: DataFrame, output: str) -> None:
    """Write the purchases with their product as the record key."""
    StoredTable(purchases.sparkSession, output).replace(
        rekey(purchases, col(PRODUCT_COL))
    )


def start_resend_filter(
    purchases: DataFrame, output: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Deduplicate a stream, appending the first occurrence of each record to ``output``.

    The output also serves as the deduplication state. Duplicates share a ``record_time``, so each
    batch is compared only with stored records in its time range. Works on any log, not just purchases.
    """
    dedup_cols = [name for name in purchases.columns if name != "seq"]
    dedup_store = DeduplicationStore(
        purchases.sparkSession, output, purchases.schema, dedup_cols, "record_time"
    )

    def append_new_records(batch: DataFrame, batch_id: int) -> None:
        dedup_store.append(
            dedup_store.unseen(deduplicate_keep_first(batch), batch_id), batch_id
        )

    return start_batches(purchases, append_new_records, [dedup_store], progress)


def start_sliding_demand(
    purchases: DataFrame,
    table: str,
    progress: CheckpointConfig,
    length: str = "5 minutes",
    step: str = "1 minute",
    terms: DiscountTerms = DEFAULT_TERMS,
) -> StreamingQuery:
    """Count purchases per product and sliding window into ``table``; see ``read_sliding_demand``.

    Each batch's counts are added to the table, so open windows are visible immediately, arrival
    order does not matter, and the job holds no state for its many overlapping windows.
    """
    window = F.window(payload_time(TIMESTAMP_COL), length, step)
    on_time = is_on_time(terms.retention_ms)
    demand_table = _demand_table(purchases.sparkSession, table)

    def upsert_demand(batch: DataFrame, batch_id: int) -> None:
        read_count, on_time_count = batch.select(count("*"), count_if(on_time)).first()
        metrics = {
            "purchases.read": read_count,
            "purchases.skipped": read_count - on_time_count,
        }
        progress.add_counts(batch.sparkSession, batch_id, metrics)
        windows = batch.filter(on_time).select(
            PRODUCT_COL, window["start"].alias("window_start")
        )
        demand_table.upsert(windows.withColumn("purchase_count", lit(1)), batch_id)

    projected = purchases.select(PRODUCT_COL, TIMESTAMP_COL, "record_time")
    return start_batches(projected, upsert_demand, [demand_table], progress)


def read_sliding_demand(spark: SparkSession, table: str) -> DataFrame:
    """Read the current purchase counts per product and window."""
    return _demand_table(spark, table).read()


def _demand_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, lambda df: sum_by_key(df, [PRODUCT_COL, "window_start"])
    )
