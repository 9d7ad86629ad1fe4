"""Queries that join ``coupon_events`` to ``purchase_events`` and apply the discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, unix_millis, when

from rillway.functions.clock import DAY_MS
from rillway.jobs import discounts as jobs
from rillway.launcher import launch
from rillway.operators.interval import JoinWindow
from rillway.operators.keyed import merge_topics
from rillway.plans.discounts import FORWARD_WINDOW, SYMMETRIC_WINDOW, PAYLOAD_TIME_RULES
from rillway.session import run_in_parallel, new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_tables, stream_table
from rillway.sources.topics import Location
from rillway.streaming.replay import LogReplay, stream_in_two_runs
from rillway.streaming.runner import CheckpointConfig, await_completion

_LOGS = ("coupon_events", "purchase_events")

# How far the coupon stream lags the purchase stream in the uneven replay.
_COUPON_LAG_MS = 2 * DAY_MS
_UNEVEN_BATCH_COUNT = 3

# ``stray_us`` is the absolute difference between a record's event time and its send time.
MATCHING_PAIRS_SQL = """
WITH coupons AS (
  SELECT *, abs(timestamp_ms::HUGEINT * 1000 - epoch_us(record_time)) AS stray_us,
         stray_us > 86400000000 AS late
  FROM coupon_events WHERE productid IS NOT NULL AND timestamp_ms >= 0),
purchases AS (
  SELECT *, abs(timestamp_ms::HUGEINT * 1000 - epoch_us(record_time)) AS stray_us,
         stray_us > 86400000000 AS late
  FROM purchase_events WHERE productid IS NOT NULL AND timestamp_ms >= 0),
pairs AS (
  SELECT c.seq AS coupon_seq, p.seq AS purchase_seq, p.productid AS record_key, p.timestamp_ms,
         p.productid, p.productdescription, c.discount,
         c.discount * p.amount / 100::FLOAT AS reduction, p.amount - reduction AS amount,
         greatest(c.timestamp_ms, p.timestamp_ms) AS event_ms,
         p.timestamp_ms - c.timestamp_ms AS wait_ms, c.late AS late_coupon, p.late AS late_purchase,
         greatest(c.stray_us, p.stray_us) AS stray_us, NOT (c.late OR p.late) AS on_time
  FROM coupons c JOIN purchases p
    ON c.productid = p.productid AND abs(p.timestamp_ms - c.timestamp_ms) <= 300000)
"""

_DISCOUNTED_COLUMNS = "coupon_seq, purchase_seq, record_key, timestamp_ms, productid, productdescription, amount"

ON_TIME_DISCOUNTS_SQL = f"""
{MATCHING_PAIRS_SQL} SELECT {_DISCOUNTED_COLUMNS}, event_ms FROM pairs WHERE on_time
"""


def coupon_discount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two streams on a symmetric five-minute window and emit discounted purchases."""
    return _stream_discounts(spark, data_dir, SYMMETRIC_WINDOW)


FORWARD_DISCOUNTS_SQL = f"""
{MATCHING_PAIRS_SQL} SELECT {_DISCOUNTED_COLUMNS} FROM pairs WHERE on_time AND wait_ms >= 0
"""


def coupon_forward_offer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount only the purchases made in the five minutes after a coupon's launch."""
    return _stream_discounts(spark, data_dir, FORWARD_WINDOW).drop("event_ms")


ALL_DISCOUNTS_SQL = (
    f"{MATCHING_PAIRS_SQL} SELECT {_DISCOUNTED_COLUMNS}, event_ms FROM pairs"
)


def coupon_discount_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill discounted purchases over the full history, including late records."""
    output_path = new_workspace_path(spark, "discount-backfill")
    jobs.backfill_discounts(*read_tables(spark, data_dir, *_LOGS), output_path)
    return read_output(spark, output_path)


LATE_DISCOUNTS_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT {_DISCOUNTED_COLUMNS},
       CASE WHEN late_coupon AND late_purchase THEN 'both' WHEN late_coupon THEN 'coupon'
            ELSE 'purchase' END AS late_side
FROM pairs WHERE NOT on_time
"""


def coupon_late_pair_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join, then backfill and return the discounts it dropped as late."""
    work_dir = new_workspace_path(spark, "late-repair")
    streams = [stream_table(spark, data_dir, name) for name in _LOGS]
    await_completion(
        jobs.start_discounts(
            *streams, f"{work_dir}/discounts", CheckpointConfig(f"{work_dir}/progress")
        )
    )
    logs = read_tables(spark, data_dir, *_LOGS)
    return jobs.repair_late_discounts(*logs, f"{work_dir}/discounts").drop("event_ms")


DISCOUNTS_SENT_WITHIN_A_DAY_SQL = f"""
SELECT d.* FROM ({ALL_DISCOUNTS_SQL}) d
JOIN coupon_events c ON c.seq = coupon_seq JOIN purchase_events p ON p.seq = purchase_seq
WHERE abs(epoch_us(c.record_time) - epoch_us(p.record_time)) <= 86400000000
"""


def coupon_join_live_eviction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streams with uneven lag, matching late records against rows still held in state.

    The logs are replayed with coupons lagging purchases by two days. A record is retained for one
    day after its send time, so the output contains the pairs sent within a day of each other,
    regardless of micro-batch boundaries.
    """
    work_dir = new_workspace_path(spark, "live-discounts")
    logs = [log.drop("record_key") for log in read_tables(spark, data_dir, *_LOGS)]
    sent_ms = unix_millis("record_time")
    arrival_times = [sent_ms + _COUPON_LAG_MS, sent_ms]
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for coupons, purchases in LogReplay(
        logs, work_dir, arrival_times, _UNEVEN_BATCH_COUNT
    ):
        await_completion(
            jobs.start_live_discounts(
                coupons, purchases, f"{work_dir}/discounts", checkpoint
            )
        )
    return read_output(spark, f"{work_dir}/discounts")


FULL_PRICE_PURCHASES_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT * EXCLUDE (stray_us, late) FROM purchases
WHERE NOT late AND seq NOT IN (SELECT purchase_seq FROM pairs WHERE on_time)
"""


def full_price_purchases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit unmatched purchases once it is certain that no coupon can match them."""
    work_dir = new_workspace_path(spark, "full-price")
    logs = read_tables(spark, data_dir, *_LOGS)
    output_path = f"{work_dir}/purchases"
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    # Emitted rows are never retracted, so replay the logs in send-time order.
    replay = LogReplay(logs, work_dir, [unix_millis("record_time")] * len(logs))
    for batch_number, streams in enumerate(replay, start=1):
        is_last_batch = batch_number == len(replay)
        await_completion(
            jobs.start_full_price(
                *streams, output_path, checkpoint, final=is_last_batch
            )
        )
    return read_output(spark, output_path)


DAILY_DISCOUNT_COSTS_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT productid, DATE '1970-01-01' + (timestamp_ms // 86400000)::INTEGER AS purchase_day,
       count(*) AS pair_count,
       coalesce(sum(reduction::DOUBLE) FILTER (isfinite(reduction)), 0) AS discount_total
FROM pairs WHERE on_time GROUP BY ALL
"""


def discount_cost_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streaming join's output into discount costs per product and day."""
    work_dir = new_workspace_path(spark, "discount-costs")
    for streams in stream_in_two_runs(spark, data_dir, work_dir, *_LOGS):
        await_completion(
            jobs.start_discount_costs(
                *streams, f"{work_dir}/costs", CheckpointConfig(f"{work_dir}/progress")
            )
        )
    return jobs.read_discount_costs(spark, f"{work_dir}/costs")


DISCOUNTS_BY_TIME_RULE_SQL = """
WITH coupons AS (SELECT *, floor(epoch_us(record_time) / 1000)::BIGINT AS sent FROM coupon_events),
bought AS (SELECT *, floor(epoch_us(record_time) / 1000)::BIGINT AS sent FROM purchase_events),
pairs AS (
  SELECT c.seq AS coupon_seq, p.seq AS purchase_seq, productid AS record_key, p.timestamp_ms,
         productid, productdescription, p.amount - discount * p.amount / 100::FLOAT AS amount,
         coalesce(c.timestamp_ms >= 0 AND p.timestamp_ms >= 0
                  AND abs(p.timestamp_ms::HUGEINT - c.timestamp_ms) <= 300000, false) AS payload,
         least(c.sent, p.sent) >= 0 AND abs(p.sent - c.sent) <= 300000 AS metadata
  FROM coupons c JOIN bought p USING (productid))
SELECT * EXCLUDE (payload, metadata),
       IF(payload, IF(metadata, 'both', 'payload'), 'metadata') AS matched_by
FROM pairs WHERE payload OR metadata
"""


def coupon_join_by_time_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join on payload time and on send time, and label each discount with the rule that matched."""
    work_dir = new_workspace_path(spark, "time-rules")
    logs = read_tables(spark, data_dir, *_LOGS)

    def join_with_time_rule(rule: str) -> tuple[str, DataFrame]:
        terms = jobs.DiscountTerms(time_rules=dict.fromkeys(PAYLOAD_TIME_RULES, rule))
        jobs.backfill_discounts(*logs, f"{work_dir}/{rule}", terms)
        return rule, read_output(spark, f"{work_dir}/{rule}").drop("event_ms")

    matches = merge_topics(
        dict(run_in_parallel(join_with_time_rule, ["payload", "metadata"])), "rule"
    )
    key_columns = ["coupon_seq", "purchase_seq"]
    agg_exprs = [
        any_value(name).alias(name)
        for name in matches.drop("rule", *key_columns).columns
    ]
    matched_by = when(count("*") > 1, "both").otherwise(F.min("rule"))
    return matches.groupBy(*key_columns).agg(*agg_exprs, matched_by.alias("matched_by"))


DEDUPLICATED_DISCOUNTS_SQL = f"""
{MATCHING_PAIRS_SQL} SELECT {_DISCOUNTED_COLUMNS} FROM pairs
WHERE on_time
  AND coupon_seq IN (SELECT min(seq) FROM coupon_events
                     GROUP BY record_key, record_time, timestamp_ms, productid, discount)
  AND purchase_seq IN (SELECT min(seq) FROM purchase_events GROUP BY record_key, record_time,
                              timestamp_ms, productid, productdescription, amount)
"""


def chained_jobs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a deduplication job on each stream and feed the outputs to the coupon join."""
    work_dir = new_workspace_path(spark, "chain")
    replay = LogReplay(
        read_tables(spark, data_dir, *_LOGS), work_dir, [col("seq")] * len(_LOGS)
    )
    dedup_jobs = {"coupons": "coupon_resend_filter", "purchases": "resend_filter"}
    raw_locations = dict(zip(dedup_jobs, replay.locations()))
    deduped_locations = {
        log_name: Location(f"{work_dir}/{log_name}") for log_name in dedup_jobs
    }

    def run_job(
        job_name: str, inputs: dict[str, Location], **outputs: str | Location
    ) -> None:
        await_completion(
            launch(
                spark,
                job_name,
                inputs,
                outputs,
                CheckpointConfig(f"{work_dir}/progress/{job_name}"),
            )
        )

    def deduplicate(log_name: str) -> None:
        run_job(
            dedup_jobs[log_name],
            {log_name: raw_locations[log_name]},
            first_copies=deduped_locations[log_name],
        )

    for _ in replay:
        run_in_parallel(deduplicate, dedup_jobs)
        run_job(
            "coupon_discounts",
            deduped_locations,
            discounted_purchases=f"{work_dir}/discounts",
        )
    return read_output(spark, f"{work_dir}/discounts").drop("event_ms")


def _stream_discounts(
    spark: SparkSession, data_dir: str, window: JoinWindow
) -> DataFrame:
    work_dir = new_workspace_path(spark, "discounts")
    output_path = f"{work_dir}/discounts"
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for streams in stream_in_two_runs(spark, data_dir, work_dir, *_LOGS):
        await_completion(
            jobs.start_discounts(
                *streams, output_path, checkpoint, jobs.DiscountTerms(window)
            )
        )
    return read_output(spark, output_path)
