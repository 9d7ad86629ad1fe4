"""Billing and offer analysis queries over ``coupon_events`` and ``purchase_events``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rillway.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from rillway.plans import offers as plans
from rillway.plans.uptake import train_and_score_coupons
from rillway.queries.discounts import MATCHING_PAIRS_SQL
from rillway.sources.tables import read_tables

CANDIDATE_RETENTIONS_MS = (10 * MINUTE_MS, HOUR_MS, DAY_MS, 3 * DAY_MS)
TRAINING_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)

_LOGS = ("coupon_events", "purchase_events")

BEST_COUPON_BILLS_SQL = f"""
{MATCHING_PAIRS_SQL},
best AS (
  SELECT *, count(*) OVER (PARTITION BY purchase_seq) AS coupon_count
  FROM pairs WHERE isfinite(discount)
  QUALIFY row_number() OVER (PARTITION BY purchase_seq ORDER BY discount DESC, coupon_seq) = 1)
SELECT p.seq AS purchase_seq, p.productid, p.amount, coalesce(coupon_count, 0) AS coupon_count,
       coupon_seq, discount,
       CASE WHEN coupon_seq IS NULL THEN p.amount ELSE best.amount END AS amount_due
FROM purchase_events p LEFT JOIN best ON p.seq = best.purchase_seq
"""


def best_coupon_per_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each purchase once, with its best matching coupon or at full price."""
    return plans.bill_with_best_coupon(*read_tables(spark, data_dir, *_LOGS))


REDEMPTIONS_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT c.seq AS coupon_seq, any_value(c.productid) AS productid, any_value(c.discount) AS discount,
       count(purchase_seq) AS purchase_count, count(*) FILTER (wait_ms >= 0) AS after_launch,
       min(wait_ms) FILTER (wait_ms >= 0) AS first_wait_ms
FROM coupon_events c LEFT JOIN pairs ON c.seq = pairs.coupon_seq GROUP BY c.seq
"""


def coupon_redemption_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases that each coupon discounted, including unredeemed coupons."""
    return plans.summarize_redemptions(*read_tables(spark, data_dir, *_LOGS))


WINDOW_COMPARISON_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT productid, count(*) AS pair_count, count(*) FILTER (wait_ms >= 0) AS forward_pairs,
       count(DISTINCT purchase_seq) AS matched_purchases,
       matched_purchases - count(DISTINCT purchase_seq) FILTER (wait_ms >= 0)
         AS early_only_purchases
FROM pairs GROUP BY productid
"""


def coupon_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the symmetric and forward-only join windows per product."""
    return plans.compare_windows(*read_tables(spark, data_dir, *_LOGS))


RESPONSE_CURVE_SQL = f"""
{MATCHING_PAIRS_SQL},
offsets AS (
  SELECT c.seq, floor((p.timestamp_ms - c.timestamp_ms) / 60000) AS offset_minute
  FROM coupons c JOIN purchases p USING (productid))
SELECT minute::INTEGER AS offset_minute, count(seq) AS pair_count,
       count(DISTINCT seq) AS coupon_count
FROM range(-15, 15) minutes(minute) LEFT JOIN offsets ON minute = offsets.offset_minute
GROUP BY minute
"""


def coupon_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per minute around coupon launches, to see if a five-minute window suffices."""
    return plans.compute_response_curve(*read_tables(spark, data_dir, *_LOGS))


RETENTION_LOSSES_SQL = f"""
{MATCHING_PAIRS_SQL}
SELECT retention_ms,
       (SELECT count(*) FROM coupons WHERE stray_us > retention_ms * 1000) AS late_coupons,
       (SELECT count(*) FROM purchases WHERE stray_us > retention_ms * 1000) AS late_purchases,
       (SELECT count(*) FROM pairs WHERE stray_us <= retention_ms * 1000) AS pairs_kept,
       (SELECT count(*) FROM pairs WHERE stray_us > retention_ms * 1000) AS pairs_lost
FROM unnest([600000, 3600000, 86400000, 259200000]::BIGINT[]) retentions(retention_ms)
"""


def coupon_retention_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and discounts the join would drop for each candidate retention period."""
    return plans.compute_retention_losses(
        *read_tables(spark, data_dir, *_LOGS), CANDIDATE_RETENTIONS_MS
    )


OFFER_PERIODS_SQL = f"""
{MATCHING_PAIRS_SQL},
gaps AS (
  SELECT productid, timestamp_ms,
         timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY productid ORDER BY timestamp_ms) AS gap
  FROM coupons),
numbered AS (
  SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY productid ORDER BY timestamp_ms) AS n
  FROM gaps),
periods AS (
  SELECT productid, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
         count(*) AS coupon_count
  FROM numbered GROUP BY productid, n)
SELECT periods.*, count(p.seq) AS purchase_count
FROM periods LEFT JOIN purchases p ON periods.productid = p.productid
 AND p.timestamp_ms >= first_ms AND p.timestamp_ms - 300000 <= last_ms
GROUP BY ALL
"""


def coupon_offer_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each product's overlapping offers into periods, and count the purchases in each."""
    return plans.compute_offer_periods(*read_tables(spark, data_dir, *_LOGS))


COUPON_OUTCOMES_SQL = """
SELECT seq, timestamp_ms < epoch_ms(TIMESTAMP '2025-03-24') AS trains,
       EXISTS (FROM purchase_events p WHERE p.productid = c.productid
               AND p.timestamp_ms::HUGEINT - c.timestamp_ms BETWEEN 0 AND 300000) AS redeemed,
       discount, timestamp_ms % 86400000 >= 18 * 3600000 AS evening
FROM coupon_events c
WHERE productid IS NOT NULL AND timestamp_ms >= 0 AND discount BETWEEN 0 AND 100
"""


def coupon_uptake_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a redemption probability model on coupons before the cutoff and score the rest."""
    cutoff_ms = int(training_ends.timestamp() * SECOND_MS)
    return train_and_score_coupons(*read_tables(spark, data_dir, *_LOGS), cutoff_ms)
