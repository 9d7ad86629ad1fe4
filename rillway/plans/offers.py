"""Offer billing and analytics, computed without generating individual coupon-purchase pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from rillway.functions.clock import MINUTE_MS
from rillway.functions.money import apply_discount, is_finite
from rillway.operators.aggregates import sum_by_key
from rillway.operators.interval import CELL, JoinWindow, cell_index
from rillway.operators.nearby import NearbyMax, NearbySum, aggregate_nearby
from rillway.operators.skew import salted_join
from rillway.operators.spans import merge_intervals
from rillway.plans.discounts import (
    FORWARD_WINDOW,
    SYMMETRIC_WINDOW,
    OFFER_DURATION_MS,
    PRODUCT_COL,
    TIMESTAMP_COL,
    is_on_time,
    has_product_and_time,
)


def bill_with_best_coupon(
    coupons: DataFrame, purchases: DataFrame, window: JoinWindow = SYMMETRIC_WINDOW
) -> DataFrame:
    """Bill each purchase once, at its highest discount or at full price if no coupon matches.

    Ties go to the coupon that arrived first.
    """
    # Bitwise NOT reverses the sort order of seq, so the max offer breaks ties by lowest seq.
    valid_coupons = coupons.filter(is_finite(col("discount"))).selectExpr(
        PRODUCT_COL,
        TIMESTAMP_COL,
        "1 AS one",
        "struct(discount, ~seq AS inverted_seq) AS offer",
    )
    mirrored_window = window.mirrored()
    measures = {
        "coupon_count": NearbySum("one", mirrored_window),
        "best": NearbyMax("offer", mirrored_window),
    }
    purchase_events = purchases.select("seq", PRODUCT_COL, TIMESTAMP_COL, "amount")
    amount = col("amount")
    best_offer = col("best")
    amount_due = when(best_offer.isNull(), amount).otherwise(
        apply_discount(amount, best_offer["discount"])
    )
    return aggregate_nearby(
        purchase_events, valid_coupons, PRODUCT_COL, TIMESTAMP_COL, measures
    ).select(
        col("seq").alias("purchase_seq"),
        PRODUCT_COL,
        "amount",
        "coupon_count",
        bitwise_not("best.inverted_seq").alias("coupon_seq"),
        "best.discount",
        amount_due.alias("amount_due"),
    )


def summarize_redemptions(
    coupons: DataFrame, purchases: DataFrame, window: JoinWindow = SYMMETRIC_WINDOW
) -> DataFrame:
    """Count each coupon's matching purchases, in total and at or after its launch.

    ``first_wait_ms`` is the time from the launch to the first purchase at or after it.
    """
    forward_window = JoinWindow(0, window.after_ms)
    measures = {
        "purchase_count": NearbySum("one", window),
        "after_launch": NearbySum("one", forward_window),
        "inverted_first": NearbyMax("inverted_time", forward_window),
    }
    coupon_events = coupons.select("seq", PRODUCT_COL, TIMESTAMP_COL, "discount")
    purchase_events = purchases.selectExpr(
        PRODUCT_COL, TIMESTAMP_COL, "1 AS one", f"~{TIMESTAMP_COL} AS inverted_time"
    )
    return aggregate_nearby(
        coupon_events, purchase_events, PRODUCT_COL, TIMESTAMP_COL, measures
    ).selectExpr(
        "seq AS coupon_seq",
        PRODUCT_COL,
        "discount",
        "purchase_count",
        "after_launch",
        f"~inverted_first - {TIMESTAMP_COL} AS first_wait_ms",
    )


def compare_windows(coupons: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare match counts per product between the symmetric and forward-only join windows."""
    measures = {
        "pairs": NearbySum("one", SYMMETRIC_WINDOW.mirrored()),
        "forward": NearbySum("one", FORWARD_WINDOW.mirrored()),
    }
    return (
        aggregate_nearby(
            _select_valid_events(purchases),
            _select_valid_events(coupons),
            PRODUCT_COL,
            TIMESTAMP_COL,
            measures,
        )
        .filter("pairs > 0")
        .groupBy(PRODUCT_COL)
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.sum("forward").alias("forward_pairs"),
            count("*").alias("matched_purchases"),
            count_if(col("forward") == 0).alias("early_only_purchases"),
        )
    )


def compute_response_curve(
    coupons: DataFrame, purchases: DataFrame, minutes: int = 15
) -> DataFrame:
    """Count purchases by minute offset from coupon launch, up to ``minutes`` before and after."""
    offsets = {
        f"m{index}": offset for index, offset in enumerate(range(-minutes, minutes))
    }
    measures = {
        name: NearbySum(
            "one", JoinWindow(-offset * MINUTE_MS, (offset + 1) * MINUTE_MS - 1)
        )
        for name, offset in offsets.items()
    }
    row_exprs = [
        f"""struct({offset} AS offset_minute, coalesce(sum({name}), 0) AS pair_count,
            count_if({name} > 0) AS coupon_count)""" for name, offset in offsets.items()
    ]
    per_coupon = aggregate_nearby(
        _select_valid_events(coupons),
        _select_valid_events(purchases),
        PRODUCT_COL,
        TIMESTAMP_COL,
        measures,
    )
    return per_coupon.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def compute_retention_losses(
    coupons: DataFrame,
    purchases: DataFrame,
    retentions_ms: Sequence[int],
    window: JoinWindow = SYMMETRIC_WINDOW,
) -> DataFrame:
    """Count the late records and the pairs kept and lost under each retention period."""
    on_time_flags = {
        f"on_time_{retention_ms}": is_on_time(retention_ms).cast("int")
        for retention_ms in retentions_ms
    }

    def add_flags(records: DataFrame, is_coupon: bool) -> DataFrame:
        flags = {"is_coupon": lit(is_coupon), "one": lit(1), **on_time_flags}
        return (
            records.filter(has_product_and_time())
            .withColumns(flags)
            .select("seq", PRODUCT_COL, TIMESTAMP_COL, *flags)
        )

    flagged_purchases = add_flags(purchases, is_coupon=False)
    measures = {
        f"partners_{column}": NearbySum(column, window)
        for column in ("one", *on_time_flags)
    }
    per_coupon = aggregate_nearby(
        add_flags(coupons, is_coupon=True),
        flagged_purchases,
        PRODUCT_COL,
        TIMESTAMP_COL,
        measures,
    )
    row_exprs = [
        f"""struct({retention_ms}L AS retention_ms,
            count_if(is_coupon AND {flag} = 0) AS late_coupons,
            count_if(NOT is_coupon AND {flag} = 0) AS late_purchases,
            coalesce(sum({flag} * partners_{flag}), 0) AS pairs_kept,
            coalesce(sum(partners_one - {flag} * partners_{flag}), 0) AS pairs_lost)"""
        for retention_ms, flag in zip(retentions_ms, on_time_flags, strict=True)
    ]
    records = per_coupon.unionByName(flagged_purchases, allowMissingColumns=True)
    return records.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def compute_offer_periods(
    coupons: DataFrame, purchases: DataFrame, offer_ms: int = OFFER_DURATION_MS
) -> DataFrame:
    """Merge each product's overlapping offers into continuous periods and count their purchases.

    A period is at least ``offer_ms`` long, so at most two overlap any time cell of that width.
    Each purchase is therefore compared with at most two periods.
    """
    period_cols = [PRODUCT_COL, "first_ms", "last_ms", "coupon_count"]
    launches = (
        coupons.filter(has_product_and_time())
        .select(PRODUCT_COL, TIMESTAMP_COL, TIMESTAMP_COL, lit(1))
        .toDF(*period_cols)
    )
    periods = merge_intervals(launches, PRODUCT_COL, "first_ms", "last_ms", offer_ms)

    cells = sequence(
        cell_index("first_ms", offer_ms), cell_index("last_ms", offer_ms, offer_ms)
    )
    candidates = salted_join(
        _select_valid_events(purchases).withColumn(
            CELL, cell_index(TIMESTAMP_COL, offer_ms)
        ),
        periods.withColumn(CELL, explode(cells)),
        [PRODUCT_COL, CELL],
        "left",
    )
    matched = candidates.filter(
        f"{TIMESTAMP_COL} >= first_ms AND {TIMESTAMP_COL} - last_ms <= {offer_ms}"
    )
    increments = matched.selectExpr(*period_cols, "1 AS purchase_count")
    return sum_by_key(
        increments.unionByName(periods.withColumn("purchase_count", lit(0))),
        period_cols,
    )


def _select_valid_events(records: DataFrame) -> DataFrame:
    return records.filter(has_product_and_time()).selectExpr(
        "seq", PRODUCT_COL, TIMESTAMP_COL, "1 AS one"
    )
