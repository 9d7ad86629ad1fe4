"""Discount transformations: match coupons to purchases and compute the discounted amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    unix_micros,
    when,
)

from rillway.functions.clock import DAY_MS, MINUTE_MS, is_within, utc_date
from rillway.functions.money import apply_discount, finite_or_zero, discount_amount
from rillway.operators.interval import (
    CELL,
    JoinWindow,
    interval_join,
    is_joinable,
    left_cells,
    right_cells,
)
from rillway.operators.nearby import NearbySum, aggregate_nearby
from rillway.operators.skew import salted_join
from rillway.records import COUPON, PURCHASE

PRODUCT_COL = "productid"
TIMESTAMP_COL = "timestamp_ms"
# Holds the event time derived from the topic's time rule.
EVENT_TIME_COL = "event_ms"

_TIME_RULE_EXPRS = {"payload": TIMESTAMP_COL, "metadata": "unix_millis(record_time)"}
PAYLOAD_TIME_RULES = {COUPON.topic: "payload", PURCHASE.topic: "payload"}

# An offer lasts five minutes. By default it also covers the five minutes before its launch.
OFFER_DURATION_MS = 5 * MINUTE_MS
SYMMETRIC_WINDOW = JoinWindow(before_ms=OFFER_DURATION_MS, after_ms=OFFER_DURATION_MS)
FORWARD_WINDOW = JoinWindow(before_ms=0, after_ms=OFFER_DURATION_MS)

RETENTION_MS = DAY_MS


def validate_time_rules(time_rules: Mapping[str, str]) -> None:
    """Raise ``ValueError`` if a topic has no event-time rule, rather than assume a default."""
    if missing := [topic for topic in PAYLOAD_TIME_RULES if topic not in time_rules]:
        raise ValueError(f"no event-time rule for topic {', '.join(missing)}")


def event_ms(topic: str, time_rules: Mapping[str, str]) -> Column:
    """Return a topic's event time in epoch milliseconds.

    The topic's rule is ``payload``, ``metadata`` (the producer timestamp), or an SQL expression.
    """
    validate_time_rules(time_rules)
    return expr(_TIME_RULE_EXPRS.get(time_rules[topic], time_rules[topic])).cast("long")


def has_product_and_time(time_col: str = TIMESTAMP_COL) -> Column:
    """Check whether a coupon or purchase has a product id and a timestamp to join on."""
    return is_joinable(PRODUCT_COL, time_col)


def is_on_time(
    retention_ms: int = RETENTION_MS, time_col: str = TIMESTAMP_COL
) -> Column:
    """Check whether a record is joinable and was sent within ``retention_ms`` of its event time.

    This also catches timestamps in the wrong unit or from a faulty clock.
    """
    return has_product_and_time(time_col) & is_within(
        col(time_col), col("record_time"), retention_ms
    )


def discounted_purchases(
    coupons: DataFrame,
    purchases: DataFrame,
    window: JoinWindow = SYMMETRIC_WINDOW,
    time_rules: Mapping[str, str] = PAYLOAD_TIME_RULES,
    sent_within_ms: int | None = None,
) -> DataFrame:
    """Return one discounted purchase per matching coupon-purchase pair, including late records.

    If ``sent_within_ms`` is set, keep only pairs whose send times differ by at most that much.
    """
    coupons, purchases = _with_event_time(coupons, purchases, time_rules)
    if sent_within_ms is None:
        return _apply_discounts(_pairs(_offers(coupons), purchases, window))
    sent_micros = unix_micros("record_time").alias("sent")
    pairs = _pairs(
        _offers(coupons, sent_micros), purchases.select("*", sent_micros), window
    )
    return _apply_discounts(
        pairs.filter(f"abs(sent - coupon.sent) <= {1_000 * sent_within_ms}")
    )


def find_late_discounts(
    coupons: DataFrame,
    purchases: DataFrame,
    window: JoinWindow = SYMMETRIC_WINDOW,
    retention_ms: int = RETENTION_MS,
    time_rules: Mapping[str, str] = PAYLOAD_TIME_RULES,
) -> DataFrame:
    """Return the discounted purchases that streaming drops as late, labeled with ``late_side``.

    Each join has only late records on one side, which avoids generating the many on-time pairs.
    """
    coupons, purchases = _with_event_time(coupons, purchases, time_rules)
    is_late = (~is_on_time(retention_ms, EVENT_TIME_COL)).alias("late")
    coupons = _offers(coupons, is_late)
    purchases = purchases.select("*", is_late)
    pairs = _pairs(coupons.filter("late"), purchases, window).unionByName(
        _pairs(coupons.filter("NOT late"), purchases.filter("late"), window)
    )
    late_side = (
        when(~col("late"), "coupon")
        .when(col("coupon.late"), "both")
        .otherwise("purchase")
    )
    return _apply_discounts(pairs, late_side.alias("late_side"))


def with_coupon_count(
    coupons: DataFrame,
    purchases: DataFrame,
    window: JoinWindow = SYMMETRIC_WINDOW,
    time_rules: Mapping[str, str] = PAYLOAD_TIME_RULES,
) -> DataFrame:
    """Add each purchase's number of matches as ``coupon_count``, without generating the pairs."""
    return _count_coupons(
        *_with_event_time(coupons, purchases, time_rules), PRODUCT_COL, window
    ).drop(EVENT_TIME_COL)


def discount_costs(
    coupons: DataFrame,
    purchases: DataFrame,
    window: JoinWindow = SYMMETRIC_WINDOW,
    time_rules: Mapping[str, str] = PAYLOAD_TIME_RULES,
) -> DataFrame:
    """Compute each purchase's contribution to the discount count and cost per product and UTC day.

    Pairs grow quadratically with a product's traffic, but distinct discount rates are few. Each
    purchase is therefore joined once per rate, and its rounded discount amount is multiplied by
    the number of matching coupons.
    """
    coupons, purchases = _with_event_time(coupons, purchases, time_rules)
    offer_key = concat_ws(
        "%", coalesce(col("discount").cast("string"), lit("")), PRODUCT_COL
    )
    offers = coupons.select(
        PRODUCT_COL, EVENT_TIME_COL, "discount", offer_key.alias("offer")
    )
    offer_cells = left_cells(offers, PRODUCT_COL, EVENT_TIME_COL, window)
    candidates = salted_join(
        right_cells(
            purchases.select(PRODUCT_COL, "seq", EVENT_TIME_COL, "amount"),
            PRODUCT_COL,
            EVENT_TIME_COL,
            window,
        ),
        offer_cells.select(PRODUCT_COL, CELL, "left.offer", "left.discount").distinct(),
        [PRODUCT_COL, CELL],
    )
    cost = finite_or_zero(discount_amount(col("amount"), col("discount")))
    return (
        _count_coupons(offers, candidates.drop(CELL), "offer", window)
        .filter("coupon_count > 0")
        .select(
            PRODUCT_COL,
            utc_date(col(EVENT_TIME_COL)).alias("purchase_day"),
            col("coupon_count").alias("pair_count"),
            (cost * col("coupon_count")).alias("discount_total"),
        )
    )


def _with_event_time(
    coupons: DataFrame, purchases: DataFrame, time_rules: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    return (
        coupons.withColumn(EVENT_TIME_COL, event_ms(COUPON.topic, time_rules)),
        purchases.withColumn(EVENT_TIME_COL, event_ms(PURCHASE.topic, time_rules)),
    )


def _offers(coupons: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only the coupon columns that the join needs."""
    return coupons.select(PRODUCT_COL, "seq", EVENT_TIME_COL, "discount", *extra_cols)


def _pairs(coupons: DataFrame, purchases: DataFrame, window: JoinWindow) -> DataFrame:
    purchase_events = purchases.drop("record_key", "record_time")
    return interval_join(
        coupons, purchase_events, PRODUCT_COL, EVENT_TIME_COL, window, "coupon"
    )


def _apply_discounts(pairs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert purchases joined to a ``coupon`` into discounted purchases, keyed by product.

    Each discount applies to the original amount. ``event_ms`` is the later of the two event times.
    """
    return pairs.select(
        col("coupon.seq").alias("coupon_seq"),
        col("seq").alias("purchase_seq"),
        col(PRODUCT_COL).alias("record_key"),
        TIMESTAMP_COL,
        PRODUCT_COL,
        "productdescription",
        apply_discount(col("amount"), col("coupon.discount")).alias("amount"),
        greatest(EVENT_TIME_COL, f"coupon.{EVENT_TIME_COL}").alias(EVENT_TIME_COL),
        *extra_cols,
    )


def _count_coupons(
    coupons: DataFrame, purchases: DataFrame, join_key: str, window: JoinWindow
) -> DataFrame:
    measures = {"coupon_count": NearbySum("coupons", window.mirrored())}
    return aggregate_nearby(
        purchases,
        coupons.withColumn("coupons", lit(1)),
        join_key,
        EVENT_TIME_COL,
        measures,
    )
