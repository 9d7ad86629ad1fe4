"""Predict a coupon's redemption probability from its discount and time of day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, least, lit

from rillway.functions.clock import DAY_MS, HOUR_MS
from rillway.operators.nearby import NearbySum, aggregate_nearby
from rillway.plans.discounts import (
    FORWARD_WINDOW,
    OFFER_DURATION_MS,
    PRODUCT_COL,
    TIMESTAMP_COL,
    has_product_and_time,
)
from rillway.session import materialize

EVENING_START_MS = 18 * HOUR_MS

# Just enough regularization and clipping to keep the coefficients finite, and the probabilities
# strictly between 0 and 1, on separable or single-class data.
_REG_PARAM = 1e-8
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class UptakeModel:
    """Logistic regression weights. Without training data, every coupon gets probability 0.5."""

    intercept: float = 0.0
    per_percent: float = 0.0
    evening: float = 0.0

    @classmethod
    def fit(cls, outcomes: DataFrame) -> UptakeModel:
        """Train on the output of ``label_coupon_outcomes``.

        Identical examples are first aggregated into one weighted row.
        """
        example_counts = outcomes.groupBy("discount", "evening", "redeemed").count()
        examples = materialize(example_counts, "uptake-examples").select(
            array_to_vector(array("discount", "evening")).alias("features"),
            col("redeemed").cast("double").alias("label"),
            "count",
        )
        if examples.isEmpty():
            return cls()
        model = LogisticRegression(weightCol="count", regParam=_REG_PARAM).fit(examples)
        return cls(model.intercept, *map(float, model.coefficients))

    def probability(self) -> Column:
        """Compute the redemption probability from the ``discount`` and ``evening`` columns."""
        score = col("discount") * self.per_percent + col("evening") * self.evening
        raw_probability = 1 / (1 + exp(-(score + self.intercept)))
        return least(
            greatest(raw_probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
        )


def label_coupon_outcomes(coupons: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build each valid coupon's features and label whether a purchase occurred during its offer."""
    valid_coupons = coupons.filter(
        has_product_and_time() & col("discount").between(0, 100)
    )
    per_coupon = aggregate_nearby(
        valid_coupons.select("seq", PRODUCT_COL, TIMESTAMP_COL, "discount"),
        purchases.withColumn("one", lit(1)),
        PRODUCT_COL,
        TIMESTAMP_COL,
        {"purchases": NearbySum("one", FORWARD_WINDOW)},
    )
    return per_coupon.selectExpr(
        "seq AS coupon_seq",
        "double(discount) AS discount",
        f"IF({TIMESTAMP_COL} % {DAY_MS} >= {EVENING_START_MS}, 1D, 0D) AS evening",
        "purchases > 0 AS redeemed",
    )


def train_and_score_coupons(
    coupons: DataFrame, purchases: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Train on the coupons launched before ``cutoff_ms``, and score all others.

    The logs are split before labeling, so the labels of scored coupons cannot leak into training.
    """
    event_time = col(TIMESTAMP_COL)
    training_set = label_coupon_outcomes(
        coupons.filter(event_time < cutoff_ms),
        purchases.filter(event_time < cutoff_ms + OFFER_DURATION_MS),
    )
    scoring_set = label_coupon_outcomes(
        coupons.filter(event_time >= cutoff_ms),
        purchases.filter(event_time >= cutoff_ms),
    )
    probability = UptakeModel.fit(training_set).probability()
    return scoring_set.select(
        "coupon_seq", "redeemed", probability.alias("probability")
    )
