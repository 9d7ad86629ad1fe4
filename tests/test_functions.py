"""Tests for the money and time column expressions."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from rillway.functions.clock import MAX_EPOCH_MS, floor_div, from_epoch_ms, is_within
from rillway.functions.money import apply_discount, finite_or_zero
from rillway.session import settings
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def evaluate_column(spark, schema, rows, column):
    indexed_df = make_df(
        spark, f"n long, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    return [value for _, value in collect_sorted_rows(indexed_df.select("n", column))]


def compute_discounted_prices(spark, rows):
    column = apply_discount(col("amount"), col("percent"))
    return evaluate_column(spark, "amount float, percent float", rows, column)


def test_discount_is_not_clamped_or_rounded_to_cents(spark):
    rows = [
        (25, 10),
        (25, 0),
        (25, 100),
        (25, 120),
        (10.99, 15),
        (None, 10),
        (25, None),
    ]
    assert compute_discounted_prices(spark, rows) == [
        22.5,
        25.0,
        0.0,
        -5.0,
        9.341499328613281,
        None,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_discount_exactly_matches_float32_arithmetic(spark, ansi):
    amounts, percents = (
        np.random.default_rng(0).uniform(0, 100, (2, 20_000)).astype(np.float32)
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = compute_discounted_prices(
            spark, list(zip(amounts.tolist(), percents.tolist()))
        )
    assert actual == (amounts - percents * amounts / np.float32(100)).tolist()


def test_null_and_non_finite_amounts_become_zero(spark):
    rows = [(1.5,), (-2.0,), (None,), (np.nan,), (np.inf,), (-np.inf,)]
    assert evaluate_column(spark, "x float", rows, finite_or_zero(col("x"))) == [
        1.5,
        -2,
        0,
        0,
        0,
        0,
    ]


def test_floor_division_is_exact_at_int64_bounds(spark):
    numbers = [-(2**63), -61, -60, -1, 0, 59, 60, 2**63 - 1]
    actual = evaluate_column(spark, "x long", zip(numbers), floor_div(col("x"), 60))
    assert actual == [number // 60 for number in numbers]


def test_out_of_range_epoch_times_become_null(spark):
    timestamps_ms = [-1, 0, MAX_EPOCH_MS, MAX_EPOCH_MS + 1, 2**63 - 1, None]
    actual = evaluate_column(
        spark, "x long", zip(timestamps_ms), from_epoch_ms(col("x"))
    )
    assert actual == [None, 0, MAX_EPOCH_MS * 1_000, None, None, None]


def test_is_within_uses_microsecond_precision(spark):
    rows = [(90, 100_000), (90, 100_001), (110, 100_000), (110, 99_999), (2**63 - 1, 0)]
    actual = evaluate_column(
        spark, "ms long, at timestamp", rows, is_within(col("ms"), col("at"), 10)
    )
    assert actual == [True, False, True, False, False]
