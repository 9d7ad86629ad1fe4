"""Arithmetic on monetary amounts, which are represented as 32-bit floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def discount_amount(amount: Column, percent: Column) -> Column:
    """Compute the ``percent`` discount on ``amount``, using 32-bit precision at every step.

    Spark divides in double precision. Casting only the final price to float would change its last
    bit for about a third of all inputs, so the quotient is cast before it is used.
    """
    return (percent.cast("float") * amount.cast("float") / 100).cast("float")


def apply_discount(amount: Column, percent: Column) -> Column:
    """Subtract the ``percent`` discount from ``amount``, without clamping or rounding to cents."""
    return amount.cast("float") - discount_amount(amount, percent)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one check suffices."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Cast ``value`` to double, replacing null, NaN and infinities with 0 so it is safe to sum."""
    return when(is_finite(value), value.cast("double")).otherwise(0.0)
