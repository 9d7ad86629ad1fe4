"""Client transformations: VIP filtering and the table view of the profile changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from rillway.operators.aggregates import count_by_key, latest_by_key, drop_null_keys
from rillway.operators.running import Total
from rillway.records import CLIENT

AGE_BAND_YEARS = 10
UNKNOWN_AGE_BAND = -1


def vip_clients(clients: DataFrame) -> DataFrame:
    """Return the records where ``vip`` is true. Later updates do not retract earlier records."""
    return clients.filter(col("vip"))


def latest_records(clients: DataFrame) -> DataFrame:
    """Return each client's latest record by arrival order, which may be a tombstone."""
    return latest_by_key(drop_null_keys(clients, ["record_key"]), ["record_key"], "seq")


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Filter out tombstone records."""
    return records.filter(~CLIENT.is_deletion())


def count_vips_by_age(profiles: DataFrame) -> DataFrame:
    """Count VIP profiles per ten-year age band."""
    age = col("age")
    age_band = when(age >= 0, age - age % AGE_BAND_YEARS).otherwise(UNKNOWN_AGE_BAND)
    vip_age_bands = vip_clients(profiles).select(age_band.alias("age_band"))
    return count_by_key(vip_age_bands, ["age_band"], "vip_count")


def compute_vip_count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return VIP count deltas per age band between the ``before`` and ``after`` profiles."""
    retractions = count_vips_by_age(before).withColumn("vip_count", -col("vip_count"))
    return count_vips_by_age(after).unionByName(retractions)


def previous_status_totals() -> dict[str, Total]:
    """Define the running aggregate for a client's latest VIP status. Null counts as not VIP."""
    return {"previous": Total.greatest(expr("struct(seq, vip <=> true AS is_vip)"))}


def filter_status_changes(records: DataFrame) -> DataFrame:
    """Return the records whose VIP status differs from the one in their ``previous`` column."""
    is_vip = col("vip").eqNullSafe(True)
    changed = records.filter(is_vip != col("previous.is_vip").eqNullSafe(True))
    change_type = when(is_vip, "gained").otherwise("lost")
    return changed.select(
        "seq", "record_key", "record_time", change_type.alias("status_change")
    )
