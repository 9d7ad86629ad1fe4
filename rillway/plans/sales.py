"""Sales transformations: enrichment, routing and store lookup maintenance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, when

from rillway.functions.money import finite_or_zero
from rillway.operators.aggregates import latest_by_key, drop_null_keys
from rillway.operators.keyed import map_values
from rillway.operators.lookup import FOUND, Lookup, as_of_join
from rillway.operators.running import Total
from rillway.records import SALE, SALE_AND_STORE, STORES_SCHEMA

LARGE_SALE_THRESHOLD = 500


def store_lookup(stores: DataFrame) -> Lookup:
    """Build the store lookup. Raises on a duplicate ``storeid``."""
    return Lookup(stores.select(*STORES_SCHEMA.names), "storeid")


def select_enriched_sales(joined_sales: DataFrame) -> DataFrame:
    """Return the sales that matched the store lookup, with address and city replacing the id."""
    return map_values(joined_sales.filter(col(FOUND)), *SALE_AND_STORE.fields)


def select_unmatched_sales(joined_sales: DataFrame) -> DataFrame:
    """Return the sales that did not match the store lookup, with their original fields."""
    return map_values(joined_sales.filter(~col(FOUND)), *SALE.fields)


def default_branch_conditions() -> dict[str, Column]:
    """Return the ordered routing conditions for sales joined to the store lookup.

    A NaN amount matches none of the amount conditions.
    """
    amount = when(~isnan("amount"), col("amount"))
    return {
        "unknown_store": ~col(FOUND),
        "refund": amount < 0,
        "large": amount >= LARGE_SALE_THRESHOLD,
        "regular": amount > 0,
    }


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the count, total amount and time range of dead-lettered sales per missing store."""
    return dead_letters.groupBy("storeid").agg(
        count("*").alias("sale_count"),
        F.sum(finite_or_zero(col("amount"))).alias("amount_total"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )


def to_store_entries(stores: DataFrame) -> DataFrame:
    """Prepare stores for upserts by adding a null ``last_seq`` and a false ``deleted`` flag."""
    return stores.withColumns(
        {"last_seq": lit(None).cast("long"), "deleted": lit(False)}
    )


def apply_store_updates(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates into the store entries in arrival order.

    Deleted stores are kept as tombstones, so an older update that is replayed or arrives late
    cannot restore them.
    """
    changes = updates.select(
        *STORES_SCHEMA.names,
        col("seq").alias("last_seq"),
        _is_tombstone().alias("deleted"),
    )
    return latest_by_key(entries.unionByName(changes), ["storeid"], "last_seq")


def filter_active_stores(entries: DataFrame) -> DataFrame:
    """Return the store entries that are not marked as deleted."""
    return entries.filter("NOT deleted").drop("deleted")


def enrich_as_of(sales: DataFrame, stores: DataFrame, updates: DataFrame) -> DataFrame:
    """Enrich each sale with the store details as of the sale time, and assign its ``route``."""
    history = stores.withColumn("deleted", lit(False)).unionByName(
        updates.withColumn("deleted", _is_tombstone()), allowMissingColumns=True
    )
    route = when(~col("store.deleted"), "enriched").otherwise("error")
    return as_of_join(sales, history, "storeid", "store").select(
        "seq",
        route.alias("route"),
        "record_key",
        *SALE.fields,
        "store.storeaddress",
        "store.storecity",
    )


def enrich_with_city(sales: DataFrame, stores: Lookup) -> DataFrame:
    """Add the store's city to each sale, dropping sales with an unknown store or a null city."""
    return drop_null_keys(stores.enrich(sales), ["storecity"]).drop("storeaddress")


def city_totals() -> dict[str, Total]:
    """Define the running totals for sale count and amount."""
    return {
        "sale_count": Total.count(),
        "amount_total": Total.sum(finite_or_zero(col("amount"))),
    }


def summarize_vip_sales_by_city(
    sales: DataFrame, stores: Lookup, clients: DataFrame
) -> DataFrame:
    """Summarize total and VIP sales per city, using the client's VIP status as of the sale time."""
    sales_with_city = enrich_with_city(sales, stores).drop("product", "storeid")
    profiles = clients.select("seq", "record_key", "record_time", "vip")
    vip_buyer = when(col("profile.vip"), col("record_key"))
    per_buyer = (
        as_of_join(sales_with_city, profiles, "record_key", "profile")
        .groupBy("storecity", vip_buyer.alias("vip_buyer"))
        .agg(
            count("*").alias("sales"),
            F.sum(finite_or_zero(col("amount"))).alias("amount"),
        )
    )
    is_vip = col("vip_buyer").isNotNull()
    return per_buyer.groupBy("storecity").agg(
        F.sum("sales").alias("sale_count"),
        F.sum(when(is_vip, col("sales")).otherwise(0)).alias("vip_sales"),
        count("vip_buyer").alias("vip_buyers"),
        F.sum(when(is_vip, col("amount")).otherwise(0.0)).alias("vip_amount"),
    )


def _is_tombstone() -> Column:
    """Check whether a store update is a tombstone, with both address and city null."""
    return col("storeaddress").isNull() & col("storecity").isNull()
