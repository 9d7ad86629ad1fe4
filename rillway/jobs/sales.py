"""Jobs that process the sale log and the store lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rillway.operators.keyed import map_values, route
from rillway.operators.lookup import FOUND, Lookup, require_unique
from rillway.plans import sales as plans
from rillway.records import SALE, SALE_AND_STORE
from rillway.session import materialize
from rillway.sources.stored import StoredTable, VersionedTable, replace_outputs
from rillway.streaming.lookups import LiveLookup
from rillway.streaming.runner import CheckpointConfig, start_batches, start_fan_out
from rillway.streaming.state import start_changelog


def start_enrichment(
    sales: DataFrame,
    stores: DataFrame,
    enriched: str,
    errors: str,
    progress: CheckpointConfig,
) -> StreamingQuery:
    """Enrich a stream of sales with store details, routing unmatched sales to ``errors``."""
    lookup = plans.store_lookup(stores)
    enriched_table, error_table = (
        StoredTable(sales.sparkSession, path) for path in (enriched, errors)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        joined = lookup.attach(batch)
        if enriched_table.append(plans.select_enriched_sales(joined), batch_id):
            unmatched = plans.select_unmatched_sales(joined)
        else:
            # An earlier attempt wrote the enriched sales, possibly using an older lookup.
            unmatched = batch.join(
                enriched_table.read_batches([batch_id]), "seq", "left_anti"
            )
        error_table.append(map_values(unmatched, *SALE.fields), batch_id)

    return start_batches(sales, process_batch, [enriched_table, error_table], progress)


def start_live_enrichment(
    sales: DataFrame,
    store_table: str,
    enriched: str,
    errors: str,
    progress: CheckpointConfig,
) -> StreamingQuery:
    """Enrich a stream of sales from a table that ``update_stores`` changes while the job runs.

    Both outputs record the ``lookup_version`` each sale was joined against.
    """
    live_lookup = LiveLookup(
        sales.sparkSession, store_table, _open_store_lookup, progress
    )

    def join_stores(batch: DataFrame, batch_id: int, is_retry: bool) -> DataFrame:
        version, lookup = live_lookup.for_batch(batch_id, is_retry)
        return lookup.attach(batch).withColumn(
            "lookup_version", lit(version).cast("long")
        )

    def select_matched(joined: DataFrame) -> DataFrame:
        return map_values(
            joined.filter(FOUND), *SALE_AND_STORE.fields, "lookup_version"
        )

    def select_unmatched(joined: DataFrame) -> DataFrame:
        return map_values(joined.filter(~col(FOUND)), *SALE.fields, "lookup_version")

    return start_fan_out(
        sales,
        {enriched: select_matched, errors: select_unmatched},
        progress,
        join_stores,
    )


def backfill_enrichment(
    sales: DataFrame, stores: DataFrame, enriched: str, errors: str
) -> None:
    """Rebuild both enrichment outputs from the stored log."""
    joined = plans.store_lookup(stores).attach(sales)
    replace_outputs(
        {
            enriched: plans.select_enriched_sales(joined),
            errors: plans.select_unmatched_sales(joined),
        }
    )


def extract_dead_letters(sales: DataFrame, stores: DataFrame, errors: str) -> None:
    """Rebuild only the error output."""
    StoredTable(sales.sparkSession, errors).replace(
        plans.store_lookup(stores).unknown(sales)
    )


def replay_dead_letters(stores: DataFrame, enriched: str, errors: str) -> DataFrame:
    """Retry the stored ``errors`` against a newer lookup; run it while the stream is stopped.

    Sales that now match move to ``enriched``. They are inserted idempotently before being removed
    from ``errors``, so the replay is safe to rerun after a failure at any point. Returns each
    dead letter with its ``route``.
    """
    spark = stores.sparkSession
    dead_letters = StoredTable(spark, errors, SALE.schema)
    joined = materialize(
        plans.store_lookup(stores).attach(dead_letters.read()), "dead-letters"
    )
    recovered = plans.select_enriched_sales(joined)
    StoredTable(spark, enriched, SALE_AND_STORE.schema).add_missing(recovered, ["seq"])
    dead_letters.replace(plans.select_unmatched_sales(joined))
    outcome = when(col(FOUND), "recovered").otherwise("error").alias("route")
    return joined.select(
        "seq", outcome, "record_key", *SALE.fields, "storeaddress", "storecity"
    )


def write_branches(
    sales: DataFrame, stores: DataFrame, predicates: Mapping[str, Column], output: str
) -> StoredTable:
    """Route each sale to one ``branch=`` partition using ordered ``predicates``, in a single pass.

    Predicates can reference the store columns and ``found``, which indicates a lookup match.
    """
    routed = route(plans.store_lookup(stores).attach(sales), predicates).select(
        *sales.columns, "branch"
    )
    output_table = StoredTable(sales.sparkSession, output, routed.schema)
    output_table.replace(routed, partition_by=["branch"])
    return output_table


def start_copies(
    sales: DataFrame, outputs: Sequence[str], progress: CheckpointConfig
) -> StreamingQuery:
    """Fan out a stream, writing every record to each output."""
    return start_fan_out(sales, dict.fromkeys(outputs, lambda batch: batch), progress)


def start_city_changelog(
    sales: DataFrame, stores: DataFrame, output: str, progress: CheckpointConfig
) -> StreamingQuery:
    """Append the city's running sale count and total amount after every sale."""
    lookup = plans.store_lookup(stores)
    return start_changelog(
        sales.select("seq", "storeid", "amount"),
        "storecity",
        plans.city_totals(),
        output,
        progress,
        prepare=lambda batch: plans.enrich_with_city(batch, lookup),
    )


def create_store_table(stores: DataFrame, store_table: str) -> None:
    """Publish version 0 of the store lookup table, unless it already exists."""
    _publish_version(plans.to_store_entries(stores), store_table, version=0)


def update_stores(updates: DataFrame, store_table: str) -> None:
    """Apply inserts, updates and deletes and publish the next version of the store lookup table."""
    table = VersionedTable(updates.sparkSession, store_table)
    updated = plans.apply_store_updates(table.read(), updates)
    _publish_version(updated, store_table, version=table.last_batch() + 1)


def read_stores(spark: SparkSession, store_table: str) -> DataFrame:
    """Read the latest version of the lookup table, with the ``last_seq`` that changed each store."""
    return plans.filter_active_stores(VersionedTable(spark, store_table).read())


def _publish_version(entries: DataFrame, store_table: str, version: int) -> None:
    require_unique(entries, "storeid")
    VersionedTable(entries.sparkSession, store_table).replace(entries, version)


def _open_store_lookup(entries: DataFrame) -> Lookup:
    return plans.store_lookup(plans.filter_active_stores(entries))
