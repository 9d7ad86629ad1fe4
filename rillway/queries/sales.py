"""Queries over ``sale_events``, ``stores`` and ``store_updates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from rillway.functions.clock import DAY_MS, floor_div
from rillway.jobs import sales as jobs
from rillway.operators.keyed import merge_topics
from rillway.plans import sales as plans
from rillway.records import SALE
from rillway.session import new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_table, read_tables
from rillway.streaming.replay import LogReplay, stream_in_two_runs, replay_log
from rillway.streaming.runner import CheckpointConfig, await_batch, await_completion

PUBLISH_INTERVAL_MS = 7 * DAY_MS

ROUTED_SALES_SQL = """
SELECT seq, CASE WHEN stores.storeid IS NULL THEN 'error' ELSE 'enriched' END AS route,
       record_key, record_time, amount, product,
       CASE WHEN stores.storeid IS NULL THEN sale_events.storeid END AS storeid,
       storeaddress, storecity
FROM sale_events LEFT JOIN stores USING (storeid)
"""


def sale_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sales stream with store details, routing unmatched sales to the error output."""
    work_dir = new_workspace_path(spark, "enrichment")
    stores = read_table(spark, data_dir, "stores")
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for (sales,) in stream_in_two_runs(spark, data_dir, work_dir, "sale_events"):
        await_completion(
            jobs.start_enrichment(
                sales, stores, f"{work_dir}/enriched", f"{work_dir}/error", checkpoint
            )
        )
    return _read_both_routes(spark, work_dir)


ENRICHED_SALES_SQL = """
SELECT seq, record_key, record_time, amount, product, storeaddress, storecity
FROM sale_events JOIN stores USING (storeid)
"""


def sale_enrichment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched and error outputs in one batch, and return the enriched sales."""
    work_dir = new_workspace_path(spark, "enrichment-backfill")
    sales, stores = read_tables(spark, data_dir, "sale_events", "stores")
    jobs.backfill_enrichment(sales, stores, f"{work_dir}/enriched", f"{work_dir}/error")
    return read_output(spark, f"{work_dir}/enriched")


KNOWN_STORE_SALES_SQL = "SELECT * FROM sale_events SEMI JOIN stores USING (storeid)"


def known_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose store is in the lookup table, without enriching them."""
    sales, stores = read_tables(spark, data_dir, "sale_events", "stores")
    return plans.store_lookup(stores).known(sales)


DEAD_LETTERS_SQL = "SELECT * FROM sale_events ANTI JOIN stores USING (storeid)"


def unknown_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sales with no matching store, unchanged so that they can be replayed."""
    dead_letter_path = new_workspace_path(spark, "dead-letters")
    jobs.extract_dead_letters(
        *read_tables(spark, data_dir, "sale_events", "stores"), dead_letter_path
    )
    return read_output(spark, dead_letter_path)


DEAD_LETTER_SUMMARY_SQL = f"""
SELECT storeid, count(*) AS sale_count,
       coalesce(sum(amount::DOUBLE) FILTER (isfinite(amount)), 0) AS amount_total,
       min(record_time) AS first_time, max(record_time) AS last_time
FROM ({DEAD_LETTERS_SQL}) GROUP BY storeid
"""


def unknown_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dead-letter sales for each store missing from the lookup table."""
    sales, stores = read_tables(spark, data_dir, "sale_events", "stores")
    return plans.summarize_dead_letters(plans.store_lookup(stores).unknown(sales))


_LATEST_UPDATES_SQL = """
SELECT * FROM store_updates QUALIFY seq = max(seq) OVER (PARTITION BY storeid)
"""

UPDATED_STORES_SQL = f"""
SELECT storeid, storeaddress, storecity, seq AS last_seq FROM ({_LATEST_UPDATES_SQL})
WHERE storeaddress IS NOT NULL OR storecity IS NOT NULL
UNION ALL
SELECT *, NULL FROM stores ANTI JOIN store_updates USING (storeid)
"""


def store_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store changelog into the lookup table, keeping one row per store."""
    table_path = new_workspace_path(spark, "stores")
    stores, updates = read_tables(spark, data_dir, "stores", "store_updates")
    jobs.create_store_table(stores, table_path)
    jobs.update_stores(updates, table_path)
    return jobs.read_stores(spark, table_path)


SALES_WITH_WEEKLY_LOOKUPS_SQL = f"""
WITH updates AS (
  SELECT *, floor(epoch_us(record_time) / {1_000 * PUBLISH_INTERVAL_MS}) AS week FROM store_updates),
sales AS (
  SELECT *, floor(epoch_us(record_time) / {1_000 * PUBLISH_INTERVAL_MS}) AS week FROM sale_events),
looked_up AS (
  SELECT s.*, IF(u.seq IS NULL, o.storeaddress, u.storeaddress) AS address,
         IF(u.seq IS NULL, o.storecity, u.storecity) AS city,
         IF(u.seq IS NULL, o.storeid IS NOT NULL, coalesce(address, city) IS NOT NULL) AS known
  FROM sales s LEFT JOIN stores o ON s.storeid = o.storeid
  LEFT JOIN updates u ON s.storeid = u.storeid AND u.week < s.week
  QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY u.seq DESC) = 1)
SELECT seq, IF(known, 'enriched', 'error') AS route, record_key, record_time, amount, product,
       IF(known, NULL, storeid) AS storeid, address AS storeaddress, city AS storecity,
       (SELECT count(DISTINCT u.week) FROM updates u WHERE u.week < l.week) AS lookup_version
FROM looked_up l
"""


def sale_enrichment_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a running sales stream while new versions of the store lookup table are published.

    Sales and store updates are replayed together in time order. Updates are published at the end
    of each week, so no sale is joined to a future update. The job is never restarted.
    """
    work_dir = new_workspace_path(spark, "live-enrichment")
    sales, stores, updates = read_tables(
        spark, data_dir, "sale_events", "stores", "store_updates"
    )
    jobs.create_store_table(stores, f"{work_dir}/stores")
    sent_ms = unix_millis("record_time")
    weeks = updates.select(floor_div(sent_ms, PUBLISH_INTERVAL_MS)).distinct().collect()
    week_ends_ms = sorted((week + 1) * PUBLISH_INTERVAL_MS - 1 for (week,) in weeks)
    replay = LogReplay([sales], work_dir, [sent_ms], cuts=week_ends_ms)
    query = jobs.start_live_enrichment(
        *replay.streams(),
        f"{work_dir}/stores",
        f"{work_dir}/enriched",
        f"{work_dir}/error",
        CheckpointConfig(f"{work_dir}/progress", every="0 seconds"),
    )
    try:
        for batch_id in range(len(replay)):
            if batch_id:
                weekly_updates = updates.filter(replay.turn_of(sent_ms) == batch_id - 1)
                jobs.update_stores(weekly_updates, f"{work_dir}/stores")
            replay.deliver(batch_id)
            await_batch(query, batch_id)
    finally:
        query.stop()
    return _read_both_routes(spark, work_dir, "lookup_version")


RETRIED_DEAD_LETTERS_SQL = f"""
SELECT seq, CASE WHEN last_seq IS NULL THEN 'error' ELSE 'recovered' END AS route,
       record_key, amount, product, storeid, storeaddress, storecity
FROM ({DEAD_LETTERS_SQL}) LEFT JOIN ({UPDATED_STORES_SQL}) USING (storeid)
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment, then retry its dead-letter sales against the updated lookup table."""
    work_dir = new_workspace_path(spark, "dead-letter-replay")
    sales, stores, updates = read_tables(
        spark, data_dir, "sale_events", "stores", "store_updates"
    )
    jobs.backfill_enrichment(sales, stores, f"{work_dir}/enriched", f"{work_dir}/error")
    updated_stores = plans.filter_active_stores(
        plans.apply_store_updates(plans.to_store_entries(stores), updates)
    )
    return jobs.replay_dead_letters(
        updated_stores, f"{work_dir}/enriched", f"{work_dir}/error"
    )


SALES_AS_OF_JOIN_SQL = """
WITH updates AS (
  SELECT * FROM store_updates QUALIFY seq = max(seq) OVER (PARTITION BY storeid, record_time))
SELECT s.seq,
       CASE WHEN coalesce(u.storeaddress, u.storecity) IS NOT NULL
              OR (u.seq IS NULL AND o.storeid IS NOT NULL)
            THEN 'enriched' ELSE 'error' END AS route,
       s.record_key, s.amount, s.product, s.storeid,
       CASE WHEN u.seq IS NULL THEN o.storeaddress ELSE u.storeaddress END AS storeaddress,
       CASE WHEN u.seq IS NULL THEN o.storecity ELSE u.storecity END AS storecity
FROM sale_events s
ASOF LEFT JOIN updates u ON s.storeid = u.storeid AND s.record_time >= u.record_time
LEFT JOIN stores o ON s.storeid = o.storeid
"""


def sale_enrichment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich historical sales with the store details as of the time of each sale."""
    sales, stores, updates = read_tables(
        spark, data_dir, "sale_events", "stores", "store_updates"
    )
    return plans.enrich_as_of(sales, stores, updates)


BRANCHED_SALES_SQL = """
SELECT * FROM (
  SELECT sale_events.*,
         CASE WHEN stores.storeid IS NULL THEN 'unknown_store' WHEN isnan(amount) THEN NULL
              WHEN amount < 0 THEN 'refund' WHEN amount >= 500 THEN 'large'
              WHEN amount > 0 THEN 'regular' END AS branch
  FROM sale_events LEFT JOIN stores USING (storeid))
WHERE branch IS NOT NULL
"""


def sale_branch_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each sale to the first matching branch: unknown-store, refund, large or regular."""
    sales, stores = read_tables(spark, data_dir, "sale_events", "stores")
    output_path = new_workspace_path(spark, "branches")
    return jobs.write_branches(
        sales, stores, plans.default_branch_conditions(), output_path
    ).read()


SALES_IN_BOTH_SINKS_SQL = """
SELECT 'primary' AS sink, * FROM sale_events UNION ALL SELECT 'secondary', * FROM sale_events
"""


def sale_fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the sales stream to two sinks that stay consistent across failures and retries."""
    work_dir = new_workspace_path(spark, "fan-out")
    sinks = {name: f"{work_dir}/{name}" for name in ("primary", "secondary")}
    for (sales,) in stream_in_two_runs(spark, data_dir, work_dir, "sale_events"):
        await_completion(
            jobs.start_copies(
                sales, list(sinks.values()), CheckpointConfig(f"{work_dir}/progress")
            )
        )
    return merge_topics(
        {name: read_output(spark, path) for name, path in sinks.items()}, "sink"
    )


CITY_CHANGELOG_SQL = """
SELECT seq, storecity, count(*) OVER so_far AS sale_count,
       sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE ELSE 0 END) OVER so_far AS amount_total
FROM sale_events JOIN stores USING (storeid) WHERE storecity IS NOT NULL
WINDOW so_far AS (PARTITION BY storecity ORDER BY seq)
"""


def city_sales_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the city's running sale count and total amount after every sale."""
    work_dir = new_workspace_path(spark, "city-changelog")
    sale_events, stores = read_tables(spark, data_dir, "sale_events", "stores")
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for sales in replay_log(sale_events.select("seq", "storeid", "amount"), work_dir):
        await_completion(
            jobs.start_city_changelog(
                sales, stores, f"{work_dir}/changelog", checkpoint
            )
        )
    return read_output(spark, f"{work_dir}/changelog")


VIP_SALES_BY_CITY_SQL = """
WITH profiles AS (
  SELECT * FROM client_events QUALIFY seq = max(seq) OVER (PARTITION BY record_key, record_time))
SELECT storecity, count(*) AS sale_count, count(*) FILTER (vip) AS vip_sales,
       count(DISTINCT s.record_key) FILTER (vip) AS vip_buyers,
       coalesce(sum(amount::DOUBLE) FILTER (vip AND isfinite(amount)), 0) AS vip_amount
FROM sale_events s JOIN stores USING (storeid)
ASOF LEFT JOIN profiles p ON s.record_key = p.record_key AND s.record_time >= p.record_time
WHERE storecity IS NOT NULL GROUP BY storecity
"""


def vip_sales_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's sales to clients who were VIPs at the time of the sale."""
    sales, stores, clients = read_tables(
        spark, data_dir, "sale_events", "stores", "client_events"
    )
    return plans.summarize_vip_sales_by_city(sales, plans.store_lookup(stores), clients)


def _read_both_routes(spark: SparkSession, work: str, *extra: str) -> DataFrame:
    outputs_by_route = {
        route: read_output(spark, f"{work}/{route}") for route in ("enriched", "error")
    }
    payload_columns = [*SALE.fields, "storeaddress", "storecity", *extra]
    return merge_topics(outputs_by_route, "route").select(
        "seq", "route", "record_key", "record_time", *payload_columns
    )
