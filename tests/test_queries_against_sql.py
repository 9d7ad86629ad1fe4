"""Check each query that has a SQL definition against the result of running that SQL in DuckDB."""

from rillway.queries import (
    clients,
    discounts,
    framed,
    logs,
    offers,
    purchases,
    sales,
    songs,
)
from tests.compare import assert_same_result, parametrize_queries, run_sql

SQL_BY_QUERY = {
    clients.vip_clients_stream: clients.VIP_CLIENTS_SQL,
    clients.vip_clients_backfill: clients.VIP_CLIENTS_SQL,
    clients.client_table_upsert_stream: clients.CURRENT_PROFILES_SQL,
    clients.vip_status_changes_stream: clients.VIP_STATUS_CHANGES_SQL,
    clients.vip_count_by_age_stream: clients.VIP_COUNTS_BY_AGE_SQL,
    sales.sale_enrichment_stream: sales.ROUTED_SALES_SQL,
    sales.sale_enrichment_backfill: sales.ENRICHED_SALES_SQL,
    sales.known_store_sales: sales.KNOWN_STORE_SALES_SQL,
    sales.unknown_store_sales: sales.DEAD_LETTERS_SQL,
    sales.unknown_store_report: sales.DEAD_LETTER_SUMMARY_SQL,
    sales.store_lookup_upsert: sales.UPDATED_STORES_SQL,
    sales.dead_letter_replay: sales.RETRIED_DEAD_LETTERS_SQL,
    sales.sale_enrichment_as_of: sales.SALES_AS_OF_JOIN_SQL,
    sales.sale_branch_routing: sales.BRANCHED_SALES_SQL,
    sales.sale_fan_out_stream: sales.SALES_IN_BOTH_SINKS_SQL,
    sales.city_sales_changelog_stream: sales.CITY_CHANGELOG_SQL,
    sales.vip_sales_per_city: sales.VIP_SALES_BY_CITY_SQL,
    discounts.coupon_discount_stream: discounts.ON_TIME_DISCOUNTS_SQL,
    discounts.coupon_forward_offer_stream: discounts.FORWARD_DISCOUNTS_SQL,
    discounts.coupon_discount_backfill: discounts.ALL_DISCOUNTS_SQL,
    discounts.coupon_late_pair_repair: discounts.LATE_DISCOUNTS_SQL,
    discounts.full_price_purchases_stream: discounts.FULL_PRICE_PURCHASES_SQL,
    discounts.discount_cost_daily_stream: discounts.DAILY_DISCOUNT_COSTS_SQL,
    discounts.coupon_join_live_eviction: discounts.DISCOUNTS_SENT_WITHIN_A_DAY_SQL,
    discounts.coupon_join_by_time_rule: discounts.DISCOUNTS_BY_TIME_RULE_SQL,
    discounts.chained_jobs_stream: discounts.DEDUPLICATED_DISCOUNTS_SQL,
    sales.sale_enrichment_live_lookup: sales.SALES_WITH_WEEKLY_LOOKUPS_SQL,
    offers.best_coupon_per_purchase: offers.BEST_COUPON_BILLS_SQL,
    offers.coupon_redemption_counts: offers.REDEMPTIONS_SQL,
    offers.coupon_window_comparison: offers.WINDOW_COMPARISON_SQL,
    offers.coupon_response_curve: offers.RESPONSE_CURVE_SQL,
    offers.coupon_retention_sizing: offers.RETENTION_LOSSES_SQL,
    offers.coupon_offer_periods: offers.OFFER_PERIODS_SQL,
    purchases.purchases_rekeyed_by_product: purchases.PURCHASES_BY_PRODUCT_SQL,
    purchases.purchase_resend_dedup_stream: purchases.DEDUPLICATED_PURCHASES_SQL,
    purchases.product_sliding_counts_stream: purchases.SLIDING_DEMAND_SQL,
    songs.songs_per_artist: songs.ARTIST_TOTALS_SQL,
    songs.artist_totals_upsert_stream: songs.ARTIST_TOTALS_SQL,
    songs.artist_count_changelog_stream: songs.ARTIST_CHANGELOG_SQL,
    songs.artist_count_changelog_backfill: songs.ARTIST_CHANGELOG_SQL,
    songs.artist_count_merged_updates: songs.COMPACTED_CHANGELOG_SQL,
    songs.artist_totals_incremental_merge: songs.MERGED_LOADS_SQL,
    songs.artist_totals_replay_from_time: songs.TOTALS_SINCE_RESET_SQL,
    songs.artist_hourly_counts_stream: songs.HOURLY_COUNTS_SQL,
    songs.listening_sessions_stream: songs.LISTENING_SESSIONS_SQL,
    songs.top_artists_per_genre_stream: songs.GENRE_CHARTS_SQL,
    songs.artist_alias_groups: songs.ALIAS_GROUPS_SQL,
    framed.archive_schema_usage: framed.SCHEMA_USAGE_SQL,
    logs.job_launcher: logs.OUTPUT_SIZES_SQL,
    logs.topic_mirror_stream: logs.MIRRORED_SONGS_SQL,
    logs.avro_export_topics: logs.EXPORT_RECONCILIATION_SQL,
    logs.avro_export_enriched_sales: logs.COMPLETE_ENRICHED_SALES_SQL,
    logs.event_time_by_topic: logs.EVENT_TIMES_SQL,
    logs.required_field_audit: logs.FIELD_VIOLATIONS_SQL,
    logs.late_record_audit: logs.LATENESS_BY_DAY_SQL,
    logs.rekey_skew_report: logs.TOP_KEYS_SQL,
}


@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_reference_sql(result, data_dir, query):
    assert_same_result(result, run_sql(data_dir, SQL_BY_QUERY[query]))
