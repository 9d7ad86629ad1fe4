"""Physical plan tests for predicate pushdown, shuffles, broadcasts and Python UDF evaluation."""

import io
import re
from contextlib import redirect_stdout

import pytest

from rillway.operators.aggregates import sum_by_key
from rillway.operators.wire import Decoder
from rillway.plans import clients, discounts, songs
from rillway.queries import logs, offers, sales
from rillway.queries.songs import custom_logic_artist_counts, songs_per_artist
from rillway.records import INPUT_TYPES
from rillway.sources.tables import read_table, read_tables
from rillway.sources.upserts import UpsertTable


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_query_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_vip_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(
        clients.vip_clients(read_table(spark, sample_dir, "client_events")), "formatted"
    )
    assert "EqualTo(vip,true)" in plan


def test_artist_count_uses_column_pruning_and_partial_aggregation(spark, sample_dir):
    plan = get_query_plan(songs_per_artist(spark, sample_dir))
    assert "ReadSchema: struct<artist:string>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query", [sales.known_store_sales, sales.sale_enrichment_as_of]
)
class TestLookups:
    def test_small_lookup_is_broadcast_without_shuffling_sales(
        self, spark, sample_dir, query
    ):
        plan = get_query_plan(query(spark, sample_dir))
        assert (
            "Exchange hashpartitioning" not in plan[: plan.index("BroadcastExchange")]
        )

    def test_lookup_above_threshold_is_not_broadcast(
        self, spark, sample_dir, at_scale, query
    ):
        result = query(spark, sample_dir)
        assert "Broadcast" not in get_query_plan(result)
        assert get_shuffle_keys(result)[0] in ("storeid, _lane0", "storeid, _slice")


def test_coupon_join_shuffles_by_product_time_bucket_and_salt(
    spark, awkward_dir, at_scale
):
    tables = read_tables(spark, awkward_dir, "coupon_events", "purchase_events")
    keys = get_shuffle_keys(discounts.discounted_purchases(*tables))
    assert keys == ["productid, _cell, _lane0, _lane1"] * 2


def test_changelog_splits_skewed_artist_key(spark, awkward_dir, at_scale):
    changelog = songs.artist_changelog(read_table(spark, awkward_dir, "song_events"))
    assert get_shuffle_keys(changelog)[0] == "artist, _slice"


@pytest.mark.parametrize(
    "query",
    [
        offers.best_coupon_per_purchase,
        offers.coupon_redemption_counts,
        offers.coupon_window_comparison,
        offers.coupon_response_curve,
        offers.coupon_retention_sizing,
    ],
)
def test_offer_reports_avoid_joins_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Join|Cartesian|Python", get_query_plan(query(spark, sample_dir))
    )


def test_redemption_counts_compute_window_inputs_after_shuffle(
    spark, awkward_dir, either_scale
):
    plan = get_query_plan(
        offers.coupon_redemption_counts(spark, awkward_dir), "formatted"
    )
    _, shuffle_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", re.sub(r"#\d+L?", "", plan)
    )
    added_columns = set(shuffle_columns.split(", ")) - {
        "seq",
        "productid",
        "timestamp_ms",
        "discount",
    }
    assert added_columns == {
        "_cell",
        "_lane",
        "_asks",
        "_sum_one",
        "_max_inverted_time",
    }


def test_small_batch_pushes_key_filter_down_to_state_scan(spark, tmp_path):
    totals = UpsertTable(spark, str(tmp_path), lambda df: sum_by_key(df, ["key"]))
    for batch_id, keys_df in enumerate([spark.range(50_000), spark.range(7, 9)]):
        totals.upsert(keys_df.selectExpr("id AS key", "1L AS n"), batch_id)
    changed_df = totals.rows_changed_by(1, ["key"])
    assert "In(key, [7,8])" in get_query_plan(changed_df, "formatted")
    assert sorted(changed_df.collect()) == [(7, 1), (8, 1)]


def test_discount_cost_row_count_scales_with_distinct_rates_not_coupons(spark):
    events_df = spark.range(3_000).selectExpr(
        "id AS seq",
        "'lamp' AS productid",
        "id AS timestamp_ms",
        "float(id % 2 * 10) AS discount",
    )
    costs_df = discounts.discount_costs(
        events_df, events_df.selectExpr("*", "float(50) AS amount")
    )
    totals = costs_df.selectExpr(
        "count(*)", "sum(pair_count)", "sum(discount_total)"
    ).first()
    assert totals == (2 * 3_000, 3_000**2, 3_000 * 1_500 * 5)


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(logs.rekey_skew_report(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_key_udf_runs_after_pre_aggregation(spark, sample_dir):
    after_udf, before_udf = get_query_plan(
        custom_logic_artist_counts(spark, sample_dir)
    ).split("ArrowEvalPython")
    assert "partial_count" in before_udf and "FileScan" not in after_udf


def test_filtering_on_status_does_not_decode_twice(spark, sample_dir):
    archive, schemas = read_tables(spark, sample_dir, "topic_archive", "record_schemas")
    decoded_df = (
        Decoder(schemas, INPUT_TYPES).decode(archive).filter("status = 'ok' AND vip")
    )
    assert get_query_plan(decoded_df).count("EvalPython") == 1
