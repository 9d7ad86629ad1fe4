"""Check queries with no SQL definition against brute-force Python or their stated error bounds."""

import math
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillway.functions.clock import DAY_MS
from rillway.queries import discounts, framed, logs, offers, sales, songs
from rillway.records import CLIENT, INPUT_TYPES, PURCHASE, SALE_AND_STORE
from rillway.session import run_in_parallel
from rillway.streaming.replay import REPLAY_ROWS_PER_CORE
from tests import plain_avro
from tests.compare import (
    parametrize_queries,
    normalize_rows,
    collect_sorted_rows,
    run_sql,
)

PAYLOAD_FIELDS = list(
    dict.fromkeys(name for record_type in INPUT_TYPES for name in record_type.fields)
)


def read_decoded_archive(data_dir, topic=None):
    """Return distinct archived records as dicts with status and decoded fields, ordered by seq."""
    schemas = collect_sorted_rows(
        run_sql(data_dir, "SELECT schema_id, schema_json FROM record_schemas")
    )
    registry = {
        schema_id: plain_avro.parse_schema_fields(schema_json)
        for schema_id, schema_json in schemas
    }
    records = run_sql(
        data_dir,
        """SELECT DISTINCT * REPLACE (epoch_us(record_time) AS record_time)
           FROM topic_archive ORDER BY seq""",
    ).to_pylist()
    for row in records:
        row["status"], fields = plain_avro.decode(
            row["topic"], row["payload"], registry
        )
        row.update(fields)
    return [row for row in records if topic in (None, row["topic"])]


def read_valid_records(data_dir, topic):
    return [
        row for row in read_decoded_archive(data_dir, topic) if row["status"] == "ok"
    ]


def encode_hex_frame(schema_id, record_type, values):
    return plain_avro.encode(schema_id, record_type.fields, values).hex()


@parametrize_queries(framed.archive_decode)
def test_archive_decode(result, data_dir):
    columns = ["topic", "seq", "record_key", "record_time", "status", *PAYLOAD_FIELDS]
    assert result.columns == columns
    assert collect_sorted_rows(result) == normalize_rows(
        map(row.get, columns) for row in read_decoded_archive(data_dir)
    )


@parametrize_queries(framed.archive_failure_report)
def test_failure_report_accounts_for_every_undecodable_record(result, data_dir):
    groups = defaultdict(list)
    for row in read_decoded_archive(data_dir):
        header = (row["payload"] or b"")[:5]
        schema_id = (
            int.from_bytes(header[1:], signed=True) if header[:-4] == b"\0" else None
        )
        groups[row["topic"], row["status"], schema_id].append(row)
    report = collect_sorted_rows(result)
    assert [row[:-1] for row in report] == normalize_rows(
        (*group_key, len(rows), rows[0]["seq"], max(row["record_time"] for row in rows))
        for group_key, rows in groups.items()
        if group_key[1] != "ok"
    )
    for topic, status, schema_id, *_, missing_fields in report:
        assert bool(missing_fields) == (status == "incompatible")
        if (topic, schema_id) == ("sale", 300):
            assert missing_fields == "storeid:long"


@parametrize_queries(framed.framed_vip_clients_stream)
def test_framed_vip_filter(result, data_dir):
    assert collect_sorted_rows(result) == normalize_rows(
        (row["seq"], row["record_key"], encode_hex_frame(1, CLIENT, row))
        for row in read_valid_records(data_dir, "client")
        if row["vip"]
    )


@parametrize_queries(framed.framed_sale_enrichment_stream)
def test_framed_enrichment(result, data_dir):
    stores = {
        store["storeid"]: store
        for store in run_sql(data_dir, "FROM stores").to_pylist()
    }
    expected = []
    for row in read_decoded_archive(data_dir, "sale"):
        route = "quarantine"
        payload = None if row["payload"] is None else row["payload"].hex()
        if row["status"] == "ok" and row["storeid"] not in stores:
            route = "error"
        elif row["status"] == "ok" and None not in stores[row["storeid"]].values():
            route = "enriched"
            payload = encode_hex_frame(3, SALE_AND_STORE, row | stores[row["storeid"]])
        expected.append((row["seq"], route, row["record_key"], payload))
    assert collect_sorted_rows(result) == normalize_rows(expected)


def compute_windowed_discounts(coupons, purchases):
    for coupon in coupons:
        for purchase in purchases:
            event_times = coupon["timestamp_ms"], purchase["timestamp_ms"]
            in_window = (
                min(event_times) >= 0 and max(event_times) - min(event_times) <= 300_000
            )
            if in_window and coupon["productid"] == purchase["productid"]:
                amount = np.float32(purchase["amount"])
                percent = np.float32(coupon["discount"])
                with np.errstate(all="ignore"):
                    price = float(amount - percent * amount / np.float32(100))
                values = purchase | {"amount": math.nan if math.isnan(price) else price}
                payload = encode_hex_frame(5, PURCHASE, values)
                yield coupon["seq"], purchase["seq"], purchase["productid"], payload


@parametrize_queries(framed.framed_coupon_discounts)
def test_framed_discounts(result, data_dir):
    coupons = read_valid_records(data_dir, "coupon")
    purchases = read_valid_records(data_dir, "purchase")
    expected = compute_windowed_discounts(coupons, purchases)
    assert collect_sorted_rows(result) == normalize_rows(expected)


def compute_discounts_within_retention(data_dir):
    coupons = read_valid_records(data_dir, "coupon")
    purchases = read_valid_records(data_dir, "purchase")
    record_times = {
        (row["topic"], row["seq"]): row["record_time"] for row in coupons + purchases
    }
    return normalize_rows(
        pair
        for pair in compute_windowed_discounts(coupons, purchases)
        if abs(record_times["coupon", pair[0]] - record_times["purchase", pair[1]])
        <= DAY_MS * 1_000
    )


@parametrize_queries(framed.framed_coupon_discount_stream)
def test_framed_discount_stream_joins_records_sent_within_one_day(result, data_dir):
    assert collect_sorted_rows(result) == compute_discounts_within_retention(data_dir)


@parametrize_queries(framed.topic_to_topic_jobs_stream)
def test_output_topics_have_expected_record_counts_and_payload_sizes(result, data_dir):
    stores = {
        store["storeid"]: store
        for store in run_sql(data_dir, "FROM stores").to_pylist()
    }
    payload_sizes = defaultdict(list)
    for row in read_valid_records(data_dir, "client"):
        if row["vip"]:
            payload_sizes["vip_clients", row["record_key"]].append(
                len(encode_hex_frame(1, CLIENT, row)) // 2
            )
    for row in read_valid_records(data_dir, "sale"):
        if row["storeid"] not in stores:
            payload_sizes["error_sales", row["record_key"]].append(len(row["payload"]))
        elif None not in stores[row["storeid"]].values():
            payload = encode_hex_frame(3, SALE_AND_STORE, row | stores[row["storeid"]])
            payload_sizes["enriched_sales", row["record_key"]].append(len(payload) // 2)
    for *_, product, payload in compute_discounts_within_retention(data_dir):
        payload_sizes["discounted_purchases", product].append(len(payload) // 2)
    for row in read_valid_records(data_dir, "song"):
        payload_sizes["artist_counts", row["artist"]].append(8)
    assert collect_sorted_rows(result) == normalize_rows(
        (*key, len(sizes), sum(sizes)) for key, sizes in payload_sizes.items()
    )


@parametrize_queries(
    framed.framed_artist_count_changelog, framed.framed_artist_count_stream
)
def test_framed_artist_counts(result, data_dir):
    counts, expected = Counter(), []
    for row in read_valid_records(data_dir, "song"):
        counts[row["artist"]] += 1
        expected.append((row["seq"], row["artist"], f"{counts[row['artist']]:016x}"))
    assert collect_sorted_rows(result) == normalize_rows(expected)


@parametrize_queries(songs.custom_logic_artist_counts)
def test_counts_by_normalized_artist_name(result, data_dir):
    artists_sql = (
        "SELECT artist FROM song_events WHERE artist IS NOT NULL AND duration >= 30"
    )
    spellings = defaultdict(list)
    for (artist,) in collect_sorted_rows(run_sql(data_dir, artists_sql)):
        normalized_name = unicodedata.normalize("NFKC", artist).lower()
        spellings[re.sub(r"[ \t\r\n]+", " ", normalized_name).strip(" ")].append(artist)
    assert collect_sorted_rows(result) == normalize_rows(
        (key, len(names), len(set(names))) for key, names in spellings.items() if key
    )


@parametrize_queries(songs.heavy_artists_approx)
def test_artist_heavy_hitters_are_within_error_bounds(result, data_dir):
    exact_counts = dict(collect_sorted_rows(run_sql(data_dir, songs.ARTIST_TOTALS_SQL)))
    total = sum(exact_counts.values())
    estimates = dict(collect_sorted_rows(result))
    assert {
        artist for artist, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for artist, estimate in estimates.items():
        assert exact_counts[artist] >= 0.004 * total
        assert abs(estimate - exact_counts[artist]) <= 0.001 * total


@parametrize_queries(songs.artist_listeners_approx)
def test_listener_estimates_are_within_tolerance(result, data_dir):
    exact_rows = collect_sorted_rows(run_sql(data_dir, songs.EXACT_AUDIENCES_SQL))
    for approx_row, exact_row in zip(
        collect_sorted_rows(result), exact_rows, strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2] == pytest.approx(exact_row[2], rel=0.05)


@parametrize_queries(logs.send_delay_quantiles_approx)
def test_delay_quantiles_are_observed_values_within_rank_tolerance(result, data_dir):
    rows = collect_sorted_rows(result)
    for topic in ("coupon", "purchase"):
        timestamps_sql = f"SELECT record_time, timestamp_ms FROM {topic}_events WHERE timestamp_ms >= 0"
        delays = sorted(
            sent_us // 1_000 - event_ms
            for sent_us, event_ms in collect_sorted_rows(
                run_sql(data_dir, timestamps_sql)
            )
        )
        quantiles = {permille: delay for name, permille, delay in rows if name == topic}
        assert list(quantiles) == ([500, 900, 990, 999] if delays else [])
        assert list(quantiles.values()) == sorted(quantiles.values())
        for permille, delay in quantiles.items():
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            tolerance = 1 + len(delays) / 2_000
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(delays) * permille / 1_000
                <= max_rank + tolerance
            )


@parametrize_queries(offers.coupon_uptake_model)
def test_uptake_model_scores_every_holdout_coupon(result, data_dir):
    holdout_rows = [
        row
        for row in collect_sorted_rows(run_sql(data_dir, offers.COUPON_OUTCOMES_SQL))
        if not row[1]
    ]
    predictions = collect_sorted_rows(result)
    assert [row[:2] for row in predictions] == [
        (seq, redeemed) for seq, _, redeemed, *_ in holdout_rows
    ]
    probability_by_features = {}
    for (*_, probability), (*_, discount, is_evening) in zip(predictions, holdout_rows):
        assert 0 < probability < 1
        assert (
            probability_by_features.setdefault((discount, is_evening), probability)
            == probability
        )


@parametrize_queries(offers.coupon_uptake_model, on=["sample"])
def test_uptake_model_matches_reference_logistic_regression_on_holdout(
    result, sample_dir
):
    outcomes = np.array(
        collect_sorted_rows(run_sql(sample_dir, offers.COUPON_OUTCOMES_SQL)),
        dtype=float,
    )
    train_mask = outcomes[:, 1] == 1
    labels = outcomes[:, 2]
    features = np.column_stack([np.ones(len(outcomes)), outcomes[:, 3:]])
    weights = np.zeros(3)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features[train_mask] @ weights))
        hessian = features[train_mask].T * (probs * (1 - probs)) @ features[train_mask]
        weights += np.linalg.solve(
            hessian, features[train_mask].T @ (labels[train_mask] - probs)
        )

    def log_loss(probs):
        return -np.mean(np.log(np.where(labels[~train_mask] == 1, probs, 1 - probs)))

    model_probs = np.array([row[2] for row in collect_sorted_rows(result)])
    assert (
        log_loss(model_probs)
        <= log_loss(1 / (1 + np.exp(-features[~train_mask] @ weights))) + 1e-4
    )


@pytest.mark.parametrize("deliveries", [4, 7])
def test_streaming_results_are_independent_of_batch_count(
    spark, awkward_dir, deliveries
):
    def check_case(case):
        query, input_row_count, expected = case
        session = spark.newSession()
        rows_per_core = math.ceil(
            input_row_count / deliveries / spark.sparkContext.defaultParallelism
        )
        session.conf.set(REPLAY_ROWS_PER_CORE, rows_per_core)
        assert collect_sorted_rows(query(session, awkward_dir)) == expected

    expected_discounts = collect_sorted_rows(
        run_sql(awkward_dir, discounts.DISCOUNTS_SENT_WITHIN_A_DAY_SQL)
    )
    expected_sales = collect_sorted_rows(
        run_sql(awkward_dir, sales.SALES_WITH_WEEKLY_LOOKUPS_SQL)
    )
    cases = [
        (discounts.coupon_join_live_eviction, 1_120, expected_discounts),
        (
            framed.framed_coupon_discount_stream,
            280,
            compute_discounts_within_retention(awkward_dir),
        ),
        (sales.sale_enrichment_live_lookup, 640, expected_sales),
    ]
    run_in_parallel(check_case, cases)
