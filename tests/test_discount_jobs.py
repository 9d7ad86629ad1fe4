"""Tests for the coupon join: window bounds, state, late records and backfill."""

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import spark_partition_id

from rillway.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from rillway.jobs import discounts as jobs
from rillway.operators import skew
from rillway.operators.interval import interval_join
from rillway.operators.keyed import merge_topics
from rillway.plans.discounts import (
    FORWARD_WINDOW,
    SYMMETRIC_WINDOW,
    discounted_purchases,
    is_on_time,
)
from rillway.plans.offers import summarize_redemptions
from rillway.queries.discounts import ON_TIME_DISCOUNTS_SQL
from rillway.records import COUPON, PURCHASE
from rillway.session import cached, settings
from rillway.sources.stored import read_output
from rillway.sources.tables import read_topics
from rillway.sources.topics import Location, stream_log
from rillway.streaming.retained import list_evicted_folders, read_late_records
from rillway.streaming.runner import await_completion
from tests.builders import (
    T0,
    Topic,
    write_files_in_order,
    coupon,
    failing_after_write,
    failing_write,
    purchase,
    make_record,
    make_df,
)
from tests.compare import assert_same_result, collect_sorted_rows, run_sql

OFFSETS_MS = [-300_001, -300_000, -1, 0, 180_000, 300_000, 300_001, 480_000]


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run(spark, tmp_path, output, progress):
    """Return a function that publishes coupons and purchases and runs a job to completion."""
    topics = Topic(spark, tmp_path / "coupons", COUPON), Topic(
        spark, tmp_path / "bought", PURCHASE
    )

    def send_and_run(start_job, coupons, purchases, **options):
        streams = topics[0].send(*coupons), topics[1].send(*purchases)
        return await_completion(start_job(*streams, output, progress, **options))

    return send_and_run


@pytest.fixture
def pairs(spark, output):
    return lambda: collect_sorted_rows(
        read_output(spark, output).select("coupon_seq", "purchase_seq")
    )


@pytest.fixture(params=["batch", "stream"])
def join(request, spark, run, output):
    def compute_discounts(coupons, purchases, window=SYMMETRIC_WINDOW):
        if request.param == "stream":
            run(
                jobs.start_discounts,
                coupons,
                purchases,
                terms=jobs.DiscountTerms(window),
            )
            return collect_sorted_rows(read_output(spark, output))
        input_dfs = make_df(spark, COUPON.schema, coupons), make_df(
            spark, PURCHASE.schema, purchases
        )
        return collect_sorted_rows(discounted_purchases(*input_dfs, window))

    return compute_discounts


def test_discounts_only_matching_purchases_within_window(join):
    purchases = [
        purchase(2, 3 * MINUTE_MS),
        purchase(3, 8 * MINUTE_MS),
        purchase(4, 0, product="rug"),
    ]
    event_ms = T0 + 3 * MINUTE_MS
    assert join([coupon(1, 0)], purchases) == [
        (1, 2, "lamp", event_ms, "lamp", "Desk lamp", 22.5, event_ms)
    ]


@pytest.mark.parametrize(
    "window, matching",
    [(SYMMETRIC_WINDOW, [1, 2, 3, 4, 5]), (FORWARD_WINDOW, [3, 4, 5])],
)
def test_window_bounds_are_inclusive(join, window, matching):
    purchases = [purchase(seq, offset) for seq, offset in enumerate(OFFSETS_MS)]
    assert [row[1] for row in join([coupon(1, 0)], purchases, window)] == matching


def test_two_coupons_do_not_stack(join):
    rows = join([coupon(1, 0, 10.0), coupon(2, 0, 20.0)], [purchase(3, 1)])
    assert [row[6] for row in rows] == [22.5, 20.0]


def test_pairs_are_emitted_once_across_crash_in_either_arrival_order(
    run, pairs, output
):
    run(jobs.start_discounts, [], [purchase(1, 0)])
    with failing_after_write(output):
        run(jobs.start_discounts, [coupon(7, 1)], [])
    run(jobs.start_discounts, [], [purchase(2, 2)])
    assert pairs() == [(7, 1), (7, 2)]


def test_invalid_timestamps_are_reported_and_do_not_evict_state(run, pairs):
    far_future_times = {"at_ms": 2_000 * DAY_MS, "sent_ms": 0}
    coupons = [coupon(1, 0), coupon(2, **far_future_times), coupon(3, 0, product=None)]
    report = run(jobs.start_discounts, coupons, [purchase(1, **far_future_times)])
    assert report.observed == {
        "coupons.read": 3,
        "coupons.skipped": 2,
        "purchases.read": 1,
        "purchases.skipped": 1,
    }
    for seq in (2, 3):
        run(jobs.start_discounts, [], [purchase(seq, 1)])
    assert pairs() == [(1, 2), (1, 3)]


def test_state_is_retained_for_allowed_lateness_then_evicted(run, pairs):
    def advance_event_time(seq, at_ms):
        timestamps = {"at_ms": at_ms, "sent_ms": at_ms - DAY_MS}
        unmatched = [coupon(seq, product="a", **timestamps)], [
            purchase(seq, product="b", **timestamps)
        ]
        return run(jobs.start_discounts, *unmatched)

    run(jobs.start_discounts, [coupon(1, -300_000)], [])
    for seq in (2, 3):
        advance_event_time(seq, 2 * DAY_MS + HOUR_MS)
    report = run(jobs.start_discounts, [], [purchase(9, 0, sent_ms=DAY_MS)])
    assert (pairs(), report.rows_late) == ([(1, 9)], 0)

    final_report = advance_event_time(4, 12 * DAY_MS)
    assert (final_report.rows_evicted, final_report.rows_in_state) == (
        report.rows_in_state,
        2,
    )


def test_out_of_order_record_is_reported_late_and_still_joins(
    spark, run, pairs, progress
):
    run(jobs.start_discounts, [coupon(1, 0)], [])
    run(jobs.start_discounts, [coupon(2, 9 * DAY_MS)], [purchase(2, 10 * DAY_MS)])
    assert read_late_records(spark, progress).isEmpty()
    report = run(jobs.start_discounts, [], [purchase(4, 0)])
    assert (pairs(), report.rows_late, report.rows_left_out) == ([(1, 4)], 1, 0)
    assert collect_sorted_rows(
        read_late_records(spark, progress).select(PURCHASE.schema.names)
    ) == [purchase(4, 0)]


def test_producer_clock_skew_does_not_make_other_records_late(run, pairs):
    run(jobs.start_discounts, [coupon(1, 0)], [purchase(1, 0)])
    run(jobs.start_discounts, [coupon(2, 400 * DAY_MS)], [purchase(2, 400 * DAY_MS)])
    report = run(jobs.start_discounts, [coupon(3, HOUR_MS)], [purchase(3, HOUR_MS)])
    assert (pairs(), report.rows_late) == ([(1, 1), (2, 2), (3, 3)], 0)


def test_out_of_order_files_produce_all_pairs_and_metrics_for_every_batch(
    spark, sample_dir, tmp_path, output, progress
):
    input_dfs = read_topics(spark, sample_dir, COUPON, PURCHASE)
    order = [3, 4, 5, 0, 1, 2]
    locations = {
        record_type: write_files_in_order(df, tmp_path / record_type.topic, order)
        for record_type, df in input_dfs.items()
    }
    streams = [
        stream_log(spark, location, record_type.schema)
        for record_type, location in locations.items()
    ]
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        report = await_completion(jobs.start_discounts(*streams, output, progress))
    assert_same_result(
        read_output(spark, output), run_sql(sample_dir, ON_TIME_DISCOUNTS_SQL)
    )
    assert (report.batches, report.observed["purchases.read"]) == (
        6,
        input_dfs[PURCHASE].count(),
    )
    assert report.rows_left_out == sum(
        df.filter(~is_on_time()).count() for df in input_dfs.values()
    )
    assert (
        report.rows_late
        == read_late_records(spark, progress).count()
        > 3 * report.rows_in_state
    )


def test_product_that_becomes_hot_key_after_first_run_is_salted(
    spark, at_scale, run, output, monkeypatch
):
    def measure_spy(*args, measure=skew.measure_pair_lanes):
        measurements.append(salt_buckets := measure(*args))
        return salt_buckets

    measurements = []
    monkeypatch.setattr(skew, "measure_pair_lanes", measure_spy)
    coupons = [coupon(seq, seq) for seq in range(40)]
    purchases = [purchase(seq, 0) for seq in range(60)]
    run(jobs.start_discounts, coupons[:1], purchases[:1])
    assert not any(map(any, measurements))
    run(jobs.start_discounts, coupons[1:], purchases[1:])
    assert any(map(all, measurements))
    input_dfs = make_df(spark, COUPON.schema, coupons), make_df(
        spark, PURCHASE.schema, purchases
    )
    assert collect_sorted_rows(read_output(spark, output)) == collect_sorted_rows(
        discounted_purchases(*input_dfs)
    )


def test_key_with_few_rows_but_high_join_fanout_is_spread_across_tasks(spark):
    events_df = spark.range(200_000).selectExpr(
        "id AS seq",
        "IF(id < 5000, 'lamp', string(id)) AS key",
        f"{T0} + id % 100 AS time",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = interval_join(
            events_df, events_df, "key", "time", SYMMETRIC_WINDOW, "coupon"
        )
        rows_per_task = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 5_000**2 + 195_000
    assert max(rows_per_task) < sum(rows_per_task) / 10


def test_rejects_window_change_with_existing_state(run):
    run(jobs.start_discounts, [], [])
    with pytest.raises(ValueError, match="window"):
        run(jobs.start_discounts, [], [], terms=jobs.DiscountTerms(FORWARD_WINDOW))


def test_repair_backfills_missed_pairs_idempotently(spark, run, output):
    coupons = [coupon(1, 0), coupon(2, 0, sent_ms=2 * DAY_MS)]
    purchases = [purchase(1, 0), purchase(2, 0, sent_ms=2 * DAY_MS)]
    input_dfs = make_df(spark, COUPON.schema, coupons), make_df(
        spark, PURCHASE.schema, purchases
    )
    run(jobs.start_discounts, coupons, purchases)
    for _ in range(2):
        missed_df = jobs.repair_late_discounts(*input_dfs, output)
        assert collect_sorted_rows(read_output(spark, output)) == collect_sorted_rows(
            discounted_purchases(*input_dfs)
        )
    assert [row[-1] for row in collect_sorted_rows(missed_df)] == [
        "purchase",
        "coupon",
        "both",
    ]


def test_discount_costs_count_retried_batch_once(spark, run, output):
    with failing_after_write(output):
        run(jobs.start_discount_costs, [coupon(1, 0)], [purchase(1, 0)])
    run(jobs.start_discount_costs, [], [purchase(2, 1, 50.0), purchase(3, 1, None)])
    ((product, day, count, cost),) = collect_sorted_rows(
        jobs.read_discount_costs(spark, output)
    )
    assert (product, str(day), count, cost) == ("lamp", "2024-01-01", 3, 7.5)


def test_full_price_purchase_is_emitted_only_when_no_matching_coupon_can_arrive(
    spark, run, output
):
    def run_full_price_job(coupons, purchases, **options):
        run(jobs.start_full_price, coupons, purchases, **options)
        return [row[0] for row in collect_sorted_rows(read_output(spark, output))]

    week_ms = 7 * DAY_MS
    assert run_full_price_job([], [purchase(1, 0), purchase(2, 1)]) == []
    assert (
        run_full_price_job([coupon(1, -300_000, None, sent_ms=20 * HOUR_MS)], []) == []
    )
    assert run_full_price_job(
        [coupon(2, week_ms, product="rug")], [purchase(3, week_ms)]
    ) == [2]
    assert run_full_price_job([], [], final=True) == [2, 3]
    assert run_full_price_job([], [], final=True) == [2, 3]


def test_late_purchases_are_finalized_and_late_coupons_are_reported(
    spark, run, output, progress
):
    later_ms = 9 * DAY_MS
    run(
        jobs.start_full_price,
        [coupon(1, 0), coupon(2, later_ms)],
        [purchase(1, HOUR_MS)],
    )
    run(jobs.start_full_price, [], [purchase(2, later_ms)])
    late_records = [coupon(3, HOUR_MS)], [purchase(3, 0), purchase(4, 2 * HOUR_MS)]
    assert run(jobs.start_full_price, *late_records, final=True).rows_late == 3
    assert collect_sorted_rows(read_output(spark, output).select("seq")) == [(1,), (4,)]
    refundable_df = jobs.find_refundable_purchases(spark, output, progress)
    assert collect_sorted_rows(refundable_df) == [(*purchase(1, HOUR_MS), 1)]


def test_stream_uses_per_topic_event_time_rules(run, pairs):
    terms = jobs.DiscountTerms(
        time_rules={"coupon": "metadata", "purchase": "timestamp_ms + 60000"}
    )
    purchases = [purchase(1, 0), purchase(2, HOUR_MS - 6 * MINUTE_MS)]
    run(jobs.start_discounts, [coupon(1, 0, sent_ms=HOUR_MS)], purchases, terms=terms)
    assert pairs() == [(1, 2)]
    with pytest.raises(ValueError, match="no event-time rule for topic purchase"):
        jobs.DiscountTerms(time_rules={"coupon": "payload"})


def test_final_full_price_run_waits_for_all_micro_batches(
    spark, tmp_path, output, progress
):
    purchases = [purchase(seq, seq) for seq in range(4)]
    rate_limited_source = Location(
        f"{tmp_path}/bought", options={"maxFilesPerTrigger": "1"}
    )
    make_df(spark, PURCHASE.schema, purchases).write.save(
        rate_limited_source.path, maxRecordsPerFile=1
    )
    coupon_stream = Topic(spark, tmp_path / "coupons", COUPON).send()
    purchase_stream = stream_log(spark, rate_limited_source, PURCHASE.schema)
    await_completion(
        jobs.start_full_price(
            coupon_stream, purchase_stream, output, progress, final=True
        )
    )
    assert collect_sorted_rows(read_output(spark, output)) == purchases


class TestLiveJoin:
    @pytest.fixture
    def send(self, run):
        terms = jobs.DiscountTerms(retention_ms=DAY_MS, max_lag_ms=5 * DAY_MS)
        return lambda *inputs: run(jobs.start_live_discounts, *inputs, terms=terms)

    def test_state_is_retained_for_lagging_stream(self, send, pairs):
        send([coupon(1, -DAY_MS)], [purchase(1, 0), purchase(2, 4 * DAY_MS)])
        assert send([coupon(2, 0)], []).rows_late == 0
        assert pairs() == [(2, 1)]

    def test_retention_applies_within_and_across_batches(self, send, pairs):
        def make_boundary_purchases(seq):
            return [
                purchase(seq, 0, sent_ms=DAY_MS),
                purchase(seq + 1, 0, sent_ms=DAY_MS + 1),
            ]

        send([coupon(1, 0)], make_boundary_purchases(1))
        send([], make_boundary_purchases(3))
        assert pairs() == [(1, 1), (1, 3)]

    def test_idle_stream_does_not_block_eviction(self, spark, send, pairs, progress):
        send([], [purchase(1, 0)])
        assert send([], [purchase(2, 8 * DAY_MS)]).rows_evicted == 1
        assert list_evicted_folders(spark, progress) == []
        send([coupon(2, 8 * DAY_MS)], [])
        assert pairs() == [(2, 2)]
        evicted_df = spark.read.parquet(*list_evicted_folders(spark, progress))
        assert collect_sorted_rows(evicted_df.select("topic", "seq")) == [
            ("purchase", 1)
        ]

    def test_very_late_records_still_join_and_clock_skew_does_not_evict_state(
        self, send, pairs, output
    ):
        now_ms = 30 * DAY_MS
        far_future_ms = 9_000 * DAY_MS
        send(
            [coupon(1, 0, sent_ms=now_ms), coupon(2, now_ms, sent_ms=far_future_ms)], []
        )
        with failing_write(output):
            send(
                [],
                [
                    purchase(1, 1, sent_ms=now_ms),
                    purchase(2, far_future_ms, sent_ms=now_ms),
                ],
            )
        send([], [purchase(3, 2, sent_ms=now_ms)])
        assert pairs() == [(1, 1), (1, 3)]


def test_redemption_summary_keeps_invalid_and_duplicate_coupons(spark, either_scale):
    def count_redemptions(coupons, purchases):
        input_dfs = make_df(spark, COUPON.schema, coupons), make_df(
            spark, PURCHASE.schema, purchases
        )
        return collect_sorted_rows(
            summarize_redemptions(*input_dfs).drop("productid", "discount")
        )

    coupons = [
        coupon(1, 0),
        coupon(1, 0),
        coupon(2, 0, product=""),
        coupon(3, 0, product=None),
    ]
    coupons += [make_record(4, None, "lamp", 10.0), make_record(5, -1, "lamp", None)]
    purchases = [
        purchase(1, -1),
        purchase(2, 7),
        purchase(2, 7),
        purchase(3, -5, product=""),
    ]
    purchases += [
        purchase(4, 0, product=None),
        make_record(5, None, "lamp", None, None),
    ]
    invalid_rows = [(seq, 0, 0, None) for seq in (3, 4, 5)]
    assert count_redemptions(coupons, purchases) == [
        (1, 3, 2, 7),
        (1, 3, 2, 7),
        (2, 1, 0, None),
        *invalid_rows,
    ]
    assert count_redemptions(coupons, []) == [(seq, 0, 0, None) for seq, *_ in coupons]
    assert count_redemptions([], purchases) == []


class TestLiveJoinOfCachedBatches:
    @pytest.fixture
    def offer(self, spark, progress):
        """Join a batch after a restart and return its pairs and the stored partitions it read."""

        def join_batch(batch_id, coupons, purchases, cache_context=cached):
            inputs = {COUPON: coupons, PURCHASE: purchases}
            topics = {
                record_type.topic: make_df(spark, record_type.schema, rows)
                for record_type, rows in inputs.items()
            }
            with cache_context(merge_topics(topics)) as batch_df:
                joined_df = jobs.make_incremental_join(spark, progress)(
                    batch_df, batch_id
                )
                partitions_read = {
                    file.split("/")[-2] for file in joined_df.inputFiles()
                }
                return (
                    collect_sorted_rows(joined_df.select("coupon_seq", "purchase_seq")),
                    partitions_read,
                )

        return join_batch

    def test_only_earlier_batches_are_read_from_storage(self, offer):
        assert offer(0, [coupon(1, 0)], [purchase(1, 0)]) == ([(1, 1)], set())
        new_pairs = [(1, 2), (2, 1), (2, 2)]
        assert offer(1, [coupon(2, 0)], [purchase(2, 0)]) == (new_pairs, {"batch=0"})

    def test_retry_joins_records_stored_by_first_attempt(self, offer):
        offer(0, [coupon(1, 0)], [purchase(1, 0)])
        assert offer(0, [coupon(1, 0)], [purchase(2, 0)]) == ([(1, 1)], {"batch=0"})

    @pytest.mark.parametrize("hold", [cached, nullcontext])
    def test_caching_does_not_affect_null_duplicate_or_late_records(
        self, spark, offer, progress, hold
    ):
        coupons = [coupon(1, 0), coupon(2, 0, product=None), coupon(3, 3 * DAY_MS)]
        null_time_purchase = make_record(2, None, "lamp", "Desk lamp", 25.0)
        purchases = [
            purchase(1, 0),
            purchase(1, 0),
            null_time_purchase,
            purchase(3, 3 * DAY_MS),
        ]
        assert offer(0, coupons, purchases, hold)[0] == [(1, 1), (1, 1), (3, 3)]
        assert offer(1, [], [], hold)[0] == []
        assert offer(2, [], [purchase(4, 1), purchase(5, 1, product=None)], hold)[
            0
        ] == [(1, 4)]
        assert collect_sorted_rows(
            read_late_records(spark, progress).select("topic", "seq")
        ) == [("purchase", 4)]
        counts = progress.counts(spark, through=2)
        assert (counts["coupons.skipped"], counts["purchases.skipped"]) == (1, 2)
