"""Test streaming jobs across restarts, batch retries and failures between writes."""

import math
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rillway.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from rillway.jobs import clients, framed, purchases, sales, songs, transfer
from rillway.operators.keyed import branch
from rillway.operators.lookup import Lookup, DuplicateKeyError
from rillway.records import (
    ARCHIVE_SCHEMA,
    CLIENT,
    PURCHASE,
    SALE,
    REGISTRY_SCHEMA,
    SONG,
    STORE_UPDATES_SCHEMA,
    STORES_SCHEMA,
)
from rillway.session import settings
from rillway.sources.stored import read_output
from rillway.streaming.replay import (
    REPLAY_ROWS_PER_CORE,
    stream_in_two_runs,
    replay_log,
)
from rillway.streaming.runner import CheckpointConfig, await_completion
from tests import plain_avro
from tests.builders import (
    T0,
    Topic,
    write_files_in_order,
    failing_after_write,
    failing_write,
    purchase,
    make_record,
    song,
    make_df,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def errors(tmp_path):
    return f"{tmp_path}/errors"


@pytest.fixture
def stores(spark):
    return make_df(
        spark, STORES_SCHEMA, [(1, "1 Mill Lane", "Leeds"), (2, None, "Leeds")]
    )


def client(seq, vip, key="ann", age=39):
    return make_record(seq, key.title(), age, vip, key=key)


def make_tombstone(seq, key="ann"):
    return make_record(seq, None, None, None, key=key)


class TestClients:
    @pytest.fixture
    def topic(self, spark, tmp_path):
        return Topic(spark, tmp_path / "clients", CLIENT)

    def test_vip_filter_incrementally_appends_unmodified_records(
        self, spark, topic, output, progress
    ):
        first_vip = client(1, True)
        second_vip = client(3, True, "cy")
        for rows in (
            [first_vip, client(2, False, "bo")],
            [second_vip, client(4, None)],
            [],
        ):
            report = await_completion(
                clients.start_vip_filter(topic.send(*rows), output, progress)
            )
        assert report.batches == 0
        assert collect_sorted_rows(read_output(spark, output)) == [
            first_vip,
            second_vip,
        ]

    def test_only_newer_record_overrides_tombstone(
        self, spark, topic, output, progress
    ):
        def run_and_read_profiles(*rows):
            await_completion(
                clients.start_profile_table(topic.send(*rows), output, progress)
            )
            return collect_sorted_rows(clients.read_profiles(spark, output))

        assert run_and_read_profiles(client(1, True), make_tombstone(5)) == []
        assert run_and_read_profiles(client(3, True)) == []
        assert run_and_read_profiles(client(6, None)) == [client(6, None)]

    def test_status_changes_resume_from_saved_state_on_retry(
        self, spark, topic, output, progress
    ):
        def run_job(*rows):
            await_completion(
                clients.start_vip_status_changes(topic.send(*rows), output, progress)
            )

        run_job(client(1, False), client(3, True))
        with failing_write(output):
            run_job(client(2, False, "bo"), client(4, True), make_tombstone(5))
        run_job(client(6, True))
        changes_df = read_output(spark, output).select("seq", "status_change")
        assert collect_sorted_rows(changes_df) == [
            (3, "gained"),
            (5, "lost"),
            (6, "gained"),
        ]

    def test_client_is_counted_only_in_current_age_bucket(
        self, spark, topic, output, progress
    ):
        def run_and_read_counts(*rows):
            await_completion(
                clients.start_vip_counts_by_age(topic.send(*rows), output, progress)
            )
            return collect_sorted_rows(clients.read_vip_counts_by_age(spark, output))

        assert run_and_read_counts(client(1, True), client(2, True, "bo", None)) == [
            (-1, 1),
            (30, 1),
        ]
        with failing_after_write(output):
            run_and_read_counts(client(4, True, age=40))
        assert run_and_read_counts(
            client(3, True, age=12), make_tombstone(5, "bo")
        ) == [(40, 1)]


class TestSales:
    KNOWN = make_record(1, 1250.5, "T-shirt", 1)
    UNKNOWN = make_record(2, 30.0, "Hat", 9)
    ENRICHED = make_record(1, 1250.5, "T-shirt", "1 Mill Lane", "Leeds")

    @pytest.fixture
    def topic(self, spark, tmp_path):
        return Topic(spark, tmp_path / "sales", SALE)

    @pytest.mark.parametrize(
        "renumbered_by", [0, 8], ids=["same stores", "changed stores"]
    )
    def test_each_sale_is_routed_exactly_once_after_failure_between_writes(
        self, spark, topic, stores, output, errors, progress, renumbered_by
    ):
        stream = topic.send(self.KNOWN, self.UNKNOWN)
        with failing_write(errors):
            await_completion(
                sales.start_enrichment(stream, stores, output, errors, progress)
            )
        assert collect_sorted_rows(read_output(spark, output)) == [self.ENRICHED]
        current_stores = stores.withColumn("storeid", col("storeid") + renumbered_by)
        await_completion(
            sales.start_enrichment(stream, current_stores, output, errors, progress)
        )
        assert collect_sorted_rows(read_output(spark, output)) == [self.ENRICHED]
        assert collect_sorted_rows(read_output(spark, errors)) == [self.UNKNOWN]
        assert read_output(spark, errors).schema == SALE.schema

    def test_duplicate_store_key_is_rejected_before_writing(
        self, topic, stores, output, errors, progress, tmp_path
    ):
        with pytest.raises(DuplicateKeyError):
            sales.start_enrichment(
                topic.send(), stores.union(stores), output, errors, progress
            )
        assert [path.name for path in tmp_path.iterdir()] == ["sales"]

    def test_fan_out_sinks_are_consistent_after_failure_between_writes(
        self, spark, topic, progress, tmp_path
    ):
        sinks = [f"{tmp_path}/primary", f"{tmp_path}/secondary"]
        with failing_write(sinks[1]):
            await_completion(
                sales.start_copies(topic.send(self.KNOWN), sinks, progress)
            )
        await_completion(sales.start_copies(topic.send(self.UNKNOWN), sinks, progress))
        for sink in sinks:
            assert collect_sorted_rows(read_output(spark, sink)) == [
                self.KNOWN,
                self.UNKNOWN,
            ]

    def test_dead_letter_replay_is_idempotent_and_stream_resumes(
        self, spark, topic, stores, output, errors, progress
    ):
        def run_job(*rows):
            old_stores = stores.filter("storeid = 2")
            await_completion(
                sales.start_enrichment(
                    topic.send(*rows), old_stores, output, errors, progress
                )
            )

        run_job(self.KNOWN, self.UNKNOWN)
        with failing_write(errors):
            sales.replay_dead_letters(stores, output, errors)
        for _ in range(2):
            sales.replay_dead_letters(stores, output, errors)
        run_job(make_record(3, 1.0, "Cap", 2), make_record(4, 1.0, "Cap", None))
        post_replay_sale = make_record(3, 1.0, "Cap", None, "Leeds")
        assert collect_sorted_rows(read_output(spark, output)) == [
            self.ENRICHED,
            post_replay_sale,
        ]
        assert collect_sorted_rows(read_output(spark, errors)) == [
            self.UNKNOWN,
            make_record(4, 1.0, "Cap", None),
        ]

    def test_lookup_version_is_pinned_on_retry_and_refreshed_for_next_batch(
        self, spark, topic, stores, output, errors, progress, tmp_path
    ):
        def run_job(*rows):
            await_completion(
                sales.start_live_enrichment(
                    topic.send(*rows), lookup_path, output, errors, progress
                )
            )

        lookup_path = f"{tmp_path}/stores"
        sales.create_store_table(stores, lookup_path)
        with failing_write(errors):
            run_job(self.KNOWN, self.UNKNOWN)
        sales.update_stores(
            make_df(spark, STORE_UPDATES_SCHEMA, [(1, 9, 0, "9 Quay", "Hull")]),
            lookup_path,
        )
        run_job(make_record(3, 30.0, "Hat", 9))
        enriched_df = read_output(spark, output).select(
            "seq", "storecity", "lookup_version"
        )
        assert collect_sorted_rows(enriched_df) == [(1, "Leeds", 0), (3, "Hull", 1)]
        assert collect_sorted_rows(read_output(spark, errors)) == [(*self.UNKNOWN, 0)]

    def test_city_totals_resume_after_restart(
        self, spark, topic, stores, output, progress
    ):
        for rows in (
            [self.KNOWN, self.UNKNOWN],
            [make_record(4, -0.5, "", 2), make_record(3, None, "", 1)],
        ):
            await_completion(
                sales.start_city_changelog(topic.send(*rows), stores, output, progress)
            )
        assert collect_sorted_rows(read_output(spark, output)) == [
            (1, "Leeds", 1, 1250.5),
            (3, "Leeds", 2, 1250.5),
            (4, "Leeds", 3, 1250.0),
        ]


class TestSongs:
    PLAYS = [
        song(0, "Owls"),
        song(1, "Owls"),
        song(2, "Wren"),
        song(3, "Owls"),
        song(4, "Wren"),
    ]

    @pytest.fixture
    def topic(self, spark, tmp_path):
        return Topic(spark, tmp_path / "songs", SONG)

    @pytest.mark.parametrize("failure", [failing_write, failing_after_write])
    def test_changelog_emits_one_update_per_song_across_failures_and_restarts(
        self, spark, topic, output, progress, failure
    ):
        def run_job(*rows):
            await_completion(
                songs.start_artist_changelog(topic.send(*rows), output, progress)
            )

        run_job(*self.PLAYS[:3])
        with failure(output):
            run_job(self.PLAYS[3])
        run_job(self.PLAYS[4], song(5, None))
        assert collect_sorted_rows(read_output(spark, output)) == [
            (0, "Owls", 1),
            (1, "Owls", 2),
            (2, "Wren", 1),
            (3, "Owls", 3),
            (4, "Wren", 2),
        ]

    @pytest.mark.parametrize(
        "on_cluster", [False, True], ids=["state in memory", "in RocksDB"]
    )
    def test_totals_count_retried_batch_once(
        self, spark, topic, output, progress, monkeypatch, on_cluster
    ):
        monkeypatch.setattr(
            "rillway.streaming.runner.is_local", lambda spark: not on_cluster
        )
        with failing_after_write(output):
            await_completion(
                songs.start_artist_totals(topic.send(*self.PLAYS[:3]), output, progress)
            )
        await_completion(
            songs.start_artist_totals(topic.send(*self.PLAYS[3:]), output, progress)
        )
        assert collect_sorted_rows(songs.read_artist_totals(spark, output)) == [
            ("Owls", 3),
            ("Wren", 2),
        ]
        assert any(Path(progress.folder).rglob("*.changelog")) == on_cluster

    def test_replay_starts_at_offset_and_needs_new_checkpoint(
        self, spark, topic, output, progress
    ):
        rows = [
            song(1, "Owls", at_ms=-1),
            song(2, None),
            song(3, "Wren", at_ms=-DAY_MS),
        ]
        start_time = datetime.fromtimestamp(T0 / 1_000, UTC)
        args = (
            topic.send(*rows),
            make_df(spark, SONG.schema, rows),
            start_time,
            output,
            progress,
        )
        await_completion(songs.restart_artist_totals_at(*args))
        assert collect_sorted_rows(songs.read_artist_totals(spark, output)) == [
            ("Wren", 1)
        ]
        with pytest.raises(ValueError, match="new progress"):
            songs.restart_artist_totals_at(*args)

    def test_very_late_event_updates_its_hourly_window(
        self, spark, topic, output, progress
    ):
        year_ms = 365 * DAY_MS
        for rows in (
            [song(1, "Owls"), song(2, "Owls", at_ms=year_ms)],
            [song(3, "Owls", at_ms=5)],
        ):
            await_completion(
                songs.start_hourly_counts(topic.send(*rows), output, progress)
            )
        hourly_counts = collect_sorted_rows(songs.read_hourly_counts(spark, output))
        assert hourly_counts == [
            ("Owls", T0 * 1_000, 2),
            ("Owls", (T0 + year_ms) * 1_000, 1),
        ]

    def test_late_event_merges_two_sessions(self, spark, topic, output, progress):
        def run_and_read_sessions(*rows):
            await_completion(songs.start_sessions(topic.send(*rows), output, progress))
            return collect_sorted_rows(songs.read_sessions(spark, output))

        assert (
            len(run_and_read_sessions(song(1, "Owls"), song(2, "Owls", at_ms=HOUR_MS)))
            == 2
        )
        assert run_and_read_sessions(
            song(3, "Wren", at_ms=30 * MINUTE_MS, seconds=-1)
        ) == [("ann", T0 * 1_000, (T0 + HOUR_MS) * 1_000, 3, 200)]

    def test_artist_can_enter_top_n_in_later_batch(
        self, spark, topic, output, progress
    ):
        def run_and_read_chart(*rows):
            await_completion(
                songs.start_genre_charts(topic.send(*rows), output, progress, size=1)
            )
            return collect_sorted_rows(read_output(spark, output))

        jazz_row = ("jazz", 1, "Lark", 1)
        assert run_and_read_chart(*self.PLAYS, song(5, "Lark", "jazz")) == [
            ("folk", 1, "Owls", 3),
            jazz_row,
        ]
        with failing_after_write(output):
            run_and_read_chart(song(6, "Wren"))
        assert run_and_read_chart(song(7, "Wren")) == [("folk", 1, "Wren", 4), jazz_row]

    def test_running_job_processes_new_records(self, spark, topic, output, progress):
        checkpoint_config = replace(progress, every="0 seconds")
        query = songs.start_artist_changelog(topic.send(), output, checkpoint_config)
        try:
            for play in self.PLAYS[:2]:
                topic.send(play)
                query.processAllAvailable()
        finally:
            query.stop()
        assert await_completion(query).batches == 2
        assert collect_sorted_rows(read_output(spark, output)) == [
            (0, "Owls", 1),
            (1, "Owls", 2),
        ]

    @pytest.mark.parametrize(
        "start", [transfer.start_mirror, songs.start_artist_changelog]
    )
    def test_rejects_new_checkpoint_for_existing_output(
        self, topic, output, progress, start
    ):
        await_completion(start(topic.send(*self.PLAYS), output, progress))
        with pytest.raises(ValueError, match="other progress"):
            start(topic.send(), output, CheckpointConfig(f"{progress.folder}-new"))

    def test_rejects_new_output_for_existing_checkpoint(self, topic, output, progress):
        await_completion(
            songs.start_hourly_counts(topic.send(*self.PLAYS), output, progress)
        )
        with pytest.raises(ValueError, match="lacks the batches"):
            songs.start_hourly_counts(topic.send(), f"{output}-new", progress)

    def test_starting_job_preserves_session_config(
        self, spark, topic, output, progress
    ):
        original_conf = spark.conf.getAll
        await_completion(
            songs.start_artist_totals(topic.send(*self.PLAYS), output, progress)
        )
        assert spark.conf.getAll == original_conf


def test_replay_splits_large_log_into_ordered_batches(
    spark, tmp_path, output, progress
):
    events_df = spark.range(1_000).selectExpr("id * 7 % 1000 AS seq")
    rows_per_core = math.ceil(250 / spark.sparkContext.defaultParallelism)
    with settings(spark, {REPLAY_ROWS_PER_CORE: str(rows_per_core)}):
        for batch_number, stream in enumerate(
            replay_log(events_df, str(tmp_path)), start=1
        ):
            await_completion(transfer.start_mirror(stream, output, progress))
            output_rows = collect_sorted_rows(read_output(spark, output))
            assert output_rows == [(seq,) for seq in range(len(output_rows))]
            assert len(output_rows) == pytest.approx(250 * batch_number, abs=10)
    assert len(output_rows) == 1_000


def test_lookups_and_branches_support_streaming_input(
    spark, either_scale, stores, tmp_path
):
    rows = [
        make_record(1, 5.0, "Hat", 1),
        make_record(2, -5.0, "Hat", 9),
        make_record(3, None, "Hat", None),
    ]
    stream = Topic(spark, tmp_path / "sales", SALE).send(*rows)
    lookup = Lookup(stores, "storeid")
    transforms = [lookup.known, lookup.unknown, lookup.enrich, lookup.attach]
    transforms.append(lambda df: branch(df, {"refund": col("amount") < 0})["refund"])
    for index, transform in enumerate(transforms):
        output = f"{tmp_path}/output{index}"
        await_completion(
            transfer.start_mirror(
                transform(stream), output, CheckpointConfig(f"{output}-progress")
            )
        )
        assert collect_sorted_rows(read_output(spark, output)) == collect_sorted_rows(
            transform(make_df(spark, SALE.schema, rows))
        )


def test_very_late_duplicate_is_dropped_after_restart(
    spark, tmp_path, output, progress
):
    topic = Topic(spark, tmp_path / "purchases", PURCHASE)
    batches = [
        [purchase(2, 0, None), purchase(1, 0, None)],
        [purchase(3, 400 * DAY_MS)],
        [purchase(4, 0, None), purchase(5, 0, 1.0)],
    ]
    for rows in batches:
        await_completion(
            purchases.start_resend_filter(topic.send(*rows), output, progress)
        )
    assert collect_sorted_rows(read_output(spark, output).select("seq")) == [
        (1,),
        (3,),
        (5,),
    ]


def test_purchase_counts_in_five_sliding_windows_even_if_late(
    spark, tmp_path, output, progress
):
    topic = Topic(spark, tmp_path / "purchases", PURCHASE)
    for seq, offset_ms in enumerate([0, 9 * DAY_MS, 9 * DAY_MS, 59_999]):
        await_completion(
            purchases.start_sliding_demand(
                topic.send(purchase(seq, offset_ms)), output, progress
            )
        )
    assert collect_sorted_rows(purchases.read_sliding_demand(spark, output)) == [
        ("lamp", (T0 + day * DAY_MS + minute * MINUTE_MS) * 1_000, 2)
        for day in (0, 9)
        for minute in range(-4, 1)
    ]


def test_redelivered_framed_record_is_deduplicated_after_restart(
    spark, tmp_path, output, errors, progress
):
    def run_job(*rows):
        await_completion(
            framed.start_framed_vip_filter(
                topic.send(*rows), schemas, output, errors, progress
            )
        )

    schema = plain_avro.schema_json("Client", CLIENT.fields)
    schemas = make_df(spark, REGISTRY_SCHEMA, [(1, "Client", 1, schema)])
    topic = Topic(spark, tmp_path / "archive", ARCHIVE_SCHEMA)
    payload = plain_avro.encode(
        1, CLIENT.fields, {"clientname": "Ann", "age": 39, "vip": True}
    )
    vip = (1, "client", "ann", 0, payload)
    vip_with_new_seq = (3, "client", "ann", 0, payload)
    # Deliberately truncate the frame.
    malformed = (2, "client", "bo", 0, payload[:-1])

    with failing_write(errors):
        run_job(vip, vip, malformed)
    run_job(vip, malformed, vip_with_new_seq)
    assert collect_sorted_rows(read_output(spark, output)) == [
        (1, "ann", 0, payload),
        (3, "ann", 0, payload),
    ]
    assert collect_sorted_rows(read_output(spark, errors)) == [(*malformed, "bad_body")]


@pytest.mark.parametrize("failing", ["enriched", "errors", "quarantine"])
def test_framed_retry_reuses_stores_and_schemas_from_first_attempt(
    spark, tmp_path, stores, progress, failing
):
    def run_job(schema_ids, known_stores, *rows):
        schema = plain_avro.schema_json("Sale", SALE.fields)
        schemas = make_df(
            spark,
            REGISTRY_SCHEMA,
            [(schema_id, "Sale", 1, schema) for schema_id in schema_ids],
        )
        inputs = topic.send(*rows), schemas, known_stores
        await_completion(
            framed.start_framed_enrichment(*inputs, *outputs.values(), progress)
        )

    def make_framed_sale(seq, schema_id, store_id):
        values = {"amount": 1.0, "product": "Hat", "storeid": store_id}
        return seq, "sale", None, 0, plain_avro.encode(schema_id, SALE.fields, values)

    topic = Topic(spark, tmp_path / "archive", ARCHIVE_SCHEMA)
    outputs = {
        name: f"{tmp_path}/{name}" for name in ("enriched", "errors", "quarantine")
    }
    with failing_write(outputs[failing]):
        run_job(
            [2],
            stores,
            make_framed_sale(1, 2, 1),
            make_framed_sale(2, 2, 9),
            make_framed_sale(3, 7, 1),
        )
    run_job(
        [2, 7],
        make_df(spark, STORES_SCHEMA, [(9, "9 Quay", "Hull")]),
        make_framed_sale(4, 7, 9),
    )
    seqs_by_output = {
        name: collect_sorted_rows(read_output(spark, path).select("seq"))
        for name, path in outputs.items()
    }
    assert seqs_by_output == {
        "enriched": [(1,), (4,)],
        "errors": [(2,)],
        "quarantine": [(3,)],
    }


def test_multi_file_table_is_streamed_without_staging(
    spark, tmp_path, output, progress
):
    rows = [song(seq, "Owls") for seq in range(6)]
    write_files_in_order(
        make_df(spark, SONG.schema, rows), tmp_path / "song_events.parquet", [2, 0, 1]
    )
    row_counts = []
    for (stream,) in stream_in_two_runs(
        spark, str(tmp_path), f"{tmp_path}/work", "song_events"
    ):
        await_completion(transfer.start_mirror(stream, output, progress))
        row_counts.append(read_output(spark, output).count())
    assert (row_counts, collect_sorted_rows(read_output(spark, output))) == (
        [2, 6],
        rows,
    )
    assert not (tmp_path / "work").exists()
