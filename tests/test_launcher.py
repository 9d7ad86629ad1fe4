"""Tests for launching jobs by name from Python and the CLI."""

import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rillway.cli import main
from rillway.launcher import BATCH_BYTES_PER_CORE, JOBS, LaunchError, launch
from rillway.queries import get_query_catalogue
from rillway.records import CLIENT, COUPON, PURCHASE, SONG
from rillway.session import settings
from rillway.sources.inspection import files_arrived_in_order, validate_file_schemas
from rillway.sources.stored import read_output
from rillway.sources.tables import TABLE_SCHEMAS, read_table, table_location
from rillway.sources.topics import Location, SchemaMismatch
from rillway.streaming.runner import await_batch, await_completion
from rillway.streaming.state import OutOfOrder
from tests.builders import write_files_in_order, coupon, purchase, make_record, make_df
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("name", JOBS)
def test_every_job_starts_and_writes_all_outputs(
    spark, sample_dir, tmp_path, progress, name
):
    job = JOBS[name]
    table_by_schema = {schema: table for table, schema in TABLE_SCHEMAS.items()}
    schemas = {**job.streams, **job.tables}
    inputs = {
        key: table_location(sample_dir, table_by_schema[schema])
        for key, schema in schemas.items()
    }
    outputs = {key: f"{tmp_path}/{key}" for key in job.outputs}
    assert await_completion(launch(spark, name, inputs, outputs, progress)).batches > 0
    for path in outputs.values():
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(path).rglob("*.parquet")
            )
            > 0
        )
    assert await_completion(launch(spark, name, inputs, outputs, progress)).batches == 0


@pytest.mark.parametrize(
    "name, inputs, outputs, complaint",
    [
        ("no_such_job", {}, {}, "unknown job"),
        ("vip_filter", {}, {"vip_clients": "out"}, "missing input"),
        ("vip_filter", {"clients": "client_events"}, {}, "missing output"),
        (
            "vip_filter",
            {"clients": "client_events"},
            {"vip_clients": "a", "x": "b"},
            "no output",
        ),
        (
            "vip_filter",
            {"clients": "nowhere"},
            {"vip_clients": "out"},
            "does not exist",
        ),
        (
            "vip_filter",
            {"clients": "client_events"},
            {"vip_clients": "progress"},
            "of their own",
        ),
        (
            "vip_filter",
            {"clients": "sale_events"},
            {"vip_clients": "out"},
            "lacks.*vip:boolean",
        ),
    ],
)
def test_rejects_invalid_request_before_writing(
    spark, sample_dir, tmp_path, progress, name, inputs, outputs, complaint
):
    inputs = {key: table_location(sample_dir, table) for key, table in inputs.items()}
    outputs = {key: f"{tmp_path}/{folder}" for key, folder in outputs.items()}
    with pytest.raises((LaunchError, SchemaMismatch), match=complaint):
        launch(spark, name, inputs, outputs, progress)
    assert not any(tmp_path.iterdir())


def test_rejects_unsupported_job_option(spark, empty_dir, tmp_path, progress):
    inputs = {"clients": table_location(empty_dir, "client_events")}
    with pytest.raises(LaunchError, match="no option called final"):
        launch(
            spark,
            "vip_filter",
            inputs,
            {"vip_clients": f"{tmp_path}/a"},
            progress,
            final=True,
        )


def test_two_jobs_cannot_share_checkpoint(spark, empty_dir, tmp_path, progress):
    inputs = {"clients": table_location(empty_dir, "client_events")}
    await_completion(
        launch(spark, "vip_filter", inputs, {"vip_clients": f"{tmp_path}/a"}, progress)
    )
    with pytest.raises(ValueError, match="progress for the job vip_filter"):
        launch(
            spark, "client_profiles", inputs, {"profiles": f"{tmp_path}/b"}, progress
        )


@pytest.mark.parametrize("file_format", ["parquet", "avro", "orc", "json"])
def test_cli_runs_job_on_each_file_format(spark, tmp_path, capsys, file_format):
    rows = [make_record(1, "Ann", 39, True), make_record(2, "Bo", 35, False)]
    source = Location(f"{tmp_path}/in", file_format)
    make_df(spark, CLIENT.schema, rows).write.save(source.path, source.provider)
    main(
        f"start vip_filter --format {file_format} --input clients={source.path} "
        f"--output vip_clients={tmp_path}/out --progress {tmp_path}/progress".split()
    )
    assert json.loads(capsys.readouterr().out)["batches"] == 1
    assert collect_sorted_rows(read_output(spark, f"{tmp_path}/out")) == rows[:1]


def test_cli_reports_launch_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["start", "vip_filter", "--progress", str(tmp_path)])
    assert "missing input location: clients" in capsys.readouterr().err


def test_cli_runs_query(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "songs_per_artist",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    expected_df = get_query_catalogue()["songs_per_artist"](spark, sample_dir)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "command, names", [("jobs", JOBS), ("queries", get_query_catalogue())]
)
def test_cli_lists_jobs_and_queries(capsys, command, names):
    main([command])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines[::2]] == list(names)


@pytest.mark.parametrize("file_format", ["parquet", "avro", "orc", "json"])
def test_rejects_input_when_one_file_is_missing_declared_field(
    spark, tmp_path, progress, file_format
):
    clients_df = make_df(spark, CLIENT.schema, [make_record(1, "Ann", None, True)])
    source = Location(f"{tmp_path}/in", file_format)
    for day, df in enumerate([clients_df, clients_df.drop("vip"), clients_df]):
        df.write.save(
            f"{source.path}/day={day}", source.provider, ignoreNullFields=False
        )
    with pytest.raises(SchemaMismatch, match="lacks declared fields: vip"):
        launch(
            spark,
            "vip_filter",
            {"clients": source},
            {"vip_clients": f"{tmp_path}/o"},
            progress,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_backlog_is_joined_in_bounded_batches(spark, tmp_path, progress):
    input_dfs = {
        "coupons": make_df(
            spark, COUPON.schema, [coupon(n, n * 10**8) for n in range(9)]
        ),
        "purchases": make_df(
            spark, PURCHASE.schema, [purchase(n, n * 10**8) for n in range(9)]
        ),
    }
    inputs = {
        key: Location(write_files_in_order(input_dfs[key], tmp_path / key, order).path)
        for key, order in zip(input_dfs, ([0, 1, 2], [2, 0, 1]))
    }
    outputs = {"discounted_purchases": f"{tmp_path}/out"}
    with settings(spark, {BATCH_BYTES_PER_CORE: "1"}):
        assert (
            await_completion(
                launch(spark, "coupon_discounts", inputs, outputs, progress)
            ).batches
            == 3
        )
    pairs_df = spark.read.parquet(f"{tmp_path}/out").select(
        "coupon_seq", "purchase_seq"
    )
    assert collect_sorted_rows(pairs_df) == [(n, n) for n in range(9)]


@pytest.mark.parametrize(
    "order, same_age, batches",
    [([0, 1, 2], False, 3), ([1, 0, 2], False, 1), ([0, 1, 2], True, 1)],
)
def test_backlog_is_counted_in_bounded_batches_when_files_are_ordered(
    spark, tmp_path, progress, order, same_age, batches
):
    songs_df = make_df(
        spark,
        SONG.schema,
        [make_record(n, "Tune", 60, "Ann", "One", "pop") for n in range(9)],
    )
    source = Location(write_files_in_order(songs_df, tmp_path / "songs", order).path)
    for file in Path(source.path).rglob("*.parquet") if same_age else ():
        os.utime(file, (10**9, 10**9))
    outputs = {"artist_counts": f"{tmp_path}/out"}
    with settings(spark, {BATCH_BYTES_PER_CORE: "1"}):
        report = await_completion(
            launch(spark, "artist_changelog", {"songs": source}, outputs, progress)
        )
    assert report.batches == batches
    assert collect_sorted_rows(read_output(spark, f"{tmp_path}/out")) == [
        (n, "Ann", n + 1) for n in range(9)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "artist_changelog",
        "city_changelog",
        "vip_status_changes",
        "framed_artist_changelog",
    ],
)
def test_rejects_out_of_order_files_before_counting(
    spark, sample_dir, tmp_path, progress, name
):
    job = JOBS[name]
    table_by_schema = {schema: table for table, schema in TABLE_SCHEMAS.items()}
    inputs = {
        key: table_location(sample_dir, table_by_schema[schema])
        for key, schema in job.tables.items()
    }
    for key, schema in job.streams.items():
        input_df = read_table(spark, sample_dir, table_by_schema[schema])
        inputs[key] = write_files_in_order(input_df, tmp_path / key, [1, 0, 2, 3])
    outputs = {key: f"{tmp_path}/{key}" for key in job.outputs}
    with pytest.raises(Exception, match=OutOfOrder.__name__):
        await_completion(launch(spark, name, inputs, outputs, progress))
    for path in outputs.values():
        assert [partition.name for partition in Path(path).iterdir()] == ["batch=0"]


def test_cli_accepts_aliases_time_rules_and_output_format(spark, tmp_path, capsys):
    records = {
        COUPON: coupon(1, 0, sent_ms=10**6),
        PURCHASE: purchase(2, 10**7, sent_ms=10**6),
    }
    for record_type, row in records.items():
        df = make_df(spark, record_type.schema, [row]).withColumnRenamed(
            "timestamp_ms", "timestamp"
        )
        df.write.parquet(f"{tmp_path}/{record_type.topic}")
    main(
        f"start coupon_discounts --input coupons={tmp_path}/coupon --alias timestamp=timestamp_ms "
        f"--input purchases={tmp_path}/purchase --output discounted_purchases={tmp_path}/out "
        "--time-rule coupon=metadata --time-rule purchase=metadata --output-format orc "
        f"--progress {tmp_path}/progress".split()
    )
    assert collect_sorted_rows(
        spark.read.orc(f"{tmp_path}/out").select("purchase_seq")
    ) == [(2,)]
    main(["counts", "--progress", f"{tmp_path}/progress"])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["coupons.read"] == 1


def test_cli_runs_job_between_topics(spark, sample_dir, tmp_path):
    main(
        f"relay vip_filter --source {sample_dir}/topic_archive.parquet --sink {tmp_path}/topics "
        "--topic clients=client --topic vip_clients=vips --topic quarantine=bad "
        f"--input schemas={sample_dir}/record_schemas.parquet --progress {tmp_path}/p".split()
    )
    published_df = spark.read.parquet(f"{tmp_path}/topics/vips")
    assert collect_sorted_rows(published_df.select("topic").distinct()) == [("vips",)]


@pytest.mark.parametrize("name", ["vip_filter", "vip_status_changes"])
def test_running_job_fails_on_new_file_with_missing_field(
    spark, tmp_path, progress, name
):
    def add_input_file(seq, *dropped_columns):
        df = make_df(
            spark, CLIENT.schema, [make_record(seq, "Ann", 39, True, key=f"k{seq}")]
        )
        pq.write_table(df.drop(*dropped_columns).toArrow(), tmp_path / "arriving")
        (tmp_path / "arriving").rename(tmp_path / "in" / f"{seq}.parquet")

    (tmp_path / "in").mkdir()
    inputs = {"clients": Location(f"{tmp_path}/in")}
    outputs = dict.fromkeys(JOBS[name].outputs, f"{tmp_path}/out")
    add_input_file(1)
    await_completion(launch(spark, name, inputs, outputs, progress))
    query = launch(
        spark, name, inputs, outputs, replace(progress, every="100 milliseconds")
    )
    try:
        add_input_file(2)
        await_batch(query, 1)
        add_input_file(3, "vip")
        with pytest.raises(
            StreamingQueryException, match="3.parquet lacks declared fields: vip"
        ):
            query.awaitTermination(30)
    finally:
        query.stop()
    assert collect_sorted_rows(read_output(spark, f"{tmp_path}/out").select("seq")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("name", JOBS)
def test_every_job_stays_active_with_incoming_file_validation(
    spark, awkward_dir, progress, name
):
    job = JOBS[name]
    table_by_schema = {schema: table for table, schema in TABLE_SCHEMAS.items()}
    schemas = {**job.streams, **job.tables}
    inputs = {
        key: table_location(awkward_dir, table_by_schema[schema])
        for key, schema in schemas.items()
    }
    outputs = {key: f"{progress.folder}-{key}" for key in job.outputs}
    query = launch(
        spark, name, inputs, outputs, replace(progress, every="100 milliseconds")
    )
    try:
        await_batch(query, 0)
        assert query.isActive
    finally:
        query.stop()
    assert all(any(Path(path).rglob("*.parquet")) for path in outputs.values())


class TestLaunchValidation:
    @pytest.fixture
    def write(self, tmp_path):
        """Write one Parquet file per list of sequence numbers, with mtimes one second apart."""

        def write_files(*files, damaged=False, **options):
            for file_index, seqs in enumerate(files):
                path = tmp_path / f"part {file_index}.parquet"
                table = pa.table({"seq": pa.array(seqs, pa.int64())})
                pq.write_table(table, path, row_group_size=2, **options)
                if damaged:
                    # Deliberately corrupt the first page so that a data scan fails.
                    path.write_bytes(b"PAR1" + bytes(16) + path.read_bytes()[20:])
                os.utime(path, (10**9 + file_index,) * 2)
            return Location(str(tmp_path))

        return write_files

    def test_file_order_is_read_from_parquet_footers(self, spark, write):
        assert files_arrived_in_order(
            spark, write([1, 2], [3, 4], damaged=True), SONG.schema
        )

    @pytest.mark.parametrize("statistics", [True, False])
    @pytest.mark.parametrize(
        "files, in_order",
        [
            ([], True),
            ([[2, 0, 0], [], [None, None, 3]], True),
            ([[1, 2, 3], [3, 4]], False),
            ([[1, 2, 9], [3, 4]], False),
            ([[3, 4], [1, 2]], False),
            ([[1, 2], [None]], False),
        ],
    )
    def test_order_check_handles_empty_files_nulls_and_duplicates(
        self, spark, write, files, in_order, statistics
    ):
        source = write(*files, write_statistics=statistics)
        assert files_arrived_in_order(spark, source, SONG.schema) == in_order

    def test_all_file_schemas_are_validated_in_one_spark_job(self, spark, write):
        source = write([1], [2], [3], [4])
        status_tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", source.path)
        try:
            validate_file_schemas(spark, source, SONG.schema[:1])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert len(status_tracker.getJobIdsForGroup(source.path)) == 1
