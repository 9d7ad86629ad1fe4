"""Entry point that validates a streaming job's arguments and starts it by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillway.jobs import clients, discounts, framed, purchases, sales, songs
from rillway.operators.wire import rename_fields
from rillway.records import (
    ARCHIVE_SCHEMA,
    CLIENT,
    COUPON,
    PURCHASE,
    SALE,
    REGISTRY_SCHEMA,
    SONG,
    STORES_SCHEMA,
)
from rillway.sources.broker import KAFKA_FORMAT, Topic, stream_topics
from rillway.sources.files import Folder
from rillway.sources.inspection import (
    files_arrived_in_order,
    validate_file_schemas,
    with_schema_validation,
)
from rillway.sources.topics import Location, validate_schema, read_log, stream_log
from rillway.streaming.runner import CheckpointConfig

BATCH_BYTES_PER_CORE = "spark.rillway.batchBytesPerCore"


class LaunchError(ValueError):
    """Raised when a job cannot be started as requested. Nothing has been written."""


@dataclass(frozen=True)
class Job:
    """A job definition. ``start`` takes streams, tables, outputs and a checkpoint config, in order.

    A job with ``needs_order`` reads all pending files as one batch ordered by ``seq``, unless it
    is backfilling a single log whose files arrived in that order.
    """

    start: Callable[..., StreamingQuery]
    streams: Mapping[str, StructType]
    outputs: tuple[str, ...]
    tables: Mapping[str, StructType] = field(default_factory=dict)
    needs_order: bool = False

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.streams, *self.tables)

    def takes(self, option: str) -> bool:
        return option in inspect.signature(self.start).parameters


_CLIENTS = {"clients": CLIENT.schema}
_SALES = {"sales": SALE.schema}
_PURCHASES = {"purchases": PURCHASE.schema}
_COUPONS = {"coupons": COUPON.schema}
_DISCOUNT_INPUTS = {**_COUPONS, **_PURCHASES}
_SONGS = {"songs": SONG.schema}
_STORES = {"stores": STORES_SCHEMA}
_ARCHIVE = {"archive": ARCHIVE_SCHEMA}
_SCHEMAS = {"schemas": REGISTRY_SCHEMA}

JOBS = {
    "vip_filter": Job(clients.start_vip_filter, _CLIENTS, ("vip_clients",)),
    "sale_enrichment": Job(
        sales.start_enrichment, _SALES, ("enriched_sales", "error_sales"), _STORES
    ),
    "coupon_discounts": Job(
        discounts.start_discounts, _DISCOUNT_INPUTS, ("discounted_purchases",)
    ),
    "artist_changelog": Job(
        songs.start_artist_changelog, _SONGS, ("artist_counts",), needs_order=True
    ),
    "client_profiles": Job(clients.start_profile_table, _CLIENTS, ("profiles",)),
    "vip_status_changes": Job(
        clients.start_vip_status_changes, _CLIENTS, ("changes",), needs_order=True
    ),
    "vip_counts_by_age": Job(clients.start_vip_counts_by_age, _CLIENTS, ("counts",)),
    "city_changelog": Job(
        sales.start_city_changelog, _SALES, ("city_totals",), _STORES, needs_order=True
    ),
    "live_discounts": Job(
        discounts.start_live_discounts, _DISCOUNT_INPUTS, ("discounted_purchases",)
    ),
    "discount_costs": Job(discounts.start_discount_costs, _DISCOUNT_INPUTS, ("costs",)),
    "full_price": Job(
        discounts.start_full_price, _DISCOUNT_INPUTS, ("full_price",), needs_order=True
    ),
    "resend_filter": Job(
        purchases.start_resend_filter, _PURCHASES, ("first_copies",), needs_order=True
    ),
    "coupon_resend_filter": Job(
        purchases.start_resend_filter, _COUPONS, ("first_copies",), needs_order=True
    ),
    "sliding_demand": Job(purchases.start_sliding_demand, _PURCHASES, ("demand",)),
    "artist_totals": Job(songs.start_artist_totals, _SONGS, ("totals",)),
    "hourly_counts": Job(songs.start_hourly_counts, _SONGS, ("counts",)),
    "listening_sessions": Job(songs.start_sessions, _SONGS, ("sessions",)),
    "genre_charts": Job(songs.start_genre_charts, _SONGS, ("charts",)),
    "framed_vip_filter": Job(
        framed.start_framed_vip_filter,
        _ARCHIVE,
        ("vip_clients", "quarantine"),
        _SCHEMAS,
    ),
    "framed_sale_enrichment": Job(
        framed.start_framed_enrichment,
        _ARCHIVE,
        ("enriched_sales", "error_sales", "quarantine"),
        {**_SCHEMAS, **_STORES},
    ),
    "framed_coupon_discounts": Job(
        framed.start_framed_discounts,
        _ARCHIVE,
        ("discounted_purchases", "quarantine"),
        _SCHEMAS,
    ),
    "framed_artist_changelog": Job(
        framed.start_framed_artist_counts,
        _ARCHIVE,
        ("artist_counts", "quarantine"),
        _SCHEMAS,
        needs_order=True,
    ),
}

# Jobs that can also run topic-to-topic via their framed variants, with each input's record type.
TOPIC_JOBS = {
    "vip_filter": {"clients": CLIENT},
    "sale_enrichment": {"sales": SALE},
    "coupon_discounts": {"coupons": COUPON, "purchases": PURCHASE},
    "artist_changelog": {"songs": SONG},
}


def launch(
    spark: SparkSession,
    name: str,
    inputs: Mapping[str, Location],
    outputs: Mapping[str, str | Location],
    progress: CheckpointConfig,
    **options: object,
) -> StreamingQuery:
    """Start the job ``name``, or resume it from an existing ``progress`` checkpoint.

    Existing input files are validated against the declared schema first, and a long-running job
    validates Parquet files as they arrive. Unless an input sets its own rate limit, batches are
    sized by ``spark.rillway.batchBytesPerCore``. ``options`` are passed through to the job.
    """
    job = _resolve_job(name, JOBS, options)
    output_paths = {
        key: Location.of(location).path for key, location in outputs.items()
    }
    _validate_names(
        "input", job.inputs, {key: location.path for key, location in inputs.items()}
    )
    _validate_names("output", job.outputs, output_paths)
    _validate_locations(spark, inputs, output_paths, progress)

    streams = []
    for key, schema in job.streams.items():
        validate_schema(spark, inputs[key], schema)
        validate_file_schemas(spark, inputs[key], schema)
        stream = stream_log(
            spark, _apply_rate_limit(spark, inputs[key], job, progress), schema
        )
        streams.append(
            with_schema_validation(stream, inputs[key], schema, bool(progress.every))
        )
    tables = _read_tables(spark, job, inputs)
    progress.require(spark, "job", name)
    return job.start(
        *streams, *tables, *(outputs[key] for key in job.outputs), progress, **options
    )


def launch_between_topics(
    spark: SparkSession,
    name: str,
    topics: Mapping[str, str],
    source: Location,
    sink: Location,
    tables: Mapping[str, Location],
    progress: CheckpointConfig,
    **options: object,
) -> StreamingQuery:
    """Start or resume one of the ``TOPIC_JOBS``, reading and writing wire-format topics.

    ``topics`` maps each input and output to its topic name. ``source`` and ``sink`` are
    brokers (format ``kafka``) or folders; a source folder is an archive of all its topics.
    """
    job = _resolve_job(
        name, {job_name: JOBS[f"framed_{job_name}"] for job_name in TOPIC_JOBS}, options
    )
    _validate_names("topic", (*TOPIC_JOBS[name], *job.outputs), topics)
    _validate_names(
        "table",
        tuple(job.tables),
        {key: location.path for key, location in tables.items()},
    )
    if len(set(topics.values())) < len(topics):
        raise LaunchError("each input and output needs a topic of its own")
    file_inputs = (
        tables if source.format == KAFKA_FORMAT else {**tables, "source": source}
    )
    _validate_locations(spark, file_inputs, {"sink": sink.path}, progress)

    record_types_by_topic = {
        topics[key]: record_type for key, record_type in TOPIC_JOBS[name].items()
    }
    if source.format != KAFKA_FORMAT:
        validate_file_schemas(spark, source, ARCHIVE_SCHEMA)
        source = _apply_rate_limit(spark, source, job, progress)
    elif job.takes("by_arrival"):
        options.setdefault("by_arrival", True)
    inputs = stream_topics(spark, source, record_types_by_topic), *_read_tables(
        spark, job, tables
    )
    progress.require(spark, "job", f"{name} between {sorted(topics.items())}")
    outputs = [Topic(topics[key], sink) for key in job.outputs]
    return job.start(*inputs, *outputs, progress, **options)


def _resolve_job(
    name: str, jobs: Mapping[str, Job], options: Mapping[str, object]
) -> Job:
    if name not in jobs:
        raise LaunchError(f"unknown job {name!r}; the jobs are {', '.join(jobs)}")
    if unknown := [option for option in options if not jobs[name].takes(option)]:
        raise LaunchError(f"{name} has no option called {', '.join(unknown)}")
    return jobs[name]


def _apply_rate_limit(
    spark: SparkSession, location: Location, job: Job, progress: CheckpointConfig
) -> Location:
    if "maxFilesPerTrigger" in location.options:
        return location
    if job.needs_order and not _is_ordered_backfill(spark, location, job, progress):
        return location
    bytes_per_core = int(spark.conf.get(BATCH_BYTES_PER_CORE, str(256 * 2**20)))
    batch_bytes = bytes_per_core * spark.sparkContext.defaultParallelism
    return location.with_defaults(maxBytesPerTrigger=str(batch_bytes))


def _is_ordered_backfill(
    spark: SparkSession, location: Location, job: Job, progress: CheckpointConfig
) -> bool:
    """Return whether this is a bounded first run over one log, splittable at any file boundary.

    The order of future files cannot be verified, and later runs should not rescan the history.
    """
    schema, *other_schemas = job.streams.values()
    if other_schemas or progress.every or progress.has_started(spark):
        return False
    return not Folder(spark, location.path).is_file() and files_arrived_in_order(
        spark, location, schema
    )


def _read_tables(
    spark: SparkSession, job: Job, inputs: Mapping[str, Location]
) -> list[DataFrame]:
    """Read the job's static tables. Aliases on ``schemas`` apply to the fields they declare."""
    tables = []
    for key, schema in job.tables.items():
        location = replace(inputs[key], aliases={}) if key in _SCHEMAS else inputs[key]
        table = read_log(spark, location, schema)
        validate_file_schemas(spark, location, schema)
        tables.append(
            rename_fields(table, inputs[key].aliases) if key in _SCHEMAS else table
        )
    return tables


def _validate_names(
    kind: str, required: tuple[str, ...], provided: Mapping[str, str]
) -> None:
    if missing := [key for key in required if not provided.get(key)]:
        raise LaunchError(f"missing {kind} location: {', '.join(missing)}")
    if unknown := [key for key in provided if key not in required]:
        raise LaunchError(f"the job has no {kind} called {', '.join(unknown)}")


def _validate_locations(
    spark: SparkSession,
    inputs: Mapping[str, Location],
    outputs: Mapping[str, str],
    progress: CheckpointConfig,
) -> None:
    if not progress.folder:
        raise LaunchError("missing progress location")
    for key, location in inputs.items():
        if not Folder(spark, location.path).exists():
            raise LaunchError(f"input {key} does not exist at {location.path}")
    write_paths = [path.rstrip("/") for path in (*outputs.values(), progress.folder)]
    read_paths = {location.path.rstrip("/") for location in inputs.values()}
    if len(set(write_paths) - read_paths) < len(write_paths):
        raise LaunchError("each output and the progress need a folder of their own")
