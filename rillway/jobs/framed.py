"""Jobs whose input, and most output, is in wire format (see ``rillway.operators.wire``).

Rows with the same topic and ``seq`` are duplicate deliveries and are processed once. Records that
cannot be processed are quarantined with their raw payload and a ``status`` giving the reason. A
quarantine is itself an archive, so it can be backfilled once a missing schema has been registered.

Streaming jobs snapshot the schemas and stores at startup. A batch left incomplete by an earlier
run is retried with that run's snapshots. Each streaming output is a folder or a ``Topic``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillway.jobs.discounts import DEFAULT_TERMS, DiscountTerms, make_incremental_join
from rillway.operators.keyed import map_records, map_values
from rillway.operators.lookup import FOUND, Lookup
from rillway.operators.wire import OK, Decoder, encode_frame, encode_long
from rillway.plans.clients import vip_clients
from rillway.plans.discounts import discounted_purchases
from rillway.plans.sales import store_lookup
from rillway.plans.songs import artist_changelog, select_plays, song_count_totals
from rillway.records import (
    ARCHIVE_SCHEMA,
    CLIENT,
    COUPON,
    ENVELOPE_FIELDS,
    FIELD_ALIASES,
    INPUT_TYPES,
    PURCHASE,
    SALE,
    SALE_AND_STORE,
    SONG,
    RecordType,
)
from rillway.session import cached, run_in_parallel, materialize
from rillway.sources.broker import Topic, TopicOutput
from rillway.sources.stored import StoredTable, replace_outputs
from rillway.streaming.lookups import PinnedTable
from rillway.streaming.runner import CheckpointConfig, start_batches
from rillway.streaming.seen import DeduplicationStore
from rillway.streaming.state import RunningTotalsState

# Default schema registry IDs used to encode output records.
CLIENT_SCHEMA_ID = 1
SALE_AND_STORE_SCHEMA_ID = 3
PURCHASE_SCHEMA_ID = 5

_POSITION_SCHEMA = StructType([ARCHIVE_SCHEMA["topic"], ARCHIVE_SCHEMA["seq"]])

_QUARANTINE = "quarantine"
_FIELDS = {
    name: record_type.schema[name]
    for record_type in INPUT_TYPES
    for name in record_type.fields
}
_DECODED_SCHEMA = (
    StructType([*ARCHIVE_SCHEMA, *_FIELDS.values()])
    .add("status", "string")
    .add("table", "string")
)

# Maps each output to the DataFrame to write to it.
_Outputs = Mapping[str | Topic, DataFrame]


def decode_archive(
    archive: DataFrame,
    schemas: DataFrame,
    output: str,
    aliases: Mapping[str, str] = FIELD_ALIASES,
) -> None:
    """Write a typed table per known topic and a quarantine in one pass, partitioned by ``table``."""
    decoded = _deduplicate_and_decode(archive, Decoder(schemas, INPUT_TYPES, aliases))
    partition_col = when(col("status") == OK, col("topic")).otherwise(_QUARANTINE)
    output_table = StoredTable(archive.sparkSession, output)
    output_table.replace(
        decoded.withColumn("table", partition_col), partition_by=["table"]
    )


def read_decoded(
    spark: SparkSession, output: str, record_type: RecordType
) -> DataFrame:
    """Read the typed table that ``decode_archive`` wrote for one topic."""
    df = StoredTable(spark, output, _DECODED_SCHEMA).read()
    return df.filter(col("table") == record_type.topic).select(
        *record_type.schema.names
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the records ``decode_archive`` failed to decode, with their payload and ``status``."""
    df = StoredTable(spark, output, _DECODED_SCHEMA).read()
    return _select_quarantined(df.filter(col("table") == _QUARANTINE))


def read_decoded_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the full output of ``decode_archive`` as one table with the fields of every topic."""
    df = StoredTable(spark, output, _DECODED_SCHEMA).read()
    return df.select("topic", *ENVELOPE_FIELDS, "status", *_FIELDS)


def start_framed_vip_filter(
    archive: DataFrame,
    schemas: DataFrame,
    output: str,
    quarantine: str,
    progress: CheckpointConfig,
    schema_id: int = CLIENT_SCHEMA_ID,
) -> StreamingQuery:
    """Decode a stream of client records and append the VIP clients, re-encoded in wire format."""

    def route(decoded: DataFrame, batch_id: int) -> _Outputs:
        vips = _encode_records(vip_clients(decoded), CLIENT, schema_id)
        return {output: vips, quarantine: _select_quarantined(decoded)}

    return _start_decoding_stream(
        archive, schemas, [CLIENT], route, [output, quarantine], progress
    )


def start_framed_enrichment(
    archive: DataFrame,
    schemas: DataFrame,
    stores: DataFrame,
    enriched: str,
    errors: str,
    quarantine: str,
    progress: CheckpointConfig,
    schema_id: int = SALE_AND_STORE_SCHEMA_ID,
) -> StreamingQuery:
    """Decode and enrich a stream of sales; those with an unknown store go to ``errors`` unchanged.

    The output schema requires address and city, so a sale whose store lacks either is quarantined.
    """
    lookup = PinnedTable(stores, store_lookup, progress.path("stores"))
    is_matched = col(FOUND)
    status = coalesce(
        when(is_matched & ~SALE_AND_STORE.is_complete(), "incomplete_store"), "status"
    )

    def route(decoded: DataFrame, batch_id: int) -> _Outputs:
        with_status = decoded.withColumn("status", status)
        valid = with_status.filter(col("status") == OK)
        return {
            enriched: _encode_records(
                valid.filter(is_matched), SALE_AND_STORE, schema_id
            ),
            errors: map_values(valid.filter(~is_matched), "payload"),
            quarantine: _select_quarantined(with_status),
        }

    return _start_decoding_stream(
        archive,
        schemas,
        [SALE],
        route,
        [enriched, errors, quarantine],
        progress,
        lookup,
    )


def start_framed_discounts(
    archive: DataFrame,
    schemas: DataFrame,
    output: str,
    quarantine: str,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
    schema_id: int = PURCHASE_SCHEMA_ID,
) -> StreamingQuery:
    """Decode a stream of coupons and purchases and append discounted purchases in wire format.

    Two records join if they were sent within the retention period of each other, regardless of
    arrival time.
    """
    incremental_join = make_incremental_join(archive.sparkSession, progress, terms)

    def route(decoded: DataFrame, batch_id: int) -> _Outputs:
        discounts = _encode_discounts(incremental_join(decoded, batch_id), schema_id)
        return {output: discounts, quarantine: _select_quarantined(decoded)}

    return _start_decoding_stream(
        archive, schemas, [COUPON, PURCHASE], route, [output, quarantine], progress
    )


def start_framed_artist_counts(
    archive: DataFrame,
    schemas: DataFrame,
    output: str,
    quarantine: str,
    progress: CheckpointConfig,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Decode a stream of songs and append each running count as an 8-byte long keyed by artist.

    Use ``by_arrival`` for a multi-partition topic, whose offsets have no global ordering.
    """
    spark = archive.sparkSession
    state_path = progress.path("totals")
    state = RunningTotalsState(
        spark, state_path, ["artist"], song_count_totals(), by_arrival
    )

    def route(decoded: DataFrame, batch_id: int) -> _Outputs:
        updates = _encode_counts(state.advance(select_plays(decoded), batch_id))
        return {output: updates, quarantine: _select_quarantined(decoded)}

    return _start_decoding_stream(
        archive, schemas, [SONG], route, [output, quarantine], progress
    )


def backfill_framed_discounts(
    archive: DataFrame,
    schemas: DataFrame,
    output: str,
    quarantine: str,
    schema_id: int = PURCHASE_SCHEMA_ID,
) -> None:
    """Join the archived coupons and purchases and write discounted purchases in wire format."""
    decoded = _decode_all(
        archive.filter(_matches_record_types([COUPON, PURCHASE])),
        schemas,
        [COUPON, PURCHASE],
    )
    pairs = discounted_purchases(
        _select_record_type(decoded, COUPON), _select_record_type(decoded, PURCHASE)
    )
    discounts = _encode_discounts(pairs, schema_id)
    replace_outputs({output: discounts, quarantine: _select_quarantined(decoded)})


def backfill_framed_artist_counts(
    archive: DataFrame, schemas: DataFrame, output: str, quarantine: str
) -> None:
    """Write the running count after each archived song as an 8-byte long keyed by artist."""
    decoded = _decode_all(
        archive.filter(_matches_record_types([SONG])), schemas, [SONG]
    )
    updates = _encode_counts(artist_changelog(decoded))
    replace_outputs({output: updates, quarantine: _select_quarantined(decoded)})


def _start_decoding_stream(
    archive: DataFrame,
    schemas: DataFrame,
    record_types: Sequence[RecordType],
    route: Callable[[DataFrame, int], _Outputs],
    outputs: Sequence[str | Topic],
    progress: CheckpointConfig,
    lookup: PinnedTable[Lookup] | None = None,
) -> StreamingQuery:
    """Decode each batch's new records once, join any ``lookup``, and append the routed outputs."""
    spark = archive.sparkSession
    make_decoder = partial(Decoder, record_types=record_types)
    decoder = PinnedTable(schemas, make_decoder, progress.path("schemas"))
    dedup_store = DeduplicationStore(
        spark, progress.path("seen"), _POSITION_SCHEMA, _POSITION_SCHEMA.names, "seq"
    )
    sinks = {
        output: (
            TopicOutput(spark, output, progress.path("sent"))
            if isinstance(output, Topic)
            else StoredTable(spark, output)
        )
        for output in outputs
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Offsets are written first, so if they are missing the batch has produced no output yet.
        is_retry = dedup_store.has_batch(batch_id)
        batch_lookup = lookup.for_batch(is_retry) if lookup else None
        new_records = dedup_store.unseen(batch.distinct(), batch_id)
        with cached(decoder.for_batch(is_retry).decode(new_records)) as decoded:
            dedup_store.append(decoded.select(*_POSITION_SCHEMA.names), batch_id)
            routed = route(
                batch_lookup.attach(decoded) if batch_lookup else decoded, batch_id
            )
            run_in_parallel(
                lambda output: sinks[output].append(routed[output], batch_id), routed
            )

    records = archive.filter(_matches_record_types(record_types))
    return start_batches(records, process_batch, list(sinks.values()), progress)


def _decode_all(
    records: DataFrame, schemas: DataFrame, record_types: Sequence[RecordType]
) -> DataFrame:
    """Deduplicate, decode and materialize the records so downstream reads do not decode again."""
    return materialize(
        _deduplicate_and_decode(records, Decoder(schemas, record_types)), "decoded"
    )


def _deduplicate_and_decode(records: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode each distinct record, keeping the raw payload only for failures."""
    decoded = decoder.decode(records.select(*ARCHIVE_SCHEMA.names).distinct())
    return decoded.withColumn("payload", when(col("status") != OK, col("payload")))


def _matches_record_types(record_types: Sequence[RecordType]) -> Column:
    return col("topic").isin([record_type.topic for record_type in record_types])


def _select_record_type(decoded: DataFrame, record_type: RecordType) -> DataFrame:
    condition = _matches_record_types([record_type]) & (col("status") == OK)
    return decoded.filter(condition).select(*record_type.schema.names)


def _encode_discounts(pairs: DataFrame, schema_id: int) -> DataFrame:
    payload = encode_frame(PURCHASE, schema_id).alias("payload")
    return pairs.select("coupon_seq", "purchase_seq", "record_key", payload)


def _encode_counts(changelog: DataFrame) -> DataFrame:
    payload = encode_long(col("song_count")).alias("payload")
    return map_records(changelog, col("artist"), payload).select(
        "seq", "record_key", "payload"
    )


def _encode_records(
    records: DataFrame, record_type: RecordType, schema_id: int
) -> DataFrame:
    return map_values(records, encode_frame(record_type, schema_id).alias("payload"))


def _select_quarantined(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("status") != OK).select(*ARCHIVE_SCHEMA.names, "status")
