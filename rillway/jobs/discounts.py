"""Jobs that join the coupon and purchase logs.

The streaming jobs keep join state as described in ``rillway.streaming.retained`` and process each
micro-batch with the batch operators, so skewed product keys are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillway.functions.clock import DAY_MS, HOUR_MS
from rillway.operators.aggregates import sum_by_key
from rillway.operators.interval import JoinWindow
from rillway.operators.keyed import merge_topics
from rillway.plans import discounts as plans
from rillway.plans.discounts import EVENT_TIME_COL, PRODUCT_COL
from rillway.records import COUPON, PURCHASE
from rillway.session import run_in_parallel, materialize
from rillway.sources.stored import StoredTable, read_output
from rillway.sources.upserts import UpsertTable
from rillway.streaming.replay import LandingFolder
from rillway.streaming.retained import (
    END_OF_INPUT,
    RETENTION_TIME_COL,
    RetainedBatch,
    RetainedRecords,
    RetentionPolicy,
    read_late_records,
)
from rillway.streaming.runner import CheckpointConfig, link_previous_run, start_batches

_TOPICS = (COUPON.topic, PURCHASE.topic)


@dataclass(frozen=True)
class DiscountTerms:
    """Join window, retention and lateness settings for matching coupons to purchases.

    A record whose send time and event time differ by more than ``retention_ms`` is skipped and
    counted; the live join instead matches records sent within ``retention_ms`` of each other. A
    record is late if it is more than ``disorder_ms`` out of order by send time, or if its stream
    lags the other by more than ``max_lag_ms``. ``time_rules`` sets the event-time source for each
    topic; see ``plans.event_ms``.
    """

    window: JoinWindow = plans.SYMMETRIC_WINDOW
    retention_ms: int = plans.RETENTION_MS
    disorder_ms: int = HOUR_MS
    max_lag_ms: int = 7 * DAY_MS
    time_rules: Mapping[str, str] = field(default_factory=plans.PAYLOAD_TIME_RULES.copy)

    def __post_init__(self) -> None:
        plans.validate_time_rules(self.time_rules)

    @property
    def lateness_ms(self) -> int:
        """Allowed lateness. Retention counts twice because event time can lead or lag send time."""
        return 2 * self.retention_ms + self.disorder_ms

    def event_ms(self) -> Column:
        """Return each row's event time, using the time rule for its ``topic``."""
        topic_times = [
            (topic, plans.event_ms(topic, self.time_rules)) for topic in _TOPICS
        ]
        return coalesce(
            *(
                when(col("topic") == topic, event_time)
                for topic, event_time in topic_times
            )
        )


DEFAULT_TERMS = DiscountTerms()


def start_discounts(
    coupons: DataFrame,
    purchases: DataFrame,
    output: str,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> StreamingQuery:
    """Append a discounted purchase to ``output`` for every matching coupon and purchase.

    A match is emitted in the micro-batch where its second record arrives, however late that is.
    """
    join_state = _create_join_state(
        coupons.sparkSession, progress, terms, terms.lateness_ms, terms.max_lag_ms
    )
    sink = StoredTable(coupons.sparkSession, output)
    join_fn = partial(
        plans.discounted_purchases, window=terms.window, time_rules=terms.time_rules
    )

    def append_discounts(batch_df: DataFrame, batch_id: int) -> None:
        batch_state = join_state.admit(batch_df, batch_id)
        sink.append(
            _match_incrementally(batch_state, terms.window.reach_ms, join_fn), batch_id
        )

    return start_batches(
        _merge_with_event_time(coupons, purchases, terms),
        append_discounts,
        [sink],
        progress,
    )


def start_discount_costs(
    coupons: DataFrame,
    purchases: DataFrame,
    table: str,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> StreamingQuery:
    """Maintain discount costs per product and day in ``table``; see ``read_discount_costs``."""
    join_state = _create_join_state(
        coupons.sparkSession, progress, terms, terms.lateness_ms, terms.max_lag_ms
    )
    costs_table = _discount_costs_table(coupons.sparkSession, table)
    compute_costs = partial(
        plans.discount_costs, window=terms.window, time_rules=terms.time_rules
    )

    def upsert_costs(batch_df: DataFrame, batch_id: int) -> None:
        costs_table.upsert(
            _match_incrementally(
                join_state.admit(batch_df, batch_id),
                terms.window.reach_ms,
                compute_costs,
            ),
            batch_id,
        )

    stream = _merge_with_event_time(coupons, purchases, terms).drop(
        "record_key", "productdescription"
    )
    return start_batches(stream, upsert_costs, [costs_table], progress)


def read_discount_costs(spark: SparkSession, table: str) -> DataFrame:
    """Read the running discount count and cost per product and day."""
    return _discount_costs_table(spark, table).read()


def start_full_price(
    coupons: DataFrame,
    purchases: DataFrame,
    output: str,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
    final: bool = False,
) -> StreamingQuery:
    """Append each purchase with no matching coupon once the watermark passes its join window.

    The job waits indefinitely for the slower stream. ``final`` marks the inputs as complete and
    flushes pending purchases. Rows are never retracted; if coupons can arrive late, see
    ``find_refundable_purchases`` or increase ``disorder_ms``.
    """
    spark = coupons.sparkSession
    reach_ms = terms.window.reach_ms
    join_state = _create_join_state(spark, progress, terms, terms.lateness_ms)
    sink = StoredTable(spark, output)

    def append_unmatched(batch_df: DataFrame, batch_id: int) -> None:
        batch_state = join_state.admit(batch_df, batch_id)
        start_ms = batch_state.old_horizon_ms - reach_ms
        end_ms = batch_state.horizon_ms - reach_ms
        ready_purchases = batch_state.stored(PURCHASE.topic, [(start_ms, end_ms - 1)])
        ready_purchases = ready_purchases.union(
            batch_state.new(PURCHASE.topic).filter(col(RETENTION_TIME_COL) < start_ms)
        )
        late_spans = [
            span
            for span in batch_state.spans(PURCHASE.topic, reach_ms)
            if span[0] < start_ms
        ]
        candidate_coupons = batch_state.stored(
            COUPON.topic, [*late_spans, (start_ms - reach_ms, end_ms + reach_ms)]
        )
        with_counts = plans.with_coupon_count(
            candidate_coupons, ready_purchases, terms.window, terms.time_rules
        )
        sink.append(
            with_counts.filter("coupon_count = 0").select(*purchases.columns), batch_id
        )

    end_marker_source = LandingFolder(
        spark, progress.path(END_OF_INPUT), StructType().add("topic", "string")
    )
    stream = _merge_with_event_time(coupons, purchases, terms).unionByName(
        end_marker_source.stream(), allowMissingColumns=True
    )
    start_query = partial(start_batches, stream, append_unmatched, [sink])
    if not final:
        return start_query(progress)
    # Drain the backlog first, or the end-of-input marker would be processed before pending input.
    backlog_query = start_query(replace(progress, every=None))
    backlog_query.awaitTermination()
    end_marker_source.deliver(
        spark.range(1, numPartitions=1).select(lit(END_OF_INPUT).alias("topic"))
    )
    return link_previous_run(backlog_query, start_query(progress))


def find_refundable_purchases(
    spark: SparkSession,
    output: str,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Return the ``start_full_price`` output rows that match a late coupon and need a refund."""
    late_coupons = read_late_records(spark, progress).filter(
        col("topic") == COUPON.topic
    )
    full_price_purchases = read_output(spark, output)
    with_counts = plans.with_coupon_count(
        late_coupons, full_price_purchases, terms.window, terms.time_rules
    )
    return with_counts.filter("coupon_count > 0")


def start_live_discounts(
    coupons: DataFrame,
    purchases: DataFrame,
    output: str,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> StreamingQuery:
    """Discount purchases on streams that advance at different rates, joining against retained state.

    No valid record is skipped. Retention is based on send time, so two records can match if they
    were sent within the retention period of each other, regardless of each stream's rate.
    """
    join_batch = make_incremental_join(coupons.sparkSession, progress, terms)
    sink = StoredTable(coupons.sparkSession, output)

    def append_discounts(batch_df: DataFrame, batch_id: int) -> None:
        sink.append(join_batch(batch_df, batch_id), batch_id)

    return start_batches(
        _merge_inputs(coupons, purchases), append_discounts, [sink], progress
    )


def make_incremental_join(
    spark: SparkSession,
    progress: CheckpointConfig,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a function that maps a coupon and purchase micro-batch and its id to new discounts."""
    join_state = _create_join_state(
        spark, progress, terms, terms.retention_ms, terms.max_lag_ms
    )
    columns = ["topic", "seq", "record_time", *{**COUPON.fields, **PURCHASE.fields}]
    retention_time = when(
        plans.has_product_and_time(EVENT_TIME_COL), unix_millis("record_time")
    ).alias(RETENTION_TIME_COL)

    def join_fn(coupons: DataFrame, purchases: DataFrame) -> DataFrame:
        return plans.discounted_purchases(
            coupons,
            purchases,
            terms.window,
            terms.time_rules,
            sent_within_ms=terms.retention_ms,
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        with_retention_time = batch_df.withColumn(
            EVENT_TIME_COL, terms.event_ms()
        ).select(*columns, retention_time)
        return _match_incrementally(
            join_state.admit(with_retention_time, batch_id, batch_df.is_cached),
            terms.retention_ms,
            join_fn,
        )

    return join_batch


def backfill_discounts(
    coupons: DataFrame,
    purchases: DataFrame,
    output: str,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> None:
    """Rebuild the discounted purchases from the stored logs, including all late records."""
    discounts = plans.discounted_purchases(
        coupons, purchases, terms.window, terms.time_rules
    )
    StoredTable(coupons.sparkSession, output).replace(discounts)


def repair_late_discounts(
    coupons: DataFrame,
    purchases: DataFrame,
    output: str,
    terms: DiscountTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Backfill the matches that ``start_discounts`` missed because it skipped a record.

    Run this after the streaming job has stopped. Returns all missed matches, but does not
    reinsert those added by an earlier repair.
    """
    late_discounts = plans.find_late_discounts(
        coupons, purchases, terms.window, terms.retention_ms, terms.time_rules
    )
    missed_discounts = materialize(late_discounts, "late-discounts")
    sink = StoredTable(coupons.sparkSession, output)
    sink.add_missing(missed_discounts.drop("late_side"), ["coupon_seq", "purchase_seq"])
    return missed_discounts


def _merge_inputs(coupons: DataFrame, purchases: DataFrame) -> DataFrame:
    return merge_topics(dict(zip(_TOPICS, (coupons, purchases))))


def _merge_with_event_time(
    coupons: DataFrame, purchases: DataFrame, terms: DiscountTerms
) -> DataFrame:
    """Union both streams and set the retention time to the event time, or null for rows to skip."""
    with_event_time = _merge_inputs(coupons, purchases).withColumn(
        EVENT_TIME_COL, terms.event_ms()
    )
    retention_time = when(
        plans.is_on_time(terms.retention_ms, EVENT_TIME_COL), col(EVENT_TIME_COL)
    )
    return with_event_time.withColumn(RETENTION_TIME_COL, retention_time).drop(
        EVENT_TIME_COL
    )


def _create_join_state(
    spark: SparkSession,
    progress: CheckpointConfig,
    terms: DiscountTerms,
    retention_ms: int,
    max_lag_ms: int | None = None,
) -> RetainedRecords:
    progress.require(spark, "window", str(terms.window))
    progress.require(
        spark, "time rules", ", ".join(terms.time_rules[topic] for topic in _TOPICS)
    )
    return RetainedRecords(
        spark, progress, _TOPICS, RetentionPolicy(retention_ms, max_lag_ms)
    )


def _match_incrementally(
    batch_state: RetainedBatch,
    reach_ms: int,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn`` so each coupon-purchase pair with a new record is processed exactly once."""
    coupon_topic, purchase_topic = _TOPICS
    all_purchases = batch_state.stored(
        purchase_topic, batch_state.spans(coupon_topic, reach_ms)
    )
    old_coupons = batch_state.stored(
        coupon_topic, batch_state.spans(purchase_topic, reach_ms), with_new=False
    )
    join_inputs = [
        (batch_state.new(coupon_topic), all_purchases),
        (old_coupons, batch_state.new(purchase_topic)),
    ]
    return DataFrame.union(*run_in_parallel(lambda dfs: join_fn(*dfs), join_inputs))


def _discount_costs_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, lambda df: sum_by_key(df, [PRODUCT_COL, "purchase_day"])
    )
