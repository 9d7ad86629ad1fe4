"""Tests for the generic operators, using handwritten rows and brute-force checks on random data."""

import random
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, upper

from rillway.operators.aggregates import deduplicate_keep_first
from rillway.operators.components import connected_components
from rillway.operators.interval import JoinWindow, interval_join
from rillway.operators.keyed import (
    branch,
    map_records,
    map_values,
    rekey,
    sender_time,
    with_event_time,
)
from rillway.operators.lookup import Lookup, DuplicateKeyError, as_of_join
from rillway.operators.nearby import NearbyMax, NearbySum, aggregate_nearby
from rillway.operators.running import Total, add_running_totals
from rillway.operators.sketches import (
    estimate_distinct,
    estimate_quantiles,
    find_heavy_hitters,
)
from rillway.operators.skew import RangeSplits, estimate_salt_buckets, salted_join
from rillway.operators.spans import merge_intervals
from rillway.records import PURCHASE, SALE
from tests.builders import purchase, make_record, make_df
from tests.compare import normalize_rows, collect_sorted_rows

KEYS = st.sampled_from(["hot", "hot", "hot", "Hot", "", None])
TIMESTAMPS = st.integers(-2, 60) | st.sampled_from([None, 2**63 - 1, 2**63 - 3])
EVENTS = st.lists(
    st.tuples(KEYS, TIMESTAMPS, st.integers(-9, 9)), min_size=25, max_size=60
)
JOIN_WINDOWS = st.builds(
    lambda before, span: JoinWindow(before, span - before),
    st.integers(-4, 7),
    st.integers(0, 9),
)
EVENT_SCHEMA = "seq long, key string, time long, value long"

quick_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def numbered(rows):
    return [(seq, *row) for seq, row in enumerate(rows)]


def find_join_matches(row, candidates, window):
    def is_joinable(event):
        return event[1] is not None and event[2] is not None and event[2] >= 0

    return [
        candidate
        for candidate in candidates
        if is_joinable(row) and is_joinable(candidate) and candidate[1] == row[1]
        if -window.before_ms <= candidate[2] - row[2] <= window.after_ms
    ]


class TestStatelessOperators:
    @pytest.fixture
    def sales(self, spark):
        amounts = [900.0, 5.0, 0.0, None]
        return make_df(
            spark,
            SALE.schema,
            [make_record(n, a, "hat", 7) for n, a in enumerate(amounts)],
        )

    def test_branch_routes_to_first_match_and_drops_unmatched_records(self, sales):
        predicates = {"large": col("amount") > 100, "any": col("amount") > 0}
        branches = branch(sales, predicates)
        assert collect_sorted_rows(branches["large"]) == [
            make_record(0, 900.0, "hat", 7)
        ]
        assert collect_sorted_rows(branches["any"]) == [make_record(1, 5.0, "hat", 7)]

    def test_map_values_preserves_envelope(self, sales):
        assert collect_sorted_rows(map_values(sales, upper("product")))[
            0
        ] == make_record(0, "HAT")

    def test_rekey_casts_key_to_string_and_is_idempotent(self, sales):
        rekeyed_df = rekey(sales, col("storeid"))
        assert collect_sorted_rows(rekeyed_df)[0] == make_record(
            0, 900.0, "hat", 7, key="7"
        )
        assert collect_sorted_rows(
            rekey(rekeyed_df, col("storeid"))
        ) == collect_sorted_rows(rekeyed_df)

    def test_map_records_can_swap_key_and_value(self, sales):
        swapped_df = map_records(
            sales, col("product"), col("record_key").alias("buyer")
        )
        assert collect_sorted_rows(swapped_df)[0] == make_record(0, "k", key="hat")

    def test_rejects_topic_without_event_time_rule(self, sales):
        with pytest.raises(ValueError, match="'sale'"):
            with_event_time(sales, "sale", {"song": sender_time()})


def test_deduplicate_matches_nulls_and_nans_and_keeps_first_record_unchanged(spark):
    amounts = {5: float("nan"), 2: float("nan"), 7: None, 8: None, 3: -0.0, 4: 0.0}
    purchases_df = make_df(
        spark, PURCHASE.schema, [purchase(seq, 0, a) for seq, a in amounts.items()]
    )
    deduplicated_df = deduplicate_keep_first(purchases_df).select(
        "seq", col("amount").cast("string")
    )
    assert collect_sorted_rows(deduplicated_df) == [(2, "NaN"), (3, "-0.0"), (7, None)]


@pytest.mark.usefixtures("either_scale")
class TestLookup:
    def test_splits_records_into_matched_and_unmatched(self, spark):
        lookup = Lookup(
            make_df(spark, "id int, city string", [(1, "Oslo"), (2, None)]), "id"
        )
        rows = numbered(zip([1] * 40 + [2, 3] + [None] * 20))
        records_df = make_df(spark, "seq long, id long", rows)
        assert collect_sorted_rows(lookup.known(records_df)) == rows[:41]
        assert collect_sorted_rows(lookup.unknown(records_df)) == rows[41:]
        assert collect_sorted_rows(lookup.enrich(records_df))[39:] == [
            (39, 1, "Oslo"),
            (40, 2, None),
        ]
        assert [row[-1] for row in collect_sorted_rows(lookup.attach(records_df))] == [
            True
        ] * 41 + [False] * 21

    def test_rejects_duplicate_key(self, spark):
        with pytest.raises(DuplicateKeyError, match="id 2"):
            Lookup(make_df(spark, "id long", [(1,), (2,), (2,)]), "id")

    def test_as_of_join_uses_latest_version_at_or_before_record_time(self, spark):
        rng = random.Random(3)
        versions = numbered(
            (rng.choice("aab"), rng.randrange(20), n) for n in range(30)
        )
        records = numbered(
            (rng.choice(["a", "b", "c", None]), n % 25 - 2) for n in range(90)
        )
        joined_df = as_of_join(
            make_df(spark, "seq long, key string, record_time timestamp", records),
            make_df(
                spark,
                "seq long, key string, record_time timestamp, value long",
                versions,
            ),
            "key",
            "version",
        )
        for seq, key, time, value in collect_sorted_rows(
            joined_df.withColumn("version", col("version.value"))
        ):
            candidates = [
                (t, n, v) for n, k, t, v in versions if k == key and t <= time
            ]
            assert (seq, key, time) == records.pop(0)
            assert value == (max(candidates)[2] if candidates else None)
        assert not records


@pytest.mark.usefixtures("at_scale")
class TestAgainstBruteForce:
    @quick_settings
    @given(EVENTS, EVENTS, JOIN_WINDOWS)
    def test_interval_join(self, spark, left, right, window):
        left, right = numbered(left), numbered(right)
        input_dfs = make_df(spark, EVENT_SCHEMA, left), make_df(
            spark, EVENT_SCHEMA, right
        )
        pairs_df = interval_join(*input_dfs, "key", "time", window, "other").select(
            "other.seq", "seq"
        )
        assert collect_sorted_rows(pairs_df) == [
            (a[0], b[0]) for a in left for b in find_join_matches(a, right, window)
        ]

    @quick_settings
    @given(EVENTS, EVENTS, JOIN_WINDOWS, JOIN_WINDOWS)
    def test_nearby_aggregates(self, spark, left, right, sum_window, max_window):
        left, right = numbered(left), numbered(right)
        input_dfs = make_df(spark, EVENT_SCHEMA, left), make_df(
            spark, EVENT_SCHEMA, right
        )
        aggregations = {
            "total": NearbySum("value", sum_window),
            "best": NearbyMax("value", max_window),
        }
        assert collect_sorted_rows(
            aggregate_nearby(*input_dfs, "key", "time", aggregations)
        ) == [
            (
                *row,
                sum(other[3] for other in find_join_matches(row, right, sum_window)),
                max(
                    (other[3] for other in find_join_matches(row, right, max_window)),
                    default=None,
                ),
            )
            for row in left
        ]

    @quick_settings
    @given(EVENTS, st.booleans())
    def test_running_totals(self, spark, rows, include_current):
        rows = numbered(rows)
        result_df = add_running_totals(
            make_df(spark, EVENT_SCHEMA, rows[::-1]),
            ["key"],
            ["seq"],
            {"total": Total.sum(col("value"))},
            opening=make_df(
                spark, "key string, total long", [("hot", 100), ("absent", 5)]
            ),
            include_current=include_current,
        )
        expected = []
        for row in rows:
            values = [
                other[3]
                for other in rows[: row[0] + include_current]
                if other[1] == row[1]
            ]
            values += [100] if row[1] == "hot" else []
            expected.append((*row, sum(values) if values else None))
        assert collect_sorted_rows(result_df) == expected

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, spark, how):
        left_df = make_df(
            spark,
            "a long, key string",
            numbered(zip([*"x" * 90, *"yyz", *[None] * 40])),
        )
        right_df = make_df(
            spark,
            "b long, key string",
            numbered(zip([*"y" * 90, *"x" * 30, "w", None])),
        )
        expected_df = left_df.join(right_df, "key", how)
        assert collect_sorted_rows(
            salted_join(left_df, right_df, ["key"], how)
        ) == collect_sorted_rows(expected_df)

    @quick_settings
    @given(
        st.lists(
            st.tuples(st.integers(-90, 90), st.integers(0, 15)),
            min_size=12,
            max_size=25,
        )
    )
    def test_merge_intervals(self, spark, starts_and_lengths):
        intervals = sorted(
            ("k", start, start + length, 1) for start, length in starts_and_lengths
        )
        expected = []
        for _, first, last, _ in intervals:
            if not expected or first - expected[-1][2] > 5:
                expected.append(["k", first, last, 0])
            expected[-1][2:] = max(expected[-1][2], last), expected[-1][3] + 1
        intervals_df = make_df(
            spark, "key string, first long, last long, n long", intervals
        )
        assert collect_sorted_rows(
            merge_intervals(intervals_df, "key", "first", "last", 5)
        ) == normalize_rows(expected)

    def test_connected_components_handles_long_chains_hubs_and_cycles(self, spark):
        chain = random.Random(5).sample(range(100), 100)
        edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 199))]
        edges += [(201, 202), (202, 200), (200, 201), (300, 300)]
        components_df = connected_components(
            make_df(spark, "a long, b long", edges), "a", "b"
        )
        assert collect_sorted_rows(components_df) == [
            (n, n // 100 * 100) for n in range(203) if n % 100
        ]


class TestHotKeySplitting:
    ROWS = 300_000

    @pytest.fixture
    def skewed(self, spark):
        """Return a DataFrame in which a third of the rows share the same key and time."""
        return spark.range(self.ROWS).selectExpr(
            "id * id AS seq",
            "IF(id % 3 = 0, -1, id) AS key",
            "IF(id % 3 = 0, 0, id) AS time",
        )

    def largest_group(self, df, bucket_col):
        return df.groupBy("key", bucket_col).count().agg(F.max("count")).first()[0]

    def test_splits_hot_key_into_salt_buckets(self, skewed):
        (salt_buckets,) = estimate_salt_buckets([skewed], ["key"])
        assert len(salt_buckets.by_hash) == 1
        assert self.largest_group(skewed, salt_buckets.pick(["seq"])) < self.ROWS / 30

    def test_splits_hot_key_into_ordered_ranges(self, skewed):
        bucketed_df = RangeSplits.measure(skewed, ["key"], ["time", "seq"]).number(
            skewed, "slice"
        )
        assert self.largest_group(bucketed_df, "slice") < self.ROWS / 30

    def test_splitting_preserves_global_running_total(self, skewed):
        result_df = add_running_totals(
            skewed, [], ["seq"], {"total": Total.sum(col("key"))}
        )
        keys, totals = zip(
            *(row[1:] for row in collect_sorted_rows(result_df.drop("time")))
        )
        assert totals == tuple(accumulate(keys))


class TestSketchesInEstimationMode:
    def test_heavy_hitters(self, spark):
        key_expr = "CASE WHEN id < 2500 THEN 'in' WHEN id < 4499 THEN 'out' WHEN id < 90000 THEN '' END"
        ids_df = spark.range(500_000, numPartitions=70)
        keys_df = ids_df.selectExpr(f"coalesce({key_expr}, string(id)) AS key")
        estimates = dict(
            collect_sorted_rows(
                find_heavy_hitters(keys_df, "key", share=0.0045, error=0.0004)
            )
        )
        assert estimates == pytest.approx({"": 85_501, "in": 2_500}, abs=200)

    def test_distinct_counts(self, spark):
        duplicated_values = expr("string(id div 2)")
        estimate = (
            spark.range(400_000).agg(estimate_distinct(duplicated_values)).first()[0]
        )
        assert estimate == pytest.approx(200_000, rel=0.03)

    def test_quantiles_of_values_exceeding_double_precision(self, spark):
        df = spark.range(1_000_000).selectExpr(
            "'k' AS key", f"{2**62} + 7 * id AS value"
        )
        for _, permille, value in collect_sorted_rows(
            estimate_quantiles(df, "key", "value", [500, 999])
        ):
            rank, remainder = divmod(value - 2**62, 7)
            assert remainder == 0
            assert rank == pytest.approx(1_000 * permille, abs=500)


@pytest.mark.parametrize(
    "payload", ["map(1, id)", "array(struct(map(1, id)))", "parse_json('1')"]
)
def test_salted_join_supports_unhashable_columns(spark, at_scale, payload):
    df = spark.range(200).selectExpr("'hot' AS key", "id", f"{payload} AS payload")
    joined_df = salted_join(
        df, spark.sql("SELECT 'hot' AS key, 1 AS found"), ["key"], "left"
    )
    assert collect_sorted_rows(joined_df.select("id", "found")) == [
        (row_id, 1) for row_id in range(200)
    ]
