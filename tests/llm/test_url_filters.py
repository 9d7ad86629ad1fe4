"""Test the temporal join of URL rules against a per-capture replay. All hosts are synthetic."""

import random
from urllib.parse import urlsplit

from pyspark.sql.functions import timestamp_micros

from rillway.llm.url_filters import ACTIONS, apply_url_rules, validity_intervals
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    max_partition_size,
    with_conflicting_columns,
)

HOSTS = ["test", "a.test", "b.test", "www.a.test", "x.www.a.test", "xa.test"]
PATHS = ["", "/docs", "/docs/old", "/docsx", "/Docs"]


def make_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, effective_at long, expires_at long"
    timestamp_columns = {
        name: timestamp_micros(name) for name in ("effective_at", "expires_at")
    }
    return spark.createDataFrame(rows, schema).withColumns(timestamp_columns)


def make_captures_df(spark, rows):
    captures = spark.createDataFrame(rows, "url string, fetched_at long")
    return captures.withColumn("fetched_at", timestamp_micros("fetched_at"))


def reference_verdict(entries, url, fetched_at):
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 2**62)
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    parsed_url, matching_rules = urlsplit(url), []
    for name, pattern, action, _, expires_at in latest_entries.values():
        rule = urlsplit(f"//{pattern}")
        if (
            action != "remove"
            and fetched_at < (expires_at or 2**62)
            and f".{parsed_url.hostname}".endswith(f".{rule.hostname}")
            and f"{parsed_url.path}/".startswith(f"{rule.path}/")
        ):
            matching_rules.append(
                (len(rule.hostname), len(rule.path), action == "block", name, pattern)
            )
    return max(matching_rules)[2:] if matching_rules else (False, None, None)


def test_verdicts_match_reference_replay(spark, either_scale):
    rng = random.Random(1)
    # Timestamps from microseconds to decades apart, before and after the Unix epoch.
    timestamps = [
        (-1) ** n * rng.randint(1, 10 ** rng.randint(1, 15)) for n in range(40)
    ]
    entries = [
        (
            rng.choice(["ads", "malware"]),
            rng.choice(HOSTS) + rng.choice(PATHS[:3]),
            rng.choice(ACTIONS),
            rng.choice(timestamps),
            rng.choice([None, rng.choice(timestamps)]),
        )
        for _ in range(400)
    ]
    captures = [
        (
            f"https://{rng.choice(HOSTS)}{rng.choice(PATHS)}",
            rng.choice(timestamps) + rng.randint(-1, 1),
        )
        for _ in range(1500)
    ]
    expected = [
        (*capture, *reference_verdict(entries, *capture)) for capture in captures
    ]
    result = apply_url_rules(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    assert collect_sorted_rows(result.drop("valid_from", "valid_to")) == normalize_rows(
        expected
    )
    assert 300 < sum(row[2] for row in expected) < 1200


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("l", "a.test", "block", 10, None),
        ("l", "a.test", "block", 10, None),
        ("l", "HTTP://A.test./", "remove", 20, None),
        ("l", "a.test", "block", 30, 35),
        ("l", "a.test", "allow", 30, None),
        ("l", "a.test", "block", 40, 40),
        (None, "a.test", "allow", 50, None),
        ("l", None, "block", 1, None),
        ("l", "", "block", 1, None),
        ("l", "a.test", None, 12, None),
        ("l", "a.test", "shrug", 13, None),
        ("l", "a.test", "block", None, None),
    ]
    intervals = validity_intervals(
        with_conflicting_columns(make_entries_df(spark, entries), "valid_to change")
    )
    assert collect_sorted_rows(
        intervals.select("list_name", "action", "valid_from", "valid_to")
    ) == [
        (None, "allow", 50, None),
        ("l", "block", 10, 20),
        ("l", "block", 30, 35),
    ]


def test_edge_case_urls_and_conflicting_columns(spark):
    blocklist = [("l", pattern, "block", 0, None) for pattern in ("a.test", "[::1]")]
    entries = make_entries_df(spark, blocklist).drop("expires_at")
    blocked = [
        "HTTPS://user:pw@WWW.A.TEST.:8080/x?q=1#f",
        " a.test",
        "a.test",
        "a.test",
    ]
    blocked += ["http://[::1]:80/", f"http://{'x.' * 50_000}a.test{'/y' * 50_000}"]
    allowed = [
        None,
        "",
        "://",
        "http://a.test@b.test/",
        "http://b.test/?u=http://a.test",
        "a.testx",
    ]
    expected = [(url, 5, url in blocked) for url in blocked + allowed] + [
        ("a.test", None, False)
    ]
    column_names = "fetch row rule cell labels"
    captures = with_conflicting_columns(
        make_captures_df(spark, [row[:2] for row in expected]),
        f"{column_names} pattern",
    )
    result = apply_url_rules(captures, entries)
    assert collect_sorted_rows(
        result.select("url", "fetched_at", "blocked")
    ) == normalize_rows(expected)
    assert_conflicting_columns_preserved(result, column_names)


def test_empty_inputs(spark):
    entries = make_entries_df(spark, [("l", "a.test", "block", 0, None)])
    assert apply_url_rules(make_captures_df(spark, []), entries).isEmpty()
    result = apply_url_rules(
        make_captures_df(spark, [("a.test", 1)]), make_entries_df(spark, [])
    )
    assert collect_sorted_rows(result) == [("a.test", 1, False, None, None, None, None)]


def test_duplicate_captures_are_split_across_partitions(spark, at_scale):
    columns = ("'http://a.test/' AS url", "timestamp_micros(5) AS fetched_at")
    captures = with_conflicting_columns(
        spark.range(0, 1200, 1, 12).selectExpr(*columns), "origin fetch"
    )
    result = apply_url_rules(
        captures, make_entries_df(spark, [("abuse", "a.test", "block", 0, None)])
    )
    assert result.filter("blocked").count() == 1200
    assert max_partition_size(result) <= 600
    assert_conflicting_columns_preserved(result, "origin fetch")
