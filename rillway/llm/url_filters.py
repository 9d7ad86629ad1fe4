"""Match captured URLs against the blocklist and allowlist rules in effect at fetch time.

Each list is a changelog whose entries are valid until the next entry for the same pattern. The
as-of join between captures and these intervals is implemented as an equi-join. Each interval is
assigned to time buckets (cells) slightly longer than itself, so it spans at most two, and each
capture probes its own cell at every cell size its pattern uses. A capture is therefore compared
with few intervals regardless of the pattern's history, and a hot host's captures are never sorted
or shuffled into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    unix_micros,
)

from rillway.llm.identical_rows import partition_salt
from rillway.operators.lookup import Lookup
from rillway.operators.running import Total, add_running_totals
from rillway.operators.skew import salted_join
from rillway.session import materialize
from rillway.sources.scratch import scratch

# Ordered from least to most strict. The strictest action wins ties.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

# Optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_REGEX = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_CELL_GROWTH_BITS = 4
_END_OF_TIME = 2**62


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into rules valid from ``valid_from`` until ``valid_to``.

    Each entry has a ``list_name``, a ``pattern`` (a host with an optional path), one of the
    ``ACTIONS``, ``effective_at`` and, optionally, ``expires_at``. A rule ends when it expires or is
    superseded by the list's next entry for the pattern; a null ``valid_to`` means open-ended. Ties
    on timestamp go to the strictest action, then the latest expiry, so duplicates have no effect.
    Entries without a host, a timestamp or a known action are ignored.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    labels, segments = _parse_url(col("pattern"))
    changes = (
        entries.select(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            size(labels).alias("n_labels"),
            size(segments).alias("n_segments"),
            col("effective_at").cast("timestamp").alias("valid_from"),
            struct(
                array_position(lit(list(ACTIONS)), col("action")).alias("strictness"),
                expires_at.isNull().alias("is_open_ended"),
                expires_at.cast("timestamp").alias("expires_at"),
                "action",
            ).alias("change"),
        )
        .filter("n_labels > 0 AND valid_from IS NOT NULL AND change.strictness > 0")
        .groupBy("list_name", "pattern", "n_labels", "n_segments", "valid_from")
        .agg(F.max("change").alias("change"))
    )
    # In newest-first order, the running minimum timestamp is the next change. Unlike ``lead``,
    # this splits a pattern with a very long history across tasks.
    with_next_change = add_running_totals(
        changes.withColumn("age", -unix_micros("valid_from")),
        ["list_name", "pattern"],
        ["age"],
        {"next_change": Total.least(col("valid_from"))},
        include_current=False,
    )
    valid_to = least("change.expires_at", "next_change")
    return (
        with_next_change.withColumns(
            {"valid_to": valid_to, "action": col("change.action")}
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
        .drop("change", "age", "next_change")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching rule to each capture (``url``, ``fetched_at``).

    A pattern matches its host and subdomains, and matches paths by whole-segment prefix. Scheme,
    user, port, query and host case are ignored. Among the rules valid at fetch time (start
    inclusive, end exclusive), the longest host takes precedence, then the longest path. Block
    rules win any remaining tie.

    Captures with no matching rule, or with a null or empty URL or timestamp, are not blocked and
    have null rule columns. URLs may be any length. All rows are returned, including duplicates.
    Existing ``VERDICT_COLUMNS`` are replaced; the rest pass through. Either input may be empty.
    """
    fetch = struct(
        "url", unix_micros(col("fetched_at").cast("timestamp")).alias("time")
    )
    keyed = captures.drop(*VERDICT_COLUMNS).select(
        fetch.alias("fetch"), struct("*").alias("row")
    )
    with scratch(captures.sparkSession, "url-rules") as store:
        rules = store(validity_intervals(entries))
        verdicts = materialize(
            _match_rules(keyed.select("fetch"), rules), "url-verdicts"
        )
    return salted_join(
        keyed.select("*", partition_salt()), verdicts, ["fetch"], "left"
    ).select(
        "row.*",
        coalesce("rule.blocked", lit(False)).alias("blocked"),
        *(f"rule.{name}" for name in VERDICT_COLUMNS[1:]),
    )


def _match_rules(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority valid ``rule`` for each matched ``fetch`` via an as-of join."""
    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to"), lit(_END_OF_TIME)) - 1
    bits = ceil(length(F.bin(end - start)) / _CELL_GROWTH_BITS) * _CELL_GROWTH_BITS
    sized_rules = rules.withColumn("cell_bits", least(bits, lit(63)).cast("int"))
    # Structs compare field by field, so the maximum is the highest-priority rule.
    rule = struct(
        "n_labels",
        "n_segments",
        expr("action = 'block' AS blocked"),
        *VERDICT_COLUMNS[1:],
    )
    cell_sizes = sized_rules.groupBy("pattern").agg(
        collect_set("cell_bits").alias("cell_sizes")
    )
    rules_by_cell = (
        sized_rules.withColumn(
            "cell", explode(array_distinct(array(_cell(start), _cell(end))))
        )
        .groupBy("cell")
        .agg(collect_list(rule).alias("rules"))
    )

    def is_valid(candidate: Column) -> Column:
        fetched_at = timestamp_micros("fetch.time")
        is_expired = coalesce(candidate["valid_to"] <= fetched_at, lit(False))
        return (candidate["valid_from"] <= fetched_at) & ~is_expired

    max_labels, max_segments = rules.select(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    probes = _expand_covering_patterns(fetches, max_labels or 0, max_segments or 0)
    fetch_cells = (
        Lookup(cell_sizes, "pattern")
        .enrich(probes)
        .withColumn("cell_bits", explode("cell_sizes"))
        .select("fetch", _cell(col("fetch.time")).alias("cell"))
    )
    return (
        Lookup(rules_by_cell, "cell")
        .enrich(fetch_cells)
        .select("fetch", explode(F.filter("rules", is_valid)).alias("rule"))
        .groupBy("fetch")
        .agg(F.max("rule").alias("rule"))
    )


def _expand_covering_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each fetch into all patterns that could match it, up to the maximum rule depth."""
    labels, segments = _parse_url(col("fetch.url"))
    host_depths = sequence(lit(1), least(size("labels"), lit(max(max_labels, 1))))
    path_depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    pattern = _build_pattern(
        F.slice("labels", -col("n_labels"), "n_labels"),
        F.slice("segments", 1, "n_segments"),
    )
    return (
        fetches.withColumns({"labels": labels, "segments": segments})
        .filter("size(labels) > 0 AND fetch.time IS NOT NULL")
        .withColumn("n_labels", explode(host_depths))
        .withColumn("n_segments", explode(path_depths))
        .select("fetch", pattern.alias("pattern"))
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments, dropping empty ones."""
    host = lower(regexp_extract(url, _URL_REGEX, 1))
    path = regexp_extract(url, _URL_REGEX, 2)
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _cell(epoch_micros: Column) -> Column:
    cell_index = call_function("shiftright", epoch_micros, col("cell_bits"))
    return concat_ws(" ", "cell_bits", cell_index, "pattern")
