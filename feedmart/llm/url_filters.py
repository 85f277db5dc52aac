"""Evaluate captured URLs against the blocklists and allowlists in effect at fetch time.

A list entry's pattern is a domain, which also matches its subdomains, with an optional path, which
also matches its subpaths. Timestamped entries are converted to validity intervals. Each capture is
expanded to its few candidate patterns, so the as-of join is an equi-join on pattern and day, with
the exact time as a residual condition. Hot hosts are pre-aggregated or salted at every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from feedmart.frames import unique_column_name
from feedmart.llm.expressions import let
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import with_previous
from feedmart.workspace import materialize, releases_scratch

VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

# Skips the scheme, userinfo and port; captures the host (group 1) and path (group 2).
_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[^/?#]*+)?([^?#\s]*+)"
)
_RULE = ["list_name", "allows", "pattern"]
_MICROS_PER_DAY = 86_400_000_000
_MAX_MICROS = 2**63 - 1


@releases_scratch
def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the half-open ``[valid_from, valid_to)`` intervals in which a pattern was on a list.

    Each entry records whether ``pattern`` is ``listed`` in ``list_name`` as of ``effective_at``;
    ``allows`` distinguishes allowlists from blocklists. Open intervals have a null ``valid_to``.
    No-op entries and entries without a host or timestamp are ignored. On timestamp ties, a listing
    takes precedence over a removal. Null ``listed`` defaults to true and null ``allows`` to false.
    """
    normalized = entries.select(
        "list_name",
        col("allows").eqNullSafe(True).alias("allows"),
        _build_pattern(
            _host_labels(col("pattern")), _path_segments(col("pattern"))
        ).alias("pattern"),
        coalesce("listed", lit(True)).alias("listed"),
        col("effective_at").alias("valid_from"),
    ).dropna(subset=["pattern", "valid_from"])
    states = materialize(
        normalized.groupBy(*_RULE, "valid_from").agg(F.max("listed").alias("listed"))
    )
    with_prev_state = with_previous(states, _RULE, ["valid_from"], ["listed"])
    changes = with_prev_state.filter(
        col("listed") != col("previous.listed").eqNullSafe(True)
    )
    with_desc_key = changes.drop("previous").withColumn(
        "age", -unix_micros("valid_from")
    )
    with_next_change = with_previous(
        materialize(with_desc_key), _RULE, ["age"], ["valid_from"]
    )
    valid_to = col("previous.valid_from").alias("valid_to")
    return with_next_change.filter("listed").select(*_RULE, "valid_from", valid_to)


@releases_scratch
def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the ``VERDICT_COLUMNS`` to each row of ``captures`` (``url``, ``fetched_at``).

    Among the :func:`validity_intervals` matching a capture at fetch time, precedence goes to the
    longest domain, then the longest path, then block over allow, then the first list name in sort
    order. Hosts are case-insensitive and paths are case-sensitive. A capture with no match, or with
    a null URL or timestamp, is not ``blocked`` and has nulls in the other verdict columns.
    Duplicate rows are preserved. Existing columns named in ``VERDICT_COLUMNS`` are replaced.
    """
    intervals = materialize(validity_intervals(entries))
    depth_exprs = (
        F.max(size(split_fn(col("pattern"))))
        for split_fn in (_host_labels, _path_segments)
    )
    max_labels, max_segments = (
        depth or 0 for depth in intervals.agg(*depth_exprs).first()
    )

    input_df = captures.drop(*VERDICT_COLUMNS)
    address_col = unique_column_name(input_df, "address")
    time_col = unique_column_name(input_df, "time")
    keyed = input_df.withColumns(
        {
            address_col: _truncate_url(col("url"), max_labels, max_segments),
            time_col: unix_micros("fetched_at"),
        }
    )
    capture_keys = materialize(
        keyed.select(address_col, time_col).toDF("address", "time").dropna().distinct()
    )
    verdicts = materialize(_verdicts(capture_keys, intervals)).toDF(
        address_col, time_col, *VERDICT_COLUMNS
    )
    joined = join_lookup(keyed, verdicts, [address_col, time_col]).drop(
        address_col, time_col
    )
    return joined.withColumn("blocked", col("blocked").eqNullSafe(True))


def _verdicts(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the highest-precedence interval for each distinct (address, time) with a match."""
    probes = capture_keys.select(
        "*",
        explode(_candidate_patterns(col("address"))).alias("pattern"),
        _day(col("time")).alias("day"),
    )
    with_bounds = intervals.withColumns(
        {
            "first": unix_micros("valid_from"),
            "last": coalesce(unix_micros("valid_to") - 1, lit(_MAX_MICROS)),
        }
    )
    daily_intervals = materialize(
        _bin_intervals_by_day(with_bounds, probes.select("pattern", "day").distinct())
    )
    candidates = join_lookup(probes, daily_intervals, ["pattern", "day"], "inner")
    precedence = struct(
        -size(_host_labels(col("pattern"))),
        -size(_path_segments(col("pattern"))),
        "allows",
        *VERDICT_COLUMNS[1:],
    )
    active = candidates.filter(col("time").between(col("first"), col("last")))
    best_matches = active.groupBy("address", "time").agg(
        F.min(precedence).alias("rule")
    )
    rule_cols = (f"rule.{name}" for name in VERDICT_COLUMNS[1:])
    return best_matches.select(
        "address", "time", (~col("rule.allows")).alias("blocked"), *rule_cols
    )


def _bin_intervals_by_day(intervals: DataFrame, probe_days: DataFrame) -> DataFrame:
    """Expand each interval to one row per day on which it could match a capture.

    Single-day intervals map directly to their day. A list has at most one multi-day interval per
    start day and pattern, so both sides of the join with ``probe_days`` are bounded by the number
    of calendar days.
    """
    first_day = _day(col("first"))
    last_day = _day(col("last"))
    single_day = intervals.filter(first_day == last_day).withColumn("day", first_day)
    multi_day = intervals.filter(first_day < last_day).join(probe_days, "pattern")
    return single_day.unionByName(
        multi_day.filter(col("day").between(first_day, last_day))
    )


def _day(micros: Column) -> Column:
    return floor(micros / _MICROS_PER_DAY)


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    host = array_join(labels, ".")
    return when(size(labels) > 0, concat_ws("/", host, segments))


def _last_labels(labels: Column, n_labels: Column) -> Column:
    return F.slice(labels, greatest(size(labels) - n_labels, lit(0)) + 1, n_labels)


def _truncate_url(url: Column, max_labels: int, max_segments: int) -> Column:
    """Truncate ``url`` to the trailing host labels and leading path segments patterns can match."""
    return _build_pattern(
        _last_labels(_host_labels(url), lit(max_labels)),
        F.slice(_path_segments(url), 1, max_segments),
    )


def _candidate_patterns(address: Column) -> Column:
    def expand(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]

        def expand_path_prefixes(n_labels: Column) -> Column:
            depths = sequence(lit(0), size(segments))
            host = _last_labels(labels, n_labels)
            return transform(
                depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
            )

        return flatten(transform(sequence(lit(1), size(labels)), expand_path_prefixes))

    url_parts = struct(
        _host_labels(address).alias("labels"), _path_segments(address).alias("segments")
    )
    return let(url_parts, expand)
