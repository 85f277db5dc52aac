"""Transaction feed delivery checks: manifest, rule violations, duplicates and completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    octet_length,
    row_number,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)

from feedmart.functions.dates import utc_date
from feedmart.functions.numbers import count_true
from feedmart.functions.text import file_name
from feedmart.operators.days import build_date_spine, get_landing_date_range
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.operators.joins import join_lookup
from feedmart.schemas import DATE_FIELDS, DELIVERY, FEED_FIELDS
from feedmart.workspace import materialize


def manifest(lines: DataFrame) -> DataFrame:
    """Return each delivery's file version, line counts and business date coverage."""
    daily = (
        cast_feed_fields(lines)
        .groupBy(*DELIVERY, "bus_dt")
        .agg(count("*").alias("lines"))
    )
    is_late = col("bus_dt") < utc_date("landed_at")
    deliveries = daily.groupBy(*DELIVERY).agg(
        F.sum("lines").alias("line_count"),
        F.min("bus_dt").alias("first_bus_dt"),
        F.max("bus_dt").alias("last_bus_dt"),
        count("bus_dt").alias("bus_days"),
        F.sum(when(is_late, col("lines")).otherwise(0)).alias("late_lines"),
    )
    version_no = row_number().over(Window.partitionBy("feed_file").orderBy("landed_at"))
    return deliveries.select(
        *DELIVERY,
        file_name("feed_file").alias("file_name"),
        version_no.alias("version_no"),
        *deliveries.drop(*DELIVERY).columns,
    )


def count_rule_violations(lines: DataFrame) -> DataFrame:
    """Count each delivery's violations of the rules that turnaround metrics depend on."""
    reopen_count = col("ropn_cn")
    reopen_date = col("last_ropned_dt")
    rules = {
        "missing_key": isnull("bus_dt") | isnull("inqr_id") | isnull("client_id"),
        "resolved_before_entry": col("frst_rslv_dt") < col("case_entr_dt"),
        "resolved_before_reopen": col("calc_rslv_dt") < reopen_date,
        "reopen_mismatch": when(reopen_date.isNull(), reopen_count > 0).otherwise(
            reopen_count == 0
        ),
        "future_date": greatest(*DATE_FIELDS) > utc_date("landed_at"),
    }
    flagged_lines = cast_feed_fields(lines).withColumns(rules)
    return flagged_lines.groupBy(*DELIVERY).agg(
        count("*").alias("line_count"),
        *(count_if(rule).alias(rule) for rule in rules),
        count_if(count_true(*map(col, rules)) == 0).alias("clean_lines"),
    )


def find_duplicates(lines: DataFrame) -> DataFrame:
    """Return duplicates across all feed fields, each with the line ID of its first occurrence.

    SHA-256 digests are shuffled instead of full lines, and only duplicated digests are joined back.
    """
    digests = materialize(lines.select("line_id", *DELIVERY, _digest()))
    first_occurrence = F.min(struct("landed_at", "line_id", "feed_file")).alias(
        "original"
    )
    digest_groups = digests.groupBy("digest").agg(
        first_occurrence, count("*").alias("lines")
    )
    originals = digest_groups.filter(col("lines") > 1).drop("lines")
    duplicates = join_lookup(digests, materialize(originals), ["digest"], "inner")
    duplicate_type = (
        when(col("feed_file") != col("original.feed_file"), "other_file")
        .when(col("landed_at") != col("original.landed_at"), "resent_file")
        .otherwise("same_delivery")
    )
    original_line_id = col("original.line_id").alias("original_line_id")
    return duplicates.filter(col("line_id") != col("original.line_id")).select(
        "line_id", "feed_file", original_line_id, duplicate_type.alias("kind")
    )


def day_completeness(lines: DataFrame) -> DataFrame:
    """Return each business date's share of late-arriving lines and days until it was complete.

    Lines are deduplicated by first arrival; later duplicates count only towards ``copies``. There
    is a row for every reported business date and for every other date in the landing date range.
    """
    typed = cast_feed_fields(lines.select("bus_dt", *DELIVERY, _digest())).dropna(
        subset="bus_dt"
    )
    deduplicated = typed.groupBy("bus_dt", "digest").agg(
        F.min("landed_at").alias("landed_at"), count("*").alias("arrivals")
    )
    delay_days = datediff(utc_date("landed_at"), "bus_dt")
    daily_stats = deduplicated.groupBy("bus_dt").agg(
        count("*").alias("line_count"),
        F.sum(col("arrivals") - 1).alias("copies"),
        count_if(delay_days > 0).alias("late_lines"),
        F.max(delay_days).alias("days_to_complete"),
    )
    date_spine = build_date_spine(
        lines.sparkSession, *get_landing_date_range(lines), "bus_dt"
    )
    count_cols = ["line_count", "copies", "late_lines"]
    completeness = date_spine.join(daily_stats, "bus_dt", "full").fillna(0, count_cols)
    return completeness.withColumn("late_share", try_divide("late_lines", "line_count"))


def _digest() -> Column:
    # Length-prefix each value so that distinct lines never serialize to the same string.
    encoded_fields = [concat_ws(":", octet_length(name), name) for name in FEED_FIELDS]
    return unhex(sha2(concat_ws(",", *encoded_fields), 256)).alias("digest")
