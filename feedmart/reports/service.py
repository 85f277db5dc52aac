"""Service reports: inquiry turnaround time, case owner performance and backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
)

from feedmart.functions.dates import month_start, week_start
from feedmart.functions.text import normalize_owner_name
from feedmart.operators.days import day_literal, get_landing_date_range
from feedmart.operators.dimensions import with_is_top
from feedmart.operators.facts import inquiries
from feedmart.operators.ordered import running_totals_in_window
from feedmart.operators.quantiles import day_histogram, median, percentile
from feedmart.workspace import materialize

AGED_AFTER_DAYS = 30


def share_within_limit(lines_df: DataFrame, limit_days: int) -> DataFrame:
    """Compute the share of inquiries first resolved within ``limit_days``.

    Results are grouped by month and line of business. Only inquiries with a non-negative
    turnaround count as ``measured``.
    """
    inquiries_df = inquiries(lines_df, "bus_dt", "prpc_lob_seq_id", "first_tat")
    counts_df = inquiries_df.groupBy(
        month_start("bus_dt").alias("bus_month"), "prpc_lob_seq_id"
    ).agg(
        count("*").alias("inquiries"),
        count_if(col("first_tat") >= 0).alias("measured"),
        count_if(col("first_tat").between(0, limit_days)).alias("within_limit"),
    )
    return counts_df.withColumn("share", try_divide("within_limit", "measured"))


def service_levels(lines_df: DataFrame, top_clients_df: DataFrame) -> DataFrame:
    """Compute weekly mean and exact percentiles of first turnaround for top and other clients."""
    inquiries_df = inquiries(lines_df, "bus_dt", "client_id", "first_tat")
    valid_df = inquiries_df.filter(isnotnull("bus_dt") & (col("first_tat") >= 0))
    weekly_df = with_is_top(valid_df, top_clients_df).withColumn(
        "week_start", week_start("bus_dt")
    )
    group_cols = ["week_start", "is_top"]
    total_tat = F.sum(col("first_tat") * col("frequency"))
    return (
        day_histogram(weekly_df, group_cols, "first_tat")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("inquiries"),
            (total_tat / F.sum("frequency")).alias("avg_first_tat"),
            *(
                percentile("first_tat", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
        )
    )


def scorecards(lines_df: DataFrame) -> DataFrame:
    """Compute inquiry, client and open counts, median turnaround and reopen rate per case owner."""
    enriched_df = lines_df.withColumns(
        {
            "owner": normalize_owner_name("case_own_nm"),
            "is_open": isnull("calc_rslv_dt"),
        }
    )
    inquiries_df = materialize(
        inquiries(
            enriched_df, "owner", "client_id", "ropn_cn", "first_tat", "is_open"
        ).drop("inqr_id")
    )
    counts_df = inquiries_df.groupBy("owner").agg(
        count("*").alias("inquiries"),
        count_distinct("client_id").alias("client_count"),
        count_if("is_open").alias("open_inquiries"),
        avg((col("ropn_cn") > 0).cast("int")).alias("reopen_rate"),
    )
    hist_df = day_histogram(
        inquiries_df.filter(col("first_tat") >= 0), ["owner"], "first_tat"
    )
    medians_df = hist_df.groupBy(col("owner").alias("measured_owner")).agg(
        median("first_tat").alias("median_first_tat")
    )
    joined_df = counts_df.join(
        medians_df, col("owner").eqNullSafe(col("measured_owner")), "left"
    )
    return joined_df.select(
        "owner",
        "inquiries",
        "client_count",
        "open_inquiries",
        "median_first_tat",
        "reopen_rate",
    )


def backlog(lines_df: DataFrame) -> DataFrame:
    """Compute the daily count and age of inquiries awaiting a first resolution.

    Covers the feed's landing date range. To avoid exploding each inquiry into one row per open
    day, emit a positive delta when it enters the backlog and a negative delta when it leaves,
    then take running sums.
    """
    first_day, last_day = map(day_literal, get_landing_date_range(lines_df))
    intervals_df = (
        inquiries(lines_df, "prpc_lob_seq_id", "case_entr_dt", "frst_rslv_dt")
        .groupBy("prpc_lob_seq_id", "case_entr_dt", "frst_rslv_dt")
        .count()
    )
    entry_day = col("case_entr_dt")
    open_day = greatest(entry_day, first_day)
    close_day = least("frst_rslv_dt", last_day + 1)
    aged_day = least(greatest(entry_day + (AGED_AFTER_DAYS + 1), first_day), close_day)

    def delta(day: Column, open_delta: int, aged_delta: int) -> Column:
        delta_cols = lit(open_delta).alias("waiting"), lit(aged_delta).alias("aged")
        return struct(day.alias("day"), *delta_cols)

    events_df = intervals_df.filter(
        entry_day.isNotNull() & (open_day < close_day)
    ).select(
        "*",
        inline(
            array(
                delta(open_day, 1, 0), delta(aged_day, 0, 1), delta(close_day, -1, -1)
            )
        ),
    )
    weighted_open_delta = col("waiting") * col("count")
    deltas_df = events_df.groupBy("prpc_lob_seq_id", "day").agg(
        F.sum(weighted_open_delta).alias("waiting"),
        F.sum(col("aged") * col("count")).alias("aged"),
        F.sum(weighted_open_delta * unix_date(entry_day)).alias("entry_days"),
    )
    day_window = Window.partitionBy("prpc_lob_seq_id").orderBy("day")
    running_totals_df = deltas_df.select(
        "prpc_lob_seq_id",
        "day",
        (lead("day").over(day_window) - 1).alias("until"),
        *(
            F.sum(name).over(day_window).alias(name)
            for name in ("waiting", "aged", "entry_days")
        ),
    )
    daily_df = running_totals_df.filter(col("waiting") > 0).withColumn(
        "as_of", explode(sequence("day", "until"))
    )
    total_age = col("waiting") * unix_date("as_of") - col("entry_days")
    return daily_df.select(
        "as_of",
        "prpc_lob_seq_id",
        col("waiting").alias("open_inquiries"),
        (total_age / col("waiting")).alias("avg_age"),
        col("aged").alias(f"over_{AGED_AFTER_DAYS}_days"),
    )


def cohort_resolution(lines_df: DataFrame) -> DataFrame:
    """Count first resolutions by weeks elapsed for each weekly cohort of new inquiries."""
    inquiries_df = inquiries(lines_df, "case_entr_dt", "first_tat")
    tat = col("first_tat")
    valid_df = inquiries_df.filter(
        isnotnull("case_entr_dt") & (tat.isNull() | (tat >= 0))
    )
    counts_df = valid_df.groupBy(
        week_start("case_entr_dt").alias("entry_week"),
        tat.isNull().alias("unresolved"),
        floor(tat / 7).cast("int").alias("weeks_taken"),
    ).agg(count("*").alias("resolved"))
    order_cols = ["unresolved", "weeks_taken"]
    totals_df = running_totals_in_window(
        counts_df, ["entry_week"], order_cols, "resolved"
    )
    return totals_df.filter(~col("unresolved")).select(
        "entry_week",
        "weeks_taken",
        col("grand_total").alias("cohort_size"),
        "resolved",
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
    )
