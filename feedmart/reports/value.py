"""Inquiry amount reports: totals, outliers and repeat inquiries for the same amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    try_multiply,
)

from feedmart.functions.dates import month_start
from feedmart.functions.numbers import checked_sum
from feedmart.functions.text import normalize_currency_code
from feedmart.operators.facts import inquiries, summary_measures, turnaround
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import with_previous
from feedmart.operators.quantiles import histogram, percentile
from feedmart.workspace import materialize


def rollup(detail_df: DataFrame) -> DataFrame:
    """Build a cube of the summary measures over month, line of business and currency.

    ``rollup_level`` is the grouping ID, with bits 4, 2 and 1 set when the respective dimension is
    rolled up. The eight grouping sets are computed from pre-aggregated totals, not detail rows.
    """
    dimension_cols = ["bus_month", "prpc_lob_seq_id", "inqr_amt_ccy"]
    monthly_df = detail_df.withColumn("bus_month", month_start("bus_dt"))
    measured_count = count(turnaround()).alias("measured")
    base_totals_df = monthly_df.groupBy(*dimension_cols).agg(
        *summary_measures(), measured_count
    )
    cube_df = base_totals_df.cube(*dimension_cols).agg(
        grouping_id().cast("int").alias("rollup_level"),
        checked_sum("total_tat").alias("total_tat"),
        try_divide(F.sum("total_tat"), F.sum("measured")).alias("avg_tat"),
        checked_sum("total_value").alias("total_value"),
        F.sum("rslv_cnt").alias("rslv_cnt"),
    )
    return cube_df.select("rollup_level", *cube_df.drop("rollup_level").columns)


def find_outliers(lines_df: DataFrame, factor: int = 10) -> DataFrame:
    """Find inquiries whose amount exceeds ``factor`` times the exact p99 for their currency."""
    inquiries_df = inquiries(lines_df, "client_id", "inqr_amt", "inqr_amt_ccy").select(
        "inqr_id",
        "client_id",
        normalize_currency_code("inqr_amt_ccy").alias("currency"),
        "inqr_amt",
    )
    valid_df = materialize(
        inquiries_df.filter(isnotnull("currency") & (col("inqr_amt") > 0))
    )
    hist_df = histogram(valid_df, ["currency"], "inqr_amt")
    p99_df = hist_df.groupBy("currency").agg(percentile("inqr_amt", 99).alias("p99"))
    # A threshold that overflows 64 bits becomes null, so no amount exceeds it.
    is_outlier = col("inqr_amt") > try_multiply("p99", lit(factor))
    joined_df = join_lookup(valid_df, materialize(p99_df), ["currency"])
    return joined_df.filter(is_outlier).select(*inquiries_df.columns, "p99")


def find_repeat_inquiries(lines_df: DataFrame, within_days: int = 7) -> DataFrame:
    """Find inquiries repeating an earlier client, amount and currency within ``within_days``."""
    key_cols = ["client_id", "inqr_amt", "inqr_amt_ccy"]
    order_cols = ["case_entr_dt", "inqr_id"]
    inquiries_df = materialize(
        inquiries(lines_df, *key_cols, "case_entr_dt").select(*key_cols, *order_cols)
    ).dropna()
    lagged_df = with_previous(inquiries_df, key_cols, order_cols, order_cols).select(
        "inqr_id",
        col("previous.inqr_id").alias("earlier_inqr_id"),
        "client_id",
        "inqr_amt",
        datediff("case_entr_dt", "previous.case_entr_dt").alias("days_apart"),
    )
    return lagged_df.filter(col("days_apart") <= within_days)
