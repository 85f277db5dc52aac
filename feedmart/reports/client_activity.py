"""Client activity reports: inquiry volume, value and trends over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    try_divide,
    unix_date,
)

from feedmart.functions.dates import month_start
from feedmart.functions.numbers import checked_sum
from feedmart.functions.text import normalize_currency_code
from feedmart.operators.dimensions import with_client_name, with_is_top
from feedmart.operators.facts import inquiries, to_detail, turnaround
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import with_running_totals
from feedmart.workspace import materialize


def rank_clients_by_value(
    lines: DataFrame, clients: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` clients by inquiry value per month and currency, with client names."""
    cases = inquiries(lines, "bus_dt", "client_id", "inqr_amt", "inqr_amt_ccy")
    group_cols = {
        "bus_month": month_start("bus_dt"),
        "currency": normalize_currency_code("inqr_amt_ccy"),
    }
    totals = (
        cases.dropna()
        .withColumns(group_cols)
        .groupBy(*group_cols, "client_id")
        .agg(
            checked_sum("inqr_amt").alias("total_value"), count("*").alias("inquiries")
        )
    )
    # Spark also applies the limit before the shuffle, so a skewed currency sends few rows per task.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("total_value"), "client_id"
    )
    ranked = totals.withColumn("rank_no", row_number().over(rank_window))
    top_ranked = materialize(ranked.filter(col("rank_no") <= top_n))
    client_lookup = join_lookup(
        clients, top_ranked.select("client_id"), ["client_id"], "left_semi"
    )
    return with_client_name(top_ranked, materialize(client_lookup)).select(
        "bus_month",
        "currency",
        "rank_no",
        "client_id",
        "client_name",
        "total_value",
        "inquiries",
    )


def rolling_turnaround(
    lines: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return volume and mean turnaround over trailing N-day windows, per client and active date."""
    detail = to_detail(lines).dropna(subset=["client_id", "bus_dt"])
    # Pre-aggregate to one row per day to bound each client's window regardless of line count.
    daily = detail.groupBy("client_id", "bus_dt").agg(
        count("inqr_id").alias("resolved"),
        count(turnaround()).alias("measured"),
        F.sum(turnaround()).alias("days"),
    )
    client_window = Window.partitionBy("client_id").orderBy(unix_date("bus_dt"))
    measures = []
    for window_days in window_sizes:
        window = client_window.rangeBetween(1 - window_days, 0)
        avg_turnaround = try_divide(
            F.sum("days").over(window), F.sum("measured").over(window)
        )
        measures += [
            F.sum("resolved").over(window).alias(f"rslv_cnt_{window_days}d"),
            avg_turnaround.alias(f"avg_tat_{window_days}d"),
        ]
    return daily.select("client_id", "bus_dt", *measures)


def month_over_month_change(lines: DataFrame) -> DataFrame:
    """Compare each client's monthly count of new inquiries with the previous month's."""
    cases = inquiries(lines, "client_id", "case_entr_dt").dropna()
    exploded = cases.withColumn("months_later", explode(array(lit(0), lit(1))))
    entry_month = add_months(month_start("case_entr_dt"), "months_later").alias(
        "entry_month"
    )
    monthly_counts = exploded.groupBy("client_id", entry_month).agg(
        count_if(col("months_later") == 0).alias("inquiries"),
        count_if(col("months_later") == 1).alias("previous_inquiries"),
    )
    change = col("inquiries") - col("previous_inquiries")
    return monthly_counts.withColumn("growth", try_divide(change, "previous_inquiries"))


def concentration(lines: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Rank all clients by inquiry count and compute their cumulative share of inquiries."""
    cases = inquiries(lines, "client_id").filter(isnotnull("client_id"))
    volumes = materialize(cases.groupBy("client_id").agg(count("*").alias("inquiries")))
    sortable = volumes.withColumn("descending", -col("inquiries"))
    ranked = with_running_totals(
        sortable, [], ["descending", "client_id"], "inquiries"
    ).select(
        "client_id",
        "inquiries",
        col("position").alias("rank_no"),
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
    )
    return with_is_top(ranked, top_clients)
