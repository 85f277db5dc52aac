"""Build the detail fact, the summary fact and the latest inquiry state from feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, datediff, isnotnull

from feedmart.functions.numbers import checked_sum
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.operators.ordered import latest_per_key
from feedmart.schemas import LAKE_DATE_PATTERN, SUMMARY_GRAIN

LANDING_ORDER = ("landed_at", "line_id")


def first_tat() -> Column:
    """Return the days from case entry to first resolution."""
    return datediff("frst_rslv_dt", "case_entr_dt")


def last_tat() -> Column:
    """Return the days from a case's latest reopening to its latest resolution."""
    return datediff("calc_rslv_dt", "last_ropned_dt")


def turnaround() -> Column:
    """Return the sum of ``first_tat`` and ``last_tat``, or null if either is null."""
    return col("first_tat") + col("last_tat")


def to_detail(
    feed_df: DataFrame, date_pattern: str = LAKE_DATE_PATTERN, strict: bool = False
) -> DataFrame:
    """Cast feed fields and add ``first_tat`` and ``last_tat``, keeping all rows and columns."""
    typed_df = cast_feed_fields(feed_df, date_pattern, strict)
    return typed_df.withColumns({"first_tat": first_tat(), "last_tat": last_tat()})


def summary_measures() -> list[Column]:
    """Return the summary fact aggregates. Amounts are summed without currency conversion."""
    return [
        checked_sum(turnaround()).alias("total_tat"),
        avg(turnaround()).alias("avg_tat"),
        checked_sum("inqr_amt").alias("total_value"),
        count("inqr_id").alias("rslv_cnt"),
    ]


def summarise(detail_df: DataFrame, grain: Sequence[str] = SUMMARY_GRAIN) -> DataFrame:
    """Aggregate ``detail_df`` to ``grain`` with the summary measures, keeping null-key groups."""
    return detail_df.groupBy(*grain).agg(*summary_measures())


def inquiries(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``inqr_id`` and the detail ``columns`` from each inquiry's latest landed record."""
    detail_df = to_detail(feed_df.filter(isnotnull("inqr_id")))
    projected_df = detail_df.select(
        *dict.fromkeys(["inqr_id", *LANDING_ORDER, *columns])
    )
    return latest_per_key(projected_df, ["inqr_id"], LANDING_ORDER).select(
        "inqr_id", *columns
    )
