"""Date sets and ranges. Their cardinality is bounded, so jobs can collect them for planning."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from feedmart.functions.dates import utc_date

# None represents rows with an unknown date, which are stored and overwritten like any other day.
Day = date | None


def collect_distinct_days(df: DataFrame, day: Column | str = "bus_dt") -> set[Day]:
    """Collect the distinct values of ``day`` in ``df`` to the driver."""
    return {value for (value,) in df.select(day).distinct().collect()}


def is_in_days(day: Column, days: Collection[Day]) -> Column:
    """Return a predicate for whether ``day`` is in ``days``. It never evaluates to null."""
    # Filter on a list of date literals so the metastore can prune partitions.
    is_listed = day.isin([day_literal(value) for value in sorted(filter(None, days))])
    return day.isNull() | is_listed if None in days else day.isNotNull() & is_listed


def get_date_range(df: DataFrame, day: Column | str) -> tuple[Day, Day]:
    """Return the minimum and maximum ``day``, or ``(None, None)`` if there are no dates."""
    return tuple(df.agg(F.min(day), F.max(day)).first())


def get_landing_date_range(feed_df: DataFrame) -> tuple[Day, Day]:
    """Return the earliest and latest UTC landing dates in ``feed_df``."""
    return tuple(
        feed_df.agg(utc_date(F.min("landed_at")), utc_date(F.max("landed_at"))).first()
    )


def day_literal(day: Day) -> Column:
    """Return ``day`` as a date literal that is correct even before the Gregorian cutover."""
    return lit(day.isoformat() if day else None).cast("date")


def build_date_spine(
    spark: SparkSession, start: Day, end: Day, output_col: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end`` inclusive, in ``output_col``."""
    num_days = (end - start).days + 1 if start and end else 0
    day = date_add(day_literal(start), col("id").cast("int"))
    return spark.range(num_days).select(day.alias(output_col))
