"""Month-by-month historical backfill that can be interrupted and resumed at any point."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)
from pyspark.sql.types import DateType, StringType, TimestampType

from feedmart.functions.dates import month_start, utc_date, utc_midnight
from feedmart.functions.numbers import checked_sum
from feedmart.operators.days import day_literal, collect_distinct_days
from feedmart.operators.facts import summarise
from feedmart.plans.lake import Lake
from feedmart.schemas import FACT_SUMM, SUMMARY_GRAIN, struct
from feedmart.sinks.tables import ParquetTable

_LOAD_KEY = struct(load_month=DateType())
LOAD_AUDIT = struct(_LOAD_KEY, status=StringType(), logged_at=TimestampType())


class Backfill:
    """Backfills ``lake`` with one load per UTC landing month, each with its own summary.

    Each attempt is logged as ``started`` before writing and as ``processed`` after both writes.
    Retries are idempotent because they overwrite the previous attempt's output. All lines are
    kept unless ``replace_resent`` is set, in which case a re-sent file replaces its prior delivery.
    """

    def __init__(self, lake: Lake, replace_resent: bool = False) -> None:
        self.spark = lake.spark
        self.lake = lake
        self.replace_resent = replace_resent
        self.summary = ParquetTable(
            lake.spark,
            f"{lake.root}/load_summaries",
            struct(FACT_SUMM, _LOAD_KEY),
            _LOAD_KEY.names,
        )
        self.audit = ParquetTable(lake.spark, f"{lake.root}/load_attempts", LOAD_AUDIT)

    def run(self, lines: DataFrame) -> None:
        """Run every load not marked as processed in the audit table, oldest first."""
        for month in self.unfinished(lines):
            self.write_detail(lines, month)
            self.write_summary(month)

    def unfinished(self, lines: DataFrame) -> list[date]:
        """Return the start date of each pending month, oldest first."""
        processed_df = self.audit.read().filter(col("status") == "processed")
        months = collect_distinct_days(lines, _load_month())
        return sorted(months - collect_distinct_days(processed_df, "load_month"))

    def write_detail(self, lines: DataFrame, month: date) -> None:
        """Log the attempt and write the month's detail rows (step 1 of a load)."""
        self._log(month, "started")
        month_df = lines.filter(_landed_in(month))
        if self.replace_resent:
            self.lake.load_lines(month_df, "replace_files")
        else:
            self.lake.load_lines(month_df, "append", part="backfill")

    def write_summary(self, month: date) -> None:
        """Aggregate the month's stored detail and log it as processed (step 2 of a load)."""
        days = collect_distinct_days(
            self.lake.additive.entries().filter(_landed_in(month))
        )
        detail_df = self.lake.fact_detail.read_days(days).filter(_landed_in(month))
        load_df = detail_df.withColumn("load_month", day_literal(month))
        self.summary.replace_partitions(
            summarise(load_df, [*SUMMARY_GRAIN, "load_month"])
        )
        self._log(month, "processed")

    def report(self) -> DataFrame:
        """Return the status, attempt count and control totals of each load."""

        def count_status(status: str) -> Column:
            return count_if(col("status") == status)

        loads_df = (
            self.audit.read()
            .groupBy("load_month")
            .agg(
                when(count_status("processed") > 0, "processed")
                .otherwise("started")
                .alias("status"),
                count_status("started").cast("int").alias("attempts"),
            )
        )
        detail_df = self.lake.fact_detail.read()
        counts_df = detail_df.groupBy(_load_month()).agg(
            count("*").alias("detail_rows")
        )
        totals_df = (
            self.summary.read()
            .groupBy("load_month")
            .agg(
                F.sum("rslv_cnt").alias("rslv_cnt"),
                checked_sum("total_value").alias("total_value"),
            )
        )
        report_df = loads_df.join(counts_df, "load_month", "left").join(
            totals_df, "load_month", "left"
        )
        return report_df.fillna(0, ["detail_rows", "rslv_cnt"])

    def _log(self, month: date, status: str) -> None:
        entry_df = self.spark.range(1).select(
            day_literal(month), lit(status), current_timestamp()
        )
        self.audit.append(entry_df.toDF(*LOAD_AUDIT.names).coalesce(1))


def _load_month() -> Column:
    return month_start(utc_date("landed_at")).alias("load_month")


def _landed_in(month: date) -> Column:
    first_day = day_literal(month)
    landed_at = col("landed_at")
    start_ts = utc_midnight(first_day)
    end_ts = utc_midnight(add_months(first_day, 1))
    return (landed_at >= start_ts) & (landed_at < end_ts)
