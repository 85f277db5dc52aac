"""Entry points that run the reports on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.facts import summarise, to_detail
from feedmart.reports import client_activity, service, value
from feedmart.schemas import DELIVERY, SUMMARY_GRAIN
from feedmart.sources.raw import read_table, read_tables
from feedmart.workspace import releases_scratch


def summ_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each delivery separately by business date and client."""
    detail = to_detail(read_table(spark, data_dir, "investigations"))
    return summarise(detail, [*DELIVERY, *SUMMARY_GRAIN])


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary measures for every combination of month, line of business and currency."""
    return value.rollup(to_detail(read_table(spark, data_dir, "investigations")))


@releases_scratch
def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inquiries whose amount is a high outlier for their currency."""
    return value.find_outliers(read_table(spark, data_dir, "investigations"))


@releases_scratch
def repeat_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inquiries that are likely repeats of one raised within the preceding week."""
    return value.find_repeat_inquiries(read_table(spark, data_dir, "investigations"))


def share_within_tat(
    spark: SparkSession, data_dir: str, max_days: int = 5
) -> DataFrame:
    """Return the monthly share of inquiries first resolved within ``max_days``, by business line."""
    return service.share_within_limit(
        read_table(spark, data_dir, "investigations"), max_days
    )


@releases_scratch
def top_client_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly turnaround percentiles for top clients versus all other clients."""
    return service.service_levels(
        *read_tables(spark, data_dir, "investigations", "clients_top")
    )


@releases_scratch
def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, client, open case, turnaround and reopen metrics for each case owner."""
    return service.scorecards(read_table(spark, data_dir, "investigations"))


@releases_scratch
def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and age of unresolved inquiries, by line of business."""
    return service.backlog(read_table(spark, data_dir, "investigations"))


@releases_scratch
def entry_cohort_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the resolution of each weekly cohort of new inquiries over subsequent weeks."""
    return service.cohort_resolution(read_table(spark, data_dir, "investigations"))


@releases_scratch
def client_value_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` clients by total inquiry value, per month and currency."""
    lines, clients = read_tables(spark, data_dir, "investigations", "clients_all")
    return client_activity.rank_clients_by_value(lines, clients, top_n)


@releases_scratch
def client_rolling_tat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's volume and turnaround over the trailing 7 and 28 days."""
    return client_activity.rolling_turnaround(
        read_table(spark, data_dir, "investigations")
    )


@releases_scratch
def client_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in each client's count of new inquiries."""
    return client_activity.month_over_month_change(
        read_table(spark, data_dir, "investigations")
    )


@releases_scratch
def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by inquiry volume, with their cumulative share and top-client flag."""
    lines, top_clients = read_tables(spark, data_dir, "investigations", "clients_top")
    return client_activity.concentration(lines, top_clients)
