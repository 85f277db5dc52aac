"""Entry points that run the data quality checks on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.operators.facts import summarise, to_detail
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.plans.lake import Lake
from feedmart.quality import deliveries, file_shape
from feedmart.quality.inspection import (
    control_totals,
    preview,
    profile,
    repeatable_sample,
    strict_typing_gaps,
)
from feedmart.quality.quarantine import ValidatedFeed, repair_dates
from feedmart.schemas import FEED_FIELDS, FEED_WITH_TAT, SUMMARY_GRAIN
from feedmart.sources.csv_feeds import parse_typed_lines
from feedmart.sources.raw import read_table
from feedmart.sources.replay import export_deliveries, export_feed, with_file_size
from feedmart.workspace import new_folder, releases_scratch, scratch_scope


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in each transaction file from its raw values."""
    return file_shape.infer_column_types(read_table(spark, data_dir, "investigations"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw transaction file has the header that a positional load expects."""
    return file_shape.check_headers(read_table(spark, data_dir, "investigation_lines"))


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw transaction lines as quoted CSV into typed columns, flagging malformed lines."""
    return parse_typed_lines(read_table(spark, data_dir, "investigation_lines"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store feed lines as accepted or quarantined and return each invalid value with its reason."""
    validated_feed = ValidatedFeed(spark, new_folder(spark, "screened"))
    validated_feed.screen(read_table(spark, data_dir, "investigations"))
    return validated_feed.bad_values()


def dates_mixed_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's five date fields, accepting dashes or slashes as separators."""
    return repair_dates(read_table(spark, data_dir, "investigations"))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's version, line counts, business date coverage and CSV file size."""
    lines = read_table(spark, data_dir, "investigations")
    exported_deliveries = export_deliveries(lines, new_folder(spark, "deliveries"))
    return with_file_size(deliveries.manifest(lines), exported_deliveries)


def delivery_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivery whose keys or dates would distort turnaround metrics."""
    return deliveries.count_rule_violations(
        read_table(spark, data_dir, "investigations")
    )


@releases_scratch
def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines, each with a reference to its first occurrence."""
    return deliveries.find_duplicates(read_table(spark, data_dir, "investigations"))


def business_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported line count and arrival delay for each calendar day."""
    return deliveries.day_completeness(read_table(spark, data_dir, "investigations"))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake and return control totals for the feed and the four published tables."""
    lake = Lake(spark, new_folder(spark, "lake"))
    with scratch_scope():
        lake.load_dimensions(
            export_feed(spark, data_dir, "clients_all"),
            export_feed(spark, data_dir, "clients_top"),
        )
        lake.load_facts(export_feed(spark, data_dir, "investigations"))
    feed = cast_feed_fields(read_table(spark, data_dir, "investigations"))
    published_tables = {name: table.read() for name, table in lake.tables.items()}
    return control_totals({"feed": feed, **published_tables})


def detail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, min, max, mean and standard deviation for each typed detail column."""
    detail = to_detail(read_table(spark, data_dir, "investigations"))
    return profile(detail.select(*FEED_WITH_TAT.names))


def detail_preview(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` typed detail rows, ordered by business date, inquiry and line."""
    detail = to_detail(read_table(spark, data_dir, "investigations"))
    projected = detail.select("line_id", *FEED_WITH_TAT.names)
    return preview(projected, ["bus_dt", "inqr_id", "line_id"], size)


def summ_preview(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` summary rows, ordered by business date and client."""
    summary = summarise(to_detail(read_table(spark, data_dir, "investigations")))
    return preview(summary, SUMMARY_GRAIN, size)


def detail_random_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of the raw transaction lines."""
    lines = read_table(spark, data_dir, "investigations")
    return repeatable_sample(
        lines.select("line_id", "feed_file", *FEED_FIELDS), "line_id", fraction, seed
    )


def warehouse_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary differences between strict and lenient casting of the same feed."""
    return strict_typing_gaps(read_table(spark, data_dir, "investigations"))
