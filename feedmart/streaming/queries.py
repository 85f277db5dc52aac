"""Entry points that run the streaming jobs over all available data in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.plans.lake import Lake
from feedmart.sources.raw import read_table, stream_all_lists, stream_table
from feedmart.sources.replay import stream_in_landing_order
from feedmart.streaming import monitors, transactions
from feedmart.streaming.arrival_mart import ArrivalMart
from feedmart.streaming.delivery_notices import match_notices
from feedmart.workspace import new_folder, scratch_scope


def mart_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction lines and top-client lists into a lake; return its final summary."""
    lake = Lake(spark, new_folder(spark, "lake"))
    ArrivalMart(lake).catch_up(
        stream_table(spark, data_dir, "investigations"),
        stream_all_lists(spark, data_dir, "clients_top"),
    )
    return lake.fact_summ.read().select(*schemas.FACT_SUMM.names)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily totals for top and other clients."""
    return transactions.track_daily_totals(
        stream_table(spark, data_dir, "investigations"),
        read_table(spark, data_dir, "clients_top"),
        new_folder(spark, "daily_totals"),
    )


def stream_inquiry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lines in landing order and return the change log of all inquiries."""
    with scratch_scope():
        lines = stream_in_landing_order(read_table(spark, data_dir, "investigations"))
        return transactions.track_inquiries(lines, new_folder(spark, "inquiry_changes"))


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated storage events."""
    messages = stream_table(spark, data_dir, "feed_events")
    return monitors.deduplicate_events(messages, new_folder(spark, "events"))


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's arrivals, bytes and delayed notifications per 24-hour sliding window."""
    messages = stream_table(spark, data_dir, "feed_events")
    return monitors.track_arrival_windows(
        messages, new_folder(spark, "arrival_windows")
    )


def stream_feed_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between a site's transaction files that exceed the inactivity threshold."""
    messages = stream_table(spark, data_dir, "feed_events")
    return monitors.track_silences(messages, new_folder(spark, "silences"))


def stream_delivery_notices(
    spark: SparkSession, data_dir: str, bucket: str = "example-landing-00000"
) -> DataFrame:
    """Return each delivery to ``bucket`` with its count of on-time notifications."""
    return match_notices(
        stream_table(spark, data_dir, "investigations"),
        stream_table(spark, data_dir, "feed_events"),
        new_folder(spark, "delivery_notices"),
        bucket,
    )
