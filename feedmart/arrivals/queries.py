"""Landing bucket jobs that run on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.arrivals import listing
from feedmart.arrivals.dispatch import Dispatcher
from feedmart.arrivals.folder_sync import FolderSync
from feedmart.arrivals.site import Bucket, Site
from feedmart.plans.lake import Lake
from feedmart.sources.notifications import decode_events
from feedmart.sources.raw import read_all_lists, read_table, read_tables, stream_table
from feedmart.sources.replay import (
    split_first_and_resent,
    land_files,
    latest_deliveries,
    with_header_placeholders,
)
from feedmart.workspace import (
    new_folder,
    releases_scratch,
    scratch_folder,
    scratch_scope,
    unique_name,
)

_CLIENT_FEEDS = ("clients_all", "clients_top")


def event_decode(
    spark: SparkSession, data_dir: str, first_only: bool = False
) -> DataFrame:
    """Decode storage notifications into a DataFrame of events."""
    return decode_events(read_table(spark, data_dir, "feed_events"), first_only).drop(
        "received_at"
    )


def arrival_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return a load request for each file that arrived in a landing folder."""
    dispatcher = Dispatcher(spark, new_folder(spark, "dispatch"))
    dispatcher.record_requests(read_table(spark, data_dir, "feed_events"))
    return dispatcher.requests.read()


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid notifications to the dead-letter table and return them with the reason."""
    dispatcher = Dispatcher(spark, new_folder(spark, "dispatch"))
    dispatcher.record_dead_letters(read_table(spark, data_dir, "feed_events"))
    return dispatcher.dead_letters.read()


@releases_scratch
def event_object_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object-created events enriched with the object's current metadata."""
    messages, objects = read_tables(spark, data_dir, "feed_events", "feed_objects")
    return listing.enrich_arrivals(decode_events(messages), objects)


@releases_scratch
def object_event_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects that lack a creation event, are missing or differ from their latest event."""
    messages, objects = read_tables(spark, data_dir, "feed_events", "feed_objects")
    return listing.reconcile(decode_events(messages), objects)


@releases_scratch
def feed_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a site is missing any of its three daily transaction feeds."""
    return listing.find_schedule_gaps(read_table(spark, data_dir, "feed_objects"))


@releases_scratch
def feed_size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction files that are empty or far from the median size."""
    return listing.find_size_anomalies(read_table(spark, data_dir, "feed_objects"))
