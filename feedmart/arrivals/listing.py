"""Validate bucket listings against notifications, the delivery schedule and typical file sizes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sequence,
    weekday,
    when,
)

from feedmart.functions.dates import parse_date, utc_date
from feedmart.landing_area import LAKE_TRANSACTIONS, WAREHOUSE_TRANSACTIONS
from feedmart.operators.days import day_literal, get_date_range
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import latest_per_key
from feedmart.operators.quantiles import histogram, median
from feedmart.sources.notifications import is_creation
from feedmart.workspace import materialize

OBJECT_KEY_COLUMNS = ["bucket_name", "object_key"]
DAILY_SLOTS = (1, 2, 3)

_SCHEDULED_FEED_PATTERN = (
    rf"(?s)\A{re.escape(LAKE_TRANSACTIONS)}investigations_([0-9]{{8}})_([1-3]).*\.csv\z"
)


def enrich_arrivals(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Enrich object-created events with content type, size, modification time and ``state``.

    ``state`` is ``current`` if the stored ETag matches the event, else ``replaced`` or ``missing``.
    """
    event_etag = col("etag").alias("announced_etag")
    arrivals = events.filter(is_creation()).select(
        "message_id", "record_no", *OBJECT_KEY_COLUMNS, event_etag
    )
    state = (
        when(isnull("etag"), "missing")
        .when(col("etag") == col("announced_etag"), "current")
        .otherwise("replaced")
    )
    metadata_cols = ["content_type", "size_bytes", "modified_at"]
    joined = join_lookup(materialize(arrivals.distinct()), objects, OBJECT_KEY_COLUMNS)
    return joined.select(
        "message_id",
        "record_no",
        *OBJECT_KEY_COLUMNS,
        *metadata_cols,
        state.alias("state"),
    )


def reconcile(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return mismatches between the bucket listing and each object's latest event.

    ``problem`` is ``unannounced`` (listed, but the latest event is absent or not a creation),
    ``vanished`` (created but not listed) or ``other_version`` (the ETags differ).
    """
    order_cols = ["event_time", "message_id", "record_no"]
    valid_events = events.dropna(subset=[*OBJECT_KEY_COLUMNS, "event_time"]).select(
        *OBJECT_KEY_COLUMNS,
        *order_cols,
        is_creation().alias("created"),
        col("etag").alias("announced_etag"),
    )
    joined = latest_per_key(valid_events, OBJECT_KEY_COLUMNS, order_cols).join(
        objects, OBJECT_KEY_COLUMNS, "full"
    )
    is_created = col("created").eqNullSafe(True)
    is_listed = isnotnull("etag")
    problem = (
        when(is_listed & ~is_created, "unannounced")
        .when(is_created & ~is_listed, "vanished")
        .when(
            is_created & ~col("etag").eqNullSafe(col("announced_etag")), "other_version"
        )
    )
    return joined.filter(problem.isNotNull()).select(
        *OBJECT_KEY_COLUMNS,
        problem.alias("problem"),
        col("event_time").alias("last_event_time"),
        "modified_at",
    )


def find_schedule_gaps(objects: DataFrame) -> DataFrame:
    """Return the dates on which a bucket lacks any of the lake's three daily transaction feeds.

    Each bucket is checked from the earliest to the latest feed date across all buckets.
    """
    date_str, slot = (
        regexp_extract("object_key", _SCHEDULED_FEED_PATTERN, group) for group in (1, 2)
    )
    by_bucket_date = objects.groupBy(
        "bucket_name", parse_date(date_str, "yyyyMMdd").alias("feed_date")
    )
    slot_bit = when(slot != "", call_function("shiftleft", lit(1), slot.cast("int")))
    received = materialize(by_bucket_date.agg(bit_or(slot_bit).alias("slots")))

    start_date, end_date = map(day_literal, get_date_range(received, "feed_date"))
    buckets = received.select("bucket_name").distinct()
    expected = buckets.withColumn("feed_date", explode(sequence(start_date, end_date)))
    slot_mask = coalesce("slots", lit(0))
    missing_slots = [when(bit_get(slot_mask, lit(n)) == 0, str(n)) for n in DAILY_SLOTS]
    report = expected.join(received, ["bucket_name", "feed_date"], "left").select(
        "bucket_name",
        "feed_date",
        bit_count(slot_mask).alias("slots_found"),
        concat_ws(",", *missing_slots).alias("missing_slots"),
    )
    return report.filter(col("slots_found") < len(DAILY_SLOTS))


def find_size_anomalies(objects: DataFrame, factor: int = 10) -> DataFrame:
    """Return transaction files flagged as ``empty``, ``small`` or ``large``.

    A file is an outlier if it is more than ``factor`` times smaller or larger than the median for
    the same bucket, folder and UTC weekday.
    """
    key = col("object_key")
    size = col("size_bytes")
    median_size = col("usual_size")
    prefixes = (LAKE_TRANSACTIONS, WAREHOUSE_TRANSACTIONS)
    group_exprs = {
        "folder": coalesce(
            *(when(key.startswith(prefix), prefix) for prefix in prefixes)
        ),
        "weekday": weekday(utc_date("modified_at")),
    }
    files = objects.withColumns(group_exprs).filter(
        isnotnull("folder") & key.endswith(".csv")
    )
    group_cols = ["bucket_name", *group_exprs]
    size_histogram = histogram(files, group_cols, "size_bytes")
    group_medians = size_histogram.groupBy(*group_cols).agg(
        median("size_bytes").alias("usual_size")
    )
    problem = (
        when(size == 0, "empty")
        .when(size.cast("double") * factor < median_size, "small")
        .when(size > median_size * factor, "large")
    )
    anomalies = join_lookup(files, materialize(group_medians), group_cols).filter(
        problem.isNotNull()
    )
    return anomalies.select(
        *OBJECT_KEY_COLUMNS, size, median_size, problem.alias("problem")
    )
