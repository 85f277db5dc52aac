"""Match the stream of landed files with the stream of their notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    isnull,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, LongType, TimestampType

from feedmart.functions.dates import MICROS_PER_MINUTE, utc_date, week_start
from feedmart.operators.days import collect_distinct_days, is_in_days
from feedmart.operators.ordered import with_running_totals
from feedmart.schemas import DELIVERY, DELIVERY_FIELDS, struct
from feedmart.sinks.tables import ParquetTable
from feedmart.sources.notifications import decode_events, is_creation
from feedmart.streaming.runner import BATCH, for_each_batch
from feedmart.workspace import materialize

_WEEK = struct(week=DateType())
# Each row represents either lines from a delivery or a notification for a file.
_EVENT = struct(DELIVERY_FIELDS, message_id=LongType(), received_at=TimestampType())
_EVENT_STATE = struct(_EVENT, struct(count=LongType()), _WEEK, BATCH)
DELIVERY_NOTICES = struct(
    DELIVERY_FIELDS,
    line_count=LongType(),
    notices=LongType(),
    first_notice_at=TimestampType(),
)


def match_notices(
    lines: DataFrame, messages: DataFrame, root: str, bucket: str, minutes: int = 60
) -> DataFrame:
    """Maintain and return per-delivery counts of notifications received within ``minutes``.

    A stream-stream outer join would delay the latest deliveries until the watermark passed them.
    Instead, both streams are stored partitioned by candidate delivery week, and each batch
    recomputes the matches for the weeks it affects, regardless of which stream is ahead.
    """
    spark = lines.sparkSession
    timeout_us = minutes * MICROS_PER_MINUTE
    state = ParquetTable(spark, f"{root}/seen", _EVENT_STATE, ["week", "batch_id"])
    matched = ParquetTable(
        spark, f"{root}/matched", struct(DELIVERY_NOTICES, _WEEK), ["week"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.groupBy(*_EVENT.names).count().withColumn("batch_id", lit(batch_id))
        )
        by_week = materialize(
            counts.withColumn("week", explode(_affected_weeks(timeout_us)))
        )
        state.replace_partitions(by_week)
        affected = state.read().filter(
            is_in_days(col("week"), collect_distinct_days(by_week, "week"))
        )
        matched.replace_partitions(_count_notices(affected, timeout_us))

    created = decode_events(messages).filter(
        is_creation() & (col("bucket_name") == bucket)
    )
    notices = created.select(
        col("object_key").alias("feed_file"), "message_id", "received_at"
    )
    combined = lines.select(*DELIVERY).unionByName(notices, allowMissingColumns=True)
    for_each_batch(combined, root, process_batch)
    return matched.read().select(*DELIVERY_NOTICES.names)


def _affected_weeks(timeout_us: int) -> Column:
    earliest_landing = timestamp_micros(unix_micros("received_at") - timeout_us)
    first_week = week_start(utc_date(coalesce("landed_at", earliest_landing)))
    last_week = week_start(utc_date(coalesce("landed_at", "received_at")))
    week_starts = sequence(unix_date(first_week), unix_date(last_week), lit(7))
    return transform(week_starts, date_from_unix_date)


def _count_notices(events: DataFrame, timeout_us: int) -> DataFrame:
    """Count each delivery's notifications without a range join.

    Each file's running notification count is sampled just before a delivery lands and again at
    its timeout. The difference is the count for that delivery.
    """
    is_notice = isnull("landed_at")
    running_total = col("running_total")
    delivery_keys = ["week", *DELIVERY]
    landed_us = unix_micros("landed_at")
    boundaries = (
        events.filter(~is_notice)
        .groupBy(*delivery_keys)
        .agg(F.sum("count").alias("line_count"), lit(0).alias("messages"))
        .withColumn("moment", explode(array(landed_us - 1, landed_us + timeout_us)))
    )
    notices = (
        events.filter(is_notice)
        .groupBy("feed_file", unix_micros("received_at").alias("moment"))
        .agg(count_distinct("message_id").alias("messages"))
    )
    combined = materialize(boundaries.unionByName(notices, allowMissingColumns=True))
    # Notifications have a null landed_at, so they sort before boundaries with the same timestamp.
    timeline = with_running_totals(
        combined, ["feed_file"], ["moment", "landed_at"], "messages"
    )

    counts = (
        timeline.filter(~is_notice)
        .groupBy(*delivery_keys, "line_count")
        .agg(
            F.min(running_total).alias("earlier"),
            (F.max(running_total) - F.min(running_total)).alias("notices"),
        )
    )
    next_notices = timeline.filter(is_notice).select(
        "feed_file", (running_total - col("messages")).alias("earlier"), "moment"
    )
    first_notice_at = when(col("notices") > 0, timestamp_micros("moment"))
    joined = counts.join(next_notices, ["feed_file", "earlier"], "left")
    return joined.withColumn("first_notice_at", first_notice_at)
