"""Streaming jobs that monitor storage notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    lit,
    unix_micros,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from feedmart.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    time_slot,
    utc_date,
)
from feedmart.functions.numbers import checked_sum
from feedmart.landing_area import LAKE_TRANSACTIONS
from feedmart.operators.days import collect_distinct_days
from feedmart.schemas import struct
from feedmart.sinks.tables import DayTable, ParquetTable
from feedmart.sources.notifications import decode_events, is_creation
from feedmart.streaming.runner import for_each_batch

EVENTS = struct(
    bucket_name=StringType(),
    object_key=StringType(),
    event_time=TimestampType(),
    event_name=StringType(),
    size_bytes=LongType(),
    etag=StringType(),
)
ARRIVAL_WINDOWS = struct(
    bucket_name=StringType(),
    window_start=TimestampType(),
    arrivals=LongType(),
    total_bytes=LongType(),
    delayed=LongType(),
)
ACTIVE_PERIODS = struct(
    bucket_name=StringType(), first=TimestampType(), last=TimestampType()
)
SILENCES = struct(
    bucket_name=StringType(),
    silent_from=TimestampType(),
    silent_until=TimestampType(),
    silent_hours=DoubleType(),
)


def deduplicate_events(messages: DataFrame, root: str) -> DataFrame:
    """Append new events, dropping duplicates however late they arrive; return all stored events.

    Each batch is deduplicated against the output table's rows for the same days. This avoids
    unbounded streaming state and lets each task drop its own duplicates before the shuffle.
    """
    schema = struct(EVENTS, event_day=DateType())
    table = DayTable(messages.sparkSession, f"{root}/events", schema, "event_day")

    def append_new_events(batch: DataFrame, _: int) -> None:
        stored = table.read_days(collect_distinct_days(batch, "event_day")).withColumn(
            "seen", lit(True)
        )
        grouped = batch.unionByName(stored, allowMissingColumns=True).groupBy(
            *batch.columns
        )
        table.append(grouped.agg(F.max("seen").alias("seen")).filter(isnull("seen")))

    required_cols = ["bucket_name", "object_key", "event_time", "event_name"]
    events = decode_events(messages).dropna(subset=required_cols).select(*EVENTS.names)
    for_each_batch(
        events.withColumn("event_day", utc_date("event_time")), root, append_new_events
    )
    return table.read().select(*EVENTS.names)


def track_arrival_windows(
    messages: DataFrame, root: str, delay_minutes: int = 5
) -> DataFrame:
    """Maintain and return windowed totals of arrivals, bytes and delayed notifications per bucket.

    Windows are 24 hours long and slide by eight hours. Each batch upserts only changed windows.
    """
    arrivals = (
        decode_events(messages).filter(is_creation()).dropna(subset="bucket_name")
    )
    delay_us = unix_micros("received_at") - unix_micros("event_time")
    windows = arrivals.groupBy(
        "bucket_name", F.window("event_time", "24 hours", "8 hours")
    ).agg(
        count("*").alias("arrivals"),
        coalesce(checked_sum("size_bytes"), lit(0)).alias("total_bytes"),
        count_if(delay_us > delay_minutes * MICROS_PER_MINUTE).alias("delayed"),
    )
    schema = struct(ARRIVAL_WINDOWS, window_day=DateType())
    table = DayTable(
        messages.sparkSession, f"{root}/arrival_windows", schema, "window_day"
    )
    window_cols = {
        "window_start": col("window.start"),
        "window_day": utc_date("window.start"),
    }

    def upsert_windows(updates: DataFrame, _: int) -> None:
        table.upsert(updates, ["bucket_name", "window_start"])

    for_each_batch(
        windows.withColumns(window_cols).drop("window"), root, upsert_windows, "update"
    )
    return table.read().select(*ARRIVAL_WINDOWS.names)


def track_silences(messages: DataFrame, root: str, hours: int = 14) -> DataFrame:
    """Maintain and return gaps longer than ``hours`` between a bucket's lake transaction files.

    The only state is each bucket's active periods, which contain no such gap. A late notification
    extends, adds or merges periods, which corrects the gaps between them.
    """
    spark = messages.sparkSession
    gap_us = hours * MICROS_PER_HOUR
    periods = ParquetTable(spark, f"{root}/active_periods", ACTIVE_PERIODS)
    silences = ParquetTable(spark, f"{root}/silences", SILENCES)

    def process_batch(batch: DataFrame, _: int) -> None:
        # No gap within a slot can exceed the threshold, so only its first and last arrivals matter.
        slots = batch.groupBy(
            "bucket_name", time_slot("event_time", gap_us).alias("slot")
        )
        spans = slots.agg(
            F.min("event_time").alias("first"), F.max("event_time").alias("last")
        )
        periods.rewrite(
            lambda stored: _merge_periods(
                stored.unionByName(spans.drop("slot")), gap_us
            )
        )
        silences.overwrite(_gaps_between_periods(periods.read()))

    key = col("object_key")
    is_feed = is_creation() & key.startswith(LAKE_TRANSACTIONS) & key.endswith(".csv")
    arrivals = (
        decode_events(messages)
        .filter(is_feed)
        .select("bucket_name", "event_time")
        .dropna()
    )
    for_each_batch(arrivals, root, process_batch)
    return silences.read()


def _merge_periods(spans: DataFrame, gap_us: int) -> DataFrame:
    window = Window.partitionBy("bucket_name").orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "after_gap", unix_micros("first") - unix_micros(prev_max_end) > gap_us
    )
    numbered = flagged.withColumn("period", count_if("after_gap").over(window))
    return numbered.groupBy("bucket_name", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _gaps_between_periods(periods: DataFrame) -> DataFrame:
    next_start = lead("first").over(Window.partitionBy("bucket_name").orderBy("first"))
    gaps = periods.withColumns(
        {"silent_from": col("last"), "silent_until": next_start}
    ).dropna()
    duration_us = unix_micros("silent_until") - unix_micros("silent_from")
    return gaps.withColumn("silent_hours", duration_us / MICROS_PER_HOUR)
