"""Replay the raw tables as the files and loads in which they originally arrived.

This lets a mart be backfilled with the same jobs that run its daily loads. No data rows are added
or modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    max_by,
    regexp_extract,
    sha1,
    struct,
    timestamp_micros,
    unix_micros,
)

from feedmart import storage
from feedmart.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    time_slot,
    utc_midnight,
)
from feedmart.operators.days import day_literal, get_landing_date_range
from feedmart.operators.gather import repartition_compressed
from feedmart.operators.joins import join_lookup
from feedmart.schemas import DELIVERY, FEED_FIELDS, LINE_ORIGIN
from feedmart.session import MAX_OPEN_FILES, bytes_per_batch, temporary_settings
from feedmart.sources.csv_feeds import STANDARD_CSV
from feedmart.sources.file_streams import stream_parquet
from feedmart.sources.landed_files import is_safe_object_key
from feedmart.sources.raw import read_table
from feedmart.workspace import materialize, scratch_folder, scratch_scope

# CSV writers use very little memory, so many can be open at once.
_OPEN_CSV_FILES = 64


def export_csv(df: DataFrame, path: str, split_by: str | None = None) -> str:
    """Write ``df`` to the new folder ``path`` as CSV files with headers, and return the path."""
    writer = df.write.options(**STANDARD_CSV.file_options(), emptyValue="")
    (writer.partitionBy(split_by) if split_by else writer).csv(path)
    return path


def export_feed(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write the feed fields of a raw table as CSV to a scratch folder, and return its path."""
    feed_df = read_table(spark, data_dir, table).drop(*LINE_ORIGIN.names)
    return export_csv(feed_df, scratch_folder(spark, table))


def export_lists(spark: SparkSession, data_dir: str, feed: str) -> list[str]:
    """Write each list of a client ``feed`` to a scratch folder; return the paths, oldest first."""
    deliveries = read_table(spark, data_dir, f"{feed}_deliveries")
    export_df = deliveries.withColumn("landed_at", unix_micros("landed_at"))
    path = export_csv(export_df, scratch_folder(spark, feed), split_by="landed_at")
    names = sorted(
        storage.list_subfolders(spark, path), key=lambda name: int(name.split("=")[1])
    )
    return [export_feed(spark, data_dir, feed), *(f"{path}/{name}" for name in names)]


def export_deliveries(lines: DataFrame, path: str) -> str:
    """Write transaction lines as CSV under ``path``, partitioned by delivery."""
    rebalanced = lines.hint("rebalance", "feed_file", "landed_at")
    return export_csv(
        rebalanced.select(*FEED_FIELDS, _delivery_id().alias("delivery")),
        path,
        split_by="delivery",
    )


def with_file_size(deliveries: DataFrame, path: str) -> DataFrame:
    """Add each delivery's ``file_size`` by listing the output of :func:`export_deliveries`.

    A large delivery spans several part files. The header is counted once, as for a single file.
    """
    header_bytes = len(",".join(FEED_FIELDS)) + 1
    delivery_id = regexp_extract("path", "/delivery=([0-9a-f]+)/[^/]+$", 1).alias(
        "delivery"
    )
    size = F.sum(col("size_bytes") - header_bytes) + header_bytes
    part_files = storage.list_files(deliveries.sparkSession, path)
    sizes = part_files.groupBy(delivery_id).agg(size.alias("file_size"))
    keyed = deliveries.withColumn("delivery", _delivery_id())
    return keyed.join(sizes, "delivery").drop("delivery")


@scratch_scope()
def land_files(df: DataFrame, folder: str, key: Column) -> None:
    """Write raw table rows to ``folder`` in their source format, one file per ``key``.

    Unparsed lines are written as text in line order, and other rows as CSV with a header.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(df.sparkSession, "parts")
    keys = dict(
        df.select(key).distinct().toDF("key").select(sha1("key"), "key").collect()
    )
    if unsafe_keys := [name for name in keys.values() if not is_safe_object_key(name)]:
        raise ValueError(f"no file can have the key {unsafe_keys[0]!r}")
    by_file = repartition_compressed(
        df.withColumn("file", sha1(key)).drop(*LINE_ORIGIN.names), "file"
    )
    if "line_text" in df.columns:
        ordered = by_file.sortWithinPartitions("file", "line_no").select(
            "file", "line_text"
        )
        writer = ordered.write.format("text")
        max_open_files = 0
    else:
        writer = by_file.write.format("csv").options(
            **STANDARD_CSV.file_options(), emptyValue=""
        )
        max_open_files = _OPEN_CSV_FILES
    with temporary_settings(spark, {MAX_OPEN_FILES: str(max_open_files)}):
        writer.save(staging_dir, partitionBy="file", maxRecordsPerFile=0)
    storage.make_folder(spark, folder)
    for part in storage.glob_paths(spark, staging_dir, "/file=*/part-*"):
        storage.move(
            spark, part, f"{folder}/{keys[part.split('/')[-2].removeprefix('file=')]}"
        )


def with_header_placeholders(lines: DataFrame) -> DataFrame:
    """Add an empty header line to unparsed ``lines`` for each delivery that is missing one."""
    deliveries = lines.groupBy(*DELIVERY).agg(
        bool_or(col("line_no") == 1).alias("is_headed")
    )
    empty_header = {"line_no": lit(1), "line_text": lit("")}
    placeholders = (
        deliveries.filter("NOT is_headed").drop("is_headed").withColumns(empty_header)
    )
    return lines.unionByName(placeholders, allowMissingColumns=True)


def stream_in_landing_order(lines: DataFrame) -> DataFrame:
    """Stream ``lines`` in micro-batches ordered by landing time, regardless of batch size."""
    spark = lines.sparkSession
    source_dir = scratch_folder(lines.sparkSession, "inbox")
    partitioned = lines.repartitionByRange("landed_at", "line_id")
    partitioned.write.option("maxRecordsPerFile", 0).parquet(source_dir)
    # File streams are ordered by modification time, so derive it from each file's partition number.
    for part in storage.glob_paths(spark, source_dir, "/part-*"):
        fs, hadoop_path = storage.get_fs_and_path(spark, part)
        fs.setTimes(
            hadoop_path, 1000 * (1 + int(hadoop_path.getName().split("-")[1])), -1
        )
    return stream_parquet(spark, source_dir, lines.schema, bytes_per_batch(spark))


def landing_periods(df: DataFrame, count: int) -> list[Column]:
    """Return predicates that split the landing time range into ``count`` periods, oldest first.

    The first and last periods are unbounded, so the predicates can be reused for other feeds.
    Rows with a null landing time belong to the first period.
    """
    landed_at = col("landed_at")
    first, last = df.agg(
        unix_micros(F.min(landed_at)), unix_micros(F.max(landed_at))
    ).first()
    start, duration = (0, 0) if first is None else (first, last - first)
    cutoffs = [
        timestamp_micros(lit(start + duration * n // count)) for n in range(1, count)
    ]
    lower_bounds = [lit(True), *(landed_at > end for end in cutoffs)]
    upper_bounds = [
        *(landed_at.isNull() | (landed_at <= end) for end in cutoffs),
        lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def split_into_loads(df: DataFrame, count: int = 2) -> list[DataFrame]:
    """Split ``df`` into ``count`` loads in landing order. A delivery never spans loads."""
    return [df.filter(period) for period in landing_periods(df, count)]


def landed_on_last_day(lines: DataFrame) -> Column:
    """Return a predicate for rows that landed on or after the last UTC landing day of ``lines``."""
    _, last_day = get_landing_date_range(lines)
    return col("landed_at") >= utc_midnight(day_literal(last_day))


def split_history_and_last_day(lines: DataFrame) -> dict[str, DataFrame]:
    """Split ``lines`` into ``history`` and ``last_day`` loads at the last UTC landing day."""
    is_last_day = landed_on_last_day(lines)
    return {
        "history": lines.filter(~is_last_day),
        "last_day": lines.filter(is_last_day),
    }


def before_last_file(lines: DataFrame) -> DataFrame:
    """Return ``lines`` without any rows from the most recently landed file."""
    (last_file,) = lines.agg(max_by("feed_file", "landed_at")).first()
    return lines.filter(col("feed_file") != last_file)


def split_intraday_loads(df: DataFrame) -> list[DataFrame]:
    """Split ``df`` into three loads by UTC landing hour: 0-7, 8-15 and 16-23."""
    hour = (
        time_slot("landed_at", MICROS_PER_HOUR)
        - time_slot("landed_at", MICROS_PER_DAY) * 24
    )
    return [
        df.filter(hour.between(start_hour, start_hour + 7)) for start_hour in (0, 8, 16)
    ]


def split_first_and_resent(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into each file's first delivery and its redeliveries."""
    return _split_by_delivery(lines, F.min)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return the lines of each file's latest delivery."""
    return _split_by_delivery(lines, F.max)[0]


def _split_by_delivery(
    lines: DataFrame, agg_fn: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    # Wrap in a struct so that an initial list's null timestamp compares as the earliest.
    sort_key = struct("landed_at")
    deliveries = lines.select(*DELIVERY).distinct()
    selected = deliveries.groupBy("feed_file").agg(agg_fn(sort_key).alias("picked"))
    joined = join_lookup(lines, materialize(selected), ["feed_file"])
    is_selected = sort_key == col("picked")
    return joined.filter(is_selected).drop("picked"), joined.filter(~is_selected).drop(
        "picked"
    )


def _delivery_id() -> Column:
    """Hash the file name and landing time into a delivery ID that is safe as a folder name."""
    return sha1(concat_ws("@", "feed_file", unix_micros("landed_at")))
