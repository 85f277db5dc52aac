"""Path-based Parquet tables with an explicit schema and a single writer at a time.

Spark commits a write only after all its tasks succeed, so executor failures never leave partial
data in a table. Rewrites that derive a table from its own rows can also recover from an
application failure: see :meth:`ParquetTable.rewrite`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, when
from pyspark.sql.types import StructType

from feedmart import storage
from feedmart.frames import create_empty_df
from feedmart.functions.dates import day_parts
from feedmart.operators.days import Day, day_literal, collect_distinct_days, is_in_days
from feedmart.operators.joins import fits_broadcast, join_lookup
from feedmart.schemas import DAY_PARTS, struct
from feedmart.session import MAX_OPEN_FILES, temporary_settings
from feedmart.workspace import DENSE_CODEC, unique_name

Transform = Callable[[DataFrame], DataFrame]

# Published directories contain only data files, since some readers fail on anything else.
NO_MARKER_FILES = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "parquet.summary.metadata.level": "NONE",
}
# Opening a file per day costs more than writing a few rows, so even small writes use every core.
_SMALL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TARGET_FILE_BYTES = 128 * 2**20
# Rows per day at which a dedicated scan or file becomes cheaper than a shuffle.
BULK_ROWS = 5_000
# Concurrent writers let tasks that read only a few days skip the sort by day. Union output
# partitioning is disabled because Spark would run a union of single partitions as one task.
_CONCURRENT_WRITE_SETTINGS = {
    MAX_OPEN_FILES: "16",
    "spark.sql.unionOutputPartitioning": "false",
}
# Each large day partition adds a scan to the query plan, which every write task has to load.
_LARGE_DAYS_PER_WRITE = 48
_LARGE_DAY = "large_day"


class ParquetTable:
    """A table stored as a Parquet directory, optionally partitioned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return storage.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self._read_folders([self.path] if self.exists() else [])

    def not_stored(self, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose unique key (``key_cols``) is not in the table."""
        return rows.join(self.read(), list(key_cols), "left_anti")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self.recover()
        self._write(self._arrange(rows), "overwrite")

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.overwrite(create_empty_df(self.spark, self.schema))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self.recover()
        self._write(self._arrange(rows), "append")

    def append_new(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Idempotently append the ``rows`` whose unique key (``key_cols``) is not in the table."""
        self.recover()
        self.append(self.not_stored(rows, key_cols).hint("rebalance"))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic overwrite)."""
        self.recover()
        self._write(self._arrange(rows), "overwrite", overwrite_mode="dynamic")

    def rewrite(self, transform: Transform) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows.

        The result is first written in full to a sibling staging directory. A failure during
        staging leaves the table untouched; after that, :meth:`recover` can complete the rewrite.
        """
        self.recover()
        self._publish_staged(transform(self.read()), days=None, arrange=self._arrange)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call before reading the table to compute an update."""
        for staging_dir in storage.glob_paths(self.spark, self.path, ".rewrite_*"):
            ready_path = f"{staging_dir}/ready"
            done_path = f"{staging_dir}/done"
            if storage.exists(self.spark, ready_path) and not storage.exists(
                self.spark, done_path
            ):
                self._apply_staged(staging_dir, self._arrange)
                storage.write_text(self.spark, done_path)

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(storage.literal_path, paths)).select(
            *self.schema.names
        )

    def _publish_staged(
        self,
        rows: DataFrame,
        days: Collection[Day] | None,
        arrange: Transform,
        large_day_col: Column | None = None,
    ) -> None:
        staging_dir = f"{self.path}.{unique_name('rewrite')}"
        self._stage(self._conform(rows), f"{staging_dir}/rows", large_day_col)
        storage.write_text(self.spark, f"{staging_dir}/days.json", _days_to_json(days))
        storage.write_text(self.spark, f"{staging_dir}/ready")
        self._apply_staged(staging_dir, arrange)
        # Delete the ready marker first so recovery never treats partially deleted data as complete.
        for cleanup_path in (f"{staging_dir}/ready", staging_dir):
            fs, hadoop_path = storage.get_fs_and_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def _stage(self, rows: DataFrame, path: str, large_day_col: Column | None) -> None:
        if large_day_col is None:
            _writer(rows, "error").parquet(path)
            return
        with temporary_settings(self.spark, _CONCURRENT_WRITE_SETTINGS):
            labelled_df = rows.withColumn(_LARGE_DAY, large_day_col)
            _writer(labelled_df, "error").parquet(path, partitionBy=_LARGE_DAY)

    def _apply_staged(self, staging_dir: str, arrange: Transform) -> None:
        self._replace(
            self._staged_rows(f"{staging_dir}/rows"),
            self._staged_days(staging_dir),
            arrange,
        )

    def _staged_rows(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(storage.literal_path(path))

    def _staged_days(self, staging_dir: str) -> list[Day] | None:
        return _days_from_json(
            storage.read_text(self.spark, f"{staging_dir}/days.json")
        )

    def _replace(
        self, rows: DataFrame, days: Collection[Day] | None, arrange: Transform
    ) -> None:
        """Overwrite the table with ``rows``. Subclasses limit this to ``days`` when not None."""
        self._write(arrange(rows), "overwrite")

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> None:
        writer = _writer(self._conform(rows), mode).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, partitionBy=self.partition_by or None)


class DayTable(ParquetTable):
    """A Parquet table partitioned by day, e.g. ``year=2024/month=01/day=05``.

    The partition columns are derived from ``day_column`` on every write and always read as
    strings, which preserves zero padding and prevents duplicate directories for the same day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        day_column: str = "bus_dt",
    ) -> None:
        super().__init__(spark, path, struct(columns, DAY_PARTS), DAY_PARTS.names)
        self.columns = columns
        self.day_column = day_column

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read only the partitions for ``days``, without listing files in other months."""
        months = set(map(_month_folder, days))
        return self._read_months(lambda month: month in months).filter(
            is_in_days(_partition_date(), days)
        )

    def read_range(self, start: date, end: date) -> DataFrame:
        """Read the partitions from ``start`` to ``end`` inclusive. See :meth:`read_days`."""
        first_month = _month_folder(start)
        last_month = _month_folder(end)
        in_range = _partition_date().between(day_literal(start), day_literal(end))
        return self._read_months(
            lambda month: first_month <= month <= last_month
        ).filter(in_range)

    def files(self) -> DataFrame:
        """List the data files with their day and ``size_bytes``, without opening them."""
        path_pattern = r".*/year=([^/]+)/month=([^/]+)/day=([^/]+)/[^/]+"
        day = regexp_replace("path", path_pattern, "$1-$2-$3").try_cast("date")
        files_df = storage.list_files(self.spark, storage.literal_path(self.path))
        return files_df.withColumn(self.day_column, day)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the table, keeping existing partitions until all ``rows`` are written."""
        self.recover()
        if self.exists():
            self.replace_days(rows, collect_distinct_days(self.read(), self.day_column))
        else:
            self.append(rows)

    def replace_days(self, rows: DataFrame, days: Collection[Day]) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, clearing those that get no rows."""
        self.recover()
        self._replace(rows, days, self._arrange)

    def rewrite_days(
        self,
        days: Collection[Day],
        transform: Transform,
        arrange: Transform | None = None,
        shuffle_all: bool = False,
    ) -> None:
        """Run :meth:`rewrite` on ``days`` only. ``transform`` must not return rows for other days.

        Existing data is already partitioned by day, so large partitions skip the shuffle: each is
        staged in its own directory and published in as few files as its size requires.
        ``arrange`` distributes the remaining rows across write tasks, each of which writes one
        file per day. With ``shuffle_all``, every row goes through ``arrange``, which suits a
        ``transform`` that does not preserve the partitioning anyway.
        """
        self.recover()
        if days:
            existing_df = self.read_days(days).select(*self.columns.names)
            large_day_col = None if shuffle_all else self._large_day(existing_df)
            self._publish_staged(
                transform(existing_df), days, arrange or self._arrange, large_day_col
            )

    def merge(
        self,
        rows: DataFrame,
        delete_keys_df: DataFrame,
        days: Collection[Day],
        is_bulk: Column | None = None,
    ) -> None:
        """Insert ``rows`` and delete the existing rows in ``days`` that match ``delete_keys_df``.

        ``delete_keys_df`` contains only key columns. Partitions outside ``days`` are only
        appended to. ``is_bulk`` must never be null and flags rows that come in long runs of the
        same day. Those rows are appended by the tasks that read them, without a shuffle.
        """
        in_rewrite_days = is_in_days(col(self.day_column), days)
        rows = rows.select(*self.columns.names)

        def apply_merge(existing_df: DataFrame) -> DataFrame:
            retained_df = join_lookup(
                existing_df, delete_keys_df, delete_keys_df.columns, "left_anti"
            )
            return retained_df.unionByName(rows.filter(in_rewrite_days))

        self.rewrite_days(
            days,
            apply_merge,
            shuffle_all=bool(days) and not fits_broadcast(delete_keys_df),
        )
        append_df = rows.filter(~in_rewrite_days) if days else rows
        if is_bulk is None:
            self.append(append_df)
            return
        with temporary_settings(self.spark, _CONCURRENT_WRITE_SETTINGS):
            self._write(
                append_df.filter(is_bulk).union(
                    self._arrange(append_df.filter(~is_bulk))
                ),
                "append",
            )

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``rows`` on ``key_cols``, which must determine each row's day partition."""
        self.recover()
        keys_df, days = rows.select(*key_cols), set()
        if self.exists():
            existing_df = self.read_days(collect_distinct_days(rows, self.day_column))
            days = collect_distinct_days(
                existing_df.join(keys_df, list(key_cols), "left_semi"), self.day_column
            )
        self.merge(rows, keys_df, days)

    def _large_day(self, existing_df: DataFrame) -> Column | None:
        """Return a column with the row's day for large partitions and null for all others.

        Return None if no day in ``existing_df`` has at least ``BULK_ROWS`` rows.
        """
        day = col(self.day_column)
        counts_df = existing_df.groupBy(day.alias("day")).count()
        large_days = collect_distinct_days(
            counts_df.filter(col("count") >= BULK_ROWS), "day"
        ) - {None}
        return when(is_in_days(day, large_days), day) if large_days else None

    def _apply_staged(self, staging_dir: str, arrange: Transform) -> None:
        day_dirs = {
            name.removeprefix(f"{_LARGE_DAY}="): f"{staging_dir}/rows/{name}"
            for name in storage.list_subfolders(self.spark, f"{staging_dir}/rows")
            if name.startswith(f"{_LARGE_DAY}=")
        }
        if not day_dirs:
            super()._apply_staged(staging_dir, arrange)
            return
        small_dir = day_dirs.pop(_NULL_PARTITION, None)
        if small_days := set(self._staged_days(staging_dir)) - set(
            map(date.fromisoformat, day_dirs)
        ):
            small_df = (
                self._staged_rows(small_dir)
                if small_dir
                else create_empty_df(self.spark, self.schema)
            )
            self._replace(small_df, small_days, arrange)
        scans = map(self._one_task_per_file, day_dirs.values())
        with temporary_settings(self.spark, _CONCURRENT_WRITE_SETTINGS):
            while batch := list(islice(scans, _LARGE_DAYS_PER_WRITE)):
                self._write(
                    reduce(DataFrame.union, batch),
                    "overwrite",
                    overwrite_mode="dynamic",
                )

    def _one_task_per_file(self, path: str) -> DataFrame:
        num_files = math.ceil(
            storage.content_bytes(self.spark, path) / TARGET_FILE_BYTES
        )
        return self._staged_rows(path).coalesce(num_files)

    def _read_months(self, predicate: Callable[[str], bool]) -> DataFrame:
        paths = storage.glob_paths(self.spark, self.path, "/year=*/month=*")
        return self._read_folders(
            [path for path in paths if predicate(path[path.rindex("year=") :])]
        )

    def _replace(
        self, rows: DataFrame, days: Collection[Day] | None, arrange: Transform
    ) -> None:
        if days is None:
            super()._replace(rows, days, arrange)
            return
        days_to_clear = set(days) - collect_distinct_days(rows, self.day_column)
        self._write(arrange(rows), "overwrite", overwrite_mode="dynamic")
        for day in days_to_clear:
            empty_df = create_empty_df(self.spark, self.columns)
            _writer(empty_df, "overwrite").parquet(f"{self.path}/{_day_folder(day)}")

    def _arrange(self, rows: DataFrame) -> DataFrame:
        # Unlike a repartition by day, a rebalance splits a skewed day across multiple tasks.
        return rows.select(*self.columns.names).hint("rebalance", self.day_column)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return super()._conform(rows.withColumns(day_parts(col(self.day_column))))

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> None:
        with temporary_settings(rows.sparkSession, _SMALL_WRITE_SETTINGS):
            super()._write(rows, mode, overwrite_mode)


def day_partition(day: Day) -> dict[str, str]:
    """Return the :class:`DayTable` partition values for ``day``."""
    return dict(
        zip(
            DAY_PARTS.names,
            day.isoformat().split("-") if day else [_NULL_PARTITION] * 3,
        )
    )


def _partition_date() -> Column:
    """Derive the date from partition columns only, so filters on it enable partition pruning."""
    return concat("year", lit("-"), "month", lit("-"), "day").try_cast("date")


def _day_folder(day: Day) -> str:
    return "/".join(f"{name}={value}" for name, value in day_partition(day).items())


def _month_folder(day: Day) -> str:
    return _day_folder(day).rpartition("/")[0]


def _days_to_json(days: Collection[Day] | None) -> str:
    return json.dumps(
        None if days is None else [day and day.isoformat() for day in days]
    )


def _days_from_json(text: str) -> list[Day] | None:
    iso_dates = json.loads(text)
    return (
        None
        if iso_dates is None
        else [day and date.fromisoformat(day) for day in iso_dates]
    )


def _writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    return rows.write.mode(mode).options(**NO_MARKER_FILES, compression=DENSE_CODEC)
