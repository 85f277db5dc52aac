"""Data lake implementation of the mart: loads CSV feeds into Parquet without rejecting rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, xxhash64
from pyspark.sql.types import StructType

from feedmart import schemas, storage
from feedmart.operators.days import Day
from feedmart.operators.dimensions import DuplicateIdPolicy, with_top_flag
from feedmart.operators.facts import summarise, to_detail
from feedmart.plans.incremental import WHOLE_DELIVERY, AdditiveDetail, RestatingDetail
from feedmart.plans.maintenance import compact, refresh_top_flags
from feedmart.sinks.catalog import Database
from feedmart.sinks.tables import BULK_ROWS, DayTable, ParquetTable
from feedmart.sources.csv_feeds import STANDARD_CSV, CsvDialect, read_csv
from feedmart.sources.landed_files import (
    LandedFile,
    with_delivery_metadata,
    build_deliveries_df,
)
from feedmart.workspace import materialize, scratch_scope, unique_name

# What a load overwrites: all facts, the business day each delivery restates, previous
# deliveries of the same files, or nothing.
WriteMode = Literal["replace_all", "replace_days", "replace_files", "append"]


@dataclass(frozen=True)
class FeedFormat:
    """Parsing options for the lake's feeds.

    ``strict`` fails the load on a malformed date or integer, which otherwise becomes null.
    ``check_header`` fails the load if the header does not match the feed's field names and order.
    """

    date_pattern: str = schemas.LAKE_DATE_PATTERN
    dialect: CsvDialect = STANDARD_CSV
    strict: bool = False
    check_header: bool = False


class Lake:
    """The mart's two dimension tables and two fact tables, stored under ``root``.

    All loads and maintenance operations share these tables and can run in any order. An existing
    day partition is never modified until its new rows have been fully written. ``repeated_ids``
    sets how to handle lines whose client ID is duplicated in the top-client list.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed_format: FeedFormat = FeedFormat(),
        repeated_ids: DuplicateIdPolicy = "multiply",
    ) -> None:
        self.spark = spark
        self.root = root
        self.feed_format = feed_format
        self.repeated_ids = repeated_ids
        self.dim_clients = ParquetTable(
            spark, f"{root}/dim_clients", schemas.DIM_CLIENTS
        )
        self.dim_clients_top = ParquetTable(
            spark, f"{root}/dim_clients_top", schemas.DIM_CLIENTS_TOP
        )
        self.fact_detail = DayTable(spark, f"{root}/fact_detail", schemas.LAKE_DETAIL)
        self.fact_summ = DayTable(spark, f"{root}/fact_summ", schemas.FACT_SUMM)
        self.additive = AdditiveDetail(self.fact_detail, root)
        self.restating = RestatingDetail(self.fact_detail, root)

    @property
    def tables(self) -> dict[str, ParquetTable]:
        """The four tables, keyed by name."""
        return {
            "dim_clients": self.dim_clients,
            "dim_clients_top": self.dim_clients_top,
            "fact_detail": self.fact_detail,
            "fact_summ": self.fact_summ,
        }

    def load_dimension(self, name: str, csv_path: str) -> None:
        """Overwrite dimension ``name`` with its uncleaned feed, once the feed is fully read."""
        feed_df = self._read(csv_path, schemas.DIMENSIONS[name])
        self.tables[name].rewrite(lambda _: feed_df)

    def load_dimensions(self, clients_csv: str, top_clients_csv: str) -> None:
        """Overwrite both dimension tables."""
        self.load_dimension("dim_clients", clients_csv)
        self.load_dimension("dim_clients_top", top_clients_csv)

    def load_detail(self, transactions_csv: str) -> None:
        """Overwrite the detail table with typed, flagged transactions; the summary is unchanged."""
        self._replace_detail(self._read_feed(transactions_csv))

    def load_facts(
        self, transactions_csv: str, mode: WriteMode = "replace_all"
    ) -> None:
        """Load CSV as in :meth:`load_lines`, keying deliveries by URI and modification time."""
        _validate_write_mode(mode)
        if mode != "replace_files":
            self.load_lines(self._read_feed(transactions_csv), mode)
            return
        # A re-sent file with only a header has no rows, so it must be detected by listing files.
        files_df = storage.list_files(self.spark, transactions_csv)
        deliveries = files_df.select("uri", "modified_at").toDF(*schemas.DELIVERY)
        detail_df = self._to_rows(self._read_feed(transactions_csv))
        self.additive.load(detail_df, self.load_summary, deliveries=deliveries)

    def load_lines(
        self, lines: DataFrame, mode: WriteMode, part: str | None = None
    ) -> set[Day] | None:
        """Load landed ``lines`` into both fact tables; return the affected days, or None for all.

        A delivery may be split across several loads, each with its own ``part`` name. All loads
        are idempotent, except an ``append`` without a ``part``.
        """
        _validate_write_mode(mode)
        if mode in ("replace_files", "append"):
            supersede = mode == "replace_files"
            part_name = part or (WHOLE_DELIVERY if supersede else unique_name("append"))
            return self.additive.load(
                self._to_rows(lines), self.load_summary, part_name, supersede
            )
        days = None
        if mode == "replace_all":
            self._replace_detail(lines)
        else:
            self.additive.ledger.clear()
            days = self.restating.load(
                lines, self.feed_format.date_pattern, self._to_rows
            )
        self.load_summary(days)
        return days

    @scratch_scope()
    def load_files(self, files: Sequence[LandedFile]) -> set[Day]:
        """Load CSV ``files``, replacing their previous versions, and return the affected days.

        Empty files also replace their previous versions. All top-client flags are null until a
        top-client list has been loaded.
        """
        deliveries = build_deliveries_df(self.spark, files)
        lines = self._read_lines([storage.literal_path(file.path) for file in files])
        detail_df = materialize(
            self._to_rows(with_delivery_metadata(lines, deliveries)), dense=True
        )
        in_bulk = _is_dominant_day(detail_df)
        return self.additive.load(
            detail_df, self.load_summary, deliveries=deliveries, in_bulk=in_bulk
        )

    def load_summary(self, days: Collection[Day] | None = None) -> None:
        """Rebuild the summary for ``days`` (default: all) from the detail table, not the feed."""
        if days is None:
            self.fact_summ.replace_all(summarise(self.fact_detail.read()))
        elif days:
            self.fact_summ.replace_days(
                summarise(self.fact_detail.read_days(days)), days
            )

    def restamp(self) -> DataFrame:
        """Refresh all detail flags from the published top-client list; return the changed rows."""
        return refresh_top_flags(self.fact_detail, self.dim_clients_top.read())

    def compact(self) -> None:
        """Compact the small files created by appends to the detail table."""
        if self.fact_detail.exists():
            compact(self.fact_detail)

    def stored_lines(self, days: Collection[Day] | None = None) -> DataFrame:
        """Return the detail for ``days`` (default: all), without top-client join duplicates."""
        detail_df = (
            self.fact_detail.read()
            if days is None
            else self.fact_detail.read_days(days)
        )
        return detail_df.filter("is_copy IS NOT TRUE")

    def register(self, database: str, days: Collection[Day] | None = None) -> Database:
        """Register the tables in ``database``, adding all partitions or only those for ``days``."""
        catalog = Database(self.spark, database, self.root)
        for name, table in self.tables.items():
            catalog.register(name, table, days)
        return catalog

    def _replace_detail(self, lines: DataFrame) -> None:
        self.additive.ledger.clear()
        self.fact_detail.replace_all(self._to_rows(lines))
        self.restating.ledger.clear()

    def _to_rows(self, lines: DataFrame) -> DataFrame:
        self.dim_clients_top.recover()
        typed_df = to_detail(
            lines, self.feed_format.date_pattern, self.feed_format.strict
        )
        top_clients_df = self.dim_clients_top.read()
        flagged_df = with_top_flag(
            typed_df, top_clients_df, self.repeated_ids, with_copies_marked=True
        )
        return flagged_df.withColumn("part", lit(WHOLE_DELIVERY))

    def _read_feed(self, path: str) -> DataFrame:
        if not self.dim_clients_top.exists():
            raise FileNotFoundError(
                f"load the top clients first: {self.dim_clients_top.path}"
            )
        return self._read_lines([path])

    def _read_lines(self, paths: list[str]) -> DataFrame:
        return self._read(paths, schemas.FEED_TEXT).select(
            "*",
            lit(None).cast("bigint").alias("line_id"),
            col("_metadata.file_path").alias("feed_file"),
            col("_metadata.file_modification_time").alias("landed_at"),
        )

    def _read(self, path: str | list[str], schema: StructType) -> DataFrame:
        dialect = self.feed_format.dialect
        check_header = self.feed_format.check_header
        return read_csv(self.spark, path, schema, dialect, check_header=check_header)


def build_lake(
    spark: SparkSession,
    transactions_csv: str,
    clients_csv: str,
    top_clients_csv: str,
    root: str,
    database: str,
    feed_format: FeedFormat = FeedFormat(),
    mode: WriteMode = "replace_all",
) -> Lake:
    """Load the three feeds into the lake at ``root`` and register it as ``database``."""
    lake = Lake(spark, root, feed_format)
    lake.load_dimensions(clients_csv, top_clients_csv)
    lake.load_facts(transactions_csv, mode)
    lake.register(database)
    return lake


def _is_dominant_day(df: DataFrame) -> Column | None:
    """Return a predicate matching rows on their file's most frequent day.

    The day must have at least ``BULK_ROWS`` rows in that file; return None if no file qualifies.
    Each task reads a contiguous file split, so these rows are already clustered by day.
    """
    file_day_hash = xxhash64("feed_file", "bus_dt")
    counts_df = (
        df.groupBy("feed_file", "bus_dt").count().filter(col("count") >= BULK_ROWS)
    )
    dominant_keys = [
        key
        for _, key in counts_df.groupBy("feed_file")
        .agg(max_by(file_day_hash, "count"))
        .collect()
    ]
    return file_day_hash.isin(dominant_keys) if dominant_keys else None


def _validate_write_mode(mode: WriteMode) -> None:
    if mode not in get_args(WriteMode):
        raise ValueError(f"unknown write mode: {mode!r}")
