"""Incrementally sync a lake from a landing folder whose files may be overwritten in place."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from feedmart import landing_area, storage
from feedmart.functions.numbers import checked_sum
from feedmart.operators.ordered import latest_per_key
from feedmart.plans.lake import Lake
from feedmart.schemas import DELIVERY_FIELDS, DIMENSIONS, struct
from feedmart.sinks.tables import ParquetTable
from feedmart.sources.landed_files import LandedFile
from feedmart.workspace import materialize, scratch_scope

FILE_VERSIONS = struct(
    DELIVERY_FIELDS,
    object_key=StringType(),
    version_no=IntegerType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
    target=StringType(),
)


class FolderSync:
    """Loads new and modified files under ``landing`` into ``lake``.

    Files are identified by their full key relative to the folder, and versions by size and
    modification time. Keys with the ``transactions`` prefix load into the fact tables, and the two
    client lists into the dimensions; other files are tracked but not loaded. Deleting a file does
    not delete its rows.
    """

    def __init__(
        self,
        lake: Lake,
        landing: str,
        transactions: str = landing_area.LAKE_TRANSACTIONS,
        clients: str = landing_area.LAKE_CLIENTS + landing_area.CLIENT_LIST,
        top_clients: str = landing_area.LAKE_CLIENTS + landing_area.TOP_LIST,
    ) -> None:
        self.lake = lake
        self.landing = storage.qualified(lake.spark, landing)
        self.versions = ParquetTable(
            lake.spark, f"{lake.root}/landed_files", FILE_VERSIONS
        )
        key = col("object_key")
        self._target = (
            when(key == clients, "dim_clients")
            .when(key == top_clients, "dim_clients_top")
            .when(key.startswith(transactions), "fact_detail")
        )

    @scratch_scope()
    def sync(self, files_per_load: int = 10_000) -> None:
        """Load each unrecorded file version, replacing the rows previously loaded from that file.

        Versions are recorded last, so an interrupted sync is safe to rerun.
        """
        changed = materialize(self._changed_files())
        dimension_files = changed.filter(col("target").isin(*DIMENSIONS))
        for target, path in dimension_files.select("target", "path").collect():
            self.lake.load_dimension(target, storage.literal_path(path))
        fact_files = changed.filter(col("target") == "fact_detail")
        file_rows = fact_files.select(
            "path", "feed_file", unix_micros("landed_at")
        ).toLocalIterator()
        while batch := [LandedFile(*row) for row in islice(file_rows, files_per_load)]:
            self.lake.load_files(batch)
        self.versions.append(changed)

    def manifest(self) -> DataFrame:
        """Return each file's latest size and modification time, load count and lake totals."""
        is_fact_file = col("target") == "fact_detail"
        source = when(is_fact_file, col("feed_file")).otherwise(col("target"))
        stored_rows = self.lake.stored_lines().select(
            col("feed_file").alias("source"), "inqr_amt"
        )
        for name in DIMENSIONS:
            stored_rows = stored_rows.union(
                self.lake.tables[name].read().select(lit(name), lit(None))
            )
        totals = stored_rows.groupBy("source").agg(
            count("*").alias("rows"), checked_sum("inqr_amt").alias("total_value")
        )
        files = self._last_versions().withColumn("source", source)
        return files.join(totals, "source", "left").select(
            "object_key",
            "size_bytes",
            "modified_at",
            when(isnull("target"), 0).otherwise(col("version_no")).alias("loads"),
            zeroifnull("rows").alias("stored_rows"),
            "total_value",
        )

    def _last_versions(self) -> DataFrame:
        return latest_per_key(self.versions.read(), ["object_key"], ["version_no"])

    def _changed_files(self) -> DataFrame:
        def is_unchanged(col_name: str) -> Column:
            return col(col_name).eqNullSafe(col(f"before.{col_name}"))

        current = storage.list_objects(self.lake.spark, self.landing)
        previous = self._last_versions().select(
            "object_key", F.struct("*").alias("before")
        )
        joined = current.join(previous, "object_key", "left")
        changed = joined.filter(
            ~(is_unchanged("size_bytes") & is_unchanged("modified_at"))
        )
        version_cols = {
            "target": self._target,
            "version_no": zeroifnull("before.version_no") + 1,
            # Keep feed_file stable if the folder moves, and never let landed_at go backwards.
            "feed_file": coalesce("before.feed_file", "uri"),
            "landed_at": greatest("before.landed_at", "modified_at"),
        }
        return changed.withColumns(version_cols).drop("before")
