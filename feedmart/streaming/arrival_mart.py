"""Incrementally load a mart from streams of transaction and top-client files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.types import LongType, StringType, TimestampType

from feedmart.operators.days import collect_distinct_days
from feedmart.operators.dimensions import flag_duplicates
from feedmart.operators.facts import to_detail
from feedmart.operators.joins import join_lookup
from feedmart.operators.list_versions import ListVersions
from feedmart.plans.lake import Lake
from feedmart.schemas import DELIVERY, DELIVERY_FIELDS, TOP_LISTS, struct
from feedmart.sinks.tables import ParquetTable
from feedmart.streaming.runner import BATCH, for_each_batch

BATCH_AUDIT = struct(
    BATCH,
    DELIVERY_FIELDS,
    feed=StringType(),
    line_count=LongType(),
    logged_at=TimestampType(),
)


class ArrivalMart:
    """Updates the top-client dimension and both fact tables of ``lake`` in micro-batches.

    A line produces one row per matching entry in the top-client list in effect when it landed,
    even if that list is read later. A redelivered file replaces its earlier rows. Each batch
    stores its own part of a delivery, so the facts do not depend on batch boundaries.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.top_lists = ParquetTable(
            lake.spark, f"{lake.root}/top_lists", struct(TOP_LISTS, BATCH), BATCH.names
        )
        self.audit = ParquetTable(
            lake.spark, f"{lake.root}/batch_audit", BATCH_AUDIT, BATCH.names
        )

    def catch_up(self, transactions: DataFrame, top_lists: DataFrame) -> None:
        """Load all available data from the transaction and top-client streams, then stop.

        A top-client list with a null ``landed_at`` is the initial list.
        """
        combined = transactions.withColumn("feed", lit("transactions")).unionByName(
            top_lists.withColumn("feed", lit("top_clients")), allowMissingColumns=True
        )
        feed_format = self.lake.feed_format
        typed = to_detail(combined, feed_format.date_pattern, feed_format.strict)
        for_each_batch(typed, self.lake.root, self._load_batch)

    def _load_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", lit(batch_id))
        new_lists = batch.filter(col("feed") == "top_clients")
        lines = batch.filter(col("feed") == "transactions")

        self.top_lists.replace_partitions(new_lists)
        versions = ListVersions.of(self.top_lists.read())
        (min_new_version,) = new_lists.agg(
            F.min(versions.in_force_at("landed_at"))
        ).first()
        if min_new_version is not None:
            self.lake.dim_clients_top.overwrite(
                versions.newest_among(self.top_lists.read())
            )
            self._flag_again(versions, min_new_version)
        flagged = self._flag(lines, versions)
        self.lake.additive.load(
            flagged, self.lake.load_summary, part=f"batch {batch_id}"
        )

        audit_rows = batch.groupBy("batch_id", "feed", *DELIVERY).agg(
            count("*").alias("line_count"), current_timestamp().alias("logged_at")
        )
        self.audit.replace_partitions(audit_rows)

    def _flag(self, detail: DataFrame, versions: ListVersions) -> DataFrame:
        version = versions.in_force_at("landed_at").alias("version")
        top_clients = self.top_lists.read().select(
            version, "client_id", "top_client_ind"
        )
        flags = flag_duplicates(top_clients, "version", "client_id")
        versioned = detail.drop("top_client_ind", "is_copy").select("*", version)
        flagged = join_lookup(
            versioned, flags, ["version", "client_id"], sized_like=top_clients
        )
        return flagged.fillna({"is_copy": False}).drop("version")

    def _flag_again(self, versions: ListVersions, min_version: int) -> None:
        """Recompute the flags of stored lines whose list version is ``min_version`` or later."""
        is_affected = versions.in_force_at("landed_at") >= min_version

        def recompute_flags(stored: DataFrame) -> DataFrame:
            lines = stored.filter(is_affected).filter("is_copy IS NOT TRUE")
            return stored.filter(~is_affected).unionByName(self._flag(lines, versions))

        days = collect_distinct_days(self.lake.additive.entries().filter(is_affected))
        self.lake.fact_detail.rewrite_days(days, recompute_flags)
        self.lake.load_summary(days)
