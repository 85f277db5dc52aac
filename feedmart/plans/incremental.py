"""Incremental load strategies, which differ in how a new delivery affects existing rows.

Each writes only the affected day partitions and is idempotent, so interrupted loads can be retried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from feedmart import storage
from feedmart.operators.days import Day, collect_distinct_days
from feedmart.operators.facts import to_detail
from feedmart.operators.feed_types import typed_field
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import latest_per_key
from feedmart.schemas import (
    DELIVERY,
    DELIVERY_FIELDS,
    LANDED_LINES,
    TRACED_DETAIL,
    struct,
)
from feedmart.session import shuffle_partitions
from feedmart.sinks.catalog import Database
from feedmart.sinks.tables import Transform, DayTable, ParquetTable
from feedmart.workspace import materialize, scratch_scope

# Part name for a delivery that is loaded in full.
WHOLE_DELIVERY = ""

DELIVERY_DAYS = struct(DELIVERY_FIELDS, bus_dt=DateType())
PART_DAYS = struct(DELIVERY_DAYS, part=StringType())
_INQUIRY_INDEX = struct(
    inqr_id=StringType(),
    bus_dt=DateType(),
    landed_at=TimestampType(),
    line_id=LongType(),
)


class AdditiveDetail:
    """Appends rows from new files and replaces the existing rows of re-sent files.

    A write-ahead ledger records the day partitions of each delivery part. It identifies which
    partitions to delete from on a re-send or retry, avoiding a scan or shuffle of the fact table.
    """

    def __init__(self, detail: DayTable, root: str) -> None:
        self.detail = detail
        self.ledger = ParquetTable(detail.spark, f"{root}/delivery_days", PART_DAYS)

    def entries(self) -> DataFrame:
        """Return the ledger entries, first rebuilding an empty ledger from the fact table."""
        self.detail.recover()
        self.ledger.recover()
        if self.detail.exists() and self.ledger.read().isEmpty():
            self.ledger.append(self.detail.read().select(*PART_DAYS.names).distinct())
        return self.ledger.read()

    @scratch_scope()
    def load(
        self,
        rows: DataFrame,
        on_change: Callable[[set[Day]], None],
        part: str = WHOLE_DELIVERY,
        supersede: bool = True,
        deliveries: DataFrame | None = None,
        in_bulk: Column | None = None,
    ) -> set[Day]:
        """Write ``rows`` as the given ``part`` of their deliveries and return the affected days.

        Parts with different names accumulate; reloading a part replaces it. With ``supersede``,
        only each file's latest delivery is kept, either whole or in parts. Pass ``deliveries`` if
        some may be empty. ``on_change`` receives the affected days and is called again when an
        interrupted load is retried. For ``in_bulk`` see :meth:`DayTable.merge`.
        """
        incoming_df = rows.select(*DELIVERY_DAYS.names).distinct()
        if deliveries is not None:
            incoming_df = deliveries.select(*DELIVERY).join(
                incoming_df, list(DELIVERY), "full"
            )
        plan_df = materialize(self._plan(incoming_df, part, supersede))
        accepted_df = plan_df.filter("is_new")
        superseded_df = plan_df.filter("NOT is_new")
        day_changes = plan_df.select("bus_dt", "is_new").distinct().collect()
        days = {day for day, _ in day_changes}
        stale_days = {day for day, is_new in day_changes if not is_new}

        self.ledger.append(accepted_df)
        inserts_df = join_lookup(
            rows, accepted_df.select(*DELIVERY).distinct(), DELIVERY, "left_semi"
        )
        delete_keys_df = superseded_df.select(*DELIVERY, "part").distinct()
        self.detail.merge(
            inserts_df.withColumn("part", lit(part)),
            delete_keys_df,
            stale_days,
            in_bulk,
        )
        on_change(days)
        if stale_days:
            self.ledger.rewrite(
                lambda df: df.join(
                    delete_keys_df, delete_keys_df.columns, "left_anti"
                ).unionByName(accepted_df.drop("is_new"))
            )
        return days

    def _plan(self, incoming_df: DataFrame, part: str, supersede: bool) -> DataFrame:
        """Return the accepted incoming entries (``is_new``) and the existing ones they replace."""
        new_df = incoming_df.withColumns({"part": lit(part), "is_new": lit(True)})
        entries_df = new_df.unionByName(self.entries().withColumn("is_new", lit(False)))
        window = Window.partitionBy(*(["feed_file"] if supersede else DELIVERY))
        ranked_df = entries_df.withColumn(
            "top", F.max(F.struct("landed_at", "is_new")).over(window)
        )
        is_latest = col("landed_at") == col("top.landed_at")
        either_is_whole = (col("part") == WHOLE_DELIVERY) | lit(part == WHOLE_DELIVERY)
        overlaps = (col("part") == part) | (lit(supersede) & either_is_whole)
        is_affected = when(col("is_new"), is_latest).otherwise(~is_latest | overlaps)
        return ranked_df.filter(col("top.is_new") & is_affected).drop("top")


class RestatingDetail:
    """Overwrites one business day per delivery, regardless of the existing rows' source file.

    A ledger records the day each delivery restated, so an older one never overwrites a newer one.
    """

    def __init__(self, detail: DayTable, root: str) -> None:
        self.detail = detail
        self.set_aside = ParquetTable(
            detail.spark, f"{root}/other_day_lines", LANDED_LINES
        )
        self.ledger = ParquetTable(detail.spark, f"{root}/restated_days", DELIVERY_DAYS)

    @scratch_scope()
    def load(
        self, lines: DataFrame, date_pattern: str, transform: Transform
    ) -> set[Day]:
        """Load complete deliveries of unparsed ``lines`` and return the days they restate.

        A delivery restates its most frequent ``bus_dt``, with ties broken by the latest date. If
        several deliveries restate the same day, the last to land is kept. Lines with a different
        or unknown date are quarantined.
        """
        raw_bus_dt = col("bus_dt")
        parsed_df = lines.withColumns(
            {"bus_dt": typed_field("bus_dt", date_pattern), "written_day": raw_bus_dt}
        )
        day_counts_df = (
            parsed_df.groupBy(*DELIVERY_DAYS.names).count().filter(isnotnull("bus_dt"))
        )
        restated_df = materialize(
            latest_per_key(day_counts_df, DELIVERY, ["count", "bus_dt"]).drop("count")
        )
        unmatched_df = join_lookup(
            parsed_df, restated_df, DELIVERY_DAYS.names, "left_anti"
        )
        quarantined_keys_df = self.set_aside.read().select(*DELIVERY).distinct()
        to_quarantine_df = join_lookup(
            unmatched_df, quarantined_keys_df, DELIVERY, "left_anti"
        )
        self.set_aside.append(
            to_quarantine_df.withColumn("bus_dt", col("written_day")).hint("rebalance")
        )

        candidates_df = restated_df.unionByName(self.ledger.read())
        latest_df = materialize(
            latest_per_key(candidates_df, ["bus_dt"], ["landed_at", "feed_file"])
        )
        self.ledger.append(restated_df)
        accepted_df = join_lookup(
            parsed_df, latest_df, DELIVERY_DAYS.names, "left_semi"
        )
        self.detail.replace_partitions(transform(accepted_df))
        return collect_distinct_days(restated_df)


class CurrentInquiries:
    """Maintains the latest record per inquiry, ordered by business day and then landing time.

    A write-ahead index tracks each record's partition. It is bucketed by inquiry ID so that only
    the incoming batch is shuffled. The bucket count is fixed at the first session's number of
    shuffle partitions.
    """

    RECENCY = ("bus_dt", "landed_at", "line_id")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = DayTable(spark, f"{root}/current_inquiries", TRACED_DETAIL)
        self.set_aside = ParquetTable(spark, f"{root}/unidentified_lines", LANDED_LINES)
        index_path = storage.qualified(spark, f"{root}/index")
        database_name = (
            f"inquiry_index_{hashlib.sha256(index_path.encode()).hexdigest()[:32]}"
        )
        self._database = Database(spark, database_name, index_path)
        self._index, *_ = (
            *storage.list_subfolders(spark, index_path),
            f"reports_{shuffle_partitions(spark)}",
        )
        self._buckets = int(self._index.removeprefix("reports_"))
        self._database.define(
            self._index, _INQUIRY_INDEX, buckets=("inqr_id", self._buckets)
        )

    @scratch_scope()
    def merge(self, lines: DataFrame) -> None:
        """Upsert inquiries. Loads are idempotent and may arrive out of order.

        Only day partitions that contain a superseded record are rewritten.
        """
        self.set_aside.append_new(lines.filter(isnull("inqr_id")), ["line_id"])
        detail_df = to_detail(lines.filter(isnotnull("inqr_id")))
        incoming_df = materialize(latest_per_key(detail_df, ["inqr_id"], self.RECENCY))
        matched_df = materialize(self.earlier_reports(incoming_df))
        stale_df = matched_df.filter("is_outdated")
        superseded_df = matched_df.filter("NOT is_outdated")

        upserts_df = join_lookup(
            incoming_df, stale_df.select("inqr_id"), ["inqr_id"], "left_anti"
        )
        index_df = upserts_df.select(*_INQUIRY_INDEX.names).repartition(
            self._buckets, "inqr_id"
        )
        self._database.append(self._index, index_df)
        days = collect_distinct_days(superseded_df, explode("days"))
        self.table.merge(
            upserts_df, superseded_df.select("inqr_id"), {day for (day,) in days}
        )

    def earlier_reports(self, incoming_df: DataFrame) -> DataFrame:
        """Return each matched inquiry's indexed ``days`` and whether its new record is stale."""
        recency = F.struct(*self.RECENCY)
        versions_df = incoming_df.select("inqr_id", recency.alias("offered"))
        matched_df = self._database.read(self._index).join(versions_df, "inqr_id")
        return matched_df.groupBy("inqr_id").agg(
            bool_or(recency > col("offered")).alias("is_outdated"),
            collect_set(F.struct("bus_dt")).alias("days"),
        )
