"""Daily change data capture (CDC) export for consumers that replicate the summary.

All days are computed together. A delivery contributes positive deltas on the day it lands and
negative deltas on the day it is replaced. Running sums of the deltas give end-of-day snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    raise_error,
    try_divide,
    when,
)
from pyspark.sql.types import DateType, StringType

from feedmart.functions.dates import utc_date
from feedmart.operators.facts import turnaround
from feedmart.operators.joins import join_lookup
from feedmart.schemas import DELIVERY, FACT_SUMM, SUMMARY_GRAIN, struct
from feedmart.sinks.tables import ParquetTable
from feedmart.workspace import materialize, scratch_scope

SUMMARY_CHANGES = struct(
    struct(export_date=DateType()),
    FACT_SUMM[:2],
    struct(change_type=StringType()),
    FACT_SUMM[2:],
)


@scratch_scope()
def export_summary_changes(detail_df: DataFrame, path: str) -> ParquetTable:
    """Write each UTC landing day's inserts, updates and deletes to ``path``.

    The output is partitioned by ``export_date``. Each day's summary covers the latest delivery of
    each file in ``detail_df`` as of that day. Change records hold the new measures, which are null
    for deletes.
    """
    table = ParquetTable(detail_df.sparkSession, path, SUMMARY_CHANGES, ["export_date"])
    table.replace_partitions(
        _build_change_records(_daily_deltas(detail_df)).hint("rebalance", "export_date")
    )
    return table


def _additive_terms() -> dict[str, Column]:
    """Return the per-row terms summed to derive the measures; amounts widen to avoid overflow."""
    return {
        "lines": lit(1),
        "days": turnaround(),
        "timed": isnotnull(turnaround()).cast("int"),
        "value": col("inqr_amt").cast("decimal(20, 0)"),
        "valued": isnotnull("inqr_amt").cast("int"),
        "inquiries": isnotnull("inqr_id").cast("int"),
    }


def _daily_deltas(detail_df: DataFrame) -> DataFrame:
    next_landed_at = lead("landed_at").over(
        Window.partitionBy("feed_file").orderBy("landed_at")
    )
    deliveries = (
        detail_df.select(*DELIVERY).distinct().withColumn("replaced_at", next_landed_at)
    )
    versioned_df = join_lookup(detail_df, materialize(deliveries.dropna()), DELIVERY)
    events = [
        F.struct(utc_date(timestamp_col).alias("export_date"), lit(sign).alias("sign"))
        for timestamp_col, sign in (("landed_at", 1), ("replaced_at", -1))
    ]
    signed_df = versioned_df.select("*", inline(array(*events))).dropna(
        subset="export_date"
    )
    sums = (
        F.sum(col("sign") * term).alias(name)
        for name, term in _additive_terms().items()
    )
    return signed_df.groupBy(*SUMMARY_GRAIN, "export_date").agg(*sums)


def _build_change_records(deltas_df: DataFrame) -> DataFrame:
    # Each group has at most one delta per day, so window size is bounded by the number of days.
    window = Window.partitionBy(*SUMMARY_GRAIN).orderBy("export_date")
    totals_df = deltas_df.withColumns(
        {name: F.sum(name).over(window) for name in _additive_terms()}
    )
    overflow_error = raise_error("a total overflows 64 bits")
    total_value = coalesce(col("value").try_cast("bigint"), overflow_error)
    measures = F.struct(
        when(col("timed") > 0, col("days")).alias("total_tat"),
        try_divide("days", "timed").alias("avg_tat"),
        when(col("valued") > 0, total_value).alias("total_value"),
        col("inquiries").alias("rslv_cnt"),
    )
    snapshots_df = totals_df.withColumn("now", when(col("lines") > 0, measures))
    comparison_df = snapshots_df.withColumn("before", lag("now").over(window))
    change_type = (
        when(isnull("before"), "insert")
        .when(isnull("now"), "delete")
        .otherwise("update")
    )
    changed_df = comparison_df.filter(~col("now").eqNullSafe(col("before")))
    return changed_df.select(
        "export_date", *SUMMARY_GRAIN, change_type.alias("change_type"), "now.*"
    )
