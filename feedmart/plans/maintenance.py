"""Detail fact table maintenance: small-file compaction and top-client flag refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    greatest,
    lit,
    pmod,
    spark_partition_id,
)

from feedmart.frames import create_literal_df
from feedmart.operators.days import collect_distinct_days
from feedmart.operators.dimensions import with_top_flag
from feedmart.operators.joins import fits_broadcast
from feedmart.sinks.tables import TARGET_FILE_BYTES, DayTable
from feedmart.workspace import materialize


def files_per_day(table: DayTable) -> DataFrame:
    """Return the data file count (``files``) and total ``size_bytes`` of each day partition."""
    by_day = table.files().groupBy(table.day_column)
    return by_day.agg(
        count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )


def compact(table: DayTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact day partitions with more files than their size requires, one task per output file.

    Other partitions are not read. As with any rewrite, an interruption cannot lose or duplicate
    rows.
    """
    table.recover()
    target_files = greatest(ceil(col("size_bytes") / target_bytes), lit(1))
    fragmented_df = files_per_day(table).filter(col("files") > target_files)
    layout, total_files = [], 0
    for day, num_files in fragmented_df.select(
        table.day_column, target_files
    ).collect():
        layout.append((day, total_files, num_files))
        total_files += num_files

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        # The layout has only one row per day, so it is small enough to broadcast.
        layout_df = create_literal_df(
            table.spark, layout, "_day date, _first int, _files int"
        )
        joined_df = df.join(
            broadcast(layout_df), col(table.day_column).eqNullSafe(col("_day"))
        )
        row_hash = F.hash(*table.columns.names, spark_partition_id())
        return joined_df.repartitionById(
            total_files, col("_first") + pmod(row_hash, "_files")
        )

    # A rewrite already produces files of the default size; any other size requires a shuffle.
    days = [day for day, _, _ in layout]
    shuffle_all = target_bytes != TARGET_FILE_BYTES
    table.rewrite_days(days, lambda df: df, repartition_by_output_file, shuffle_all)


def refresh_top_flags(table: DayTable, top_clients_df: DataFrame) -> DataFrame:
    """Recompute ``top_client_ind`` from a new top-client list and return the changed rows.

    Change detection reads only four fact columns, and only affected day partitions are rewritten.
    """

    def recompute_flag(df: DataFrame) -> DataFrame:
        unflagged_df = df.withColumnRenamed("top_client_ind", "old_ind")
        return with_top_flag(unflagged_df, top_clients_df, "greatest")

    table.recover()
    comparison_df = recompute_flag(table.read()).withColumnRenamed(
        "top_client_ind", "new_ind"
    )
    changed_df = comparison_df.filter(~col("old_ind").eqNullSafe(col("new_ind")))
    updates_df = materialize(
        changed_df.select("line_id", "bus_dt", "client_id", "old_ind", "new_ind")
    )
    table.rewrite_days(
        collect_distinct_days(updates_df),
        recompute_flag,
        shuffle_all=not fits_broadcast(top_clients_df),
    )
    return updates_df
