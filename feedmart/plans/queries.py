"""Entry points that run the load jobs on the raw tables in a data directory.

Each call writes its tables to a new location in the shared directory and returns the stored data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from feedmart import schemas
from feedmart.functions.numbers import checked_sum
from feedmart.operators.days import is_in_days
from feedmart.operators.dimensions import union_dimensions
from feedmart.operators.facts import summarise, to_detail
from feedmart.operators.list_versions import get_latest_list
from feedmart.plans.backfill import Backfill
from feedmart.plans.change_export import export_summary_changes
from feedmart.plans.incremental import CurrentInquiries
from feedmart.plans.lake import Lake, build_lake
from feedmart.plans.maintenance import compact, files_per_day
from feedmart.plans.narrow_summary import publish_narrow_summary
from feedmart.plans.sql_access import SqlConsole, read_bundled_script, query_frames
from feedmart.sinks.catalog import Database
from feedmart.sinks.tables import DayTable
from feedmart.sources.raw import read_all_lists, read_table, read_tables
from feedmart.sources.replay import (
    before_last_file,
    split_intraday_loads,
    export_feed,
    export_lists,
    split_first_and_resent,
    split_history_and_last_day,
    landed_on_last_day,
    split_into_loads,
)
from feedmart.workspace import materialize, new_folder, scratch_scope, unique_name

_TRACED_COLUMNS = (
    "line_id",
    *schemas.DELIVERY,
    "bus_dt",
    "inqr_id",
    "client_id",
    "inqr_amt",
)


def lake_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both client feeds from CSV into the lake; return the rows of the two dimensions."""
    lake = _new_lake(spark)
    with scratch_scope():
        lake.load_dimensions(
            export_feed(spark, data_dir, "clients_all"),
            export_feed(spark, data_dir, "clients_top"),
        )
    return union_dimensions(lake.dim_clients.read(), lake.dim_clients_top.read())


def lake_fact_detail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction feed from CSV into the lake; return the detail fact."""
    lake = _new_lake(spark)
    with scratch_scope():
        lake.load_dimension(
            "dim_clients_top", export_feed(spark, data_dir, "clients_top")
        )
        lake.load_detail(export_feed(spark, data_dir, "investigations"))
    return lake.fact_detail.read().select(
        *schemas.FACT_DETAIL.names, *schemas.DAY_PARTS.names
    )


def lake_mart_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the whole lake from the three CSV feeds; return the summary fact."""
    with scratch_scope():
        lake = build_lake(
            spark,
            transactions_csv=export_feed(spark, data_dir, "investigations"),
            clients_csv=export_feed(spark, data_dir, "clients_all"),
            top_clients_csv=export_feed(spark, data_dir, "clients_top"),
            root=new_folder(spark, "lake"),
            database=unique_name("lake"),
        )
    return lake.fact_summ.read()


def summ_declared_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary with 16-bit columns; return it with overflowed rows flagged."""
    database = _new_database(spark)
    summary_df = summarise(to_detail(read_table(spark, data_dir, "investigations")))
    publish_narrow_summary(summary_df, database, "fact_summ")
    return database.read("fact_summ")


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both fact tables after each load; return the row count per catalog partition."""
    lake = _new_lake(spark)
    database_name = unique_name("lake")
    for lines in split_history_and_last_day(
        read_table(spark, data_dir, "investigations")
    ).values():
        database = lake.register(database_name, lake.load_lines(lines, "append"))
    detail_df, summary_df = (
        database.read(fact).select(
            lit(fact).alias("table_name"), *schemas.DAY_PARTS.names
        )
        for fact in ("fact_detail", "fact_summ")
    )
    return (
        detail_df.union(summary_df)
        .groupBy(*detail_df.columns)
        .agg(count("*").alias("row_count"))
    )


def catalog_date_range_read(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 12, 28),
    end: date = date(2024, 1, 3),
) -> DataFrame:
    """Write the detail partitioned by day; read ``start`` to ``end`` with partition pruning."""
    table = DayTable(spark, new_folder(spark, "fact_detail"), schemas.TRACED_DETAIL)
    table.overwrite(to_detail(read_table(spark, data_dir, "investigations")))
    output_cols = ("line_id", "bus_dt", "inqr_id", "client_id", "inqr_amt", "first_tat")
    return table.read_range(start, end).select(*output_cols, *schemas.DAY_PARTS.names)


def sql_client_report(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Run the SQL report on clients with at least ``min_count`` inquiries."""
    tables = {
        "fact_summ": summarise(
            to_detail(read_table(spark, data_dir, "investigations"))
        ),
        "dim_clients": read_table(spark, data_dir, "clients_all"),
        "dim_clients_top": read_table(spark, data_dir, "clients_top"),
    }
    return query_frames(
        read_bundled_script("client_report"), tables, min_count=min_count
    )


def sql_any_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart from CSV with a warehouse-style SQL script; return a monthly report on it."""
    console = SqlConsole(_new_database(spark))
    with scratch_scope():
        console.run(
            read_bundled_script("load_mart"),
            transactions=export_feed(spark, data_dir, "investigations"),
            clients=export_feed(spark, data_dir, "clients_all"),
            top_clients=export_feed(spark, data_dir, "clients_top"),
        )
    return console.run(read_bundled_script("monthly_service"))


@scratch_scope()
def resent_feed_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first delivery, then the re-sent ones; return the resulting detail."""
    lake = _new_lake(spark)
    for lines in split_first_and_resent(read_table(spark, data_dir, "investigations")):
        lake.load_lines(lines, "replace_files")
    return lake.fact_detail.read().select(*_TRACED_COLUMNS)


def restated_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries as restatements of their business day; return the resulting detail."""
    lake = _new_lake(spark)
    for lines in split_into_loads(read_table(spark, data_dir, "investigations")):
        lake.load_lines(lines, "replace_days")
    return lake.fact_detail.read().select(*_TRACED_COLUMNS, *schemas.DAY_PARTS.names)


def late_feed_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last day's feeds to a mart; return its summary with a ``recomputed`` flag."""
    lake = _new_lake(spark)
    for part, lines in split_history_and_last_day(
        read_table(spark, data_dir, "investigations")
    ).items():
        days = lake.load_lines(lines, "append", part=part)
    is_recomputed = is_in_days(col("bus_dt"), days).alias("recomputed")
    return lake.fact_summ.read().select(*schemas.FACT_SUMM.names, is_recomputed)


@scratch_scope()
def lake_mart_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, incremental load, flag refresh and compaction; return the flagged summary."""
    lines, initial_top_df = read_tables(
        spark, data_dir, "investigations", "clients_top"
    )
    (first_df, resent_df), is_new = split_first_and_resent(lines), landed_on_last_day(
        lines
    )
    lake = Lake(spark, new_folder(spark, "lake"), repeated_ids="greatest")
    lake.dim_clients_top.overwrite(initial_top_df)
    lake.load_lines(first_df.filter(~is_new), "replace_all")
    lake.load_lines(first_df.filter(is_new).union(resent_df), "replace_files")
    lake.dim_clients_top.overwrite(
        get_latest_list(read_all_lists(spark, data_dir, "clients_top"))
    )
    lake.restamp()
    lake.compact()
    join_key = struct(*schemas.SUMMARY_GRAIN).alias("group")
    flags_df = lake.fact_detail.read().select(join_key, "top_client_ind").distinct()
    summary_df = lake.fact_summ.read().select("*", join_key).join(flags_df, "group")
    return summary_df.select("group.*", "top_client_ind", *schemas.FACT_SUMM.names[2:])


def summ_change_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary changes for each landing day; return the inserts, updates and deletes."""
    detail_df = to_detail(read_table(spark, data_dir, "investigations"))
    return export_summary_changes(
        detail_df, new_folder(spark, "summary_changes")
    ).read()


def load_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill interrupted after its last detail write; return each load's totals."""
    lines = read_table(spark, data_dir, "investigations")
    root = new_folder(spark, "backfill")
    interrupted = Backfill(Lake(spark, root))
    months = interrupted.unfinished(lines)
    for month in months:
        interrupted.write_detail(lines, month)
        if month != months[-1]:
            interrupted.write_summary(month)
    restarted = Backfill(Lake(spark, root))
    restarted.run(lines)
    return restarted.report()


def inquiry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries in batches; return the current state of each inquiry."""
    inquiries = CurrentInquiries(spark, new_folder(spark, "inquiries"))
    for lines in split_into_loads(read_table(spark, data_dir, "investigations")):
        inquiries.merge(lines)
    return inquiries.table.read().select(*schemas.FEED_WITH_TAT.names, "line_id")


def top_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with the initial top-client list, refresh flags from the latest; return the changes."""
    lines, initial_top_df = read_tables(
        spark, data_dir, "investigations", "clients_top"
    )
    lake = Lake(spark, new_folder(spark, "lake"), repeated_ids="greatest")
    lake.dim_clients_top.overwrite(initial_top_df)
    lake.load_lines(lines, "replace_all")
    lake.dim_clients_top.overwrite(
        get_latest_list(read_all_lists(spark, data_dir, "clients_top"))
    )
    return lake.restamp()


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the detail in three loads per day and compact it; return daily row and file counts."""
    table = DayTable(spark, new_folder(spark, "fact_detail"), schemas.TRACED_DETAIL)
    for lines in split_intraday_loads(read_table(spark, data_dir, "investigations")):
        table.append(to_detail(lines))
    before_df = materialize(
        files_per_day(table).select("bus_dt", col("files").alias("before"))
    )
    compact(table)
    after_df = files_per_day(table).select("bus_dt", col("files").alias("after"))
    detail_df = table.read().select("bus_dt", "line_id", "inqr_amt")
    return (
        detail_df.unionByName(before_df, allowMissingColumns=True)
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy("bus_dt")
        .agg(
            count("line_id").alias("row_count"),
            checked_sum("inqr_amt").alias("total_value"),
            F.max("before").alias("files_before"),
            F.max("after").alias("files_after"),
        )
    )


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_folder(spark, "lake"))


def _new_database(spark: SparkSession) -> Database:
    return Database(spark, unique_name("mart"), new_folder(spark, "mart"))
