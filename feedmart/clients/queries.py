"""Client queries that run on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.clients import history, keys
from feedmart.clients.identity import resolve_identities
from feedmart.operators.dimensions import with_client_name, with_top_flag
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.sinks.tables import ParquetTable
from feedmart.sources.raw import read_all_lists, read_table, read_tables
from feedmart.workspace import new_folder, releases_scratch


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate client ids in both dimensions."""
    return keys.find_key_conflicts(
        *read_tables(spark, data_dir, "clients_all", "clients_top")
    )


def client_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that have transaction lines but no dimension row, or vice versa."""
    return keys.find_unmatched_clients(
        *read_tables(
            spark, data_dir, "investigations", "clients_all", "clients_all_deliveries"
        )
    )


@releases_scratch
def client_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for unmatched client ids that differ only in leading zeros or spaces."""
    return keys.suggest_id_repairs(
        *read_tables(spark, data_dir, "investigations", "clients_all")
    )


def detail_star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction line, enriched with the client name and top-client flag."""
    lines = read_table(spark, data_dir, "investigations").select(
        "line_id", "inqr_id", "client_id"
    )
    with_names = with_client_name(lines, read_table(spark, data_dir, "clients_all"))
    enriched = with_top_flag(
        with_names, read_table(spark, data_dir, "clients_top"), "greatest"
    )
    return enriched.select(
        *lines.columns, "client_name", "top_client_ind", "known_client"
    )


@releases_scratch
def clients_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries into the dimension; return all clients, including soft deletes."""
    dimension = history.SoftDeleteClientDimension(
        spark, new_folder(spark, "dim_clients")
    )
    dimension.start_from(read_table(spark, data_dir, "clients_all"))
    dimension.merge(read_table(spark, data_dir, "clients_all_deliveries"))
    return dimension.table.read()


@releases_scratch
def clients_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients added, removed and renamed in each delivery."""
    return history.diff_client_lists(read_all_lists(spark, data_dir, "clients_all"))


@releases_scratch
def clients_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each client's name history with validity periods (SCD Type 2)."""
    table = ParquetTable(spark, new_folder(spark, "client_names"), history.NAME_HISTORY)
    table.overwrite(
        history.build_name_history(
            read_table(spark, data_dir, "clients_all_deliveries")
        )
    )
    return table.read()


@releases_scratch
def top_flag_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's top-client flag as of its business date."""
    lines = read_table(spark, data_dir, "investigations").select(
        "line_id", "bus_dt", "client_id"
    )
    top_lists = read_all_lists(spark, data_dir, "clients_top")
    return history.with_top_flag_as_of(cast_feed_fields(lines), top_lists)


@releases_scratch
def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client ids that are linked by current or former names."""
    return resolve_identities(read_all_lists(spark, data_dir, "clients_all"))
