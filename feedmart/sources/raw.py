"""Readers for the raw tables, which store all landed data as ``NAME.parquet`` in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.session import bytes_per_batch
from feedmart.sources.file_streams import stream_parquet

TABLES = {
    "investigations": schemas.LANDED_LINES,
    "investigation_lines": schemas.UNPARSED_LINES,
    "clients_all": schemas.DIM_CLIENTS,
    "clients_top": schemas.DIM_CLIENTS_TOP,
    "clients_all_deliveries": schemas.CLIENT_LISTS,
    "clients_top_deliveries": schemas.TOP_LISTS,
    "feed_events": schemas.NOTIFICATIONS,
    "feed_objects": schemas.STORED_OBJECTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_all_lists(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read every list of a client ``feed``. The initial list has a null ``landed_at``."""
    initial_list, deliveries = read_tables(spark, data_dir, feed, f"{feed}_deliveries")
    return deliveries.unionByName(initial_list, allowMissingColumns=True)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` as a file stream."""
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return stream_parquet(spark, pattern, TABLES[name], bytes_per_batch(spark))


def stream_all_lists(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the same rows as :func:`read_all_lists`, as a stream."""
    deliveries = stream_table(spark, data_dir, f"{feed}_deliveries")
    return deliveries.unionByName(
        stream_table(spark, data_dir, feed), allowMissingColumns=True
    )
