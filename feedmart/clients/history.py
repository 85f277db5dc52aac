"""Derive change history, which a full refresh discards, from successive client list snapshots.

Null IDs are ignored throughout, and duplicate IDs within a snapshot resolve to the maximum value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType, StringType, TimestampType

from feedmart.operators.dimensions import deduplicate_clients
from feedmart.operators.joins import join_lookup
from feedmart.operators.list_versions import ListVersions
from feedmart.operators.ordered import latest_per_key
from feedmart.schemas import DIM_CLIENTS, struct
from feedmart.sinks.tables import ParquetTable

SOFT_DELETE_CLIENTS = struct(
    DIM_CLIENTS, is_active=BooleanType(), last_seen_at=TimestampType()
)
NAME_HISTORY = struct(
    client_id=StringType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    client_name=StringType(),
    version_no=IntegerType(),
    is_current=BooleanType(),
)


class SoftDeleteClientDimension:
    """A client dimension with soft deletes, so historical facts can still look up client names."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, SOFT_DELETE_CLIENTS)

    def start_from(self, clients: DataFrame) -> None:
        """Overwrite the dimension with an initial snapshot, marking every client as active."""
        initial_cols = {
            "is_active": lit(True),
            "last_seen_at": lit(None).cast("timestamp"),
        }
        self.table.overwrite(
            deduplicate_clients(clients, "client_name").withColumns(initial_cols)
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Merge any number of full snapshots into the dimension. The merge is idempotent."""
        incoming = snapshots.withColumnRenamed("landed_at", "last_seen_at")

        def upsert(existing: DataFrame) -> DataFrame:
            combined = existing.drop("is_active").unionByName(incoming)
            latest_snapshot_time = combined.agg(F.max("last_seen_at")).scalar()
            valid_rows = combined.filter(isnotnull("client_id"))
            latest = latest_per_key(
                valid_rows, ["client_id"], ["last_seen_at", "client_name"]
            )
            return latest.withColumn(
                "is_active", col("last_seen_at").eqNullSafe(latest_snapshot_time)
            )

        self.table.rewrite(upsert)


def diff_client_lists(snapshots: DataFrame) -> DataFrame:
    """Return the clients ``added``, ``removed`` or ``renamed`` in each snapshot.

    Each row is exploded into two comparisons: as the new side for its own snapshot and the old
    side for the next. This computes all diffs in a single aggregation, without a join.
    """
    versions = ListVersions.of(snapshots)
    version = col("version")
    diff_version = col("compared")
    is_new = version == diff_version
    exploded = _with_list_version(snapshots, versions).withColumn(
        "compared", explode(array(version, version + 1))
    )
    comparisons = (
        exploded.filter(diff_version.between(1, versions.latest))
        .groupBy("compared", "client_id")
        .agg(
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
            F.max(when(~is_new, col("client_name"))).alias("old_name"),
            F.max(when(is_new, col("client_name"))).alias("new_name"),
        )
    )
    change_type = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_name").eqNullSafe(col("new_name")), "renamed")
    )
    return comparisons.filter(change_type.isNotNull()).select(
        versions.landed_at(diff_version).alias("landed_at"),
        "client_id",
        change_type.alias("change_type"),
        "old_name",
        "new_name",
    )


def build_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history, ending a period when a client is renamed or removed."""
    versions = ListVersions.of(snapshots)
    # At most one row per client per snapshot remains, which bounds the window partition size.
    deduplicated = _deduplicate_per_list(snapshots, versions, "client_name")
    client_window = Window.partitionBy("client_id").orderBy("version")
    version = col("version")

    def is_same_period(offset: int) -> Column:
        adjacent_row = lead(F.struct("version", "client_name"), offset).over(
            client_window
        )
        return adjacent_row.eqNullSafe(
            F.struct((version + offset).alias("version"), "client_name")
        )

    with_boundaries = deduplicated.withColumns(
        {"opens": ~is_same_period(-1), "closes": ~is_same_period(1)}
    )
    with_periods = with_boundaries.withColumns(
        {
            "opened": F.max(when(col("opens"), version)).over(client_window),
            "version_no": count_if("opens").over(client_window).cast("int"),
        }
    )
    validity_cols = {
        "valid_from": versions.landed_at(col("opened")),
        "valid_to": versions.landed_at(version + 1),
        "is_current": version == versions.latest,
    }
    return (
        with_periods.filter("closes")
        .withColumns(validity_cols)
        .select(*NAME_HISTORY.names)
    )


def with_top_flag_as_of(facts: DataFrame, top_snapshots: DataFrame) -> DataFrame:
    """Add ``top_client_ind`` and ``list_landed_at`` from the snapshot in effect on ``bus_dt``."""
    versions = ListVersions.of(top_snapshots)
    flags = _deduplicate_per_list(top_snapshots, versions, "top_client_ind")
    versioned_facts = facts.withColumn("version", versions.in_force_on("bus_dt"))
    return join_lookup(versioned_facts, flags, ["version", "client_id"]).select(
        *facts.columns,
        versions.landed_at(col("version")).alias("list_landed_at"),
        "top_client_ind",
    )


def _with_list_version(snapshots: DataFrame, versions: ListVersions) -> DataFrame:
    valid_rows = snapshots.filter(isnotnull("client_id"))
    return valid_rows.withColumn("version", versions.in_force_at("landed_at"))


def _deduplicate_per_list(
    snapshots: DataFrame, versions: ListVersions, value_col: str
) -> DataFrame:
    by_client_version = _with_list_version(snapshots, versions).groupBy(
        "client_id", "version"
    )
    return by_client_version.agg(F.max(value_col).alias(value_col))
