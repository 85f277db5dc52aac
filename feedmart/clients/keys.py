"""Key uniqueness and referential integrity checks for client ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    trim,
    when,
)

from feedmart.operators.dimensions import union_dimensions
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize


def find_key_conflicts(clients: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Return the null (``null_key``) and duplicate client ids in each dimension.

    A duplicate id is a ``conflict`` if its rows differ, otherwise a ``repeat``.
    """
    dimensions = union_dimensions(clients, top_clients)
    row_counts = dimensions.groupBy(*dimensions.columns).count()
    key_stats = row_counts.groupBy("dim_table", "client_id").agg(
        F.sum("count").alias("row_count"), count("*").alias("value_count")
    )
    problem = (
        when(isnull("client_id"), "null_key")
        .when(col("value_count") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    return key_stats.withColumn("problem", problem).filter(isnotnull("problem"))


def find_unmatched_clients(
    lines: DataFrame, clients: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the client ids found in either the fact table or the dimension, but not both.

    A dimension client with no lines is ``idle``. An id found only in the facts is ``late`` if a
    later delivery contains it, otherwise ``unknown``. A single aggregation covers all three inputs.
    """
    combined = (
        lines.select("client_id", col("landed_at").alias("line_landed_at"))
        .unionByName(clients.select("client_id", lit(True).alias("listed")), True)
        .unionByName(deliveries.select("client_id", "landed_at"), True)
    )
    id_stats = (
        combined.filter(isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            (count("listed") > 0).alias("listed"),
            count("line_landed_at").alias("line_count"),
            F.min("line_landed_at").alias("first_landed_at"),
            F.min("landed_at").alias("first_delivered_at"),
        )
    )
    is_listed = col("listed")
    delivered_at = col("first_delivered_at")
    status = (
        when(is_listed, "idle")
        .when(delivered_at.isNotNull(), "late")
        .otherwise("unknown")
    )
    return id_stats.filter(is_listed != (col("line_count") > 0)).select(
        "client_id",
        status.alias("status"),
        "line_count",
        "first_landed_at",
        when(~is_listed, delivered_at).alias("known_from"),
    )


def suggest_id_repairs(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Find unmatched ids in ``lines`` that match a client after trimming spaces and leading zeros.

    These ids come from tools that parse them as numbers, and they split a client's totals.
    ``listed_ids`` is the number of candidate clients; ``repaired_id`` is the unique match, or
    null if the match is ambiguous.
    """
    combined = lines.select("client_id", lit(False).alias("listed")).union(
        clients.select("client_id", lit(True))
    )
    ids = combined.groupBy("client_id").agg(
        bool_or("listed").alias("listed"), count_if(~col("listed")).alias("line_count")
    )
    normalized_id = regexp_replace(trim("client_id"), "^0+(?=.)", "")
    ids = materialize(ids.withColumn("bare", normalized_id).filter(col("bare") != ""))
    candidates = (
        ids.filter("listed")
        .groupBy("bare")
        .agg(count("*").alias("listed_ids"), F.min("client_id").alias("least"))
    )
    repaired_id = when(col("listed_ids") == 1, col("least")).alias("repaired_id")
    matched = join_lookup(
        ids.filter("NOT listed"), candidates, ["bare"], "inner", sized_like=ids
    )
    return matched.select("client_id", "line_count", "listed_ids", repaired_id)
