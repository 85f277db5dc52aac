"""Joins from facts to the two client dimensions, whose IDs may be null or duplicated."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, row_number

from feedmart.operators.joins import join_lookup

DuplicateIdPolicy = Literal["multiply", "greatest", "fail"]


def deduplicate_clients(dimension: DataFrame, value_col: str) -> DataFrame:
    """Return one row per non-null ``client_id`` with its maximum non-null ``value_col``."""
    valid_df = dimension.filter(isnotnull("client_id"))
    return valid_df.groupBy("client_id").agg(F.max(value_col).alias(value_col))


def flag_duplicates(top_clients: DataFrame, *keys: str) -> DataFrame:
    """Add ``is_copy``, true for all but one of the top-client rows with the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy("top_client_ind")
    return top_clients.withColumn("is_copy", row_number().over(window) > 1)


def with_top_flag(
    facts: DataFrame,
    top_clients: DataFrame,
    duplicate_policy: DuplicateIdPolicy = "multiply",
    with_copies_marked: bool = False,
) -> DataFrame:
    """Add ``top_client_ind``, which is null for clients not in ``top_clients``.

    For duplicate client IDs, ``duplicate_policy`` fans out to one fact row per match
    (``multiply``), keeps the maximum flag (``greatest``), or raises an error (``fail``).
    """
    lookup_df = top_clients.select("client_id", "top_client_ind").filter(
        isnotnull("client_id")
    )
    if duplicate_policy == "greatest":
        lookup_df = deduplicate_clients(lookup_df, "top_client_ind")
    elif duplicate_policy == "fail":
        duplicate = (
            lookup_df.groupBy("client_id").count().filter(col("count") > 1).first()
        )
        if duplicate:
            raise ValueError(
                f"client {duplicate.client_id!r} is on the top list more than once"
            )
    elif duplicate_policy != "multiply":
        raise ValueError(f"unknown treatment of repeated ids: {duplicate_policy!r}")
    extra_cols = []
    if with_copies_marked:
        lookup_df = flag_duplicates(lookup_df, "client_id")
        extra_cols.append(col("is_copy").eqNullSafe(True).alias("is_copy"))
    joined_df = join_lookup(facts, lookup_df, ["client_id"], sized_like=top_clients)
    return joined_df.select(*facts.columns, "top_client_ind", *extra_cols)


def with_is_top(facts: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Add ``is_top``, true if any ``top_clients`` row for the client is flagged exactly ``Y``."""
    flagged_df = top_clients.filter(col("top_client_ind") == "Y")
    lookup_df = flagged_df.select("client_id", lit(True).alias("is_top"))
    joined_df = join_lookup(
        facts, lookup_df.distinct(), ["client_id"], sized_like=lookup_df
    )
    return joined_df.select(*facts.columns, isnotnull("is_top").alias("is_top"))


def with_client_name(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the client's maximum ``client_name`` and a ``known_client`` flag for matched rows."""
    lookup_df = deduplicate_clients(clients, "client_name").withColumn(
        "known_client", lit(True)
    )
    joined_df = join_lookup(facts, lookup_df, ["client_id"], sized_like=clients)
    is_known = isnotnull("known_client").alias("known_client")
    return joined_df.select(*facts.columns, "client_name", is_known)


def union_dimensions(clients: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Union both dimensions, recording each row's source in ``dim_table``."""
    return clients.select(lit("dim_clients").alias("dim_table"), "*").unionByName(
        top_clients.withColumn("dim_table", lit("dim_clients_top")),
        allowMissingColumns=True,
    )
