"""Entity resolution for client ids that belong to the same firm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from feedmart.functions.text import normalize_firm_name
from feedmart.operators.components import connected_components
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize


def resolve_identities(client_lists: DataFrame) -> DataFrame:
    """Group client ids into connected components by shared current or former names.

    Each id gets its group's minimum id as ``group_id``, plus the ``group_size``. Ids that share a
    name are linked only to the minimum id for that name, so a common name adds one edge per id.
    """
    non_null_clients = client_lists.filter(isnotnull("client_id"))
    normalized = non_null_clients.select(
        "client_id", normalize_firm_name("client_name").alias("name")
    )
    client_names = materialize(normalized.distinct())
    by_name = client_names.filter(col("name") != "").groupBy("name")
    name_stats = by_name.agg(F.min("client_id").alias("least"), count("*").alias("ids"))
    shared_names = materialize(
        name_stats.filter(col("ids") > 1).select("name", "least")
    )
    edges = join_lookup(client_names, shared_names, ["name"], "inner").select(
        "client_id", "least"
    )

    components = connected_components(edges).toDF("client_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    groups = join_lookup(components, group_sizes, ["group_id"])
    return (
        client_names.select("client_id")
        .distinct()
        .join(groups, "client_id", "left")
        .select(
            "client_id",
            coalesce("group_id", "client_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
