"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and the number of iterations is logarithmic in the size of the
largest component, even when that component is one long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from feedmart.operators.joins import join_lookup
from feedmart.workspace import clean_scratch_except, materialize, releases_scratch


@releases_scratch
def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edge_list`` with its ``component``.

    The component ID is its minimum node. Self-loops are ignored.
    """
    node_cols = edge_list.columns
    pairs = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(pairs.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
        clean_scratch_except(edges)
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min(edges["low"]).alias("least")
    )
    # Materialize the aggregate before joining so AQE can also split a high-degree node's edges.
    joined_df = join_lookup(edges, materialize(min_neighbours), ["low"])
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = join_lookup(edges, min_neighbours, ["high"], sized_like=edges)
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select("high").union(edges.select("low").distinct())
    return endpoints.groupBy("high").count().filter(col("count") > 1).isEmpty()
