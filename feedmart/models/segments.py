"""Behavioural client segmentation, an alternative to the manually maintained top-client list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
)

from feedmart.operators.facts import inquiries
from feedmart.workspace import materialize


def segment_clients(
    feed_df: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster clients by standardised volume, turnaround and reopen rate.

    Segments are numbered in order of centroid volume, so the labels are comparable
    across runs.
    """
    inquiries_df = inquiries(feed_df, "client_id", "ropn_cn", "first_tat")
    valid_df = inquiries_df.filter(isnotnull("client_id") & (col("first_tat") >= 0))
    feature_aggs = {
        "log_inquiries": log(count("*")),
        "mean_log_tat": avg(log1p("first_tat")),
        "reopen_share": count_if(col("ropn_cn") > 0) / count("*"),
    }
    clients = materialize(
        valid_df.groupBy("client_id").agg(
            *(v.alias(k) for k, v in feature_aggs.items())
        )
    )
    if clients.isEmpty():
        return clients.withColumn("segment", lit(0))
    features = array_to_vector(
        array(*_standardize_columns(clients, list(feature_aggs)))
    )
    features_df = clients.withColumn("features", features)
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*clients.columns, segment)


def _standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    stats = df.agg(*(array(avg(name), stddev_pop(name)) for name in columns)).first()
    return [
        (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]
