"""Queries that run the estimates and models on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.models import estimates, predictors
from feedmart.models.forecast import forecast_volume
from feedmart.models.owners import estimate_owner_factors
from feedmart.models.segments import segment_clients
from feedmart.models.unusual import rank_anomalies
from feedmart.operators.facts import to_detail
from feedmart.sources.raw import read_table, read_tables
from feedmart.workspace import new_folder, releases_scratch


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate distinct clients and inquiries by day, month and overall."""
    sketches = estimates.DistinctCountSketches(
        spark, new_folder(spark, "daily_sketches")
    )
    sketches.add(to_detail(read_table(spark, data_dir, "investigations")))
    return sketches.by_period()


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of turnaround times and amounts per line of business."""
    return estimates.estimate_quantiles(
        to_detail(read_table(spark, data_dir, "investigations"))
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find clients with more than ``share`` of the feed and flag those on the top-client list."""
    feed_df, top_clients = read_tables(spark, data_dir, "investigations", "clients_top")
    return estimates.find_heavy_hitters(feed_df, top_clients, share)


@releases_scratch
def owner_adjusted_tat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each case owner's turnaround relative to the baseline, adjusted for client mix."""
    return estimate_owner_factors(read_table(spark, data_dir, "investigations"))


@releases_scratch
def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by volume, turnaround and reopen rate."""
    return segment_clients(read_table(spark, data_dir, "investigations"))


@releases_scratch
def unusual_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all inquiries by how anomalous they are for their client."""
    return rank_anomalies(read_table(spark, data_dir, "investigations"))


@releases_scratch
def reopen_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of reopening for inquiries from the last two weeks."""
    feed_df, top_clients = read_tables(spark, data_dir, "investigations", "clients_top")
    return predictors.predict_reopening(feed_df, top_clients)


@releases_scratch
def first_tat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to first resolution for inquiries from the last two weeks."""
    feed_df, top_clients = read_tables(spark, data_dir, "investigations", "clients_top")
    return predictors.predict_first_tat(feed_df, top_clients)


@releases_scratch
def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily volume per line of business for the last two weeks."""
    return forecast_volume(read_table(spark, data_dir, "investigations"))
