"""Feed file versions, identified by file name and landing time regardless of storage path."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error, timestamp_micros

from feedmart import storage
from feedmart.frames import create_literal_df
from feedmart.operators.joins import join_lookup


@dataclass(frozen=True)
class LandedFile:
    """A delivery of ``feed_file`` stored at ``path``, with landing time in epoch microseconds."""

    path: str
    feed_file: str
    landed_micros: int


def is_safe_object_key(key: str) -> bool:
    """Return whether an object key is a safe file path within its bucket's directory."""
    return not {"", ".", ".."} & set(key.split("/"))


def build_deliveries_df(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Build a DataFrame with the ``uri``, ``feed_file`` and ``landed_at`` of each file."""
    rows = [
        (storage.uri(spark, file.path), file.feed_file, file.landed_micros)
        for file in files
    ]
    deliveries_df = create_literal_df(
        spark, rows, "uri string, feed_file string, landed_at bigint"
    )
    return deliveries_df.withColumn("landed_at", timestamp_micros("landed_at"))


def with_delivery_metadata(lines_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Replace each line's ``feed_file`` and ``landed_at`` with the values in ``deliveries_df``.

    The input ``feed_file`` holds the source URI and is the join key. Unmatched URIs fail the job.
    """
    keyed_df = lines_df.drop("landed_at").withColumnRenamed("feed_file", "uri")
    unmatched_error = raise_error(concat(lit("lines of an unexpected file: "), "uri"))
    joined_df = join_lookup(keyed_df, deliveries_df, ["uri"])
    return joined_df.withColumn(
        "feed_file", coalesce("feed_file", unmatched_error)
    ).drop("uri")
