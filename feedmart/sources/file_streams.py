"""Structured Streaming file sources for landing directories.

Each micro-batch reads all new files or, if ``batch_bytes`` is set, the oldest up to that size.
A stream processes each path only once. For files that are overwritten in place, such as CSV
feeds, see :mod:`feedmart.arrivals.folder_sync`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files arriving under ``path``."""
    # By default Spark skips files a week older than the newest; raise the limit to keep late files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)
