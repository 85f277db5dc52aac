"""Feed-wide statistics computed from sketches and compact aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)
from pyspark.sql.types import BinaryType, DateType, LongType

from feedmart.functions.dates import month_start
from feedmart.operators.dimensions import with_is_top
from feedmart.schemas import struct
from feedmart.sinks.tables import ParquetTable

DAILY_SKETCHES = struct(
    bus_dt=DateType(),
    line_count=LongType(),
    clients=BinaryType(),
    inquiries=BinaryType(),
)
_SKETCH_COLUMNS = ("clients", "inquiries")

# A theta sketch keeps the 2**14 smallest hashes: exact up to that many IDs, then about 0.8% error.
_THETA_LOG_SIZE = 14
# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_SIZE = 8192
# Pre-merge each group's partial sketches in salt buckets so that no single task receives them all.
_NUM_SALT_BUCKETS = 512


class DistinctCountSketches:
    """Daily distinct-count sketches of clients and inquiries that roll up to longer periods.

    Sketches merge the same way within and across days, so late-arriving lines are just appended.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, DAILY_SKETCHES)

    def add(self, typed_lines: DataFrame) -> None:
        """Append daily sketches of ``typed_lines``, ignoring lines with a null business date."""
        partial_sketches = typed_lines.groupBy("bus_dt", _partition_salt()).agg(
            count("*").alias("line_count"),
            theta_sketch_agg("client_id", _THETA_LOG_SIZE).alias("clients"),
            theta_sketch_agg("inqr_id", _THETA_LOG_SIZE).alias("inquiries"),
        )
        daily_sketches = partial_sketches.groupBy("bus_dt").agg(
            F.sum("line_count").alias("line_count"),
            *(
                theta_union_agg(name, _THETA_LOG_SIZE).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
        self.table.append(daily_sketches.filter(isnotnull("bus_dt")))

    def by_period(self) -> DataFrame:
        """Roll up line counts and distinct-count estimates by ``day``, ``month`` and ``all``."""
        day = col("bus_dt")
        period_starts = {
            "day": day,
            "month": month_start(day),
            "all": lit(None).cast("date"),
        }
        periods = [
            F.struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        ]
        sketches = self.table.read().select("*", inline(array(*periods)))
        return sketches.groupBy("grain", "period_start").agg(
            F.sum("line_count").alias("line_count"),
            *(
                theta_sketch_estimate(theta_union_agg(sketch, _THETA_LOG_SIZE)).alias(
                    name
                )
                for sketch, name in (
                    ("clients", "client_count"),
                    ("inquiries", "inquiry_count"),
                )
            ),
        )


def estimate_quantiles(typed_lines: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of both turnaround times and the amount per line of business.

    The sketch stores 64-bit integers, so each estimate is a value present in the data.
    """
    measures = ["first_tat", "last_tat", "inqr_amt"]
    unpivoted = typed_lines.unpivot("prpc_lob_seq_id", measures, "measure", "value")
    sketches = (
        unpivoted.filter(isnotnull("value"))
        .groupBy("prpc_lob_seq_id", "measure", _partition_salt())
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_bigint("value", _KLL_SIZE).alias("sketch"),
        )
        .groupBy("prpc_lob_seq_id", "measure")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{percentile}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in (50, 90, 99)
    }
    return sketches.withColumns(estimates).drop("sketch")


def find_heavy_hitters(
    lines: DataFrame, top_clients: DataFrame, min_share: float
) -> DataFrame:
    """Return clients with over ``min_share`` of the lines having a client ID, flagging top clients.

    Counts are exact, since that costs only one counter per client and task.
    """
    client_lines = lines.filter(isnotnull("client_id"))
    counts = client_lines.groupBy("client_id").agg(count("*").alias("approx_lines"))
    total = client_lines.agg(count("*")).scalar()
    return with_is_top(
        counts.filter(col("approx_lines") > total * min_share), top_clients
    )


def _partition_salt() -> Column:
    return (spark_partition_id() % _NUM_SALT_BUCKETS).alias("share")
