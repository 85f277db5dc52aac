"""Summary table for consumers that expect 16-bit counts and turnaround times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import BooleanType, DateType, LongType, ShortType, StringType

from feedmart.functions.numbers import count_true
from feedmart.schemas import struct
from feedmart.sinks.catalog import Database

NARROW_SUMMARY = struct(
    bus_dt=DateType(),
    client_id=StringType(),
    total_tat=ShortType(),
    avg_tat=ShortType(),
    total_value=LongType(),
    rslv_cnt=ShortType(),
    overflowed=BooleanType(),
)


def downcast_summary(summary_df: DataFrame) -> DataFrame:
    """Downcast counts and turnaround times to 16 bits, truncating ``avg_tat`` to whole days.

    Out-of-range values become null instead of wrapping, and the row is flagged as ``overflowed``.
    """
    short_cols = [
        field.name for field in NARROW_SUMMARY if field.dataType == ShortType()
    ]
    casts = {name: col(name).cast("bigint").try_cast("smallint") for name in short_cols}
    overflow_count = count_true(
        *(isnotnull(name) & value.isNull() for name, value in casts.items())
    )
    return summary_df.withColumns({**casts, "overflowed": overflow_count > 0})


def publish_narrow_summary(
    summary_df: DataFrame, database: Database, table: str
) -> None:
    """Define ``table`` with the narrow schema and overwrite it with the downcast ``summary_df``."""
    database.define(table, NARROW_SUMMARY)
    database.overwrite(table, downcast_summary(summary_df))
