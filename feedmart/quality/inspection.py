"""Post-load mart inspection: control totals, column profiling, previews and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from feedmart.functions.numbers import checked_sum
from feedmart.operators.feed_types import first_field_error, cast_keeping_raw_text
from feedmart.schemas import LAKE_DATE_PATTERN, SUMMARY_GRAIN

# Number of bits taken from a 64-bit hash to get a uniformly distributed sampling value.
_SAMPLE_HASH_BITS = 53


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null-client counts per table, plus inquiry count and value for fact tables."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        if "inqr_id" in df.columns:
            inquiries = count("inqr_id")
            value = checked_sum("inqr_amt")
        elif "rslv_cnt" in df.columns:
            inquiries = coalesce(F.sum("rslv_cnt"), lit(0))
            value = checked_sum("total_value")
        else:
            inquiries = value = lit(None).cast("bigint")
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(isnull("client_id")).alias("null_client_rows"),
            inquiries.alias("inquiry_count"),
            value.alias("total_value"),
        )

    return reduce(
        DataFrame.union, (compute_totals(name, df) for name, df in tables.items())
    )


def profile(df: DataFrame) -> DataFrame:
    """Profile each column: counts, min and max as strings, and mean and stddev if numeric."""

    def describe(field: StructField) -> Column:
        column = df[field.name]
        is_numeric = isinstance(field.dataType, NumericType)
        null_double = lit(None).cast("double")
        return struct(
            lit(field.name).alias("column_name"),
            count(column).alias("non_null"),
            (count("*") - count(column)).alias("null_count"),
            (avg(column) if is_numeric else null_double).alias("mean"),
            (stddev_samp(column) if is_numeric else null_double).alias("stddev"),
            F.min(column).cast("string").alias("min_value"),
            F.max(column).cast("string").alias("max_value"),
        )

    # Profile strings separately: their min/max would prevent hash aggregation for all columns.
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    groups = filter(
        None,
        (string_fields, [field for field in df.schema if field not in string_fields]),
    )
    profiles = [
        df.agg(array(*map(describe, fields)).alias("columns")) for fields in groups
    ]
    return reduce(DataFrame.union, profiles).select(inline("columns"))


def preview(df: DataFrame, order_by: Sequence[str], size: int = 10) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order_by``, nulls last, numbered in ``row_no``.

    Each task keeps only its local top N rows, which avoids a global sort.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    top_rows = df.orderBy(*sort_cols).limit(size)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def repeatable_sample(
    df: DataFrame, key_col: str, fraction: float, seed: int
) -> DataFrame:
    """Deterministically sample each row with probability ``fraction``.

    Sampling uses a hash of the seed and the unique ``key_col``, so the same rows are selected
    regardless of ordering, partitioning or recomputation.
    """
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), key_col), 64 - _SAMPLE_HASH_BITS
    )
    return df.filter(sample_hash < int(fraction * 2**_SAMPLE_HASH_BITS))


def strict_typing_gaps(
    lines: DataFrame, date_pattern: str = LAKE_DATE_PATTERN
) -> DataFrame:
    """Return the dates and clients for which the warehouse rejects lines that the lake accepts."""
    flagged = cast_keeping_raw_text(lines, date_pattern).withColumn(
        "loadable", first_field_error().isNull()
    )

    def sum_or_zero(amount: Column) -> Column:
        return coalesce(checked_sum(amount), lit(0))

    totals = flagged.groupBy(*SUMMARY_GRAIN).agg(
        count("*").alias("lake_lines"),
        count_if("loadable").alias("warehouse_lines"),
        sum_or_zero(col("inqr_amt")).alias("lake_value"),
        sum_or_zero(when(col("loadable"), col("inqr_amt"))).alias("warehouse_value"),
    )
    mismatches = totals.filter(col("lake_lines") != col("warehouse_lines"))
    return mismatches.withColumn(
        "value_gap", col("lake_value") - col("warehouse_value")
    )
