"""Exact percentiles from histograms, so no task has to hold all of a group's values in memory.

Build a histogram, group it by the same keys and aggregate with :func:`percentile` or
:func:`median`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from feedmart.operators.ordered import running_totals_in_window, with_running_totals
from feedmart.workspace import materialize


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` and cumulative counts of each non-null value per key."""
    return with_running_totals(
        materialize(_count(df, keys, value_col)), keys, [value_col], "frequency"
    )


def day_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a :func:`histogram` of day counts, whose bounded cardinality needs no skew handling."""
    return running_totals_in_window(
        _count(df, keys, value_col), keys, [value_col], "frequency"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative percentage reaches ``percent``."""
    return _min_value_where(
        value_col, col("running_total") * 100 >= col("grand_total") * percent
    )


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values for even counts."""
    doubled = col("running_total") * 2
    total = col("grand_total")
    lower = _min_value_where(value_col, doubled >= total)
    upper = _min_value_where(value_col, doubled > total)
    return (lower.cast("double") + upper.cast("double")) / 2


def _min_value_where(value_col: str, condition: Column) -> Column:
    return F.min(when(condition, col(value_col)))


def _count(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
    )
