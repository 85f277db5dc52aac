"""Skew-aware lookup joins for lookup tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import AtomicType, StringType

from feedmart.frames import unique_column_name
from feedmart.operators.skew import SALT_BUCKETS_COL, HotKeys
from feedmart.session import broadcast_limit

# Per-row and per-field overhead in a broadcast hash table, excluding string data.
_ROW_BYTES = 32
_FIELD_BYTES = 16
# A stream cannot be sampled for hot keys, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold.

    Size is estimated from the rows, because compressed file size does not reflect in-memory size.
    """
    limit = broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += coalesce(octet_length(df[field.name].cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sized_like: DataFrame | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``; ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, with
    the hot keys of ``rows`` salted across several tasks. Null keys never match.

    Choosing a strategy evaluates both sides. If either is expensive, pass a materialized proxy:
    ``sized_like`` must be no smaller than ``lookup``, and ``skewed_like`` must have the same key
    distribution as ``rows``.
    """
    join = choose_join_strategy(
        rows if skewed_like is None else skewed_like,
        lookup if sized_like is None else sized_like,
        keys,
        how,
    )
    return join(rows, lookup)


def choose_join_strategy(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return the join function :func:`join_lookup` would use, reusable for similar inputs."""
    keys = list(keys)
    if fits_broadcast(lookup):
        return lambda left, right: left.join(broadcast(right), keys, how)
    if rows.isStreaming:
        return lambda left, right: _join_salted(
            left, right, keys, how, _with_uniform_salt_buckets
        )
    if hot_keys := HotKeys.find(rows, keys):
        return lambda left, right: _join_salted(left, right, keys, how, hot_keys.mark)
    # Without the hint Spark would still broadcast whichever side has small compressed files.
    return lambda left, right: left.join(right.hint("merge"), keys, how)


def _with_uniform_salt_buckets(rows: DataFrame, buckets_col: str) -> DataFrame:
    return rows.withColumn(buckets_col, lit(_STREAM_SALT_BUCKETS))


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    with_buckets: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    # Salt by input partition ID: it distributes even identical rows, and a task retried
    # after executor loss assigns each row the same salt.
    buckets_col, salt_col = (
        unique_column_name(rows, name) for name in (SALT_BUCKETS_COL, "_salt")
    )
    num_buckets = coalesce(buckets_col, lit(1))
    salted_df = (
        with_buckets(rows, buckets_col)
        .withColumn(salt_col, spark_partition_id() % num_buckets)
        .drop(buckets_col)
    )
    replicated_df = with_buckets(lookup, buckets_col).withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df.drop(buckets_col), [*keys, salt_col], how).drop(
        salt_col
    )
