"""Skew-aware ordered operations per key that avoid sending a hot key to a single task.

Non-skewed keys use a regular window. Rows with hot keys are range-partitioned into slices;
the window runs within each slice, and one summary row per slice is used to combine the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from feedmart.operators.skew import SALT_BUCKETS_COL, HotKeys
from feedmart.session import shuffle_partitions
from feedmart.workspace import materialize

_SLICE = ["_key", "_slice"]
# Row ID that is consecutive in sort order within a slice.
_ROW_COL = "_row"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first.

    Uses an aggregate, so each task shuffles only one row per key regardless of its input size.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row, null on each key's first row.

    ``order_by`` must be unique within a key. ``df`` is evaluated more than once.
    """
    values = struct(*columns)

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumn("previous", lag(values).over(window))

    def apply_sliced(sliced_df: DataFrame) -> DataFrame:
        slice_ends = sliced_df.groupBy(*_SLICE).agg(
            max_by(values, struct(*order_by)).alias("_end")
        )
        prev_end = lag("_end").over(Window.partitionBy("_key").orderBy("_slice"))
        joined_df = apply_window(sliced_df, _SLICE).join(
            slice_ends.withColumn("_end", prev_end), _SLICE
        )
        return joined_df.withColumn("previous", coalesce("previous", "_end")).drop(
            "_end"
        )

    return _apply_with_skew_handling(df, keys, order_by, apply_window, apply_sliced)


def running_totals_in_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute :func:`with_running_totals` without skew handling, for keys of bounded row count."""
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "position": count("*").over(running_window),
            "running_total": F.sum(value_col).over(running_window),
            "grand_total": F.sum(value_col).over(key_window),
        }
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``position`` (row number), ``running_total`` and ``grand_total`` within each key.

    The totals sum ``value_col``, which must be non-null. With no keys, the whole DataFrame is one
    group. ``order_by`` must be unique within a key. ``df`` is evaluated more than once.
    """

    def apply_window(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return running_totals_in_window(input_df, partition_cols, order_by, value_col)

    def apply_sliced(sliced_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("_key")
        running_window = key_window.orderBy("_slice")
        slice_stats = sliced_df.groupBy(*_SLICE).agg(
            count("*").alias("rows"),
            F.sum(value_col).alias("sum"),
            F.max(_ROW_COL).alias("last_row"),
        )
        offsets = slice_stats.select(
            *_SLICE,
            struct(
                (F.sum("rows").over(running_window) - col("last_row")).alias("shift"),
                (F.sum("sum").over(running_window) - col("sum")).alias("sum"),
                F.sum("sum").over(key_window).alias("grand_total"),
            ).alias("_before"),
        )
        # Only running_total needs the window, so pruning that column avoids another shuffle.
        adjusted_cols = {
            "position": col(_ROW_COL) + col("_before.shift"),
            "running_total": col("running_total") + col("_before.sum"),
            "grand_total": col("_before.grand_total"),
        }
        # Safe to broadcast: at most two slices per shuffle partition, regardless of row count.
        joined_df = apply_window(sliced_df, _SLICE).join(broadcast(offsets), _SLICE)
        return joined_df.withColumns(adjusted_cols).drop("_before")

    return _apply_with_skew_handling(df, keys, order_by, apply_window, apply_sliced)


def _apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    apply_window: Callable[[DataFrame, Sequence[str]], DataFrame],
    apply_sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return apply_window(df, keys)
    if not keys:
        return apply_sliced(_range_partition(df, keys, order_by)).drop(
            *_SLICE, _ROW_COL
        )
    marked_df = hot_keys.mark(df)
    regular_df = marked_df.filter(isnull(SALT_BUCKETS_COL)).drop(SALT_BUCKETS_COL)
    hot_df = marked_df.filter(isnotnull(SALT_BUCKETS_COL)).drop(SALT_BUCKETS_COL)
    hot_result_df = apply_sliced(_range_partition(hot_df, keys, order_by)).drop(
        *_SLICE, _ROW_COL
    )
    return apply_window(regular_df, keys).unionByName(hot_result_df)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give all readers the same slices.
    partitioned_df = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    slice_cols = {
        "_key": struct(lit(0), *keys),
        "_slice": spark_partition_id(),
        _ROW_COL: monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*keys, *order_by).withColumns(slice_cols),
        dense=True,
    )
