"""Forecast the daily number of transaction lines per line of business (LOB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from feedmart.operators.days import day_literal, get_landing_date_range
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.workspace import materialize

# Half-life of the exponentially decaying daily weights used to estimate the level.
_HALF_LIFE_DAYS = 14
# Line count above which a LOB's own weekly seasonality outweighs the global seasonality.
_SEASONALITY_PRIOR_LINES = 5000


def forecast_volume(lines: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the feed's last ``horizon`` days from earlier data, alongside the actual counts.

    The forecast is an exponentially weighted level times a weekday factor. Factors for low-volume
    lines of business are shrunk toward the global factors.
    """
    first_day, last_day = map(day_literal, get_landing_date_range(lines))
    lob_col = "prpc_lob_seq_id"
    day = col("bus_dt")
    actual = col("actual_lines")
    is_training = day <= last_day - horizon
    by_lob_day = cast_feed_fields(lines).groupBy(lob_col, day)
    counts = materialize(by_lob_day.agg(count("*").alias("actual_lines")))
    train_lobs = (
        counts.filter((day >= first_day) & is_training)
        .select(lob_col)
        .dropna()
        .distinct()
    )
    date_spine = train_lobs.withColumn("bus_dt", explode(sequence(first_day, last_day)))
    series = date_spine.join(counts, [lob_col, "bus_dt"], "left").fillna(
        {"actual_lines": 0}
    )

    # From here on there is one row per LOB and day, which bounds the size of each window partition.
    train_actual = when(is_training, actual)
    weekday = F.weekday(day)
    lob_window = Window.partitionBy(lob_col)
    lob_dow_window = Window.partitionBy(lob_col, weekday)
    means = series.withColumns(
        {
            "volume": F.sum(train_actual).over(lob_window),
            "mean": avg(train_actual).over(lob_window),
            "weekday_mean": avg(train_actual).over(lob_dow_window),
        }
    )
    day_window = Window.partitionBy(day)
    global_factor = F.sum("weekday_mean").over(day_window) / F.sum("mean").over(
        day_window
    )
    lob_weight = col("volume") / (col("volume") + _SEASONALITY_PRIOR_LINES)
    factor = (
        lob_weight * col("weekday_mean") / col("mean")
        + (1 - lob_weight) * global_factor
    )
    with_seasonality = means.withColumn("factor", coalesce(factor, lit(1.0)))

    decay_weight = when(
        is_training, F.pow(0.5, datediff(last_day, day) / _HALF_LIFE_DAYS)
    )
    weighted_factor_sum = F.sum(decay_weight * col("factor")).over(lob_window)
    level = try_divide(
        F.sum(decay_weight * actual).over(lob_window), weighted_factor_sum
    )
    forecast = coalesce(level * col("factor"), lit(0.0)).alias("forecast_lines")
    return with_seasonality.select(lob_col, day, actual, forecast).filter(~is_training)
