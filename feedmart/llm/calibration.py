"""Decision threshold calibration from labelled data."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

_SCORE_BINS = 1000


def calibrate(
    df: DataFrame, group: Column, score: Column, is_positive: Column, precision: float
) -> dict[object, float]:
    """Return the minimum-cost ``score`` threshold (0 to 1) per low-cardinality ``group``.

    A false positive costs ``precision`` and a false negative costs ``1 - precision``, so the
    threshold is lowered as far as the marginal precision meets that target. It lies midway
    between the lowest flagged score and the next observed score, and is infinite if flagging
    never reduces the cost. All rows are used, aggregated into a 1,000-bin histogram per group.
    """
    gain = when(is_positive, 1 - precision).otherwise(-precision).cast("decimal(9, 6)")
    histogram = df.groupBy(group, floor(score * _SCORE_BINS)).agg(F.sum(gain))
    by_group = defaultdict(list)
    for key, bin_index, total_gain in histogram.collect():
        by_group[key].append((bin_index, total_gain))
    return {
        key: _find_best_threshold(sorted(bins, reverse=True))
        for key, bins in by_group.items()
    }


def _find_best_threshold(descending_bins: list[tuple[int, float]]) -> float:
    bin_indices, gains = zip(*descending_bins)
    cumulative_gains = list(accumulate(gains, initial=0))
    num_flagged = cumulative_gains.index(max(cumulative_gains))
    if not num_flagged:
        return math.inf
    flagged_lower_bound = bin_indices[num_flagged - 1]
    unflagged_upper_bound = (
        bin_indices[num_flagged] + 1 if num_flagged < len(bin_indices) else 0
    )
    return (flagged_lower_bound + unflagged_upper_bound) / 2 / _SCORE_BINS
