"""Versioning for client feeds that are delivered as full snapshots.

The initial snapshot, which predates all deliveries, has a null ``landed_at``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from feedmart.functions.dates import MICROS_PER_DAY


def get_latest_list(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot, or of the initial one if no other has landed."""
    return ListVersions.of(snapshots).newest_among(snapshots)


@dataclass(frozen=True)
class ListVersions:
    """Snapshot landing times. Version 0 is the initial snapshot; deliveries are numbered from 1.

    Stores one timestamp per delivered file and no row data. This lets a column expression resolve
    the effective version, so an as-of lookup becomes an equi-join on the version.
    """

    landings: tuple[int, ...]

    @classmethod
    def of(cls, snapshots: DataFrame) -> ListVersions:
        """Build the versions from ``snapshots``, one per distinct non-null ``landed_at``."""
        landing_times = (
            snapshots.select(unix_micros("landed_at")).dropna().distinct().collect()
        )
        return cls(tuple(sorted(micros for (micros,) in landing_times)))

    @property
    def latest(self) -> int:
        """The version number of the latest snapshot."""
        return len(self.landings)

    def newest_among(self, snapshots: DataFrame) -> DataFrame:
        """Filter ``snapshots`` to the latest version."""
        return snapshots.filter(
            col("landed_at").eqNullSafe(self.landed_at(lit(self.latest)))
        )

    def in_force_at(self, timestamp: Column | str) -> Column:
        """Return the latest version landed at or before ``timestamp``; 0 if none or for null."""
        return self._search(unix_micros(timestamp), 0, self.latest)

    def in_force_on(self, day: Column | str) -> Column:
        """Return the latest version landed by the end of the UTC ``day``; 0 if none or for null."""
        next_midnight = (unix_date(day).cast("bigint") + 1) * MICROS_PER_DAY
        return self._search(next_midnight - 1, 0, self.latest)

    def landed_at(self, version: Column) -> Column:
        """Return the landing time of ``version``, or null if it is 0 or out of range."""
        landing_times = lit(list(self.landings)).cast("array<bigint>")
        return timestamp_micros(get(landing_times, version - 1))

    def _search(self, micros: Column, low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        upper_half = when(
            micros >= self.landings[middle], self._search(micros, middle + 1, high)
        )
        return upper_half.otherwise(self._search(micros, low, middle))
