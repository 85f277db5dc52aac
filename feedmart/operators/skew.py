"""Hot key detection for mitigating data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, xxhash64

from feedmart.frames import create_literal_df, unique_column_name
from feedmart.session import hot_key_rows, shuffle_partitions

SALT_BUCKETS_COL = "_pieces"

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200
# Salt buckets are hash-partitioned, so several small ones per task balance better than one.
_SALT_BUCKETS_PER_TASK = 4


def _digest(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys for a set of key columns, with the number of salt buckets for each.

    Keys are identified by hash. Hash collisions and sampling error only affect how work is
    distributed: results are the same regardless of which keys are treated as hot.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Sample the key columns of ``df`` to detect keys above ``spark.feedmart.hotKeyRows``.

        With P shuffle partitions, only the P largest keys can exceed the average partition size,
        so at most P hashes are collected. Salt buckets are allocated in proportion to row count.
        """
        spark = df.sparkSession
        threshold = hot_key_rows(spark)
        num_partitions = shuffle_partitions(spark)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        top_keys = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(_digest(keys))
            .count()
            .filter(col("count") >= threshold * fraction)
            .orderBy(desc("count"))
            .take(num_partitions)
        )
        bucket_size = sum(count for _, count in top_keys) / (
            num_partitions * _SALT_BUCKETS_PER_TASK
        )
        salt_buckets = {
            key_hash: math.ceil(count / bucket_size) for key_hash, count in top_keys
        }
        return cls(tuple(keys), salt_buckets)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def mark(self, df: DataFrame, column: str = SALT_BUCKETS_COL) -> DataFrame:
        """Add ``column`` with the salt bucket count for hot keys and null for all other keys."""
        hash_col = unique_column_name(df, "_digest")
        hot_keys_df = create_literal_df(
            df.sparkSession, self.pieces.items(), f"{hash_col} bigint, {column} int"
        )
        hashed_df = df.withColumn(hash_col, _digest(self.keys))
        return hashed_df.join(broadcast(hot_keys_df), hash_col, "left").drop(hash_col)
