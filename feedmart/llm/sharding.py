"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A bucket holds the rows whose key hashes share a bit prefix. Only buckets over the size limit are
split, by extending the prefix one bit, so all other shards stay stable as the corpus grows. Buckets
use binary heap numbering: the root is 1, and each child appends a 0 or 1 to its parent's bits.

The bucket directory is computed from hashes and sizes alone, many bits per pass, and remains a
DataFrame. Document text is only shuffled on write.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from feedmart.frames import unique_column_name
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize, releases_scratch, scratch_scope

HASH_BITS = 62

_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ShardingConfig:
    """Hash sharding on ``key``, with at most ``max_bytes`` of the ``payload`` column per shard.

    A null payload counts as zero bytes, and a null key is hashed like any other value.
    """

    max_bytes: int = 2**26
    key: str = "doc_id"
    payload: str = "text"

    @releases_scratch
    def directory(self, docs: DataFrame) -> DataFrame:
        """Return each non-empty ``bucket`` with its ``depth`` in bits, ``n_rows`` and ``n_bytes``.

        A bucket exceeds the limit only if all its rows have the same hash, so it cannot be split.
        """
        pending = materialize(
            docs.select(self._hash().alias("hash"), self._bytes().alias("bytes"))
        )
        total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
        expected_depth = math.ceil(math.log2(max(1, total_bytes / self.max_bytes)))
        min_depth = 0
        max_depth = min(expected_depth + 2, HASH_BITS)
        leaf_dfs = []
        while True:
            buckets = materialize(self._buckets(pending, min_depth, max_depth))
            leaf_dfs.append(buckets.filter(~col("is_split")).drop("is_split"))
            oversized = buckets.filter(col("is_split") & (col("depth") == max_depth))
            if oversized.isEmpty():
                return reduce(DataFrame.unionByName, leaf_dfs)
            bucketed = pending.withColumn(
                "bucket", _bucket(col("hash"), lit(max_depth))
            )
            pending = materialize(
                join_lookup(
                    bucketed, oversized.select("bucket"), ["bucket"], "left_semi"
                )
            )
            min_depth = max_depth + 1
            max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)

    @releases_scratch
    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column to ``docs``, replacing any existing column of that name.

        A shard name is ``h`` followed by the bucket's hash prefix. Buckets that cannot be split,
        for example because of duplicate keys, use numbered overflow pages such as ``h0110-3-17``.
        Every shard is therefore within the limit unless it consists of a single oversized row.
        """
        input_df = docs.drop("shard")
        directory = self.directory(input_df)
        overflows = (col("n_bytes") > self.max_bytes) & (col("n_rows") > 1)
        n_buckets, n_overflowing = directory.agg(
            count("*"), count_if(overflows)
        ).first()
        slot_col = unique_column_name(input_df, "slot")
        entry_col = unique_column_name(input_df, "entry")

        # The index has about as many slots as there are buckets; deeper buckets share a slot.
        index_bits = lit(n_buckets.bit_length())
        index = directory.select(
            explode(_directory_slots(index_bits)).alias(slot_col),
            struct("bucket", "depth", overflows.alias("overflows")).alias(entry_col),
        )
        with_slot = input_df.withColumn(slot_col, _bucket(self._hash(), index_bits))
        bucket, depth, is_paged = (
            col(entry_col)[name] for name in ("bucket", "depth", "overflows")
        )
        assigned = (
            join_lookup(with_slot, index, [slot_col], "inner")
            .filter(_bucket(self._hash(), depth) == bucket)
            .withColumn("shard", overlay(F.bin(bucket), lit("h"), 1))
        )
        if n_overflowing:
            assigned = assigned.filter(~is_paged).union(
                self._paged(assigned.filter(is_paged))
            )
        return assigned.drop(slot_col, entry_col)

    def write(self, docs: DataFrame, output_dir: str) -> None:
        """Write ``docs`` as Parquet partitioned by shard. ``output_dir`` must not already exist."""
        with scratch_scope():
            self.assign(docs).hint("rebalance", "shard").write.partitionBy(
                "shard"
            ).parquet(output_dir)

    def _hash(self) -> Column:
        return shiftrightunsigned(xxhash64(self.key), 64 - HASH_BITS)

    def _bytes(self) -> Column:
        return zeroifnull(octet_length(self.payload)).cast("bigint")

    def _buckets(self, df: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
        """Return the buckets in the depth range that are the root or a child of a split bucket."""

        def must_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
            return (n_bytes > self.max_bytes) & (min_hash < max_hash)

        agg_funcs = {"n_rows": F.sum, "n_bytes": F.sum, "low": F.min, "high": F.max}
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        row_stats = df.select(lit(1), "bytes", "hash", "hash").toDF(*agg_funcs)
        prefix_stats = row_stats.groupBy(_bucket(col("low"), lit(max_depth))).agg(
            *agg_exprs
        )
        levels = prefix_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        bucket = _bucket(col("low"), col("depth")).alias("bucket")
        sibling_window = Window.partitionBy(shiftright("bucket", 1))
        parent_stats = (
            agg_funcs[name](name).over(sibling_window)
            for name in ("n_bytes", "low", "high")
        )
        buckets = (
            levels.groupBy(bucket, "depth")
            .agg(*agg_exprs)
            .withColumns(
                {
                    "exists": (col("depth") == 0) | must_split(*parent_stats),
                    "is_split": must_split(col("n_bytes"), col("low"), col("high")),
                }
            )
        )
        return buckets.filter(col("exists")).drop("exists", "low", "high")

    def _paged(self, df: DataFrame) -> DataFrame:
        """Assign rows of overflowing buckets to pages, numbered separately per input partition.

        A page holds the rows whose start offsets fall in a range of half the size limit, so rows
        up to that size always fit. Larger rows are numbered separately and each get their own page.
        The result is materialized because tied rows could swap pages on a task retry.
        """
        half_limit = max(1, self.max_bytes // 2)
        row_bytes = self._bytes()
        chain_col = unique_column_name(df, "chain")
        with_chain = df.withColumn(
            chain_col, 2 * spark_partition_id() + (row_bytes > half_limit).cast("int")
        )
        chain_window = Window.partitionBy("shard", chain_col).orderBy(row_bytes)
        byte_offset = (
            F.sum(row_bytes).over(
                chain_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - row_bytes
        )
        shard_name = concat_ws("-", "shard", chain_col, floor(byte_offset / half_limit))
        return materialize(with_chain.withColumn("shard", shard_name).drop(chain_col))


def _shift_bits(value: Column, direction: str, bits: Column) -> Column:
    return call_function(f"shift{direction}", value, greatest(bits, lit(0)))


def _bucket(key_hash: Column, depth: Column) -> Column:
    return _shift_bits(key_hash + 2**HASH_BITS, "right", HASH_BITS - depth)


def _directory_slots(index_bits: Column) -> Column:
    """Return the buckets at depth ``index_bits`` that overlap a directory row's bucket."""
    depth_diff = index_bits - col("depth")
    prefix = _shift_bits(col("bucket"), "right", -depth_diff)
    return sequence(
        _shift_bits(prefix, "left", depth_diff),
        _shift_bits(prefix + 1, "left", depth_diff) - 1,
    )
