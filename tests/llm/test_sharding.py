"""Tests that sharding splits only oversized buckets and respects the shard size limit."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64, zeroifnull

from feedmart.llm.sharding import ShardingConfig
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)


def reference_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Assign (id, hash bits, size) rows to shards by recursively splitting on the hash prefix."""
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return [(doc_id, f"h{prefix}") for doc_id, *_ in rows]
    rows_by_bit = {
        bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
    }
    return sorted(
        assignment
        for bit in "01"
        for assignment in reference_shards(rows_by_bit[bit], max_bytes, prefix + bit)
    )


def generate_skewed_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["é" * int(rng.paretovariate(0.9) * 5 % 3000) for _ in range(count)]


def test_shards_match_reference_implementation(spark):
    docs_df = documents(spark, generate_skewed_texts(2000) + EDGE_CASE_TEXTS)
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    doc_stats = collect_rows(
        docs_df.select("doc_id", hash_bits, zeroifnull(octet_length("text")))
    )
    sharded_df = ShardingConfig(max_bytes=5000).assign(docs_df)
    assert collect_rows(sharded_df, "doc_id", "shard") == reference_shards(
        doc_stats, 5000
    )
    assert not re.search("Python|Arrow|hashpartitioning", get_physical_plan(sharded_df))


def test_adding_documents_only_splits_existing_shards(spark):
    config = ShardingConfig(max_bytes=9000)
    texts = generate_skewed_texts(1100)
    before, after = (
        collect_rows(config.assign(documents(spark, corpus)), "doc_id", "shard")
        for corpus in (texts[:1000], texts)
    )
    assert all(new.startswith(old) for (_, old), (_, new) in zip(before, after))
    assert len(set(before) & set(after)) > 500


def test_bucket_at_size_limit_is_not_split(spark):
    docs_df = documents(spark, ["ab"] * 5)
    assert collect_rows(ShardingConfig(max_bytes=10).directory(docs_df)) == [
        (1, 0, 5, 10)
    ]
    assert ShardingConfig(max_bytes=9).directory(docs_df).count() == 2


def test_overflow_shards_for_duplicate_and_null_keys_respect_size_limit(
    crowded, tmp_path
):
    rows = [
        ((7, None, n)[n % 3], text)
        for n, text in enumerate(generate_skewed_texts(900) + EDGE_CASE_TEXTS)
    ]
    rows += [(7, "the same row")] * 500
    conflicting_columns = (
        "shard",
        "slot",
        "entry",
        "bucket",
        "hash",
        "chain",
        "_salt",
        "_pieces",
        "_digest",
    )
    docs_df = with_conflicting_columns(
        make_df(crowded, rows, "doc_id bigint, text string"), *conflicting_columns
    )
    ShardingConfig(max_bytes=4000).write(docs_df, str(tmp_path / "shards"))
    stored_df = crowded.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(stored_df.drop("shard")) == collect_rows(docs_df.drop("shard"))
    sizes_by_shard = defaultdict(list)
    for shard, text in collect_rows(stored_df, "shard", "text"):
        sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(sizes) <= 4000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_empty_table_has_no_shards(spark):
    sharded_df = ShardingConfig().assign(documents(spark, []))
    assert sharded_df.columns == ["doc_id", "text", "shard"] and sharded_df.isEmpty()
