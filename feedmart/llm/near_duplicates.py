"""Cluster near-duplicate documents by the similarity of their word shingle sets.

1. Sketch every text in one pass and keep one representative per distinct shingle set.
2. Bucket documents by MinHash band (LSH). A bucket's pivot is the member whose shared buckets have
   the largest total size. Buckets with the same pivot form one candidate group, so each text is
   shuffled once per group rather than once per band.
3. Filter each group by odd sketches and verify its edges in :mod:`feedmart.llm.near_links`.
4. Compute the connected components of the edges to get the clusters.

Bucket sizes are not capped, and a bucket does not have to fit in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from feedmart.frames import align_column_order
from feedmart.llm.arrays import binary_array, list_array
from feedmart.llm.batches import CHUNK_BYTES, with_arrow_columns
from feedmart.llm.near_links import (
    verify_candidates,
    estimate_document_bytes,
    filter_by_group_totals,
)
from feedmart.llm.shingles import BAND_BITS, SimilarityConfig, Sketches
from feedmart.operators.components import connected_components
from feedmart.operators.joins import join_lookup
from feedmart.workspace import clean_scratch_except, materialize, releases_scratch

_SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, buckets array<bigint>, odd binary"
)


@releases_scratch
def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    forms one shingle. Each component is labelled with its minimum id, and that document is kept.
    A tile holds about one to two times ``block_bytes`` of text; its size does not affect the result.

    Null or empty texts never match. Rows with a null id never match either, and are kept with a
    null component. Duplicate rows get the same result, and rows with the same id but different
    texts are each matched on their own text.
    """
    sketches = materialize(_compute_sketches(docs, config))
    representatives = materialize(_deduplicate_by_fingerprint(sketches))
    candidates = materialize(_find_candidate_groups(representatives))
    clean_scratch_except(sketches, representatives, candidates)
    texts = docs.select("doc_id", _member_id(), "text")
    edges = verify_candidates(candidates, texts, config, block_bytes)
    components = connected_components(edges).toDF("doc_id", "component")

    clusters = representatives.join(components.hint("merge"), "doc_id", "left")
    clusters = clusters.filter((col("copies") > 1) | isnotnull("component"))
    clusters = clusters.select(
        "fingerprint", coalesce("component", "doc_id").alias("component")
    )
    clustered_df = join_lookup(sketches, materialize(clusters), ["fingerprint"])
    component_id = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return clustered_df.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` flags as ``kept``.

    All rows with a null id are retained. If several rows share an id and any of them is flagged,
    the one whose text sorts first is retained.
    """
    flagged_df = find_near_duplicates(docs, config).dropna(subset="doc_id")
    id_stats = flagged_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter(~col("kept") | (col("rows") > 1)))
    # This id set grows with the corpus. A shuffle hash join avoids sorting the texts.
    retained_df = docs.join(
        duplicate_ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    unique_df = align_column_order(retained_df, docs)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_df
    repeated_df = join_lookup(docs, repeated_ids, ["doc_id"], "left_semi")
    first_row = min_by(struct("*"), struct("text")).alias("first")
    return unique_df.unionByName(
        repeated_df.groupBy("doc_id").agg(first_row).select("first.*")
    )


def _member_id() -> Column:
    """Return the row hash used as a key in candidate generation. Collisions only add candidates."""
    return xxhash64("doc_id", "text").alias("member")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(
        texts: pa.Array,
    ) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
        sketches = Sketches.of(texts, config)
        row_offsets = np.arange(len(texts) + 1)
        return (
            sketches.sizes,
            pa.array(sketches.fingerprints, pa.binary()),
            list_array(
                sketches.buckets.ravel(), row_offsets * sketches.buckets.shape[1]
            ),
            binary_array(sketches.odd.ravel(), row_offsets * config.sketch_bits // 8),
        )

    return with_arrow_columns(
        docs.select("doc_id", _member_id(), estimate_document_bytes("text"), "text"),
        sketch_batch,
        _SKETCH_SCHEMA,
    )


def _deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    """Keep the document with the minimum id per fingerprint, with the row count as ``copies``."""
    first_row = F.min(struct("doc_id", "member", "weight", "buckets", "odd")).alias(
        "first"
    )
    valid_df = sketches.dropna(subset=["doc_id", "fingerprint"])
    deduplicated_df = valid_df.groupBy("fingerprint").agg(
        first_row, count("*").alias("copies")
    )
    return deduplicated_df.select("fingerprint", "copies", "first.*")


def _find_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return the members of each ``pivot``, with a bitmask of the ``bands`` where they share its bucket."""
    bucket_entries = representatives.select(
        "member", explode("buckets").alias("bucket")
    )
    collisions = filter_by_group_totals(
        bucket_entries, "bucket", "members > 1", members=count("*")
    )
    candidates = collisions.groupBy("member").agg(
        F.sum("members").alias("company"), collect_list("bucket").alias("buckets")
    )
    scored_df = (
        materialize(candidates).withColumn("bucket", explode("buckets")).drop("buckets")
    )
    pivot = max_by("member", struct("company", "member"))
    band_mask = expr(f"shiftleft(1L, int(pmod(bucket, {2**BAND_BITS})))")
    assignments = filter_by_group_totals(scored_df, "bucket", pivot=pivot)
    members = assignments.groupBy("pivot", "member").agg(
        bit_or(band_mask).alias("bands")
    )
    return members.join(
        representatives.select("member", "doc_id", "weight", "odd"), "member"
    )
