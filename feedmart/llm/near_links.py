"""Verify near-duplicate links within candidate neighbourhoods, in tiles of bounded size.

Each task prefilters the pairs in a tile that share a band using their odd sketches, then verifies
the remaining pairs on the full shingle sets. It skips pairs that are already connected and emits a
spanning forest rather than all pairs. Most neighbourhoods fit in one tile. An oversized one is
processed in two stages, neither of which loses a link:

1. Its members are partitioned into blocks, with the same few anchors replicated to every block.
   Members connected to the anchor with the most connections are resolved (``is_settled``): they
   need no comparison with each other.
2. Shingles that are frequent among the anchors form the neighbourhood's core. With those ordered
   last in every set, two similar sets either share a shingle in their non-core prefixes or overlap
   only in the core (prefix filtering). Members are regrouped by these two conditions, and each
   unresolved member is compared with all other members of its groups.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm.arrays import as_bytes, flatten_bytes, list_array, counts_to_offsets
from feedmart.llm.shingles import ShingleSets, SimilarityConfig, hash_shingle_sets
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize

# Per-document overhead added to the text size, to bound the number of short documents in a block.
_DOCUMENT_BYTES = 2048
# About 1 in _ANCHOR_EVERY members of a block is an anchor. A core shingle occurs in at least
# 1 in _CORE_EVERY anchors.
_ANCHOR_EVERY, _CORE_EVERY = 16, 4

_LINK_SCHEMA = "doc_id bigint, root bigint"
_BLOCK_RESULT_SCHEMA = (
    f"{_LINK_SCHEMA}, hub bigint, pivot bigint, member bigint, bands bigint, odd binary, text string, "
    "weight bigint, size bigint, in_core bigint, firsts array<bigint>"
)


def estimate_document_bytes(text_col: str) -> Column:
    """Estimate the bytes a document adds to a block, as the ``weight`` column."""
    return (octet_length(text_col).cast("bigint") + _DOCUMENT_BYTES).alias("weight")


def filter_by_group_totals(
    rows: DataFrame, key: str, having: str = "true", **totals: Column
) -> DataFrame:
    """Add the aggregates ``totals`` per ``key`` to ``rows``, keeping groups that satisfy ``having``."""
    totals_df = rows.groupBy(key).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return join_lookup(rows, materialize(totals_df.where(having)), [key], "inner")


def verify_candidates(
    members_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return (``doc_id``, ``root``) links connecting all similar members of each neighbourhood.

    ``members_df`` holds each member's ``pivot``, ``bands``, ``odd`` sketch and ``weight``. It is
    joined to ``texts_df`` on ``doc_id`` and ``member``, a uniformly distributed numeric key.
    """
    num_blocks = _block_count(F.sum("weight"), F.count("*"), block_bytes).alias(
        "blocks"
    )
    oversized_df = materialize(
        members_df.groupBy("pivot").agg(num_blocks).where(col("blocks") > 1)
    )
    sized_df = join_lookup(members_df, oversized_df, ["pivot"]).fillna({"blocks": 1})
    with_text_df = texts_df.join(
        sized_df.hint("shuffle_hash"), ["doc_id", "member"]
    ).distinct()
    block_results_df = materialize(_link_within_blocks(with_text_df, similarity))
    links_df = block_results_df.select("doc_id", "root")
    if oversized_df.isEmpty():
        return links_df
    pending_df = block_results_df.where(isnotnull("size"))
    regrouped_df = materialize(_regroup_unresolved(pending_df, similarity.percent))
    return links_df.union(
        _link_across_blocks(regrouped_df, pending_df, similarity, block_bytes)
    )


def _block_count(total_bytes: Column, num_members: Column, block_bytes: int) -> Column:
    return least(ceil(total_bytes / block_bytes), num_members)


def _link_within_blocks(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member a ``root``: the minimum id of its connected component within its block.

    Members of multi-block neighbourhoods also get their ``hub`` (the first anchor in the component,
    if any) and the other columns that the second stage needs.
    """
    result_schema = StructType.fromDDL(_BLOCK_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)

    def link_tile(tile: pa.Table) -> pa.Table:
        # Sort the pivot first, since it is the most likely to connect the other members.
        is_non_pivot = tile["member"].to_numpy() != tile["pivot"].to_numpy()
        tile, row_indices = tile.take(
            np.lexsort([tile["doc_id"], is_non_pivot])
        ), np.arange(len(tile))
        groups = _merge_similar_groups(
            tile, similarity, groups=row_indices.copy(), sides=row_indices
        )
        min_doc_ids = tile["doc_id"].to_numpy().copy()
        np.minimum.at(min_doc_ids, groups, tile["doc_id"])
        columns = {"doc_id": tile["doc_id"], "root": min_doc_ids[groups]}
        if tile["blocks"][0].as_py() > 1:
            columns = dict(zip(tile.column_names, tile.columns)) | columns
            columns |= _compute_anchor_prefixes(tile, groups, similarity)
        arrays = [
            columns.get(field.name, pa.nulls(len(tile), field.type))
            for field in arrow_schema
        ]
        return pa.table(arrays, schema=arrow_schema)

    member = col("member")
    num_blocks = col("blocks")
    is_anchor = (member == col("pivot")) | (
        pmod(member, num_blocks * _ANCHOR_EVERY) == 0
    )
    block_ids = when(is_anchor, sequence(lit(0), num_blocks - 1))
    block_ids = block_ids.otherwise(array(pmod(member, num_blocks)))
    tiled_df = members_df.select(
        "*", is_anchor.alias("is_anchor"), explode(block_ids).alias("block")
    )
    return tiled_df.groupBy("pivot", "block").applyInArrow(link_tile, result_schema)


def _compute_anchor_prefixes(
    tile: pa.Table, groups: np.ndarray, similarity: SimilarityConfig
) -> dict:
    """Compute each member's ``hub``, core shingle count (``in_core``) and non-core prefix (``firsts``).

    A full-length prefix has one more shingle than a similar set can be missing. Anchors get a null
    ``size`` because they need no further comparison.
    """
    is_anchor = tile["is_anchor"].to_numpy()
    anchor_rows = np.flatnonzero(is_anchor)
    hub_rows = np.full(len(tile), len(tile))
    np.minimum.at(hub_rows, groups[anchor_rows], anchor_rows)
    shingle_sets = hash_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    anchor_shingles = np.concatenate([shingle_sets[row] for row in anchor_rows])
    unique_shingles, anchor_counts = np.unique(anchor_shingles, return_counts=True)
    core = unique_shingles[anchor_counts * _CORE_EVERY >= len(anchor_rows)]
    non_core_sets = [
        np.setdiff1d(shingles, core, assume_unique=True) for shingles in shingle_sets
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    max_missing = sizes * (100 - similarity.percent) // 100
    prefixes = [
        shingles[: count + 1].view(np.int64)
        for shingles, count in zip(non_core_sets, max_missing)
    ]
    return {
        "hub": tile["doc_id"].take(
            pa.array(hub_rows[groups], mask=hub_rows[groups] == len(tile))
        ),
        "size": pa.array(sizes, mask=is_anchor),
        "in_core": sizes - [len(shingles) for shingles in non_core_sets],
        "firsts": list_array(
            np.concatenate(prefixes),
            counts_to_offsets([len(prefix) for prefix in prefixes]),
        ),
    }


def _regroup_unresolved(pending_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Assign potentially similar members to groups (``circle``), dropping fully resolved groups."""
    # Size of the largest set for which a core-only overlap could meet the similarity threshold.
    max_match_size = floor(
        col("in_core") * (100 + threshold_percent) / threshold_percent
    ) - col("size")
    hub_stats_df = pending_df.groupBy("pivot", "hub").agg(
        F.count("hub").alias("ties"),
        F.min(when(col("size") <= max_match_size, col("size"))).alias("smallest"),
    )
    pivot_stats_df = hub_stats_df.groupBy("pivot").agg(
        F.max(struct("ties", "hub"))["hub"].alias("main_hub"),
        F.min("smallest").alias("smallest"),
    )
    blocking_keys = when(
        max_match_size >= col("smallest"), array_append("firsts", col("pivot"))
    )
    exploded_df = join_lookup(
        pending_df, materialize(pivot_stats_df), ["pivot"]
    ).select(
        "pivot",
        "member",
        "weight",
        (col("hub") == col("main_hub")).eqNullSafe(True).alias("is_settled"),
        explode(blocking_keys.otherwise(col("firsts"))).alias("sign"),
    )
    keyed_df = materialize(exploded_df.withColumn("sign", xxhash64("pivot", "sign")))
    totals = {
        "leader": F.min("member"),
        "members": F.count("*"),
        "done": F.min("is_settled"),
    }
    unresolved_df = filter_by_group_totals(
        keyed_df, "sign", "members > 1 AND NOT done", **totals
    )
    group_id = xxhash64("pivot", "leader").alias("circle")
    return unresolved_df.select(
        group_id, "pivot", "member", "weight", "is_settled"
    ).distinct()


def _link_across_blocks(
    regrouped_df: DataFrame,
    pending_df: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Find links between the unresolved members of each group (``circle``) and all its other members.

    Unresolved members are assigned to the first blocks and resolved members to the rest. A tile
    pairs an unresolved block with any block, or holds a whole group that fits in a single block.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile, row_indices = tile.sort_by("doc_id"), np.arange(len(tile))
        resolved_mask = tile["is_settled"].to_numpy()
        doc_ids = tile["doc_id"]
        initial_groups = np.where(resolved_mask, resolved_mask.argmax(), row_indices)
        sides = (
            row_indices
            if tile["low"][0] == tile["high"][0]
            else tile["block"].to_numpy()
        )
        groups = _merge_similar_groups(tile, similarity, initial_groups.copy(), sides)
        merged_roots = np.flatnonzero(
            (initial_groups == row_indices) & (groups != row_indices)
        )
        return pa.table(
            {
                "doc_id": doc_ids.take(merged_roots),
                "root": doc_ids.take(groups[merged_roots]),
            }
        )

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, col("weight")).otherwise(0))
        return _block_count(total_bytes, count_if(condition), block_bytes)

    is_resolved = col("is_settled")
    unresolved_blocks = col("loose")
    resolved_blocks = col("settled")
    resolved_blocks_agg = when(
        F.sum("weight") > block_bytes, count_blocks(is_resolved)
    ).otherwise(0)
    sized_df = filter_by_group_totals(
        regrouped_df,
        "circle",
        loose=count_blocks(~is_resolved),
        settled=resolved_blocks_agg,
    )
    in_resolved_block = is_resolved & (resolved_blocks > 0)
    block_id = when(
        in_resolved_block, unresolved_blocks + pmod("member", resolved_blocks)
    ).otherwise(pmod("member", unresolved_blocks))
    partner_ids = sequence(
        lit(0),
        when(in_resolved_block, unresolved_blocks).otherwise(
            unresolved_blocks + resolved_blocks
        )
        - 1,
    )
    payload_cols = ("doc_id", "bands", "odd", "text")
    with_text_df = sized_df.join(
        pending_df.select("pivot", "member", *payload_cols), ["pivot", "member"]
    )
    paired_df = with_text_df.select(
        "circle",
        is_resolved,
        *payload_cols,
        block_id.alias("block"),
        explode(partner_ids).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        paired_df.withColumns(tile_keys)
        .groupBy("circle", *tile_keys)
        .applyInArrow(link_tile, _LINK_SCHEMA)
    )


def _merge_similar_groups(
    tile: pa.Table, similarity: SimilarityConfig, groups: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Merge the ``groups`` of similar rows on different ``sides``, labelling each by its minimum row index."""
    bands = tile["bands"].to_numpy()
    sketch_bytes, _ = flatten_bytes(as_bytes(tile["odd"].combine_chunks()))
    sketches = np.frombuffer(sketch_bytes, np.uint64).reshape(len(tile), -1)
    get_shingle_sets = cache(
        lambda: ShingleSets(tile["text"].combine_chunks(), similarity)
    )
    for row in range(len(tile) - 1):
        needs_comparison = (groups[row:] != groups[row]) & (sides[row:] != sides[row])
        if not len(
            candidates := row
            + np.flatnonzero(needs_comparison & (bands[row:] & bands[row] != 0))
        ):
            continue
        candidates = candidates[
            similarity.estimate(sketches[row], sketches[candidates])
            >= similarity.least_estimate
        ]
        if len(candidates) and len(
            matches := get_shingle_sets().alike(row, candidates)
        ):
            groups_to_merge = np.append(groups[matches], groups[row])
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    return groups
