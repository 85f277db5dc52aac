"""Apply byte pair encoding (BPE) merges, using a heap over a linked list for each pre-token.

The heap yields the lowest-ranked adjacent pair, breaking ties by leftmost position. A merge only
affects the pairs on either side, so an n-byte pre-token takes O(n log n) steps. Pre-tokens of
similar length are merged in vectorized batches, with a scalar fallback for small batches.
Both paths produce the same tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)
from feedmart.llm.perfect_hash import PerfectHash

TOKEN_ID = np.dtype("<u4")

# Sentinel greater than any token id. Marks empty cells and pairs that cannot be merged.
_NO_RANK = 2**31 - 1
# Batch size limits: smaller batches do not amortize NumPy overhead, larger ones exceed the CPU cache.
_FEWEST_TOGETHER, _MOST_TOGETHER = 48, 4096


@dataclass(frozen=True)
class Merges:
    """BPE merge ranks, keyed by token bytes and by each pair of ids that merges into the token."""

    ranks: Mapping[bytes, int]
    byte_ids: np.ndarray
    pair_hash: PerfectHash
    slot_pairs: np.ndarray
    slot_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Merges:
        """Build the merge table. The vocabulary must contain all 256 bytes and use ranks as ids."""
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(
            merge_rules or [(_NO_RANK, _NO_RANK, _NO_RANK)], np.int64
        ).T
        pairs = left_ids << 32 | right_ids
        pair_hash = PerfectHash.of(pairs)
        slot_order = np.argsort(pair_hash.slots(pairs))
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        return cls(
            dict(ranks), byte_ids, pair_hash, pairs[slot_order], merged_ids[slot_order]
        )

    def apply(self, pretokens: pa.LargeBinaryArray) -> pa.Array:
        """Apply the merges and return the packed token ids for each pre-token."""
        if not len(pretokens):
            return pretokens
        _, length_bits = np.frexp(pc.binary_length(pretokens).to_numpy())
        order = np.argsort(length_bits, kind="stable")
        merged = []
        for bits, (bucket_start, bucket_end) in enumerate(
            pairwise(counts_to_offsets(np.bincount(length_bits)))
        ):
            for start in range(bucket_start, bucket_end, _MOST_TOGETHER):
                batch = pretokens.take(
                    order[start : min(start + _MOST_TOGETHER, bucket_end)]
                )
                if len(batch) >= _FEWEST_TOGETHER:
                    merged.append(self._merge_together(batch, 2**bits))
                else:
                    merged.append(
                        pa.array(map(self._merge_alone, batch.to_pylist()), batch.type)
                    )
        return pa.concat_arrays(merged).take(np.argsort(order))

    def _merge_together(self, pretokens: pa.LargeBinaryArray, width: int) -> pa.Array:
        """Return packed token ids for a batch of pre-tokens shorter than ``width``, a power of two.

        Each pre-token gets ``width`` linked cells, so padding separates it from the next. Its heap is
        a tournament tree: a leaf holds the rank and position of the pair starting at a cell, and a
        parent holds the minimum of its children. ``levels`` concatenates all trees, roots last.
        """
        data, offsets = flatten_bytes(pretokens)
        cells = np.arange(len(pretokens) * width)
        next_cell = np.roll(cells, -1)
        prev_cell = np.roll(cells, 1)
        occupied = concat_ranges(cells[::width], np.diff(offsets))
        ids = np.full(len(cells), _NO_RANK)
        leaves = np.full(len(cells), _NO_RANK << 32)
        ids[occupied] = self.byte_ids[np.frombuffer(data, np.uint8)]

        def update_leaves(positions: np.ndarray) -> None:
            leaves[positions] = (
                self._pair_ranks(ids[positions] << 32 | ids[next_cell[positions]]) << 32
                | positions
            )

        update_leaves(occupied)
        levels = [leaves]
        while len(roots := levels[-1]) > len(pretokens):
            levels.append(np.minimum(roots[::2], roots[1::2]))
        while len(best_pairs := roots[roots < _NO_RANK << 32]):
            left = best_pairs & (2**32 - 1)
            right = next_cell[left]
            successor = next_cell[right]
            ids[left], ids[right], leaves[right] = (
                best_pairs >> 32,
                _NO_RANK,
                _NO_RANK << 32,
            )
            next_cell[left], prev_cell[successor] = successor, left
            changed = np.concatenate([prev_cell[left], left, right])
            update_leaves(changed[: -len(right)])
            for children, parents in pairwise(levels):
                changed >>= 1
                parents[changed] = np.minimum(
                    children[::2][changed], children[1::2][changed]
                )
        is_token = ids != _NO_RANK
        counts = np.count_nonzero(is_token.reshape(-1, width), axis=1)
        return binary_array(
            ids[is_token].astype(TOKEN_ID),
            counts_to_offsets(counts) * TOKEN_ID.itemsize,
        )

    def _pair_ranks(self, pairs: np.ndarray) -> np.ndarray:
        slots = self.pair_hash.slots(pairs)
        return np.where(
            self.slot_pairs[slots] == pairs, self.slot_ranks[slots], _NO_RANK
        )

    def _merge_alone(self, pretoken: bytes) -> bytes:
        """Return the packed token ids for a single pre-token.

        Segments are indexed by start offset. ``ends`` points to the next segment, or is 0 for one
        merged into its predecessor, and ``starts`` points back. Stale heap entries are skipped on pop.
        """
        size, get_rank = len(pretoken), self.ranks.get
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(pretoken[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pretoken[start : ends[start]]))
            start = ends[start]
        return pack(f"<{len(ids)}I", *ids)
