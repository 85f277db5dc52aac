"""An FM-index (Ferragina and Manzini, FOCS 2000) with vectorized multi-pattern search.

The Burrows-Wheeler transform is stored in a wavelet tree, laid out level by level as in Claude and
Navarro, "The Wavelet Matrix" (SPIRE 2012). Only a sample of the suffix array is stored.
"""

from __future__ import annotations

import numpy as np

from feedmart.llm.arrays import counts_to_offsets, concat_ranges, run_start_mask


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per symbol bit.

    Levels start at the least significant bit, so the leaves are sorted by symbol. A position maps
    to the count of smaller symbols plus its symbol's rank, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions) if symbols is None else symbols >> bit & 1
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A full-text index over positive symbols that samples every ``sample_rate``-th position."""

    def __init__(self, text: np.ndarray, sample_rate: int = 16) -> None:
        terminated = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = (np.arange(len(terminated), dtype=np.int32) % sample_rate == 0)[
            suffixes
        ]
        self._size = len(terminated)
        self._largest = terminated.max()
        self._preceding = WaveletTree(terminated[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``patterns`` row index and the text position of every match.

        Short patterns must be zero-padded. A pattern with a negative symbol never matches.
        """
        active = np.flatnonzero(
            ((patterns >= 0) & (patterns <= self._largest)).all(axis=1)
        )
        bounds = np.tile([[0], [self._size]], len(active))
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[active, column]
            bounds = np.where(
                symbols, self._preceding.sorted_rank(bounds, symbols), bounds
            )
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(active, counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sample."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique sentinel.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size, np.int64)
    suffixes = np.arange(size)
    keys = text
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
