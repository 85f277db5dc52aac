"""MinHash LSH bands, odd sketches and exact Jaccard comparison for sets of word shingles.

Odd sketches follow Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities
using Odd Sketches" (WWW 2014). Each MinHash sample flips one bit of a bitmap. The samples that two
documents share cancel out in the XOR of their bitmaps, so its population count measures only the
symmetric difference, which is small for the highly similar pairs where precision matters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from feedmart.llm.arrays import (
    encode_composite_key,
    dense_ranks,
    distinct,
    distinct_pairs,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from feedmart.llm.words import TokenizedTexts

# The low bits of an LSH bucket key store the band index.
BAND_BITS = 6

# Prune a pair only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: a Jaccard threshold ``percent`` on ``shingle_words``-word shingles.

    The other fields tune the candidate search: ``samples`` is the MinHash signature length,
    ``sketch_bits`` is the odd sketch size (a multiple of 64), and ``max_miss`` is the maximum
    probability that a pair exactly at the threshold collides in no band (a false negative).
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    max_miss: float = 1e-5

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per band that keeps the false negative rate within ``max_miss``."""
        threshold = self.percent / 100
        widths = range(1, self.samples + 1)
        valid_widths = [
            n
            for n in widths
            if (1 - threshold**n) ** (self.samples // n) <= self.max_miss
        ]
        return max(valid_widths, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum :meth:`estimate` at which a pair needs an exact comparison."""
        threshold = self.percent / 100
        load = 8 * self.samples * (1 - threshold) / self.sketch_bits
        sampling_variance = threshold * (1 - threshold) / self.samples
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return threshold - _STANDARD_ERRORS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate one document's Jaccard similarity to other documents from their odd sketches."""
        diff_fraction = (
            np.bitwise_count(other_sketches ^ sketch).sum(axis=-1) / self.sketch_bits
        )
        log_term = np.log(np.maximum(1 - 2 * diff_fraction, 1e-300))
        return np.maximum(0, 1 + self.sketch_bits / (4 * self.samples) * log_term)


@dataclass(frozen=True)
class Sketches:
    """Each text's shingle set size, 128-bit fingerprint, LSH bucket per band and odd sketch."""

    sizes: np.ndarray
    fingerprints: list[bytes | None]
    buckets: np.ndarray
    odd: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: SimilarityConfig) -> Sketches:
        """Sketch ``texts``. A text with no words has no fingerprint, and its sketch is undefined."""
        shingle_sets = hash_shingle_sets(texts, config.shingle_words)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        signatures = _minhash(np.concatenate(shingle_sets), sizes, config.samples)
        return cls(
            sizes=sizes,
            fingerprints=[
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            buckets=_buckets(signatures, config.band_rows),
            odd=_build_odd_sketch(signatures, config.sketch_bits),
        )


class ShingleSets:
    """Exact shingle sets for a batch of texts, built from the words rather than their hashes."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig) -> None:
        words = TokenizedTexts.of(texts, lower=True)
        width = config.shingle_words
        shingles = dense_ranks(
            encode_composite_key(words.windows(words.ids + 1, width))
        )
        text_ids, shingles = distinct_pairs(
            offsets_to_segment_ids(words.window_offsets(width)), shingles
        )
        doc_freqs = np.bincount(shingles)
        # A shingle unique to one text counts toward its set size but never toward an intersection.
        is_shared = doc_freqs[shingles] > 1
        self._percent = config.percent
        self._sizes = np.bincount(text_ids, minlength=len(texts))
        self._shared = shingles[is_shared]
        self._counts = np.bincount(text_ids[is_shared], minlength=len(texts))
        self._offsets = counts_to_offsets(self._counts)
        self._marks = np.zeros(len(doc_freqs), bool)

    def alike(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that meet the Jaccard threshold against text ``query_idx``."""
        max_overlap = np.minimum(self._counts[query_idx], self._counts[candidates])
        candidates = candidates[self._suffices(max_overlap, query_idx, candidates)]
        query_shingles = self._shared[
            self._offsets[query_idx] : self._offsets[query_idx + 1]
        ]
        counts = self._counts[candidates]
        self._marks[query_shingles] = True
        in_query = self._marks[
            self._shared[concat_ranges(self._offsets[candidates], counts)]
        ]
        self._marks[query_shingles] = False
        return candidates[
            self._suffices(
                segment_sums(in_query, counts_to_offsets(counts)), query_idx, candidates
            )
        ]

    def _suffices(
        self, overlap: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[query_idx] + self._sizes[candidates] - overlap
        )


def hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    words = TokenizedTexts.of(texts, lower=True)
    offsets = words.window_offsets(shingle_words)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in words.windows(words.hashes(), shingle_words):
        hashes = mix64(hashes + column)
    return [distinct(hashes[start:end]) for start, end in pairwise(offsets)]


def _minhash(
    shingles: np.ndarray, sizes: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature, hashing each minimum with its permutation id."""
    permutation_ids = np.arange(1, n_permutations + 1, dtype=np.uint64)
    minima = np.zeros((n_permutations, len(sizes)), np.uint64)
    non_empty = np.flatnonzero(sizes)
    values = shingles.astype(np.uint32)
    starts = counts_to_offsets(sizes)[non_empty]
    permuted = np.empty_like(values)
    for row, factor in zip(minima, mix64(permutation_ids).astype(np.uint32) | 1):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, factor, out=permuted), starts
        )
    return mix64(minima.T | permutation_ids << 32)


def _buckets(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    n_bands = signatures.shape[1] // band_rows
    band_hashes = (
        signatures[:, : n_bands * band_rows].reshape(-1, n_bands, band_rows).sum(axis=2)
    )
    return (
        band_hashes << BAND_BITS | np.arange(n_bands, dtype=np.uint64) % 2**BAND_BITS
    ).view(np.int64)


def _build_odd_sketch(signatures: np.ndarray, n_bits: int) -> np.ndarray:
    bit_indices = np.arange(len(signatures))[:, None] * n_bits + (
        signatures % n_bits
    ).astype(np.int64)
    parities = np.bincount(bit_indices.ravel(), minlength=len(signatures) * n_bits) & 1
    return np.packbits(parities).view(np.uint64).reshape(len(signatures), -1)
