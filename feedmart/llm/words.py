"""Vectorized word tokenization and sliding windows over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.arrays import (
    as_bytes,
    binary_array,
    flatten_bytes,
    hash_bytes,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in order as flat arrays.

    ``data`` holds the concatenated, newline-terminated texts, and ``text_starts`` their byte
    offsets. ``starts`` and ``ends`` give each word's byte range in ``data``, and ``ids`` its index
    in the batch-local ``vocabulary``. ``offsets`` gives the index of each text's first word.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize ``texts``, lowercasing ASCII if ``lower`` is set. Null texts have no words."""
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(as_bytes(texts), empty, newline)
        buffer, text_starts = flatten_bytes(terminated)
        data = bytes(buffer).lower() if lower else bytes(buffer)
        word_mask = np.frombuffer(
            data.translate(_build_word_byte_table(separators)), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        words = binary_array(
            data.translate(None, separators), counts_to_offsets(ends - starts)
        )
        encoded = words.dictionary_encode()
        return cls(
            data=np.frombuffer(data, np.uint8),
            text_starts=text_starts,
            starts=starts,
            ends=ends,
            ids=encoded.indices.to_numpy(),
            vocabulary=encoded.dictionary,
            offsets=np.searchsorted(starts, text_starts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return each word's hash, which unlike its ID is stable across batches."""
        return hash_bytes(self.vocabulary.to_numpy(zero_copy_only=False))[self.ids]

    def window_offsets(self, width: int) -> np.ndarray:
        """Return each text's window offset. Non-empty texts under ``width`` words get one window."""
        return counts_to_offsets(
            np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        )

    def windows(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Return sliding windows over per-word ``values``, as one array per window position.

        Texts with fewer than ``width`` words are zero-padded.
        """
        padded = np.zeros(len(values) + len(self.counts) * width, values.dtype)
        padded[np.arange(len(values)) + self.owners * width] = values
        text_starts = self.offsets[:-1] + np.arange(len(self.counts)) * width
        window_starts = concat_ranges(text_starts, np.diff(self.window_offsets(width)))
        return (padded[pos:][window_starts] for pos in range(width))

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)


@cache
def _build_word_byte_table(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))
