"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens.

Text is split into pre-tokens, and each distinct pre-token in a batch is encoded once, in two
stages. A minimal perfect hash looks up those already in the vocabulary. The rest go through
byte-pair merging with a heap over a linked list, in :mod:`feedmart.llm.merges`. These jobs do not
shuffle, and workers keep no state between batches.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    counts_to_offsets,
)
from feedmart.llm.batches import with_arrow_columns
from feedmart.llm.merges import TOKEN_ID, Merges
from feedmart.llm.perfect_hash import PerfectHash
from feedmart.llm.pre_tokens import SPLIT_PATTERN, split_texts

# Capped because the vocabulary is broadcast; the largest public ones have 2**18 tokens.
MAX_TOKENS = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id (null if unused), with their perfect hash and merge rules."""

    tokens: pa.Array
    perfect_hash: PerfectHash
    slot_ids: np.ndarray
    merges: Merges
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary that uses ranks as token ids. Every byte must be a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        by_id = {rank: token for token, rank in ranks.items()}
        if len(by_id) < len(ranks) or not 0 <= min(by_id) <= max(by_id) < MAX_TOKENS:
            raise ValueError(
                f"ranks must differ and lie between 0 and {MAX_TOKENS - 1}"
            )
        tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.large_binary()
        )
        perfect_hash = PerfectHash.of(list(ranks))
        slot_ids = np.zeros(len(ranks), TOKEN_ID)
        slot_ids[perfect_hash.slots(list(ranks))] = list(ranks.values())
        return cls(tokens, perfect_hash, slot_ids, Merges.of(ranks), pattern)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` as a flat array of token ids plus per-text offsets."""
        pre_tokens, text_offsets = split_texts(texts, self.pattern)
        dict_encoded = pre_tokens.dictionary_encode()
        resolved = self._resolve(dict_encoded.dictionary)
        packed, byte_offsets = flatten_bytes(resolved.take(dict_encoded.indices))
        return (
            np.frombuffer(packed, TOKEN_ID),
            byte_offsets[text_offsets] // TOKEN_ID.itemsize,
        )

    def decode(self, ids: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to bytes."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is null or not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return binary_array(data, token_offsets[offsets])

    def _resolve(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed token ids for each pre-token."""
        keys = pre_tokens.to_numpy(zero_copy_only=False)
        ids = self.slot_ids[self.perfect_hash.slots(keys)]
        is_miss = pc.not_equal(self.tokens.take(ids), pre_tokens)
        packed = binary_array(ids, np.arange(len(ids) + 1) * TOKEN_ID.itemsize)
        return pc.replace_with_mask(
            packed, is_miss, self.merges.apply(pre_tokens.filter(is_miss))
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``docs``, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    Other columns pass through unless they have one of these names. Null or empty text yields no
    tokens, invalid UTF-8 is treated as U+FFFD, and there are no special tokens. Letter and digit
    classes follow Unicode 16.0.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids, offsets = broadcast_vocab.value.encode(texts)
        return list_array(ids, offsets), np.diff(offsets)

    return with_arrow_columns(docs, kernel, "token_ids array<int>, n_tokens bigint")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``tokens``, replacing ``token_ids`` with the binary column ``decoded``.

    The output is binary because a token sequence may end mid-character. A null or empty list
    decodes to empty bytes; an out-of-vocabulary id fails the job.
    """
    broadcast_vocab = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(token_ids: pa.Array) -> tuple[pa.Array]:
        return (broadcast_vocab.value.decode(*flatten_lists(token_ids)),)

    return with_arrow_columns(tokens, kernel, "decoded binary", reads=["token_ids"])


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, to check that a corpus round-trips.

    Token ids are returned in ``packed_ids`` as little-endian unsigned 32-bit integers.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        ids, offsets = broadcast_vocab.value.encode(texts)
        packed = binary_array(ids, offsets * TOKEN_ID.itemsize)
        return np.diff(offsets), packed, broadcast_vocab.value.decode(ids, offsets)

    return with_arrow_columns(
        docs, kernel, "n_tokens bigint, packed_ids binary, decoded binary"
    )
