"""Detect and remove passages of training documents that also occur in benchmark items.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it
for every benchmark n-gram, so no text is shuffled. The benchmark is broadcast in size-limited
blocks. The corpus is scanned once per block, and the benchmark usually fits in a single block.

A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. N-grams are
sliding windows over an item's words; an item shorter than the window forms a single n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, sort_array

from feedmart.frames import unique_column_name
from feedmart.llm.arrays import (
    encode_composite_key,
    distinct_pairs,
    flatten_lists,
    group_lists,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from feedmart.llm.batches import CHUNK_BYTES, with_arrow_columns
from feedmart.llm.expressions import replace_spans
from feedmart.llm.fm_index import FMIndex
from feedmart.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from feedmart.workspace import clean_scratch_except, materialize, releases_scratch

_SPAN_FIELDS = ("start", "end", "start_word", "end_word")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'`{name}`: int' for name in _SPAN_FIELDS)}>>"
_MATCHES_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
# Separator symbol appended to each document in a shard. Word symbols are numbered above it.
_DOCUMENT_END = 1
# Per-item overhead in a benchmark block, excluding the text.
_ITEM_BYTES = 32


@dataclass(frozen=True)
class SearchConfig:
    """N-gram length in words, and text size in bytes per shard and per benchmark block.

    The two byte sizes limit memory usage and do not affect the result.
    """

    window_words: int = 10
    shard_bytes: int = CHUNK_BYTES
    block_bytes: int = 2**24


@releases_scratch
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching n-gram),
    ``item_ids`` (sorted string ids of the matching items) and ``spans`` (contiguous runs of matched
    words). Spans are end-exclusive, given in code points (``start``, ``end``) and in words.

    Null or empty texts have no words, so such items have no n-grams. Items with a null id still
    match but are not listed. Duplicate items count once; duplicate documents each produce a row.
    """
    matched_df = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, config, "found", False
    )
    result_df = matched_df.select("doc_id", "found.*")
    return result_df.withColumn("item_ids", sort_array(array_distinct("item_ids")))


@releases_scratch
def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    replacement: str = "\n",
) -> DataFrame:
    """Replace each span reported by :func:`find_contamination` with ``replacement``.

    Fully contaminated documents are dropped. Rows with no match, including null texts, are unchanged.
    """
    matches_col = unique_column_name(docs, "found")
    matched_df = _with_benchmark_matches(docs, benchmark, config, matches_col, True)
    n_words, n_hit, spans = (
        matched_df[matches_col][field] for field in ("n_words", "n_hit", "spans")
    )
    cleaned_text = replace_spans(col("text"), spans, lambda _: lit(replacement))
    return (
        matched_df.filter((n_hit == 0) | (n_hit < n_words))
        .withColumn("text", cleaned_text)
        .drop(matches_col)
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Distinct n-grams of a batch of items, as rows of 1-based word ids, mapped to their items."""

    vocabulary: pa.Array
    windows: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(
        cls, rows: list[tuple[str | None, bytes]], ngram_size: int
    ) -> _BenchmarkBlock:
        texts = pa.array([text for _, text in rows], pa.large_binary())
        words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC, lower=True)
        columns = list(words.windows(words.ids + 1, ngram_size))
        _, first_indices, ngram_ids = np.unique(
            encode_composite_key(columns), return_index=True, return_inverse=True
        )
        ngram_ids, item_indices = distinct_pairs(
            ngram_ids, offsets_to_segment_ids(words.window_offsets(ngram_size))
        )
        return cls(
            vocabulary=words.vocabulary,
            windows=np.column_stack(columns)[first_indices],
            items=item_indices,
            item_offsets=counts_to_offsets(np.bincount(ngram_ids)),
            item_ids=pa.array([item_id for item_id, _ in rows], pa.string()),
        )

    def search(self, texts: pa.Array, prev_matches: pa.StructArray) -> pa.StructArray:
        """Index one shard, search it for this block's n-grams and merge with ``prev_matches``."""
        words = TokenizedTexts.of(texts, NOT_ALPHANUMERIC, lower=True)
        doc_starts = words.offsets + np.arange(len(texts) + 1)
        shard = np.full(doc_starts[-1], _DOCUMENT_END)
        shard[np.arange(len(words.ids)) + words.owners] = words.ids + _DOCUMENT_END + 1
        ngram_ids, starts = self._occurrences(FMIndex(shard), words.vocabulary)
        ends = starts + np.count_nonzero(self.windows[ngram_ids], axis=1)
        doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1

        spans, offsets = flatten_lists(pc.struct_field(prev_matches, "spans"))
        base_offsets = doc_starts[offsets_to_segment_ids(offsets)]
        starts = np.append(starts, spans.field("start_word").to_numpy() + base_offsets)
        ends = np.append(ends, spans.field("end_word").to_numpy() + base_offsets)
        n_hit, spans = _merge_spans(words, doc_starts, starts, ends)
        item_ids = self._add_items(
            pc.struct_field(prev_matches, "item_ids"), doc_indices, ngram_ids
        )
        return pa.StructArray.from_arrays(
            [words.counts, n_hit, item_ids, spans],
            ["n_words", "n_hit", "item_ids", "spans"],
        )

    def _occurrences(
        self, index: FMIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        shard_symbols = pc.add(
            pc.index_in(self.vocabulary, vocabulary), _DOCUMENT_END + 1
        )
        symbols = np.append(0, shard_symbols.fill_null(-1).to_numpy())
        candidates = np.arange(len(self.windows))
        for column in self.windows.T:
            candidates = candidates[symbols[column[candidates]] >= 0]
        pattern_indices, starts = index.find(symbols[self.windows[candidates]])
        return candidates[pattern_indices], starts

    def _add_items(
        self, prev_item_ids: pa.Array, doc_indices: np.ndarray, ngram_ids: np.ndarray
    ) -> pa.Array:
        doc_indices, ngram_ids = distinct_pairs(doc_indices, ngram_ids)
        counts = self.item_offsets[ngram_ids + 1] - self.item_offsets[ngram_ids]
        item_indices = self.items[concat_ranges(self.item_offsets[ngram_ids], counts)]
        doc_indices, item_indices = distinct_pairs(
            np.repeat(doc_indices, counts), item_indices
        )
        flat_prev_ids, offsets = flatten_lists(prev_item_ids)
        ids = pa.concat_arrays(
            [self.item_ids.take(item_indices), flat_prev_ids.cast(pa.string())]
        )
        pairs = pa.table(
            {
                "owner": np.append(doc_indices, offsets_to_segment_ids(offsets)),
                "id": ids,
            }
        )
        pairs = pairs.drop_null().sort_by("owner")
        return group_lists(
            pairs["id"].combine_chunks(), pairs["owner"].to_numpy(), len(prev_item_ids)
        )


def _merge_spans(
    words: TokenizedTexts, doc_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge overlapping or adjacent matches; return the matched word count and spans per document."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
    doc_char_offsets = words.code_points(words.text_starts[doc_indices])
    fields = [
        words.code_points(words.starts[starts - doc_indices]) - doc_char_offsets,
        words.code_points(words.ends[ends - doc_indices - 1]) - doc_char_offsets,
        starts - doc_starts[doc_indices],
        ends - doc_starts[doc_indices],
    ]
    n_docs = len(words.counts)
    n_hit = np.bincount(doc_indices, ends - starts, n_docs).astype(np.int64)
    return n_hit, group_lists(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), doc_indices, n_docs
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[_BenchmarkBlock]:
    """Yield at least one block. Only a single-item block may exceed ``config.block_bytes``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    rows, size_bytes = [], 0
    for item_id, text in items_df.dropna(subset="text").toLocalIterator():
        if rows and size_bytes + len(text) > config.block_bytes:
            yield _BenchmarkBlock.of(rows, config.window_words)
            rows, size_bytes = [], 0
        rows.append((item_id, text))
        size_bytes += len(text) + _ITEM_BYTES
    yield _BenchmarkBlock.of(rows, config.window_words)


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig,
    matches_col: str,
    keep_text: bool,
) -> DataFrame:
    matched_df = docs.withColumn(matches_col, lit(None).cast(_MATCHES_SCHEMA))
    for block, next_block in pairwise(
        chain(_iter_benchmark_blocks(benchmark, config), [None])
    ):
        block_bc = docs.sparkSession.sparkContext.broadcast(block)
        matched_df = with_arrow_columns(
            matched_df,
            lambda texts, prev_matches, block_bc=block_bc: [
                block_bc.value.search(texts, prev_matches)
            ],
            f"{matches_col} {_MATCHES_SCHEMA}",
            reads=["text", matches_col],
            keep_read=keep_text or next_block is not None,
            piece_bytes=config.shard_bytes,
        )
        if next_block is not None:
            matched_df = materialize(matched_df)
            clean_scratch_except(matched_df)
            block_bc.destroy()
    return matched_df
