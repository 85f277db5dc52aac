"""Document quality filtering with two heuristic rules and an isolation forest on text statistics.

A document fails the base rules if it has fewer than 50 words, or if more than half of its words are
in repeated trigrams. Instead of adding more hand-tuned thresholds, the forest assigns an anomaly
score to the remaining documents, and the rejection threshold is calibrated on labelled rows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from feedmart.frames import unique_column_name
from feedmart.llm.arrays import (
    binary_array,
    encode_composite_key,
    distinct_pairs,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from feedmart.llm.batches import with_arrow_columns
from feedmart.llm.calibration import calibrate
from feedmart.llm.isolation_forest import IsolationForest
from feedmart.llm.words import TokenizedTexts
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize, scratch_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_punctuation",
    "n_capitals",
    "n_symbol_words",
    "n_punctuated_words",
)

_REPEAT_WINDOW = 3

_CountArrays = Mapping[str, np.ndarray]


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS`` over the full text, and ``base_failed`` for each row.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    Blank lines are ignored, and ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    ``n_symbol_words`` and ``n_punctuated_words`` count words ending in a symbol and in any
    punctuation, respectively. Null or empty text has zero counts and fails the base rules.
    """

    def compute_batch_stats(texts: pa.Array) -> list[np.ndarray]:
        counts = _count(texts)
        return [*(counts[name] for name in COUNTS), _fails_base_rules(counts)]

    counts_schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return with_arrow_columns(
        docs.select("doc_id", "text"),
        compute_batch_stats,
        f"{counts_schema}, base_failed boolean",
    )


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score at or above which documents are rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        *,
        precision: float = 0.7,
        max_rows: int = 16384,
        trees: int = 256,
        tree_size: int = 1024,
        seed: int = 0,
    ) -> QualityRules:
        """Fit on :func:`rule_statistics` rows that pass the base rules and have a ``quality`` label.

        The forest is trained on a deterministic sample of at most ``max_rows`` rows with label 1.
        The threshold is calibrated on all eligible rows to reject the scores at which a fraction
        ``precision`` has label 0. Null ids and labels are ignored, and an id with conflicting
        labels is treated as good. The forest rejects nothing unless both classes are present.
        """
        deduped_labels = (
            labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).dropna()
        )
        passing = statistics.filter(~col("base_failed")).select("doc_id", *COUNTS)
        with scratch_scope():
            joined = join_lookup(
                passing, deduped_labels, ["doc_id"], "inner", sized_like=labels
            )
            labelled = materialize(joined)
            is_low_quality = col("quality") == 0
            high_quality = labelled.filter(~is_low_quality).orderBy(
                xxhash64("doc_id"), *COUNTS
            )
            sample = high_quality.limit(max_rows).toArrow()
            features = _compute_ratio_features(
                {name: sample[name].to_numpy() for name in COUNTS}
            )
            forest = IsolationForest.fit(features, trees, tree_size, seed)
            uncalibrated = cls(forest, math.inf)
            if not forest.trees:
                return uncalibrated
            scored = uncalibrated.judge(labelled)
            score = col("anomaly_score")
            return cls(
                forest,
                calibrate(scored, lit("all"), score, is_low_quality, precision)["all"],
            )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` columns to the output of :func:`rule_statistics`."""

        def score_batch(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return self._verdicts(
                {name: column.to_numpy() for name, column in zip(COUNTS, columns)}
            )

        output_schema = "anomaly_score double, kept boolean"
        return with_arrow_columns(
            statistics, score_batch, output_schema, reads=COUNTS, keep_read=True
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to passing rows, evaluating each text independently without a shuffle."""
        kept_col = unique_column_name(docs, "kept")

        def compute_mask(texts: pa.Array) -> tuple[np.ndarray]:
            return self._verdicts(_count(texts))[1:]

        return (
            with_arrow_columns(
                docs, compute_mask, f"{kept_col} boolean", keep_read=True
            )
            .filter(kept_col)
            .drop(kept_col)
        )

    def _verdicts(self, counts: _CountArrays) -> tuple[np.ndarray, np.ndarray]:
        scores = self.forest.scores(_compute_ratio_features(counts))
        return scores, ~_fails_base_rules(counts) & (scores < self.threshold)


def _fails_base_rules(counts: _CountArrays) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_ratio_features(counts: _CountArrays) -> np.ndarray:
    """Build the forest's ratio features. Length is excluded: long texts are rare, not low quality."""
    ratios = (
        ("n_words", "word_chars"),
        ("n_symbols", "word_chars"),
        ("n_symbols", "n_punctuation"),
        ("n_punctuation", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_symbol_words", "n_words"),
        ("n_punctuated_words", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    )
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in ratios]
    )


def _count(texts: pa.Array) -> _CountArrays:
    words = TokenizedTexts.of(texts)
    last_bytes = words.data[words.ends - 1]

    def count_chars(characters: str) -> np.ndarray:
        positions = np.flatnonzero(_char_mask(words.data, characters))
        return np.diff(np.searchsorted(positions, words.text_starts))

    def count_words_ending_in(characters: str) -> np.ndarray:
        return segment_sums(_char_mask(last_bytes, characters), words.offsets)

    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    continuation_bytes = np.diff(
        words.text_starts - words.code_points(words.text_starts)
    )
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_punctuation": count_chars(string.punctuation),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_symbol_words": count_words_ending_in(SYMBOLS),
        "n_punctuated_words": count_words_ending_in(string.punctuation),
    }


def _char_mask(codes: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(codes.tobytes().translate(table), bool)


def _count_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    line_ids = (
        binary_array(words.data, offsets)
        .dictionary_encode()
        .indices.to_numpy()[has_word]
    )
    text_ids = (
        np.searchsorted(words.text_starts, offsets[:-1][has_word], side="right") - 1
    )
    n_texts = len(words.counts)
    distinct_line_text_ids, _ = distinct_pairs(text_ids, line_ids)
    return np.bincount(text_ids, minlength=n_texts), np.bincount(
        distinct_line_text_ids, minlength=n_texts
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    offsets = words.window_offsets(_REPEAT_WINDOW)
    keys = encode_composite_key(
        [offsets_to_segment_ids(offsets), *words.windows(words.ids + 1, _REPEAT_WINDOW)]
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        counts[inverse] > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
