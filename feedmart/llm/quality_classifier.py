"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are at document level only. From them the network learns both a passage encoder and attention
weights, so a single bad passage can determine the score of a long text. The model is fitted on a
bounded sample; scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from feedmart.llm.arrays import (
    flatten_lists,
    list_array,
    counts_to_offsets,
    offsets_to_segment_ids,
)
from feedmart.llm.attention import ForwardPass, TrainingConfig, Weights, train
from feedmart.llm.batches import with_arrow_columns
from feedmart.llm.words import TokenizedTexts
from feedmart.workspace import materialize, scratch_scope

# Character classes; all remaining bytes fall into one extra class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    string.punctuation,
)
_BYTE_CLASS = np.argmax(
    [[*(chr(n) in chars for chars in _CHAR_CLASSES), True] for n in range(256)], 1
)
_WORD_BINS = 256
_LENGTH_BINS = 24
_REPEAT_BINS = 5
_NUM_FEATURES = (
    128 + len(_CHAR_CLASSES) + 1 + _WORD_BINS + _LENGTH_BINS + _REPEAT_BINS + 1
)
# Upweight the few coarse features so that, on a small sample, the model learns them before the many
# fine-grained ones.
_COARSE_WEIGHT = 4


@dataclass(frozen=True)
class QualityClassifier:
    """Trained model weights and the passage length, in words, used to train them."""

    weights: Weights
    passage_words: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        max_documents: int = 4096,
        max_passages: int = 32768,
        passage_words: int = 64,
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the ``label`` column (0 or 1) of ``labels``, joined to ``docs_df`` on ``doc_id``.

        The sample is deterministic and contains whole documents: at most ``max_documents``, with at
        most ``max_passages`` in total. Rows with a null id or label are ignored, and multiple labels
        for the same id are averaged. If there are no labels, all scores are 0.5.
        """

        def featurize_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            features, offsets = extract_passage_features(texts, passage_words)
            return np.diff(offsets), list_array(
                features.ravel(), offsets * _NUM_FEATURES
            )

        mean_labels_df = labels.groupBy("doc_id").agg(
            avg(col(label).cast("double")).alias("label")
        )
        sampled_labels_df = (
            mean_labels_df.dropna()
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_documents)
        )
        labelled_df = docs_df.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        keyed_df = labelled_df.select(
            xxhash64("doc_id", "text").alias("draw"), "label", "text"
        )
        with scratch_scope():
            bags_df = materialize(
                with_arrow_columns(
                    keyed_df.distinct(),
                    featurize_batch,
                    "size int, passages array<float>",
                )
            )
            sample = _take_bags_within_limits(bags_df, max_documents, max_passages)
        values, offsets = flatten_lists(sample["passages"].combine_chunks())
        instances = values.to_numpy().reshape(-1, _NUM_FEATURES)
        weights = train(
            instances, offsets // _NUM_FEATURES, sample["label"].to_numpy(), training
        )
        return cls(weights, passage_words)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` and per-passage ``attention`` weights.

        The score is the probability of label 1 and depends only on the full text, so duplicate rows
        get the same score. Null or empty text is treated as a single passage with no words.
        """

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            features, offsets = extract_passage_features(texts, self.passage_words)
            forward = ForwardPass(self.weights, features, offsets)
            return forward.scores, list_array(forward.attention, offsets)

        return with_arrow_columns(
            docs_df.select("doc_id", "text"),
            score_batch,
            "score double, attention array<float>",
        )


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset into it.

    Each text is split evenly into passages of at most ``passage_words`` words. The features are the
    frequencies of ASCII characters, hashed words, word lengths, character classes and word
    repetitions, plus the word count.
    """
    words = TokenizedTexts.of(texts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    offsets = counts_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(offsets)
    passage_indices = np.arange(len(text_ids)) - offsets[text_ids]
    first_word = (
        words.offsets[text_ids]
        + passage_indices * words.counts[text_ids] // passage_counts[text_ids]
    )
    first_byte = np.where(
        passage_indices,
        np.append(words.starts, 0)[first_word],
        words.text_starts[text_ids],
    )
    word_offsets = np.append(first_word, len(words.ids))
    byte_counts = _histograms(words.data, np.append(first_byte, len(words.data)), 256)
    length_bins = np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1
    _, term_counts = np.unique(
        offsets_to_segment_ids(word_offsets) << 32 | words.ids, return_counts=True
    )
    repeat_bins = np.repeat(
        np.minimum(np.log2(term_counts).astype(np.int64), _REPEAT_BINS - 1), term_counts
    )
    word_bins = (words.hashes() % _WORD_BINS).astype(np.int64)
    columns = (
        _hellinger_normalize(byte_counts)[:, :128],
        _hellinger_normalize(_histograms(word_bins, word_offsets, _WORD_BINS)),
        _hellinger_normalize(_histograms(length_bins, word_offsets, _LENGTH_BINS)),
        _COARSE_WEIGHT
        * _hellinger_normalize(
            byte_counts @ np.eye(len(_CHAR_CLASSES) + 1)[_BYTE_CLASS]
        ),
        _COARSE_WEIGHT
        * _hellinger_normalize(_histograms(repeat_bins, word_offsets, _REPEAT_BINS)),
        np.diff(word_offsets) / passage_words,
    )
    return np.column_stack(columns).astype(np.float32), offsets


def _histograms(values: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    num_segments = len(offsets) - 1
    flat_indices = np.repeat(np.arange(num_segments) * num_bins, np.diff(offsets))
    flat_indices += values
    return np.bincount(flat_indices, minlength=num_segments * num_bins).reshape(
        -1, num_bins
    )


def _hellinger_normalize(histograms: np.ndarray) -> np.ndarray:
    """L1-normalize each row and take the element-wise square root."""
    return np.sqrt(histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1))


def _take_bags_within_limits(
    bags_df: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Collect bags in sampling key (``draw``) order, skipping any that exceed the passage budget."""
    selected_keys = []
    remaining_passages = max_passages
    for sample_key, num_passages in (
        bags_df.select("draw", "size").orderBy("draw").take(max_documents)
    ):
        if num_passages <= remaining_passages:
            selected_keys.append(sample_key)
            remaining_passages -= num_passages
    is_selected = f"draw IN ({', '.join(map(str, selected_keys)) or 'NULL'})"
    return bags_df.filter(is_selected).toArrow().sort_by("draw")
