"""Test that the quality classifier learns passage-level attention from document labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm import quality_classifier
from feedmart.llm.attention import ForwardPass, TrainingConfig, train
from feedmart.llm.quality_classifier import QualityClassifier, extract_passage_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    junk,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def passages(seed: int, count: int, spoilt: int | None = None) -> str:
    """Generate ``count`` full passages, with a low-quality one at index ``spoilt`` if given."""
    return " ".join(
        (junk if n == spoilt else prose)(seed * 1000 + n, 64) for n in range(count)
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityClassifier:
    texts = [passages(n, 6, spoilt=None if n % 2 else n // 2 % 6) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)] + [(None, 0), (1, None), (1, 1), (999, 0)]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "label", "draw", "size", "quality"
    )
    return QualityClassifier.fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(1)
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1.0, 0.0, 1.0])
    weights = train(
        instances, offsets, labels, TrainingConfig(hidden=4, attention=3, steps=20)
    )

    def compute_loss() -> float:
        scores = ForwardPass(weights, instances, offsets).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in (
        ForwardPass(weights, instances, offsets).gradients(labels).items()
    ):
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            weights[name][index] -= 1e-7


def test_attention_identifies_low_quality_passage_in_unseen_texts(spark, model):
    texts = [passages(500 + n, 10, spoilt=n if n < 10 else None) for n in range(20)]
    for row in model.score(documents(spark, texts)).collect():
        assert (row.score < 0.3) == (row.doc_id < 10)
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert row.doc_id >= 10 or np.argmax(row.attention) == row.doc_id


def test_last_passage_of_long_text_affects_score(spark, model):
    scored_df = model.score(
        documents(spark, [passages(7, 400), passages(7, 400, spoilt=399)])
    )
    clean_row, noisy_row = scored_df.orderBy("doc_id").collect()
    assert len(noisy_row.attention) == 400 and np.argmax(noisy_row.attention) == 399
    assert noisy_row.score < clean_row.score


def test_scores_edge_case_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    scored_df = model.score(
        with_conflicting_columns(
            make_df(spark, rows, "doc_id bigint, text string"), "score"
        )
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        len({(row.doc_id, round(row.score, 9)) for row in scored_rows})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_features_are_independent_of_batching():
    batch_features, _ = extract_passage_features(pa.array(EDGE_CASE_TEXTS), 4)
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()), 4)[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.array_equal(batch_features, np.concatenate(per_text_features))


@pytest.mark.parametrize(
    "bound, bags", [({"max_documents": 5}, 5), ({"max_passages": 7}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, bags):
    monkeypatch.setattr(
        quality_classifier, "train", lambda _, offsets, *args: offsets.tolist()
    )
    docs_df = documents(spark, [passages(n, 2) for n in range(30)])
    labels_df = make_df(spark, [(n, 1) for n in range(30)], LABELS_SCHEMA)
    assert QualityClassifier.fit(docs_df, labels_df, **bound).weights == list(
        range(0, 2 * bags + 1, 2)
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    model = QualityClassifier.fit(docs_df, make_df(spark, [], LABELS_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [0.5, 0.5]
    assert model.score(documents(spark, [])).isEmpty()
