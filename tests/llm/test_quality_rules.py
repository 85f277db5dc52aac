"""Tests for quality rule statistics and isolation forest filtering calibrated on labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedmart.llm.calibration import calibrate
from feedmart.llm.isolation_forest import IsolationForest
from feedmart.llm.quality_rules import COUNTS, QualityRules, rule_statistics
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    junk,
    get_physical_plan,
    prose,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    char_count = sum(map(len, words))
    return (
        len(words),
        char_count,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def rules(spark) -> QualityRules:
    texts = [(prose if n % 12 else junk)(n, 60 + n) for n in range(300)]
    labels = [(n, int(n % 12 > 0)) for n in range(300)] + [(None, 0), (5, None), (5, 0)]
    return QualityRules.fit(
        rule_statistics(documents(spark, texts)), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_statistics_match_reference_implementation(spark):
    words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        junk(1, 70),
        prose(2, 600_000),
        "one",
        "one",
    ]
    stats_df = rule_statistics(
        with_conflicting_columns(documents(spark, texts), "n_words", "base_failed")
    )
    expected = [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)]
    assert collect_rows(stats_df, "doc_id", *COUNTS[:5], "base_failed") == expected
    assert [row[-1] for row in expected[len(EDGE_CASE_TEXTS) :][:4]] == [
        True,
        False,
        False,
        True,
    ]


def test_rejects_unseen_junk_and_keeps_prose_of_varying_length(spark, rules):
    clean_texts = [prose(1000 + n, 50 + 7 * n) for n in range(100)] + [prose(1, 30_000)]
    docs_df = documents(
        spark,
        [*clean_texts, *(junk(2000 + n, 90) for n in range(20)), *EDGE_CASE_TEXTS],
    )
    expected_ids = [(n,) for n in range(len(clean_texts))]
    assert (
        collect_rows(rules.judge(rule_statistics(docs_df)).filter("kept"), "doc_id")
        == expected_ids
    )
    assert collect_rows(rules.keep(docs_df), "doc_id") == expected_ids


def test_filter_preserves_columns_and_duplicates(spark, rules):
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (None, prose(2, 80)), (3, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "kept", "KEPT_"
    )
    filtered_df = rules.keep(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert collect_rows(filtered_df) == collect_rows(docs_df.filter("text IS NOT NULL"))


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, 1)]])
def test_only_base_rules_apply_without_low_quality_labels(spark, labels):
    docs_df = documents(spark, [prose(1, 80), prose(2, 80), junk(3, 80), "short"])
    rules = QualityRules.fit(
        rule_statistics(docs_df), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_rows(rules.keep(docs_df), "doc_id") == [(0,), (1,), (2,)]


def test_outliers_get_higher_anomaly_scores():
    points = np.random.default_rng(0).uniform(0.1, 0.3, size=(500, 3))
    forest = IsolationForest.fit(points, trees=100, tree_size=128, seed=0)
    inlier_score, outlier_score, extreme_score = forest.scores(
        np.array([[0.2, 0.2, 0.2], [0.2, 0.2, 0.9], [1, 1, 1]])
    )
    assert (
        inlier_score < forest.scores(points).max() < 0.5 < outlier_score < extreme_score
    )


def test_threshold_is_midpoint_between_flagged_and_unflagged_scores(spark):
    rows = [("a", 0.9, True), ("a", 0.8, True), ("a", 0.4, True), ("a", 0.4, False)]
    rows += [("b", 0.9, False), ("b", 0.2, True)]
    scored_df = make_df(spark, rows, "kind string, score double, bad boolean")
    thresholds = calibrate(
        scored_df, col("kind"), col("score"), col("bad"), precision=0.7
    )
    assert thresholds == {"a": pytest.approx(0.6, abs=0.001), "b": math.inf}
