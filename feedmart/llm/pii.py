"""Detect and redact PII using boosted trees over candidate spans.

Email addresses, IPv4 addresses, card numbers and international phone numbers that pass rule-based
validation are always accepted. The trees score all other candidates on their format and context,
and those that reach the calibrated threshold for their kind are accepted. Generators, features and
trees form a single column expression, so detection and redaction need no Python UDF or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from feedmart.llm.boosting import BoostedTrees
from feedmart.llm.calibration import calibrate
from feedmart.llm.expressions import let, replace_spans, prefix_scan
from feedmart.llm.pii_candidates import (
    BASE_GENERATORS,
    BASE_KINDS,
    WIDE_GENERATORS,
    features,
    find_candidates,
)
from feedmart.workspace import materialize, scratch_scope

# Hold out 1 in N annotated texts from training to calibrate the thresholds.
_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiModel:
    """PII detector made up of boosted trees and a score threshold for each candidate kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        *,
        precision: float = 0.7,
        max_rows: int = 100_000,
        trees: int = 24,
        depth: int = 4,
        rate: float = 0.6,
    ) -> PiiModel:
        """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        A candidate is positive if it exactly matches a ground-truth span. The trees are fitted on a
        deterministic sample of at most ``max_rows`` candidates. Thresholds are calibrated on all
        candidates from the held-out texts, down to the scores at which the fraction of positives is
        ``precision``. A kind with no positive held-out candidate is never accepted.
        """
        candidate = col("candidate")

        def matches_candidate(span: Column) -> Column:
            field_matches = [
                span[field] == candidate[field] for field in ("kind", "start", "end")
            ]
            return field_matches[0] & field_matches[1] & field_matches[2]

        candidates_df = annotated_df.select(
            "spans",
            xxhash64("text").alias("draw"),
            explode(find_candidates(col("text"), WIDE_GENERATORS)).alias("candidate"),
        )
        is_holdout = pmod("draw", lit(_HOLDOUT_MODULUS)) == 0
        with scratch_scope():
            labelled_df = materialize(
                candidates_df.select(
                    "draw",
                    "candidate.kind",
                    features(candidate).alias("features"),
                    exists("spans", matches_candidate)
                    .eqNullSafe(True)
                    .alias("is_right"),
                )
            )
            train_rows = (
                labelled_df.filter(~is_holdout)
                .orderBy(*labelled_df.columns)
                .take(max_rows)
            )
            feature_matrix = np.array([row.features for row in train_rows], ndmin=2)
            labels = np.array([row.is_right for row in train_rows], float)
            model = BoostedTrees.fit(feature_matrix, labels, trees, depth, rate)
            score = model.probability(col("features"))
            holdout_df = labelled_df.filter(is_holdout)
            thresholds = calibrate(
                holdout_df, col("kind"), score, col("is_right"), precision
            )
        return cls(model, thresholds)

    def spans(self, text: Column) -> Column:
        """Return the PII spans in ``text`` as structs of ``kind``, ``start``, ``end`` and ``score``.

        Spans are sorted by start; offsets are in code points and end-exclusive. Base spans score 1
        and are always kept, even when they overlap. Any other span is dropped if an accepted span
        covers it; for identical ranges the higher score is kept. Null or empty text has no spans.
        """
        candidates = find_candidates(text, BASE_GENERATORS + WIDE_GENERATORS)
        accepted = F.filter(transform(candidates, self._scored), self._counts)
        return let(sort_array(accepted), _drop_covered_spans)

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the :meth:`spans` detected in its text."""
        return docs_df.select("doc_id", self.spans(col("text")).alias("spans"))

    def redact(self, docs_df: DataFrame) -> DataFrame:
        """Replace each span, or run of overlapping spans, with a placeholder such as ``[EMAIL]``.

        All rows are kept. Null texts and texts without spans are unchanged.
        """

        def build_placeholder(span: Column) -> Column:
            return concat(lit("["), upper(span["kind"]), lit("]"))

        text = col("text")
        return docs_df.withColumn(
            "text", replace_spans(text, self.spans(text), build_placeholder)
        )

    def _scored(self, candidate: Column) -> Column:
        """Score a candidate, returning a struct that sorts longer, more confident spans first."""
        is_base = candidate["kind"].isin(*BASE_KINDS)
        model_score = let(features(candidate), self.trees.probability)
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            (~is_base).alias("is_learnt"),
            when(is_base, -1.0).otherwise(-model_score).alias("minus_score"),
            candidate["kind"].alias("kind"),
        )

    def _counts(self, scored_span: Column) -> Column:
        kinds = [generator.kind for generator in WIDE_GENERATORS]
        min_scores = [self.thresholds.get(kind, math.inf) for kind in kinds]
        threshold = try_element_at(
            map_from_arrays(lit(kinds), lit(min_scores)), scored_span["kind"]
        )
        return ~scored_span["is_learnt"] | (-scored_span["minus_score"] >= threshold)


def _drop_covered_spans(ordered: Column) -> Column:
    def filter_uncovered(running_max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_max_end = coalesce(get(running_max_ends, index - 1), lit(0))
            return ~span["is_learnt"] | (-span["minus_end"] > prev_max_end)

        return F.filter(ordered, should_keep)

    def to_output_span(span: Column) -> Column:
        return struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (-span["minus_score"]).alias("score"),
        )

    running_max_ends = prefix_scan(
        transform(ordered, lambda span: -span["minus_end"]), greatest
    )
    return transform(let(running_max_ends, filter_uncovered), to_output_span)
