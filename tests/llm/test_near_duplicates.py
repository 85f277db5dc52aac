"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from feedmart.llm.shingles import SimilarityConfig, Sketches
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_df,
    prose,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def reference_duplicate_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)
    ]


def apply_random_edits(text: str, edit_count: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), edit_count):
        words[i] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def mixed_corpus() -> list[str | None]:
    """Build duplicates, a near-duplicate cluster with outliers, a chain, boilerplate and edge cases."""
    rng = random.Random(3)
    base_text = prose(1, 150)
    footer = prose(2, 90)
    cluster = [
        apply_random_edits(base_text, rng.randint(0, 6), rng) for _ in range(150)
    ]
    chain = [prose(3, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = [
        *cluster,
        *(apply_random_edits(text, 1, rng) for text in cluster[:40]),
        *chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [f"{prose(n, 25)} {footer}" for n in range(10, 50)] + [prose(4, 80)] * 100
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(3, 85)])
def test_groups_match_all_pairs_reference(spark, similarity):
    texts = mixed_corpus()
    docs_df = with_conflicting_columns(
        documents(spark, texts), "member", "kept", "weight"
    )
    assert collect_rows(
        find_near_duplicates(docs_df, similarity)
    ) == reference_duplicate_groups(texts, similarity)


@pytest.mark.parametrize("block_bytes", [15_000, 150_000])
def test_finds_duplicates_across_small_blocks(crowded, block_bytes):
    texts = mixed_corpus()
    similarity = SimilarityConfig(3, 85)
    result_df = find_near_duplicates(documents(crowded, texts), similarity, block_bytes)
    assert collect_rows(result_df) == reference_duplicate_groups(texts, similarity)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 2))

    long_text = prose(1, 200_000)
    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    texts += [long_text, f"{long_text} and more", f"{long_text} {prose(2, 60_000)}"]
    result_df = find_near_duplicates(documents(spark, texts), SimilarityConfig(3, 85))
    assert [row[2] for row in collect_rows(result_df)] == [0, 0, 2, 3, 4, 4, 6]


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(1)
    similarity = SimilarityConfig(3, 85)
    base_text = prose(1, 1000)
    texts = [
        base_text,
        *(apply_random_edits(base_text, edit_count, rng) for edit_count in range(30)),
        prose(2, 1000),
    ]
    odd_sketches = Sketches.of(pa.array(texts), similarity).odd
    shingle_sets = [shingles(text, 3) for text in texts]
    exact_jaccard = np.array(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ]
    )
    estimates = similarity.estimate(odd_sketches[0], odd_sketches)
    assert np.abs(estimates - exact_jaccard)[:-1].mean() < 0.03
    assert estimates[0] == 1 and estimates[-1] < similarity.least_estimate < 0.75


def test_keeps_one_row_per_duplicate_group(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (7, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (None, text),
        (None, text),
    ]
    rows += [(9, other_text), (9, "another text"), (1, None), (2, None), (3, "")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA).select("text", "doc_id"),
        "kept",
        "rows",
        "first",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        4,
        9,
    ]
    assert (
        collect_rows(find_near_duplicates(docs_df))[:2] == [(None, 196, None, True)] * 2
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["one text alone"]])
def test_keeps_all_rows_when_no_duplicates_exist(spark, texts):
    assert collect_rows(drop_near_duplicates(documents(spark, texts))) == list(
        enumerate(texts)
    )
