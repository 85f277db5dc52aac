"""Test FM-index decontamination against a brute-force scan."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.decontamination import (
    SearchConfig,
    find_contamination,
    remove_contamination,
)
from feedmart.llm.fm_index import FMIndex, suffix_array
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_overlap(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    """Compute a document's word count, matched word count, item IDs and spans by brute force."""
    matches = list(WORD.finditer(ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD.findall(ascii_lower(item_text))
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
    ends = sorted(i for i in hit_positions if i + 1 not in hit_positions)
    spans = [
        (matches[start].start(), matches[end].end(), start, end + 1)
        for start, end in zip(starts, ends)
    ]
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None})), spans


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(
        st.lists(st.integers(1, 9) | st.just(-1), min_size=1, max_size=3), min_size=1
    ),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(text, phrases, sample_rate):
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    assert suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    padded_phrases = np.array([(phrase + [0, 0])[:3] for phrase in phrases])
    assert sorted(zip(*FMIndex(np.array(text), sample_rate).find(padded_phrases))) == [
        (phrase_index, i)
        for phrase_index, phrase in enumerate(phrases)
        for i in range(len(text))
        if text[i : i + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "search", [SearchConfig(4), SearchConfig(4, shard_bytes=700, block_bytes=250)]
)
def test_results_match_brute_force_across_shard_and_block_sizes(spark, search):
    rng = random.Random(1)

    def generate_text(word_count: int) -> str:
        words = rng.choices(["a", "B", "é", "😀x", "7"], k=word_count)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "--"]) for word in words
        )

    items = [(n, generate_text(rng.randint(3, 8))) for n in range(5, 15)]
    items += [(5, generate_text(5)), items[1], (100, items[1][1]), (None, "two words")]
    items += [(1, None), (2, "?!"), (3, "same same same same same")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(0, 60)) for _ in range(80)),
        "two",
        "words",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "found", "n_hit")
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA), "doc_id"),
        search,
    )
    assert collect_rows(result_df) == [
        (n, *reference_overlap(text, items, 4)) for n, text in enumerate(texts)
    ]


def test_removes_only_contaminated_passages(spark):
    passage = prose(1, 30).rstrip(".")
    long_text = prose(2, 400_000)
    rows = [
        (None, f"😀 {passage.upper().replace('É', 'é').replace('Ü', 'ü')}!"),
        (1, f"{passage}. {long_text} {passage}. End."),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (4, ""),
        (5, f"({passage})"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "found", "spans"
    )
    cleaned_df = remove_contamination(
        docs_df, make_df(spark, [(1, passage)], ITEMS_SCHEMA), replacement="~"
    )
    assert (
        cleaned_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(cleaned_df)
    )
    assert collect_rows(cleaned_df, "doc_id", "text") == [
        (None, "😀 ~!"),
        (1, f"~. {long_text} ~. End."),
        *rows[2:6],
    ]


def test_empty_inputs_produce_no_matches(spark):
    empty_items_df = make_df(spark, [], ITEMS_SCHEMA)
    items_df = make_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert collect_rows(
        find_contamination(documents(spark, ["a b"]), empty_items_df)
    ) == [(0, 2, 0, [], [])]
    assert find_contamination(documents(spark, []), items_df).isEmpty()
    assert collect_rows(find_contamination(documents(spark, [None]), items_df)) == [
        (0, 0, 0, [], [])
    ]
