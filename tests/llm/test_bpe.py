"""Test that BPE encoding matches tiktoken and decoding restores the original text."""

from __future__ import annotations

from itertools import chain, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedmart.llm import bpe
from feedmart.llm.perfect_hash import PerfectHash
from feedmart.llm.pre_tokens import split_texts
from feedmart.llm.tables import read_vocabulary
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([code]): code for code in range(256)}
ANY_CHARACTER = st.characters(exclude_categories=["Cs"])


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 3, 17, 20_000])
def test_hash_is_perfect_and_minimal(size):
    keys = [str(n).encode() for n in range(size)]
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert all(0 <= slot < size for slot in perfect_hash.slots([b"", b"stranger"]))


@pytest.mark.parametrize("size", [1, 2, 17, 20_000])
def test_hash_supports_integer_keys(size):
    keys = np.arange(size) << 32
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aabe'sl 1\n\t.é漢😀\xa0\u3000") | st.text(ANY_CHARACTER)))
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        *map(expected_ids, texts)
    ]
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    # Each marker merges with the next byte, but only within a pre-token.
    pairs = [marker + byte for marker in (b"a", b"1") for byte in BYTE_RANKS]
    ranks = BYTE_RANKS | {
        pair: rank for rank, pair in enumerate(pairs, len(BYTE_RANKS))
    }
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    # All letters and digits are in the first four Unicode planes.
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    text = "".join(f"a{char}\n1{char}\n" for char in characters)
    ids, _ = bpe.Vocabulary.of(ranks).encode(pa.array([text]))
    assert np.array_equal(
        ids, tiktoken.Encoding("marks", **options).encode_ordinary(text)
    )


def test_default_pattern_splitting_matches_regex():
    short_sequences = [product("'sler1. \n\u3000", repeat=size) for size in range(6)]
    all_characters = "a".join(
        chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000
    )
    contractions = "it's don't we're I've I'm he'll she'd 'S ''s's 'v'e'l"
    texts = pa.array(
        [*map("".join, chain(*short_sequences)), None, all_characters, contractions]
    )
    pre_tokens, offsets = split_texts(texts, bpe.SPLIT_PATTERN)
    matches, match_offsets = split_texts(texts, f"(?:{bpe.SPLIT_PATTERN})")
    assert np.array_equal(offsets, match_offsets)
    assert pre_tokens.equals(matches)


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [
        (None, "<|endoftext|>"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows.append((99, prose(1, 400_000)))
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "N_TOKENS", "kept"
    )
    encoded_df = bpe.encode(docs_df, vocabulary)
    assert encoded_df.columns == [
        "doc_id",
        "kept",
        "c0",
        "odd.name x",
        "token_ids",
        "n_tokens",
    ]
    expected_encoded = [(doc_id, expected_ids(text or "")) for doc_id, text in rows]
    assert collect_rows(encoded_df, "doc_id", "token_ids") == expected_encoded
    expected_decoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert (
        collect_rows(bpe.decode(encoded_df, vocabulary), "doc_id", "decoded")
        == expected_decoded
    )
    assert "Exchange" not in get_physical_plan(encoded_df)

    round_trip_rows = collect_rows(
        bpe.round_trip(docs_df, vocabulary), "doc_id", "packed_ids", "decoded"
    )
    assert [
        (row[0], np.frombuffer(row[1], "<u4").tolist()) for row in round_trip_rows
    ] == expected_encoded
    assert [row[::2] for row in round_trip_rows] == expected_decoded


def test_ties_merge_leftmost_and_whole_token_matches_take_precedence():
    vocabulary = bpe.Vocabulary.of({**BYTE_RANKS, b"aa": 256, b"xyz": 300})
    ids, _ = vocabulary.encode(pa.array(["aaaaa", "xyz", "xyzz"]))
    assert ids.tolist() == [256, 256, 97, 300, *b"xyzz"]
    with pytest.raises(IndexError):
        vocabulary.decode(np.array([299]), np.array([0, 1]))


@pytest.mark.parametrize("merges", [0, 1, 20, 100, 360])
def test_batched_merges_match_individual_encoding(merges):
    # Shuffled ranks let a merge create a lower-ranked pair; a three-letter alphabet gives many ties.
    rng = Random(merges)
    candidate_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"abc", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: rank
        for rank, token in enumerate(rng.sample(candidate_tokens, merges), 300)
    }
    sizes = [*range(1, 70), 127, 128, 255, 256] * 60 + [12] * 9000 + [3000]
    words = ["".join(rng.choices("aabc", k=size)) for size in sizes]
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    expected = [*map(tiktoken.Encoding("shuffled", **options).encode_ordinary, words)]
    vocabulary = bpe.Vocabulary.of(ranks)
    for batch_size in (len(words), 40):
        ids, offsets = vocabulary.encode(pa.array(words[:batch_size]))
        assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected[
            :batch_size
        ]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The text is deliberately corrupt.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert bpe.round_trip(docs_df, vocabulary).first().decoded == "a�b".encode()


def test_encode_and_decode_handle_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
    tokens_df = make_df(spark, [(None,), ([],)], "token_ids array<int>")
    assert collect_rows(bpe.decode(tokens_df, vocabulary)) == [(b"",), (b"",)]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, {**BYTE_RANKS, b"ab": 5}, {**BYTE_RANKS, b"ab": 2**30}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        bpe.Vocabulary.of(ranks)
