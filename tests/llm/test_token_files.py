"""Tests that per-document token counts are independent of token file block boundaries."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedmart.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.comparing import collect_rows
from tests.llm.corpora import make_df, with_conflicting_columns

END_TOKEN_ID = 0x0101
TOKENS_SCHEMA = "doc_id bigint, token_ids array<int>"


def reference_document_spans(file_name: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for offset, token in enumerate(token_ids):
        if token == END_TOKEN_ID:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "block_tokens, token_bytes", [(1, 2), (7, 4), (64, 2), (2**20, 2)]
)
def test_counts_match_sequential_scan(spark, tmp_path, block_tokens, token_bytes):
    token_format = TokenFormat(END_TOKEN_ID, token_bytes)
    tokens_by_file = {
        # When adjacent, the other two ids contain the separator's bytes at an unaligned offset.
        "mixed.bin": random.Random(1).choices(
            [END_TOKEN_ID, 0x0100, 0x0001], [1, 3, 3], k=400
        ),
        "deeper/long 100%.bin": [END_TOKEN_ID, *[5] * 300, END_TOKEN_ID, END_TOKEN_ID],
        "open.bin": [5] * 128,
        "empty.bin": [],
    }
    (tmp_path / "deeper").mkdir()
    for file_name, token_ids in tokens_by_file.items():
        np.array(token_ids, token_format.dtype).tofile(tmp_path / file_name)
    expected = sorted(
        row
        for file in tokens_by_file.items()
        for row in reference_document_spans(*file)
    )
    assert (
        collect_rows(count_tokens(spark, str(tmp_path), token_format, block_tokens))
        == expected
    )


def test_round_trip_preserves_document_token_counts(spark, tmp_path):
    rows = [
        (None, [1]),
        (1, None),
        (2, []),
        (3, [4, 5]),
        (3, [4, 5]),
        (4, [65535] * 300_000),
    ]
    output_dir = str(tmp_path / "tokens")
    token_format = TokenFormat(END_TOKEN_ID)
    index_df = write_token_files(
        with_conflicting_columns(make_df(spark, rows, TOKENS_SCHEMA), "file"),
        output_dir,
        token_format,
    )
    counts_df = count_tokens(spark, output_dir, token_format, 50_000).join(
        index_df, ["file", "ordinal"], "full"
    )
    assert collect_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(token_ids or [])) for doc_id, token_ids in rows
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, rows, TOKENS_SCHEMA), output_dir, token_format)


def test_empty_input_writes_no_files(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(
        make_df(spark, [], TOKENS_SCHEMA), output_dir, TokenFormat(END_TOKEN_ID)
    ).isEmpty()
    assert count_tokens(spark, output_dir, TokenFormat(END_TOKEN_ID)).isEmpty()


@pytest.mark.parametrize("token", [END_TOKEN_ID, 65536, -1, None])
def test_invalid_token_id_raises_without_committing_files(spark, tmp_path, token):
    tokens_df = make_df(spark, [(1, [1]), (2, [token])], TOKENS_SCHEMA)
    with pytest.raises(Exception, match="ValueError|ArrowInvalid"):
        write_token_files(
            tokens_df, str(tmp_path / "tokens"), TokenFormat(END_TOKEN_ID)
        )
    assert not list(tmp_path.glob("tokens/tokens-*"))


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(Exception, match="ends within a token id"):
        count_tokens(spark, str(tmp_path), TokenFormat(END_TOKEN_ID))
