"""Test that the corpus pipeline applies every stage and leaves clean documents unchanged."""

from __future__ import annotations

from pyspark.sql.functions import col

import corpus_pipeline
from feedmart.llm import bpe
from feedmart.llm.tables import TABLES, read_vocabulary
from feedmart.workspace import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    junk,
    prose,
    with_conflicting_columns,
    write_tables,
)


def decoded(tokens_df) -> list[tuple]:
    decoded_df = bpe.decode(tokens_df, read_vocabulary())
    return collect_rows(
        decoded_df.select("doc_id", col("decoded").cast("string"), "n_chars")
    )


def test_filters_or_cleans_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_texts = {n: prose(n, 80 + n) for n in range(120)}
    passage = prose(900, 25).rstrip(".")
    passage_prefix = prose(901, 200)
    email_prefix = prose(902, 200)
    dirty_texts = {
        **{200 + n: junk(n, 100) for n in range(10)},
        **{300 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)},
        400: clean_texts[5],
        401: f"{clean_texts[100]} Fin.",
        500: f"{passage_prefix} {passage}.",
        # The email address is synthetic.
        501: f"{email_prefix} jo@example.org",
    }
    data_dir = write_tables(
        tmp_path,
        documents=[
            (n, text, "en", None, len(text or ""))
            for n, text in (clean_texts | dirty_texts).items()
        ],
        labels=[(n, int(n < 200)) for n in range(210)],
        benchmark=[(1, passage)],
    )
    expected = clean_texts | {
        500: f"{passage_prefix} \n.",
        501: f"{email_prefix} [EMAIL]",
    }
    actual = decoded(corpus_pipeline.run(spark, data_dir))
    assert actual == [(n, text, len(text)) for n, text in expected.items()]


def test_stages_preserve_schema_for_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    text = prose(1, 90)
    long_text = prose(2, 350_000)
    rows = [
        (None, text, None, None, None),
        *[(1, text, "en", "web", 0)] * 2,
        (2, long_text),
        (3, None),
    ]
    conflicting_columns = "kept", "found", "spans", "member", "n_words"
    docs_df = with_conflicting_columns(
        make_df(spark, rows, TABLES["documents"]), *conflicting_columns
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    actual = decoded(corpus_pipeline.tokenize(spark, docs_df, data_dir))
    assert actual == [
        (None, text, len(text)),
        (1, text, len(text)),
        (2, long_text, len(long_text)),
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
