"""Tests for the corpus queries on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import inspect
import zlib

import pytest

from feedmart.llm import queries
from feedmart.llm.expected import expected_sql
from feedmart.llm.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, junk, prose, run_sql, write_tables

QUERIES = [
    member
    for _, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__
]
QUERIES_WITH_SQL = [
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folders(spark, sample_data, tmp_path_factory) -> dict[str, str]:
    edge_case_tables = {
        "documents": list(enumerate(EDGE_CASE_TEXTS * 2)),
        "pages": [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)],
        "benchmark": [(9, "two words"), (10, "A b"), (11, None), (100, "words")],
        "labels": [(0, 0), (1, None), (4, 1)],
    }
    return {
        "sample": str(sample_data / "sf0.001"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_expected_sql(spark, folders, query, tables):
    assert_same_rows(
        query(spark, folders[tables]), run_sql(folders[tables], expected_sql(query))
    )


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if query not in QUERIES_WITH_SQL]
)
def test_returns_one_row_per_document(spark, folders, query):
    ids = sorted(row.doc_id for row in query(spark, folders["odd"]).collect())
    assert ids == list(range(2 * len(EDGE_CASE_TEXTS)))
    assert query(spark, folders["empty"]).collect() == []


def test_quality_scores_agree_with_held_out_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    held_out_rows = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert (
        sum(row.predicted == row.quality for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 0
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [(n, (junk, prose)[n % 2](n, 70)) for n in range(40)]
    held_out_mask = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(40)]

    def compute_scores(flip: bool) -> list[tuple]:
        labels = [(n, n % 2 ^ (flip and held_out_mask[n])) for n in range(40)]
        data_dir = write_tables(
            tmp_path_factory.mktemp("labelled"), documents=docs, labels=labels
        )
        return collect_rows(queries.quality_scores(spark, data_dir))

    assert (baseline := compute_scores(flip=False)) == compute_scores(flip=True)
    assert [row[1] for row in baseline] == held_out_mask


def test_quality_verdicts_agree_with_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    rows = verdicts_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.99 * len(rows) > 0


def test_span_and_token_digests_match_documented_format(spark, tmp_path):
    # The contact details are synthetic.
    text = "é +49 30 1234567, 1.2.3.4 or a@b.c, SSN 219-09-9999"
    data_dir = write_tables(tmp_path, documents=[(1, text), (2, "!")])
    base_spans = "email:29:34,ip:18:25,phone:2:16"
    assert collect_rows(queries.personal_data_spans(spark, data_dir)) == [
        (1, 1, 1, 0, 1, sha256(base_spans), f"{base_spans},national_id:40:51"),
        (2, 0, 0, 0, 0, sha256(""), ""),
    ]
    assert collect_rows(queries.token_digests(spark, data_dir))[1] == (
        2,
        1,
        sha256("\0" * 4),
        sha256("!"),
    )
