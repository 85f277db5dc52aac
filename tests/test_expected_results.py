"""Tests that each query matches its expected SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from feedmart.cli import discover_queries
from feedmart.expected import expected_sql, has_expected_sql
from feedmart.session import temporary_settings
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import FORCE_SKEW_SETTINGS

QUERIES = discover_queries()
QUERIES_WITH_EXPECTED_SQL = [
    name for name, query in QUERIES.items() if has_expected_sql(query)
]
SPARK_CONF_BY_DATASET = {
    "sample": {"spark.sql.ansi.enabled": "false"},
    "awkward": {**FORCE_SKEW_SETTINGS, "spark.sql.session.timeZone": "Pacific/Chatham"},
    "empty": {},
}


@pytest.fixture(scope="module")
def folders(sample_data, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected queries, run concurrently as none saturates the machine."""

    def run_query(name: str, tables: str):
        session = spark.newSession()
        with temporary_settings(session, SPARK_CONF_BY_DATASET[tables]):
            return QUERIES[name](session, folders[tables]).toArrow()

    # The first streaming query would start the callback server, but startup is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], expected_sql(QUERIES[name]))
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_EXPECTED_SQL]
)
def test_queries_without_expected_sql_return_no_rows_on_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
