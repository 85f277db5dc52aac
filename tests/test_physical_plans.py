"""Test the physical plan properties that jobs rely on at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from feedmart.arrivals import queries as arrivals
from feedmart.clients import queries as clients
from feedmart.quality import queries as quality
from feedmart.reports import queries as reports


def get_physical_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_small_dimensions_are_broadcast(spark, awkward_dir):
    plan = get_physical_plan(clients.detail_star_lookup(spark, awkward_dir))
    assert extract_operators(plan).count("BroadcastHashJoin") == 2


def test_large_dimensions_use_salted_joins(crowded, awkward_dir):
    plan = get_physical_plan(clients.detail_star_lookup(crowded, awkward_dir))
    assert len(re.findall(r"Left keys \[2\]: \[client_id#\d+, _salt#\d+\]", plan)) == 2


def test_summary_uses_column_pruning_and_partial_aggregation(spark, awkward_dir):
    plan = get_physical_plan(reports.summ_per_delivery(spark, awkward_dir))
    assert extract_operators(plan).count("Exchange") == 1
    assert "partial_count" in plan and "case_own_nm" not in plan


def test_preview_avoids_global_sort(spark, awkward_dir):
    plan = get_physical_plan(quality.detail_preview(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        arrivals.event_decode,
        quality.csv_typed_read,
        quality.dates_mixed_patterns,
        quality.detail_random_sample,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert extract_operators(plan).count("Scan") == 1
    assert not re.search(
        "Exchange|Python|Pandas|Arrow", " ".join(extract_operators(plan))
    )
