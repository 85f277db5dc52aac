"""Test that scoring and ranking inquiries at scale avoids unnecessary shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from feedmart.models.unusual import rank_anomalies
from feedmart.operators.ordered import with_running_totals
from feedmart.session import HOT_KEY_ROWS, temporary_settings
from tests.comparing import collect_rows
from tests.shuffles import measure_shuffle_bytes, generate_varied_lines


def test_collecting_positions_does_not_reshuffle_rows(crowded):
    ranked_df = with_running_totals(crowded.range(20_000), [], ["id"], "id").select(
        "id", "position"
    )
    assert measure_shuffle_bytes(crowded, ranked_df.collect) < 20_000


def test_client_baselines_too_large_to_broadcast_add_no_extra_shuffles(spark):
    lines_df = generate_varied_lines(spark, 20_000)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "32k", HOT_KEY_ROWS: "1000"}
    with temporary_settings(spark, settings):
        assert (
            measure_shuffle_bytes(spark, lambda: rank_anomalies(lines_df).collect())
            < 170 * 20_000
        )


def test_scores_are_independent_of_hot_key_threshold(spark):
    line_id = col("line_id")
    client = when(line_id % 3 == 0, "hot").when(line_id % 20 != 1, col("client_id"))
    owner = when(line_id % 7 != 0, col("case_own_nm"))
    lines_df = generate_varied_lines(spark, 600).withColumns(
        {"client_id": client, "case_own_nm": owner}
    )
    expected = dict(collect_rows(rank_anomalies(lines_df), "inqr_id", "score"))
    with temporary_settings(spark, {HOT_KEY_ROWS: "15"}):
        assert dict(
            collect_rows(rank_anomalies(lines_df), "inqr_id", "score")
        ) == pytest.approx(expected)
