"""Test estimates against exact values and predictions against held-out outcomes."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest

from feedmart import schemas
from feedmart.models import predictors, queries
from feedmart.models.estimates import DistinctCountSketches
from feedmart.models.forecast import forecast_volume
from feedmart.models.segments import segment_clients
from feedmart.models.unusual import rank_anomalies
from feedmart.operators.facts import to_detail
from tests.comparing import query_duckdb, collect_rows
from tests.rows import make_df, line, make_lines_df

IS_RECENT = "landed_on > (SELECT max(day) - 14 FROM feed_days)"


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_indexed_pandas(data, *index_cols: str) -> pd.DataFrame:
    records = data if isinstance(data, list) else data.toArrow().to_pylist()
    return pd.DataFrame(records).set_index(list(index_cols)).sort_index()


def test_approx_distinct_counts_stay_within_tolerance_when_sketches_are_full(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    exact_counts = query_duckdb(
        data_dir,
        """
        SELECT
            ['day', 'month', NULL, 'all'][grouping(bus_month, bus_dt) + 1] AS grain,
            coalesce(bus_dt, bus_month) AS period_start,
            count(*) AS line_count,
            count(DISTINCT client_id) AS client_count,
            count(DISTINCT inqr_id) AS inquiry_count
        FROM detail WHERE bus_dt IS NOT NULL GROUP BY ROLLUP (bus_month, bus_dt)
        """,
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_distinct_clients(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period in exact_counts:
        estimate = estimates[period["grain"], period["period_start"]]
        assert estimate.line_count == period["line_count"]
        for name in ("client_count", "inquiry_count"):
            assert estimate[name] == pytest.approx(period[name], rel=0.05, abs=2)


def test_duplicate_and_late_rows_merge_into_stored_sketches(spark, tmp_path):
    sketches = DistinctCountSketches(spark, str(tmp_path / "sketches"))
    sketches.add(
        to_detail(make_lines_df(spark, line(1, client_id=None), line(2, bus_dt=None)))
    )
    sketches.add(to_detail(make_lines_df(spark, line(3), line(4, inqr_id="IQ2"))))
    actual = collect_rows(sketches.by_period().drop("period_start"))
    assert actual == [(grain, 3, 1, 2) for grain in ("all", "day", "month")]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    groups = query_duckdb(
        any_dir,
        """
        SELECT prpc_lob_seq_id, measure, list(value ORDER BY value) AS ordered
        FROM (UNPIVOT detail ON first_tat, last_tat, inqr_amt INTO NAME measure VALUE value)
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row for row in queries.approx_quantiles(spark, any_dir).collect()
    }
    assert len(estimates) == len(groups)
    for group in groups:
        estimate = estimates[group["prpc_lob_seq_id"], group["measure"]]
        ordered = group["ordered"]
        assert estimate.value_count == len(ordered)
        assert estimate.p50 <= estimate.p90 <= estimate.p99
        for percent in (50, 90, 99):
            ranks = np.flatnonzero(np.array(ordered) == estimate[f"p{percent}"]) + 1
            assert (
                np.abs(ranks - percent / 100 * len(ordered)).min()
                <= 0.002 * len(ordered) + 1
            )


def test_owner_factors_match_reference_alternating_least_squares(spark, any_dir):
    predicate = "owner IS NOT NULL AND client_id IS NOT NULL AND first_tat >= 0"
    inquiries = pd.DataFrame(query_duckdb(any_dir, f"FROM inquiries WHERE {predicate}"))
    (owner, owner_names), (client, _) = pd.factorize(inquiries.owner), pd.factorize(
        inquiries.client_id
    )
    outcome = np.log1p(inquiries.first_tat) - np.log1p(inquiries.first_tat).mean()
    owner_effects = np.zeros(len(owner_names))
    for _ in range(2000):
        client_effects = np.bincount(client, outcome - owner_effects[owner]) / (
            np.bincount(client) + 20
        )
        owner_effects = np.bincount(owner, outcome - client_effects[client]) / (
            np.bincount(owner) + 20
        )

    actual = to_indexed_pandas(queries.owner_adjusted_tat(spark, any_dir), "owner")
    assert actual.inquiries.to_dict() == inquiries.owner.value_counts().to_dict()
    assert list(actual.tat_factor[owner_names]) == pytest.approx(
        np.exp(owner_effects), rel=1e-6
    )


def test_segments_group_similar_clients(spark, any_dir):
    expected = query_duckdb(
        any_dir,
        """
        SELECT
            client_id,
            ln(count(*)) AS log_inquiries,
            avg(ln(1 + first_tat)) AS mean_log_tat,
            avg(coalesce(ropn_cn > 0, false)::int) AS reopen_share
        FROM inquiries WHERE client_id IS NOT NULL AND first_tat >= 0 GROUP BY ALL
        """,
    )
    actual = to_indexed_pandas(queries.client_segments(spark, any_dir), "client_id")
    features = actual.drop(columns="segment")
    pd.testing.assert_frame_equal(features, to_indexed_pandas(expected, "client_id"))
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(actual.segment).transform("mean")
    assert set(actual.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.5 * (standardized**2).to_numpy().sum()


def test_clients_with_identical_features_share_one_segment(spark):
    lines_df = make_lines_df(
        spark, *(line(n, inqr_id=f"IQ{n}", client_id=f"{n}") for n in range(3))
    )
    assert collect_rows(segment_clients(lines_df), "segment") == [(0,)] * 3


def test_reopen_risk_meets_auc_threshold_on_holdout(spark, data_dir):
    sql = f"SELECT * FROM inquiries WHERE ropn_cn IS NOT NULL AND {IS_RECENT}"
    actual = to_indexed_pandas(queries.reopen_risk_model(spark, data_dir), "inqr_id")
    assert actual.reopened.equals(
        to_indexed_pandas(query_duckdb(data_dir, sql), "inqr_id").ropn_cn > 0
    )
    assert actual.risk.between(0, 1).all()
    n_positive = actual.reopened.sum()
    n_negative = (~actual.reopened).sum()
    u_statistic = (
        actual.risk.rank()[actual.reopened].sum() - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.64


def test_turnaround_model_beats_median_baseline(spark, data_dir):
    sql = f"SELECT inqr_id, first_tat, {IS_RECENT} AS recent FROM inquiries WHERE first_tat >= 0"
    inquiries = to_indexed_pandas(query_duckdb(data_dir, sql), "inqr_id")
    predictions = to_indexed_pandas(queries.first_tat_model(spark, data_dir), "inqr_id")
    assert predictions.first_tat.equals(inquiries.first_tat[inquiries.recent])

    def log_scale_mae(predicted) -> float:
        return np.abs(np.log1p(predicted) - np.log1p(predictions.first_tat)).mean(
            skipna=False
        )

    assert log_scale_mae(predictions.predicted_tat) <= 0.8 * log_scale_mae(
        inquiries.first_tat[~inquiries.recent].median()
    )


@pytest.mark.parametrize("query", [queries.reopen_risk_model, queries.first_tat_model])
def test_edge_case_inputs_produce_valid_predictions(crowded, awkward_dir, query):
    predictions = np.array(
        [row[2] for row in query(crowded, awkward_dir).collect()], dtype=float
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


@pytest.mark.parametrize(
    "predict", [predictors.predict_reopening, predictors.predict_first_tat]
)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, predict):
    quick = {"ropn_cn": "0"}
    slow = {"ropn_cn": "2", "frst_rslv_dt": "20-01-2024"}
    train_lines = [
        line(n, inqr_id=f"IQ{n}", **(slow if n % 3 else quick)) for n in range(30)
    ]
    empty_top_clients_df = make_df(spark, [], schemas.DIM_CLIENTS_TOP)

    def predict_holdout(outcome: dict) -> float:
        holdout_line = line(99, landed="2024-03-01", inqr_id="recent", **outcome)
        (row,) = predict(
            make_lines_df(spark, *train_lines, holdout_line), empty_top_clients_df
        ).collect()
        return row[2]

    assert predict_holdout(quick) == pytest.approx(predict_holdout(slow))


def test_forecast_beats_daily_mean_baseline(spark, data_dir):
    daily_rows = query_duckdb(
        data_dir,
        """
        SELECT prpc_lob_seq_id, bus_dt, count(line_id) AS actual_lines
        FROM (SELECT DISTINCT prpc_lob_seq_id FROM detail WHERE prpc_lob_seq_id IS NOT NULL)
        CROSS JOIN (SELECT day AS bus_dt FROM feed_days)
        LEFT JOIN detail USING (prpc_lob_seq_id, bus_dt)
        GROUP BY ALL
        """,
    )
    counts = to_indexed_pandas(
        daily_rows, "prpc_lob_seq_id", "bus_dt"
    ).actual_lines.unstack()
    daily_mean = counts.iloc[:, :-14].mean(axis=1)
    holdout = counts.iloc[:, -14:][daily_mean > 0]

    forecast = to_indexed_pandas(
        queries.daily_volume_forecast(spark, data_dir), "prpc_lob_seq_id", "bus_dt"
    )
    assert forecast.actual_lines.unstack().equals(holdout)
    assert (forecast.forecast_lines >= 0).all()
    baseline_error = (
        holdout.sub(daily_mean[daily_mean > 0], axis=0).abs().to_numpy().sum()
    )
    assert (
        forecast.forecast_lines - forecast.actual_lines
    ).abs().sum() <= 0.6 * baseline_error


def test_holdout_days_do_not_leak_into_forecast(spark):
    def run_forecast(holdout_size: int) -> list[tuple]:
        holdout = [
            line(n, landed="2024-01-30", bus_dt="30-01-2024")
            for n in range(holdout_size)
        ]
        lines_df = make_lines_df(spark, line(-1), *holdout)
        return collect_rows(forecast_volume(lines_df), "bus_dt", "forecast_lines")

    low_volume_forecast = run_forecast(1)
    assert len(low_volume_forecast) == 14 and low_volume_forecast == run_forecast(50)


def test_per_client_outliers_rank_first(spark):
    rng = Random(0)

    def make_inquiry(n: int, client: str, amount: int, **overrides) -> dict:
        defaults = {
            "inqr_id": f"IQ{n}",
            "inqr_amt": str(int(amount * rng.uniform(0.9, 1.1))),
        }
        return line(n, client_id=client, **(defaults | overrides))

    lines = [
        make_inquiry(n, *(("small", 100) if n % 2 else ("large", 100_000)))
        for n in range(200)
    ]
    lines += [
        make_inquiry(201, "small", 100_000, inqr_id="amount"),
        make_inquiry(
            202, "small", 100, inqr_id="turnaround", frst_rslv_dt="01-06-2024"
        ),
        make_inquiry(203, "large", 100_000, inqr_id="reopenings", ropn_cn="9"),
        make_inquiry(
            204, "large", 100_000, inqr_id="owner", case_own_nm="Someone Else"
        ),
        line(205, **dict.fromkeys(schemas.FEED_FIELDS) | {"inqr_id": "blank"}),
    ]
    ranked_df = rank_anomalies(make_lines_df(spark, *lines))
    ranks, inquiry_ids, reasons = zip(
        *collect_rows(ranked_df, "rank_no", "inqr_id", "main_reason")
    )
    assert ranks == tuple(range(1, len(lines) + 1))
    assert inquiry_ids[:4] == reasons[:4]
    assert inquiry_ids[-1] == "blank"


def test_all_inquiries_are_ranked_including_edge_cases(crowded, awkward_dir):
    ranked = to_indexed_pandas(
        queries.unusual_inquiries(crowded, awkward_dir), "rank_no"
    )
    inquiry_ids = [
        row["inqr_id"] for row in query_duckdb(awkward_dir, "FROM inquiries")
    ]
    assert sorted(ranked.inqr_id) == sorted(inquiry_ids)
    assert np.isfinite(ranked.score).all() and ranked.score.is_monotonic_decreasing
