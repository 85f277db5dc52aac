"""Tests that streaming results are correct regardless of batching, restarts and late data."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmart.expected import expected_sql
from feedmart.plans.lake import Lake
from feedmart.session import BYTES_PER_BATCH, temporary_settings
from feedmart.sinks.tables import DayTable
from feedmart.sources.file_streams import stream_parquet
from feedmart.sources.raw import TABLES, read_table, stream_all_lists, stream_table
from feedmart.streaming import monitors, queries, transactions
from feedmart.streaming.arrival_mart import ArrivalMart
from feedmart.streaming.delivery_notices import match_notices
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.faults import stopped_at
from tests.rows import BUCKET, as_arrow, at, line, make_message, record


class LandingDirectory:
    """A Parquet directory that serves as the streaming source for one raw table."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.folder = folder / table
        self.schema = TABLES[table]
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), self.schema)

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        table = rows if isinstance(rows, pa.Table) else as_arrow(rows, self.schema)
        pq.write_table(table, self.folder / f"{len(os.listdir(self.folder))}.parquet")


def split_table_in_half(
    data_dir: str, table: str, *sort_columns: str
) -> tuple[pa.Table, pa.Table]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    if sort_columns:
        rows = rows.sort_by([(name, "ascending") for name in sort_columns])
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def run_and_replay_last_batch(job: Callable, root: Path):
    """Run ``job``, delete its last checkpoint commit, and rerun it to replay that batch."""
    job(str(root))
    commits_dir = root / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    return job(str(root))


def assert_matches_expected_sql(result_df, query, data_dir: str) -> None:
    assert_same_rows(result_df, run_sql(data_dir, expected_sql(query)))


@pytest.mark.parametrize(
    "job, query",
    [
        (monitors.deduplicate_events, queries.stream_event_dedup),
        (monitors.track_arrival_windows, queries.stream_arrival_windows),
        (monitors.track_silences, queries.stream_feed_silence),
    ],
)
def test_handles_out_of_order_notifications_and_batch_replay(
    spark, awkward_dir, tmp_path, job, query
):
    source = LandingDirectory(spark, tmp_path, "feed_events")
    root = tmp_path / "job"
    first_half, second_half = split_table_in_half(awkward_dir, "feed_events")
    source.deliver(first_half)
    job(source.stream, str(root))
    source.deliver(second_half)
    assert_matches_expected_sql(
        run_and_replay_last_batch(lambda path: job(source.stream, path), root),
        query,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "query", [queries.stream_daily_summary, queries.stream_inquiry_state]
)
def test_handles_split_delivery_and_batch_replay(spark, awkward_dir, tmp_path, query):
    source = LandingDirectory(spark, tmp_path, "investigations")
    root = tmp_path / "job"

    def run_job(path: str):
        if query is queries.stream_inquiry_state:
            return transactions.track_inquiries(source.stream, path)
        top_clients_df = read_table(spark, awkward_dir, "clients_top")
        return transactions.track_daily_totals(source.stream, top_clients_df, path)

    first_half, second_half = split_table_in_half(
        awkward_dir, "investigations", "landed_at", "line_id"
    )
    source.deliver(first_half)
    run_job(str(root))
    source.deliver(second_half)
    assert_matches_expected_sql(
        run_and_replay_last_batch(run_job, root), query, awkward_dir
    )


def test_match_notices_handles_either_stream_arriving_first(
    spark, awkward_dir, tmp_path
):
    line_source, message_source = (
        LandingDirectory(spark, tmp_path, name)
        for name in ("investigations", "feed_events")
    )
    root = tmp_path / "job"

    def run_job(path: str):
        return match_notices(line_source.stream, message_source.stream, path, BUCKET)

    early_lines, late_lines = split_table_in_half(awkward_dir, "investigations")
    line_source.deliver(early_lines)
    assert {
        notice_count for (notice_count,) in collect_rows(run_job(str(root)), "notices")
    } == {0}
    message_source.deliver(pq.read_table(f"{awkward_dir}/feed_events.parquet"))
    run_job(str(root))
    line_source.deliver(late_lines)
    assert_matches_expected_sql(
        run_and_replay_last_batch(run_job, root),
        queries.stream_delivery_notices,
        awkward_dir,
    )


def test_notice_matches_delivery_across_week_boundary(spark, tmp_path):
    line_source, message_source = (
        LandingDirectory(spark, tmp_path, name)
        for name in ("investigations", "feed_events")
    )
    job_args = (
        line_source.stream,
        message_source.stream,
        str(tmp_path / "job"),
        BUCKET,
    )
    line_source.deliver(
        [line(1, landed="2024-01-07 23:45"), line(2, landed="2024-01-08 00:10")]
    )
    match_notices(*job_args)
    message_source.deliver(
        [make_message(1, record(key="a.csv"), received="2024-01-08 00:30")]
    )
    assert collect_rows(match_notices(*job_args), "notices") == [(1,), (1,)]


def test_late_notifications_shorten_then_close_feed_gap(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "feed_events")

    def ingest_and_collect_gaps(*event_times: str) -> list[tuple]:
        source.deliver(
            [
                make_message(
                    1, *(record(f"2024-01-{time}:00:00Z") for time in event_times)
                )
            ]
        )
        return collect_rows(
            monitors.track_silences(source.stream, str(tmp_path / "job")),
            "silent_hours",
        )

    assert ingest_and_collect_gaps("01T00", "02T06") == [(30.0,)]
    assert ingest_and_collect_gaps("01T14") == [(16.0,)]
    assert ingest_and_collect_gaps("01T20") == []


def test_mart_matches_expected_when_deliveries_and_client_lists_span_batches(
    spark, awkward_dir, tmp_path
):
    for name in ("investigations", "clients_top", "clients_top_deliveries"):
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
        table_dir = tmp_path / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(rows[part::2], table_dir / f"{part}.parquet")
    mart = ArrivalMart(Lake(spark, str(tmp_path / "lake")))
    with temporary_settings(spark, {BYTES_PER_BATCH: "1"}):
        line_stream = stream_table(spark, str(tmp_path), "investigations")
        client_list_stream = stream_all_lists(spark, str(tmp_path), "clients_top")
    run_and_replay_last_batch(
        lambda _: mart.catch_up(line_stream, client_list_stream), tmp_path / "lake"
    )
    assert collect_rows(mart.audit.read().select("batch_id").distinct()) == [(0,), (1,)]
    summary_df = mart.lake.fact_summ.read().drop("year", "month", "day")
    assert_matches_expected_sql(summary_df, queries.mart_on_arrival, awkward_dir)


def test_inquiry_state_matches_expected_at_minimum_batch_size(spark, awkward_dir):
    settings = {
        BYTES_PER_BATCH: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        changes_df = queries.stream_inquiry_state(spark, awkward_dir)
    assert any("batch_id=7" in file for file in changes_df.inputFiles())
    assert_matches_expected_sql(changes_df, queries.stream_inquiry_state, awkward_dir)


def test_track_inquiries_compacts_state_and_rejects_out_of_order_line(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "investigations")
    root = tmp_path / "job"

    def run_job(path: str):
        return transactions.track_inquiries(source.stream, path, compact_every=2)

    for line_id in (1, 2, 4):
        source.deliver([line(line_id, ropn_cn=str(line_id))])
        changes = collect_rows(
            run_and_replay_last_batch(run_job, root), "line_id", "change_type"
        )
    assert changes == [(1, "new"), (1, "resolved"), (2, "reopened"), (4, "reopened")]
    assert collect_rows(spark.read.parquet(str(root / "last_seen")), "line_id") == [
        (2,),
        (4,),
    ]

    source.deliver([line(3)])
    with pytest.raises(Exception, match="line 3 of inquiry 'IQ1' is out of order"):
        run_job(str(root))
    assert spark.read.parquet(str(root / "changes")).count() == len(changes)


def test_mart_handles_crash_resent_file_and_late_client_list(spark, tmp_path):
    line_source = LandingDirectory(spark, tmp_path, "investigations")
    client_list_source = LandingDirectory(spark, tmp_path, "clients_top_deliveries")
    lake = Lake(spark, str(tmp_path / "lake"))
    mart = ArrivalMart(lake)

    def catch_up() -> list[tuple]:
        mart.catch_up(line_source.stream, client_list_source.stream)
        return collect_rows(
            lake.fact_detail.read(), "feed_file", "day", "top_client_ind"
        )

    client_list_source.deliver([("007", flag, at("2024-01-01")) for flag in "NY"])
    line_source.deliver([line(1), line(2, "b.csv", "2024-01-06", bus_dt="06-01-2024")])
    line_source.deliver([line(3, "c.csv", "2024-03-01", bus_dt="07-01-2024")])
    assert len(catch_up()) == 6

    client_list_source.deliver([("007", "y", at("2024-01-06"))])
    line_source.deliver([line(4, "b.csv", "2024-01-08")])
    with stopped_at(DayTable, "replace_days"):
        catch_up()
    assert collect_rows(mart.audit.read().select("batch_id").distinct()) == [(0,)]

    assert catch_up() == [
        ("a.csv", "05", "N"),
        ("a.csv", "05", "Y"),
        ("b.csv", "05", "y"),
        ("c.csv", "07", "y"),
    ]
    assert collect_rows(lake.fact_summ.read(), "day", "rslv_cnt") == [
        ("05", 3),
        ("07", 1),
    ]
    assert collect_rows(lake.dim_clients_top.read()) == [("007", "y")]
    assert mart.audit.read().count() == 6
