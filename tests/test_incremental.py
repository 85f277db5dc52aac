"""Test incremental loads and mart maintenance for affected partitions and idempotency."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql.functions import col, lit

from feedmart import schemas
from feedmart.operators.facts import to_detail
from feedmart.plans.backfill import Backfill
from feedmart.plans.change_export import export_summary_changes
from feedmart.plans.incremental import CurrentInquiries
from feedmart.plans.lake import Lake
from feedmart.plans.maintenance import compact
from feedmart.plans.queries import fact_compaction
from feedmart.sinks.tables import DayTable
from tests.comparing import query_duckdb, collect_rows
from tests.faults import stopped_at
from tests.rows import make_df, line, make_lines_df

JAN_6 = "06-01-2024"


def list_table_files(table, partition_dir: str = "day=05") -> set[Path]:
    files = set(Path(table.path).rglob(f"{partition_dir}/*.parquet"))
    assert files
    return files


def read_line_ids(table) -> list[int]:
    return [line_id for (line_id,) in collect_rows(table.read(), "line_id")]


def test_append_writes_only_affected_partitions_and_is_restartable(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.load_lines(
        make_lines_df(spark, line(1), line(2, bus_dt=JAN_6)), "append", "first"
    )
    files_before = list_table_files(lake.fact_summ)

    late_df = make_lines_df(spark, line(3, bus_dt=JAN_6))
    with stopped_at(Lake, "load_summary"):
        lake.load_lines(late_df, "append", "late")
    assert lake.load_lines(late_df, "append", "late") == {date(2024, 1, 6)}
    assert collect_rows(lake.fact_summ.read(), "day", "rslv_cnt") == [
        ("05", 1),
        ("06", 2),
    ]
    assert list_table_files(lake.fact_summ) == files_before


def test_redelivered_file_removes_stale_rows_even_after_interruption(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    initial_df = make_lines_df(spark, line(1), line(2, bus_dt=None), line(3, "b.csv"))
    redelivered_df = make_lines_df(spark, line(4, landed="2024-01-06", bus_dt=JAN_6))
    lake.load_lines(initial_df, "replace_all")
    with stopped_at(DayTable, "rewrite_days", after=True):
        lake.load_lines(redelivered_df, "replace_files")
    for batch_df in (redelivered_df, redelivered_df, initial_df):
        lake.load_lines(batch_df, "replace_files")
        assert read_line_ids(lake.fact_detail) == [3, 4]
        assert collect_rows(lake.fact_summ.read(), "day", "rslv_cnt") == [
            ("05", 1),
            ("06", 1),
        ]


def test_restatement_overwrites_its_partition_and_quarantines_other_rows(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    initial_df = make_lines_df(spark, line(1), line(2, "b.csv", bus_dt=JAN_6))
    lake.load_lines(initial_df, "replace_days")
    files_before = list_table_files(lake.fact_detail)

    day_by_id = {3: JAN_6, 4: "05-01-2024", 5: None}
    restated_lines = [
        line(n, "c.csv", "2024-01-07", bus_dt=day) for n, day in day_by_id.items()
    ]
    for _ in range(2):
        lake.load_lines(make_lines_df(spark, *restated_lines), "replace_days")
    assert (
        read_line_ids(lake.fact_detail),
        read_line_ids(lake.restating.set_aside),
    ) == ([1, 3], [4, 5])
    assert list_table_files(lake.fact_detail) == files_before

    lake.load_lines(initial_df, "replace_days")
    assert read_line_ids(lake.fact_detail) == [1, 3]


def test_merge_keeps_latest_record_per_inquiry_regardless_of_load_order(
    spark, tmp_path
):
    batches = [
        make_lines_df(
            spark, line(1, bus_dt=None), line(2, inqr_id=None), line(3, inqr_id="IQ2")
        ),
        make_lines_df(spark, line(4, bus_dt=JAN_6)),
        make_lines_df(spark, line(5, landed="2024-02-01")),
    ]
    current = CurrentInquiries(spark, str(tmp_path))
    current.merge(batches[0])
    with stopped_at(DayTable, "rewrite_days", after=True):
        current.merge(batches[1])
    for index in (1, 2, 0):
        current.merge(batches[index])
    assert (read_line_ids(current.table), read_line_ids(current.set_aside)) == (
        [3, 4],
        [2],
    )


def test_large_merge_does_not_shuffle_existing_inquiries(crowded, tmp_path, capsys):
    current = CurrentInquiries(crowded, str(tmp_path))
    current.merge(make_lines_df(crowded, line(1)))
    current.earlier_reports(
        to_detail(make_lines_df(crowded, line(2), line(3)))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_daily_change_export_reflects_redelivered_files(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        line(1),
        line(2, client_id=None, inqr_amt=None),
        line(3, landed="2024-01-06 07:00", client_id="gone by the evening"),
        line(4, landed="2024-01-06 23:59:59"),
        line(5, "b.csv", "2024-01-07", last_ropned_dt=None),
        line(6, "b.csv", "2024-01-08", last_ropned_dt=None),
    )
    changes_df = export_summary_changes(
        to_detail(lines_df), str(tmp_path / "changes")
    ).read()
    assert collect_rows(changes_df.drop("bus_dt")) == [
        (date(2024, 1, 5), None, "insert", 3, 3.0, None, 1),
        (date(2024, 1, 5), "007", "insert", 3, 3.0, 100, 1),
        (date(2024, 1, 6), None, "delete", None, None, None, None),
        (date(2024, 1, 7), "007", "update", 3, 3.0, 200, 2),
    ]


def test_restarted_backfill_reprocesses_only_incomplete_month(spark, tmp_path):
    february_line = line(2, landed="2024-02-01", bus_dt=JAN_6)
    lines_df = make_lines_df(
        spark, line(1, landed="2024-01-31 23:59:59"), february_line
    )
    interrupted = Backfill(Lake(spark, str(tmp_path)))
    interrupted.run(lines_df.filter(col("line_id") == 1))
    completed_files = list_table_files(interrupted.lake.fact_detail)
    with stopped_at(Backfill, "write_summary"):
        interrupted.run(lines_df)
    assert collect_rows(interrupted.report(), "status", "rslv_cnt") == [
        ("processed", 1),
        ("started", 0),
    ]

    restarted = Backfill(Lake(spark, str(tmp_path)))
    restarted.run(lines_df)
    assert collect_rows(restarted.report()) == [
        (date(2024, 1, 1), "processed", 1, 1, 1, 100),
        (date(2024, 2, 1), "processed", 2, 1, 1, 100),
    ]
    assert list_table_files(restarted.lake.fact_detail) == completed_files


def test_top_client_flag_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    def make_top_clients_df(*rows):
        return make_df(spark, rows, schemas.DIM_CLIENTS_TOP)

    lines = [line(1), line(2, bus_dt=JAN_6), line(3, bus_dt=JAN_6, client_id="008")]
    detail_df = to_detail(make_lines_df(spark, *lines))
    lake = Lake(spark, str(tmp_path))
    lake.dim_clients_top.overwrite(make_top_clients_df(("007", "Y")))
    lake.load_lines(make_lines_df(spark, *lines), "replace_all")
    table = lake.fact_detail
    files_before = list_table_files(lake.fact_detail)

    lake.dim_clients_top.overwrite(
        make_top_clients_df(("007", "Y"), ("008", "N"), ("008", "Y"))
    )
    changes_df = lake.restamp()
    assert collect_rows(changes_df, "line_id", "old_ind", "new_ind") == [(3, None, "Y")]
    expected_df = detail_df.withColumn("top_client_ind", lit("Y"))
    assert collect_rows(table.read(), *expected_df.columns) == collect_rows(expected_df)
    assert list_table_files(table) == files_before


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir
):
    daily_stats = fact_compaction(spark, awkward_dir).toArrow().to_pylist()
    sql = "SELECT bus_dt, count(*) AS n, sum(inqr_amt)::bigint AS total FROM detail GROUP BY ALL"
    assert {
        row["bus_dt"]: (row["row_count"], row["total_value"]) for row in daily_stats
    } == {
        row["bus_dt"]: (row["n"], row["total"])
        for row in query_duckdb(awkward_dir, sql)
    }
    assert {row["files_after"] for row in daily_stats} == {1}
    assert max(row["files_before"] for row in daily_stats) == 3
