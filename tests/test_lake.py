"""Test lake loads end to end, from CSV files to published tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import format_string, raise_error, spark_partition_id

from feedmart import schemas
from feedmart.plans.lake import FeedFormat, Lake
from feedmart.session import temporary_settings
from feedmart.sinks.tables import DayTable
from tests.comparing import collect_rows
from tests.rows import write_csv, write_feed

FIFTH, SIXTH = date(2024, 1, 5), date(2024, 1, 6)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    top_clients = [("007", "Y"), ("008", "N"), ("008", "Y")]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.load_dimension(
        "dim_clients_top",
        write_csv(tmp_path / "top.csv", schemas.DIM_CLIENTS_TOP.names, top_clients),
    )
    return lake


def test_summary_matches_hand_computed_values(lake, tmp_path):
    feed_path = write_feed(
        tmp_path / "feed.csv",
        {},
        {"frst_rslv_dt": "29-12-2023", "inqr_id": None},
        {"last_ropned_dt": None, "inqr_amt": "12.7"},
        {"client_id": "008"},
        {
            "client_id": None,
            "bus_dt": "31-02-2024",
            "last_ropned_dt": None,
            "inqr_amt": None,
        },
    )
    for _ in range(2):
        lake.load_facts(feed_path)
    assert collect_rows(lake.fact_summ.read()) == [
        (None, None, None, None, None, 1, None, None, None),
        (FIFTH, "007", 1, 0.5, 200, 2, "2024", "01", "05"),
        (FIFTH, "008", 6, 3.0, 200, 2, "2024", "01", "05"),
    ]
    assert not list(Path(lake.root).rglob("_*"))


@pytest.mark.parametrize(
    "mode, counts",
    [
        ("replace_all", [(SIXTH, 1)]),
        ("replace_days", [(FIFTH, 1), (SIXTH, 1)]),
        ("replace_files", [(FIFTH, 1), (SIXTH, 2)]),
        ("append", [(FIFTH, 1), (SIXTH, 2)]),
    ],
)
def test_second_load_respects_write_mode(lake, tmp_path, mode, counts):
    lake.load_facts(write_feed(tmp_path / "a.csv", {}, {"bus_dt": "06-01-2024"}))
    lake.load_facts(write_feed(tmp_path / "b.csv", {"bus_dt": "06-01-2024"}), mode)
    assert collect_rows(lake.fact_summ.read(), "bus_dt", "rslv_cnt") == counts


def test_redelivered_empty_file_deletes_its_previous_rows(lake, tmp_path):
    (landing_dir := tmp_path / "landing area").mkdir()
    write_feed(landing_dir / "a.csv", {}, {"bus_dt": "06-01-2024"})
    write_feed(landing_dir / "b.csv", {})
    lake.load_facts(str(landing_dir), "replace_files")
    write_feed(landing_dir / "a.csv")
    for _ in range(2):
        lake.load_facts(str(landing_dir), "replace_files")
        assert collect_rows(lake.fact_summ.read(), "bus_dt", "rslv_cnt") == [(FIFTH, 1)]
        assert lake.fact_detail.read().count() == 1


def test_root_path_can_contain_glob_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake[eu]{1}"))
    dimension_path = write_csv(
        tmp_path / "top.csv", schemas.DIM_CLIENTS_TOP.names, [("007", "Y")]
    )
    lake.load_dimension("dim_clients_top", dimension_path)
    for name in ("a.csv", "b.csv", "b.csv"):
        lake.load_facts(write_feed(tmp_path / name, {}), "replace_files")
    lake.compact()
    assert collect_rows(lake.fact_summ.read_days([FIFTH]), "bus_dt", "rslv_cnt") == [
        (FIFTH, 2)
    ]


def test_duplicate_client_id_policies_prevent_join_fan_out(lake, tmp_path):
    feed_path = write_feed(
        tmp_path / "feed.csv", {"client_id": "008"}, {"client_id": "8"}
    )
    Lake(lake.spark, lake.root, repeated_ids="greatest").load_detail(feed_path)
    flags = collect_rows(lake.fact_detail.read(), "client_id", "top_client_ind")
    assert flags == [("008", "Y"), ("8", None)]
    with pytest.raises(ValueError, match="'008' is on the top list more than once"):
        Lake(lake.spark, lake.root, repeated_ids="fail").load_detail(feed_path)


def test_late_arriving_row_does_not_overwrite_its_partition(lake, tmp_path):
    jan_6_row = {"bus_dt": "06-01-2024"}
    lake.load_facts(write_feed(tmp_path / "a.csv", {}, {}, {}, jan_6_row))
    lake.load_facts(
        write_feed(tmp_path / "b.csv", jan_6_row, jan_6_row, {}), "replace_days"
    )
    assert collect_rows(lake.fact_summ.read(), "bus_dt", "rslv_cnt") == [
        (FIFTH, 3),
        (SIXTH, 2),
    ]
    assert collect_rows(lake.restating.set_aside.read(), "bus_dt") == [("05-01-2024",)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failed_load_preserves_published_facts(spark, lake, tmp_path, adaptive):
    strict_lake = Lake(spark, lake.root, FeedFormat(strict=True))
    strict_lake.load_facts(write_feed(tmp_path / "good.csv", {}))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        for field in ("bus_dt", "inqr_amt"):
            with pytest.raises(Exception, match=f"unreadable {field}"):
                strict_lake.load_facts(
                    write_feed(tmp_path / "bad.csv", {field: "06/01/2024"})
                )
    for table in (lake.fact_detail, lake.fact_summ):
        assert collect_rows(table.read(), "bus_dt") == [(FIFTH,)]


@pytest.mark.parametrize("fact", ["fact_detail", "fact_summ"])
def test_write_task_failure_preserves_published_fact(lake, tmp_path, fact):
    def fail_after_shuffle(df):
        failure = raise_error(
            format_string("disk full in task %s", spark_partition_id())
        )
        return DayTable._arrange(table, df).withColumn(
            "client_id", failure.cast("string")
        )

    table = lake.tables[fact]
    lake.load_facts(write_feed(tmp_path / "a.csv", {}))
    with mock.patch.object(table, "_arrange", fail_after_shuffle):
        with pytest.raises(Exception, match="disk full"):
            lake.load_facts(write_feed(tmp_path / "b.csv", {"bus_dt": "06-01-2024"}))
    assert collect_rows(table.read(), "bus_dt") == [(FIFTH,)]


def test_failed_load_preserves_published_dimension(spark, lake, tmp_path):
    validating_lake = Lake(spark, lake.root, FeedFormat(check_header=True))
    swapped_path = write_csv(
        tmp_path / "swapped.csv", ["top_client_ind", "client_id"], [("Y", "009")]
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        validating_lake.load_dimension("dim_clients_top", swapped_path)
    assert lake.dim_clients_top.read().count() == 3


def test_load_facts_requires_top_clients_and_valid_write_mode(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    feed_path = write_feed(tmp_path / "feed.csv", {})
    with pytest.raises(FileNotFoundError, match="top clients"):
        lake.load_facts(feed_path)
    with pytest.raises(ValueError, match="write mode"):
        lake.load_facts(feed_path, "merge")
