"""Tests for loads triggered by landing folder syncs and storage notifications."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest

from feedmart import schemas
from feedmart.arrivals.folder_sync import FolderSync
from feedmart.arrivals.site import Bucket, Site
from feedmart.plans.lake import Lake
from feedmart.sinks.catalog import CatalogTable
from feedmart.workspace import unique_name
from tests.comparing import collect_rows
from tests.faults import stopped_at
from tests.rows import (
    BUCKET,
    HEADER,
    at,
    make_df,
    make_message,
    record,
    warehouse_text,
    write_csv,
    write_feed,
)

TOP_LIST = "opt2/small/clients_top.csv"


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing é"


@pytest.fixture
def site(spark, landing, tmp_path) -> Site:
    return Site(
        spark, Bucket(BUCKET, str(landing)), str(tmp_path / "site"), unique_name("test")
    )


def send_notification(site: Site, hour: int, *keys: str) -> None:
    records = (record(f"2024-01-05T{hour:02d}:00:00Z", key) for key in keys)
    site.serve(
        make_df(site.spark, [make_message(hour, *records)], schemas.NOTIFICATIONS)
    )


def get_request_statuses(site: Site) -> list[tuple]:
    columns = ("object_key", "event_time", "status", "accepted_lines", "rejected_lines")
    return [
        (key, *outcome) for key, _, *outcome in collect_rows(site.requests(), *columns)
    ]


def test_files_are_tracked_by_object_key_and_reloaded_when_overwritten(
    spark, landing, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    folder_sync = FolderSync(lake, str(landing))
    first, second, third = (
        landing / f"opt2/large/{day}/feed [1]+%.csv" for day in "567"
    )
    for path in (first, second, third):
        write_feed(path, {"bus_dt": f"0{path.parent.name}-01-2024"})
    write_csv(landing / TOP_LIST, ["id", "flag"], [("007", "N")])
    folder_sync.sync()
    assert lake.fact_detail.read().count() == 3

    os.utime(write_feed(first, {"inqr_amt": "999"}), (0, 1))
    write_feed(third)
    write_csv(landing / TOP_LIST, ["id", "flag"], [("007", "Y")])
    with stopped_at(Lake, "load_summary"):
        folder_sync.sync()
    folder_sync.sync()
    detail_rows = collect_rows(lake.fact_detail.read(), "inqr_amt", "top_client_ind")
    assert detail_rows == [(100, "N"), (999, "Y")]
    assert collect_rows(lake.fact_summ.read(), "day", "total_value") == [
        ("05", 999),
        ("06", 100),
    ]

    existing_files = set(lake.fact_detail.read().inputFiles())
    folder_sync.sync()
    assert set(lake.fact_detail.read().inputFiles()) == existing_files
    manifest_rows = collect_rows(
        folder_sync.manifest(), "object_key", "loads", "stored_rows"
    )
    assert [row[1:] for row in manifest_rows] == [(2, 1), (1, 1), (2, 0), (2, 1)]


def test_loads_only_notified_files_regardless_of_event_order(spark, site, landing):
    write_feed(landing / "opt2/large/a.csv", {})
    write_feed(landing / "opt2/large/b.csv", {"bus_dt": "06-01-2024"}, {"bus_dt": None})
    write_feed(landing / "opt2/large/never announced.csv", {})
    write_csv(landing / TOP_LIST, ["id", "flag"], [("007", "Y")])
    for name in ("clients_all", "clients_v2"):
        write_csv(landing / f"opt2/small/{name}.csv", ["id", "name"], [("007", name)])

    invalid_keys = ["opt2/large/", "opt2/large/../large/a.csv", "opt2/large/gone.csv"]
    send_notification(site, 7, "opt2/large/a.csv", "notes.txt", *invalid_keys)
    send_notification(
        site, 8, "opt2/large/b.csv", TOP_LIST, "opt2/small/clients_v2.csv"
    )
    send_notification(site, 7, "opt2/large/a.csv", "opt2/small/clients_all.csv")

    detail_df = spark.table(f"{site.lake_database}.fact_detail")
    assert collect_rows(detail_df, "day", "top_client_ind") == [
        (None, "Y"),
        ("05", None),
        ("06", "Y"),
    ]
    assert collect_rows(site.lake.dim_clients.read()) == [("007", "clients_v2")]
    assert get_request_statuses(site) == [
        (invalid_keys[0], "missing", 0, 0),
        (invalid_keys[1], "missing", 0, 0),
        ("opt2/large/a.csv", "loaded", 1, 0),
        ("opt2/large/b.csv", "loaded", 2, 0),
        (invalid_keys[2], "missing", 0, 0),
        ("opt2/small/clients_all.csv", "superseded", 0, 0),
        (TOP_LIST, "loaded", 1, 0),
        ("opt2/small/clients_v2.csv", "loaded", 1, 0),
    ]


def test_failed_file_does_not_block_others_and_is_retried(site, landing):
    write_feed(landing / "opt2/large/a.csv", {})
    # Simulate corruption: the file has a .gz extension but is not compressed.
    corrupt_path = Path(write_feed(landing / "opt2/large/b.csv.gz", {}))
    send_notification(site, 7, "opt2/large/a.csv", "opt2/large/b.csv.gz")
    assert [row[1] for row in get_request_statuses(site)] == ["loaded", "failed"]
    assert site.lake.fact_detail.read().count() == 1

    corrupt_path.write_bytes(gzip.compress(corrupt_path.read_bytes()))
    send_notification(site, 8)
    assert [row[1] for row in get_request_statuses(site)] == ["loaded", "loaded"]


def test_new_file_version_replaces_warehouse_rows_after_interrupted_load(site, landing):
    def write_landing_file(name: str, *lines: str) -> str:
        (landing / "opt3/large").mkdir(parents=True, exist_ok=True)
        (landing / "opt3/large" / name).write_text("\n".join([HEADER, *lines]))
        return f"opt3/large/{name}"

    default_line = warehouse_text()
    undated_line = warehouse_text(bus_dt="")
    send_notification(
        site,
        7,
        write_landing_file("a.csv", default_line, undated_line, "old reject"),
        write_landing_file("b.csv", default_line, "stays"),
    )
    updated_key = write_landing_file("a.csv", warehouse_text(inqr_amt="1"))
    with stopped_at(CatalogTable, "_replace"):
        send_notification(site, 9, updated_key)
    send_notification(site, 9, updated_key)
    send_notification(site, 8, updated_key)

    assert collect_rows(site.warehouse.read("fact_detail"), "inqr_amt") == [
        (1,),
        (100,),
    ]
    assert collect_rows(site.warehouse.read("fact_summ"), "total_value") == [(101,)]
    assert collect_rows(site.warehouse.read("rejected_lines"), "line_text") == [
        ("stays",)
    ]
    assert get_request_statuses(site) == [
        *[(updated_key, "superseded", 0, 0)] * 2,
        (updated_key, "loaded", 1, 0),
        ("opt3/large/b.csv", "loaded", 1, 1),
    ]
