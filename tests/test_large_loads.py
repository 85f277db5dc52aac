"""Test that rows for a large file's main business date are written without a shuffle."""

from __future__ import annotations

from datetime import date

from feedmart.plans.lake import Lake
from feedmart.plans.maintenance import files_per_day
from feedmart.sources.landed_files import LandedFile
from tests.comparing import collect_rows
from tests.rows import write_feed
from tests.shuffles import measure_shuffle_bytes


def test_large_file_load_shuffles_only_late_arriving_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    files = []
    for day in (5, 6):
        lines = [
            {"bus_dt": f"0{day}-01-2024", "inqr_id": f"IQ{n}"} for n in range(10_000)
        ]
        lines += [{"bus_dt": "04-01-2024"}, {"bus_dt": None}]
        files.append(
            LandedFile(write_feed(tmp_path / f"{day}.csv", *lines), f"{day}.csv", day)
        )
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: lake.load_files(files))
    days = [None, *(date(2024, 1, day) for day in (4, 5, 6))]
    expected_counts = list(zip(days, (2, 2, 10_000, 10_000)))
    assert collect_rows(lake.fact_summ.read(), "bus_dt", "rslv_cnt") == expected_counts
    assert collect_rows(files_per_day(lake.fact_detail), "bus_dt", "files") == [
        (day, 1) for day in days
    ]
    assert shuffle_bytes < 2 * 20_000
