"""Test data quality checks whose expected results cannot be fully expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from feedmart.quality import queries
from feedmart.quality.inspection import repeatable_sample
from feedmart.quality.quarantine import ValidatedFeed
from feedmart.sources.raw import read_table
from tests.comparing import query_duckdb, collect_rows
from tests.rows import line, make_lines_df, write_feed, write_raw_tables


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    feed = ValidatedFeed(spark, str(tmp_path / "screened"))
    lines_df = make_lines_df(
        spark, line(1, inqr_amt=" +5"), line(2, bus_dt="soon", ropn_cn="32768")
    )
    feed.screen(lines_df)
    assert collect_rows(feed.accepted(), "line_id", "inqr_amt") == [(1, 5)]
    assert collect_rows(
        feed.bad_values(), "line_id", "column_name", "raw_value", "reason"
    ) == [
        (2, "bus_dt", "soon", "bad_date"),
        (2, "ropn_cn", "32768", "out_of_range"),
    ]


def test_strict_validation_raises_and_preserves_existing_data(spark, tmp_path):
    feed = ValidatedFeed(spark, str(tmp_path / "screened"))
    feed.screen(make_lines_df(spark, line(1)), strict=True)
    with pytest.raises(
        ValueError, match=r"line 2 has a bad value \(bad_integer: inqr_amt\)"
    ):
        feed.screen(make_lines_df(spark, line(2, inqr_amt="12.7")), strict=True)
    assert collect_rows(feed.accepted(), "line_id") == [(1,)]


def test_manifest_describes_every_delivery(spark, awkward_dir):
    expected = query_duckdb(
        awkward_dir,
        """
        SELECT
            feed_file,
            landed_at,
            string_split(feed_file, '/')[-1] AS file_name,
            row_number() OVER (PARTITION BY feed_file ORDER BY landed_at) AS version_no,
            count(*) AS line_count,
            min(bus_dt) AS first_bus_dt,
            max(bus_dt) AS last_bus_dt,
            count(DISTINCT bus_dt) AS bus_days,
            count(*) FILTER (bus_dt < landed_on) AS late_lines
        FROM detail
        GROUP BY feed_file, landed_at
        """,
    )
    actual = (
        queries.feed_file_manifest(spark, awkward_dir)
        .drop("file_size")
        .toArrow()
        .to_pylist()
    )
    assert Counter(tuple(row.items()) for row in actual) == Counter(
        tuple(row.items()) for row in expected
    )


def test_manifest_file_size_matches_delivery_written_as_single_csv(spark, tmp_path):
    row_overrides = [{}, {"case_own_nm": 'Émile, "Desk"', "inqr_id": None}]
    lines = [line(n, **overrides) for n, overrides in enumerate(row_overrides)]
    expected_size = Path(write_feed(tmp_path / "a.csv", *row_overrides)).stat().st_size
    manifest_df = queries.feed_file_manifest(
        spark, write_raw_tables(tmp_path, investigations=lines)
    )
    assert collect_rows(manifest_df, "file_size") == [(expected_size,)]


def test_sample_is_uniform_subset_of_source_rows(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    sample_df = queries.detail_random_sample(spark, data_dir)
    sample_rows = sample_df.collect()
    source_rows = (
        read_table(spark, data_dir, "investigations")
        .select(*sample_df.columns)
        .collect()
    )
    assert len(set(sample_rows)) == len(sample_rows) and set(sample_rows) <= set(
        source_rows
    )

    sample_counts = Counter(row.client_id for row in sample_rows) + Counter(
        everyone=len(sample_rows)
    )
    source_counts = Counter(row.client_id for row in source_rows) + Counter(
        everyone=len(source_rows)
    )
    for client, count in source_counts.items():
        if count >= 1000:
            assert abs(sample_counts[client] - 0.05 * count) < 4 * math.sqrt(
                0.05 * 0.95 * count
            )


def test_sample_depends_on_seed_but_not_partitioning_or_row_order(spark):
    df = spark.range(2000)
    shuffled_df = df.repartition(3).sortWithinPartitions(desc("id"))
    sample_rows = collect_rows(repeatable_sample(df, "id", 0.05, seed=42))
    assert (
        collect_rows(repeatable_sample(shuffled_df, "id", 0.05, seed=42)) == sample_rows
    )
    assert collect_rows(repeatable_sample(df, "id", 0.05, seed=43)) != sample_rows
