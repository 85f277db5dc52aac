"""Test that landing large files shuffles rows in compressed form without data loss."""

from __future__ import annotations

from pyspark.sql.functions import col, format_string, spark_partition_id

from feedmart import schemas
from feedmart.operators.gather import repartition_compressed
from feedmart.session import temporary_settings
from feedmart.sources.csv_feeds import read_csv
from feedmart.sources.replay import land_files
from tests.comparing import collect_rows
from tests.rows import make_df
from tests.shuffles import measure_shuffle_bytes, generate_varied_lines


def test_land_files_routes_rows_by_key_with_low_shuffle_volume(spark, tmp_path):
    lines_df = generate_varied_lines(spark, 20_000)
    key = format_string("%d.csv", col("line_id") % 2)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: land_files(lines_df, str(tmp_path), key)
    )
    for name in ("0.csv", "1.csv"):
        landed_df = read_csv(spark, str(tmp_path / name), schemas.FEED_TEXT)
        assert collect_rows(landed_df) == collect_rows(
            lines_df.filter(key == name), *schemas.FEED_FIELDS
        )
    assert shuffle_bytes < 16 * 20_000


def test_repartition_compressed_preserves_duplicates_nulls_and_empty_strings(spark):
    rows = [
        (key, text) for key in ("a", "é", None) for text in ("", None, ' "x", ')
    ] * 3
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        repartitioned_df = repartition_compressed(
            make_df(spark, rows, "key string, text string"), "key", buffer_bytes=1
        )
        actual = collect_rows(repartitioned_df.withColumn("task", spark_partition_id()))
    assert sorted((row[:2] for row in actual), key=repr) == sorted(rows, key=repr)
    assert len({(key, partition_id) for key, _, partition_id in actual}) == 3
