"""Tests for write modes and crash recovery of Parquet and catalog tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType

from feedmart import schemas, storage
from feedmart.session import temporary_settings
from feedmart.sinks.catalog import Database
from feedmart.sinks.tables import DayTable, ParquetTable
from feedmart.workspace import unique_name
from tests.comparing import collect_rows
from tests.faults import stopped_at
from tests.rows import make_df

SCHEMA = schemas.struct(bus_dt=DateType(), n=LongType())
EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
JUNE = date(2024, 6, 1)
EXISTING_ROWS = [(None, 0), (EVE, 1), (NEW_YEAR, 2), (JUNE, 3)]


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    table = DayTable(spark, str(tmp_path / "by day"), SCHEMA)
    table.overwrite(make_df(spark, EXISTING_ROWS, SCHEMA))
    return table


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, unique_name("test"), str(tmp_path / "database"))


def content(table: ParquetTable) -> list[tuple]:
    return collect_rows(table.read(), *SCHEMA.names)


def add_ten(rows):
    return rows.withColumn("n", col("n") + 10)


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "absent"), SCHEMA)
    assert content(table) == table.read_days([EVE]).collect() == []


def test_overwrite_drops_other_partitions_even_in_dynamic_mode(spark, table):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(make_df(spark, [(EVE, 9)], SCHEMA))
    assert content(table) == [(EVE, 9)]


def test_replace_days_clears_target_partitions_without_new_rows_and_keeps_others(
    spark, table
):
    table.replace_days(make_df(spark, [(EVE, 9)], SCHEMA), [EVE, NEW_YEAR, None])
    assert content(table) == [(EVE, 9), (JUNE, 3)]


def test_rewrite_days_keeps_zero_padded_partitions_and_leaves_no_marker_files(table):
    table.rewrite_days([JUNE, None], add_ten)
    assert content(table) == [(None, 10), (EVE, 1), (NEW_YEAR, 2), (JUNE, 13)]
    month_dirs = Path(table.path, "year=2024").iterdir()
    assert sorted(month_dir.name for month_dir in month_dirs) == [
        "month=01",
        "month=06",
    ]
    assert not list(Path(table.path).rglob("_*"))
    assert list(Path(table.path).parent.iterdir()) == [Path(table.path)]


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark, tmp_path):
    schema = schemas.struct(SCHEMA, value=LongType())
    table = DayTable(spark, str(tmp_path / "table"), schema)
    table.upsert(make_df(spark, [(EVE, 1, 0), (EVE, 2, 0)], schema), ["n"])
    table.upsert(make_df(spark, [(EVE, 2, 5), (JUNE, 3, 5)], schema), ["n"])
    assert collect_rows(table.read(), "n", "value") == [(1, 0), (2, 5), (3, 5)]


def test_reads_prune_partitions_outside_requested_dates(table):
    # Corrupt the out-of-range partitions so that any read of them fails.
    for file in Path(table.path).rglob("*.parquet"):
        if "day=31" not in file.parts and "month=01" not in file.parts:
            file.write_bytes(b"not Parquet")
    assert collect_rows(table.read_range(EVE, date(2024, 5, 31))) == [
        (EVE, 1, "2023", "12", "31"),
        (NEW_YEAR, 2, "2024", "01", "01"),
    ]
    assert collect_rows(table.read_days([EVE, date(2024, 6, 2)]), "n") == [(1,)]


def test_rewrite_interrupted_during_staging_leaves_table_unchanged(table):
    with stopped_at(storage, "write_text"):
        table.rewrite_days([EVE], add_ten)
    table.recover()
    assert content(table) == EXISTING_ROWS


def test_rewrite_interrupted_during_publish_is_applied_exactly_once(spark, table):
    with stopped_at(DayTable, "_replace"):
        table.rewrite_days([EVE, JUNE], add_ten)
    # Simulate the worst-case crash: a partition's old files are deleted but not yet replaced.
    for file in Path(table.path, "year=2023").rglob("*.parquet"):
        file.unlink()

    reopened_table = DayTable(spark, table.path, SCHEMA)
    reopened_table.append(make_df(spark, [(EVE, 4)], SCHEMA))
    reopened_table.recover()
    assert content(reopened_table) == [
        (None, 0),
        (EVE, 4),
        (EVE, 11),
        (NEW_YEAR, 2),
        (JUNE, 13),
    ]


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    numbers_df = spark.range(100, numPartitions=2)
    table = ParquetTable(spark, str(tmp_path / "table"), numbers_df.schema.toNullable())
    table.append(numbers_df.mapInArrow(fail_once, numbers_df.schema))
    assert collect_rows(table.read()) == collect_rows(numbers_df)


def test_reregistering_syncs_added_and_dropped_partitions(spark, table, database):
    database.register("facts", table)
    assert collect_rows(database.read("facts"), *SCHEMA.names) == EXISTING_ROWS
    table.overwrite(make_df(spark, [(EVE, 1), (date(2024, 2, 3), 4)], SCHEMA))
    for _ in range(2):
        database.register("facts", table)
    assert collect_rows(database.read("facts"), "n", "month") == [(1, "12"), (4, "02")]
    assert spark.sql(f"SHOW PARTITIONS {database.qualified('facts')}").count() == 2


def test_database_name_cannot_be_reused_for_another_location(spark, tmp_path):
    name = unique_name("test")
    for location in (f"{tmp_path}/one é", f"file:{tmp_path}/one é/"):
        Database(spark, name, location)
    with pytest.raises(ValueError, match="belongs to the mart at"):
        Database(spark, name, f"{tmp_path}/another")


def test_truncate_preserves_table_definition(spark, database):
    def append_row(flag: str) -> None:
        reordered_df = make_df(
            spark, [(flag, "007")], "top_client_ind string, client_id string"
        )
        database.append("top", reordered_df)

    database.define("top", schemas.DIM_CLIENTS_TOP, widths=schemas.CLIENT_WIDTHS)
    append_row("N")
    database.truncate("top")
    append_row("Y")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        append_row("YES")
    assert collect_rows(database.read("top")) == [("007", "Y")]
