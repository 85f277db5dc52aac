"""Test that large partitions are rewritten without a shuffle and remain recoverable."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, LongType

from feedmart import schemas
from feedmart.plans.maintenance import compact, files_per_day
from feedmart.sinks.tables import DayTable
from tests.comparing import collect_rows
from tests.faults import stopped_at
from tests.rows import make_df
from tests.shuffles import measure_shuffle_bytes

SCHEMA = schemas.struct(bus_dt=DateType(), n=LongType())
PARTITION_ROW_COUNTS = {
    None: 3,
    date(2024, 1, 4): 3,
    date(2024, 1, 5): 10_000,
    date(2024, 1, 6): 10_000,
}
EXISTING_ROWS = [
    (day, n) for day, size in PARTITION_ROW_COUNTS.items() for n in range(size)
]


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    table = DayTable(spark, str(tmp_path / "by day [1]"), SCHEMA)
    for batch in (EXISTING_ROWS[::2], EXISTING_ROWS[1::2]):
        table.append(make_df(spark, batch, SCHEMA))
    return table


def add_ten(rows):
    return rows.withColumn("n", col("n") + 10)


def test_large_partitions_are_compacted_in_parallel_without_shuffle(spark, table):
    shuffle_bytes = measure_shuffle_bytes(spark, lambda: compact(table))
    assert collect_rows(table.read(), *SCHEMA.names) == EXISTING_ROWS
    assert collect_rows(files_per_day(table), "bus_dt", "files") == [
        (day, 1) for day in PARTITION_ROW_COUNTS
    ]
    assert shuffle_bytes < len(EXISTING_ROWS)
    large_files = [
        file
        for file in table.read().inputFiles()
        if "day=05" in file or "day=06" in file
    ]
    assert len({file.rpartition("/part-")[2][:5] for file in large_files}) == 2


def test_rewrite_can_empty_large_partition(table):
    deleted_day = date(2024, 1, 5)
    table.rewrite_days(
        list(PARTITION_ROW_COUNTS)[2:],
        lambda rows: rows.filter(col("bus_dt") != deleted_day),
    )
    assert collect_rows(table.read(), *SCHEMA.names) == [
        row for row in EXISTING_ROWS if row[0] != deleted_day
    ]


def test_rewrite_interrupted_between_small_and_large_partitions_is_applied_once(
    spark, table
):
    with stopped_at(DayTable, "_replace", after=True):
        table.rewrite_days(list(PARTITION_ROW_COUNTS), add_ten)
    restarted = DayTable(spark, table.path, SCHEMA)
    for _ in range(2):
        restarted.recover()
    assert collect_rows(restarted.read(), *SCHEMA.names) == [
        (day, n + 10) for day, n in EXISTING_ROWS
    ]
