"""Helpers for measuring a job's shuffle size in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod

from tests.rows import line


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size in bytes of the shuffle files it leaves on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    job()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def generate_varied_lines(spark: SparkSession, count: int) -> DataFrame:
    """Generate one day of synthetic lines in four partitions, varying ids, amounts and owners."""
    default_columns = [lit(value).alias(name) for name, value in line(0).items()]
    varied_columns = {"line_id": col("id"), "inqr_id": format_string("IQ%d", "id")}
    for name, cardinality in {
        "client_id": count // 4,
        "inqr_amt": 9999,
        "case_own_nm": 50,
    }.items():
        varied_columns[name] = pmod(F.hash("id", lit(name)), cardinality).cast("string")
    return (
        spark.range(count, numPartitions=4)
        .select("id", *default_columns)
        .withColumns(varied_columns)
        .drop("id")
    )
