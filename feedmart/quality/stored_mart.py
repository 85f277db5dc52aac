"""Validate a lake or warehouse directly from its storage path, without its feeds or a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from feedmart import schemas, storage
from feedmart.functions.numbers import checked_sum
from feedmart.plans import warehouse
from feedmart.quality.inspection import control_totals, preview, profile
from feedmart.schemas import SUMMARY_GRAIN
from feedmart.sinks.tables import ParquetTable


class StoredMart:
    """Read-only access to the four tables under ``root``. Missing tables are treated as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not storage.exists(spark, root):
            raise FileNotFoundError(f"there is no mart at {root}")
        is_warehouse = storage.exists(spark, f"{root}/stg_investigations")
        table_schemas = {
            **schemas.DIMENSIONS,
            "fact_detail": schemas.FACT_DETAIL,
            "fact_summ": warehouse.SUMMARY if is_warehouse else schemas.FACT_SUMM,
        }
        self.tables = {
            name: ParquetTable(spark, f"{root}/{name}", schema)
            for name, schema in table_schemas.items()
        }

    def totals(self) -> DataFrame:
        """Return each table's row count and control totals."""
        return control_totals(
            {name: table.read() for name, table in self.tables.items()}
        )

    def profile(self, table: str) -> DataFrame:
        """Return counts, min, max, mean and standard deviation for each column of ``table``."""
        return profile(self.tables[table].read())

    def preview(self, table: str, size: int = 10) -> DataFrame:
        """Return the first ``size`` rows of ``table``, sorted by all columns in schema order."""
        df = self.tables[table].read()
        return preview(df, df.columns, size)

    def verify(self) -> DataFrame:
        """Reconcile the summary against the detail and return the mismatched dates and clients.

        ``problem`` is the first match among ``missing`` (no summary row), ``orphan`` (no detail
        row), ``repeated`` (multiple summary rows) and ``differs`` (count or value mismatch).
        """
        detail = self.tables["fact_detail"].read().withColumn("is_detail", lit(True))
        combined = detail.unionByName(
            self.tables["fact_summ"].read(), allowMissingColumns=True
        )
        agg_exprs = {
            "summ_rows": count_if(isnull("is_detail")),
            "detail_cnt": count("inqr_id"),
            "summ_cnt": coalesce(F.sum("rslv_cnt"), lit(0)),
            "detail_value": checked_sum("inqr_amt"),
            "summ_value": checked_sum("total_value"),
        }
        totals_by_key = combined.groupBy(*SUMMARY_GRAIN).agg(
            count("is_detail").alias("detail_rows"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        values_match = col("detail_value").eqNullSafe(col("summ_value"))
        mismatch_type = (
            when(col("summ_rows") == 0, "missing")
            .when(col("detail_rows") == 0, "orphan")
            .when(col("summ_rows") > 1, "repeated")
            .when(~values_match | (col("detail_cnt") != col("summ_cnt")), "differs")
        )
        flagged = totals_by_key.select(
            *SUMMARY_GRAIN, mismatch_type.alias("problem"), *agg_exprs
        )
        return flagged.dropna(subset="problem")
