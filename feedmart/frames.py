"""Helpers for creating and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Inline a few ``rows`` in the query plan, with a known size and no need for Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def align_column_order(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of ``reference_df`` from ``df`` in order, escaping their names."""
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that were just parsed from text, without parsing them twice.

    Predicate pushdown would move a plain filter below the projection and duplicate the parsing
    expressions. Spark does not push down a generator, so this explodes to zero or one row instead.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")
