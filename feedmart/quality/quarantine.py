"""Quarantine invalid feed lines and repair dates written in alternative formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from feedmart.functions.dates import parse_day_first
from feedmart.functions.numbers import count_true
from feedmart.operators.feed_types import (
    field_problem,
    first_field_error,
    is_unreadable,
    text_of,
    cast_keeping_raw_text,
)
from feedmart.schemas import (
    DATE_FIELDS,
    FEED_FIELDS,
    FEED_TYPED,
    LAKE_DATE_PATTERN,
    LINE_ORIGIN,
    struct,
)
from feedmart.sinks.tables import ParquetTable

VALIDATED_LINES = struct(
    LINE_ORIGIN,
    FEED_TYPED,
    raw_values=ArrayType(StringType()),
    reasons=ArrayType(StringType()),
    outcome=StringType(),
)


class ValidatedFeed:
    """Transaction lines stored as either accepted or quarantined.

    Both outcomes are partitions of one table, written in a single pass so they stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, VALIDATED_LINES, ["outcome"])

    def screen(
        self,
        lines: DataFrame,
        date_pattern: str = LAKE_DATE_PATTERN,
        strict: bool = False,
    ) -> None:
        """Validate every field of ``lines`` and overwrite the table with the results.

        If ``strict``, an invalid value raises ``ValueError`` and the table is left unchanged.
        """
        reasons = array(*map(field_problem, FEED_FIELDS))
        validated = cast_keeping_raw_text(lines, date_pattern).withColumn(
            "reasons", reasons
        )
        is_invalid = array_max("reasons").isNotNull()
        if strict and (
            error := validated.filter(is_invalid)
            .select("line_id", first_field_error())
            .first()
        ):
            raise ValueError("line {} has a bad value ({})".format(*error))
        outcome_cols = {
            "raw_values": when(is_invalid, array(*map(text_of, FEED_FIELDS))),
            "reasons": when(is_invalid, col("reasons")),
            "outcome": when(is_invalid, "quarantined").otherwise("accepted"),
        }
        self.table.overwrite(validated.withColumns(outcome_cols))

    def accepted(self) -> DataFrame:
        """Return the valid lines with typed columns."""
        return self._with_outcome("accepted").select(*LINE_ORIGIN.names, *FEED_FIELDS)

    def quarantined(self) -> DataFrame:
        """Return the invalid lines with their ``raw_values`` and ``reasons`` in field order."""
        return self._with_outcome("quarantined").select(
            *LINE_ORIGIN.names, "raw_values", "reasons"
        )

    def bad_values(self) -> DataFrame:
        """Return one row per invalid field of each quarantined line."""
        exploded = self.quarantined().select(
            "*", posexplode("reasons").alias("place", "reason")
        )
        return exploded.filter(isnotnull("reason")).select(
            "line_id",
            get(lit(list(FEED_FIELDS)), "place").alias("column_name"),
            "feed_file",
            get("raw_values", "place").alias("raw_value"),
            "reason",
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self.table.read().filter(col("outcome") == outcome)


def repair_dates(lines: DataFrame) -> DataFrame:
    """Parse the five date fields, accepting dashes or slashes and optional zero padding.

    For each line, ``repaired`` counts the dates recovered after failing the lake's exact pattern,
    and ``unreadable`` counts those that still cannot be parsed.
    """
    fallback_cols = {
        f"{name}_repaired": when(is_unreadable(name), parse_day_first(text_of(name)))
        for name in DATE_FIELDS
    }
    repaired_count = count_true(*map(isnotnull, fallback_cols))
    parse_failure_count = count_true(*map(is_unreadable, DATE_FIELDS))
    reparsed = cast_keeping_raw_text(lines).withColumns(fallback_cols)
    return reparsed.select(
        "line_id",
        *(coalesce(name, f"{name}_repaired").alias(name) for name in DATE_FIELDS),
        repaired_count.alias("repaired"),
        (parse_failure_count - repaired_count).alias("unreadable"),
    )
