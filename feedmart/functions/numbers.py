"""Integer parsing and overflow-checked aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count, lit, raise_error, try_sum, when
from pyspark.sql.types import DataType


def is_integer_text(text: Column) -> Column:
    """Check that ``text`` is an optional sign and ASCII digits, ignoring surrounding spaces."""
    return text.rlike(r"\A *[+-]?[0-9]+ *\z")


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ``text`` as an integer of ``data_type``; null if malformed or out of range."""
    return when(is_integer_text(text), text.try_cast(data_type))


def checked_sum(values: Column | str) -> Column:
    """Sum the non-null values in a group, raising on 64-bit overflow regardless of ANSI mode."""
    total = try_sum(values)
    overflowed = total.isNull() & (count(values) > 0)
    return when(overflowed, raise_error("a total overflows 64 bits")).otherwise(total)


def count_true(*conditions: Column) -> Column:
    """Count the ``conditions`` that are true for each row, treating null as false."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))
