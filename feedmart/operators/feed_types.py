"""Type casting and validation for the string fields of the transaction feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    when,
)

from feedmart.functions.dates import parse_date
from feedmart.functions.numbers import is_integer_text, parse_integer
from feedmart.schemas import (
    DATE_FIELDS,
    FEED_FIELDS,
    FEED_WIDTHS,
    INTEGER_FIELDS,
    LAKE_DATE_PATTERN,
)

TYPED_FIELDS = (*DATE_FIELDS, *INTEGER_FIELDS)


# Cached because building these expressions takes hundreds of JVM calls and most jobs need them.
@cache
def typed_field(name: str, date_pattern: str = LAKE_DATE_PATTERN) -> Column:
    """Cast the string field ``name`` to its target type, returning null if parsing fails."""
    if name in DATE_FIELDS:
        return parse_date(col(name), date_pattern)
    if name in INTEGER_FIELDS:
        return parse_integer(col(name), INTEGER_FIELDS[name])
    return col(name)


def cast_feed_fields(
    feed_df: DataFrame, date_pattern: str = LAKE_DATE_PATTERN, strict: bool = False
) -> DataFrame:
    """Cast any date and integer fields in ``feed_df`` that are still strings.

    An unparseable value becomes null, or fails the job if ``strict`` is set.
    """
    string_cols = [
        name
        for name, dtype in feed_df.dtypes
        if name in TYPED_FIELDS and dtype == "string"
    ]
    casts = {name: typed_field(name, date_pattern) for name in string_cols}
    if strict:
        casts = {
            name: coalesce(value, _fail_unless_null(name))
            for name, value in casts.items()
        }
    return feed_df.withColumns(casts)


def cast_keeping_raw_text(
    feed_df: DataFrame, date_pattern: str = LAKE_DATE_PATTERN
) -> DataFrame:
    """Apply :func:`cast_feed_fields`, preserving the raw strings for :func:`text_of`."""
    with_raw_df = feed_df.withColumns(
        {f"{name}_text": col(name) for name in TYPED_FIELDS}
    )
    return cast_feed_fields(with_raw_df, date_pattern)


def text_of(name: str) -> Column:
    """Return the raw string of field ``name``. Requires :func:`cast_keeping_raw_text`."""
    return col(f"{name}_text" if name in TYPED_FIELDS else name)


def is_unreadable(name: str) -> Column:
    """Return whether field ``name`` failed to parse. Requires :func:`cast_keeping_raw_text`."""
    return text_of(name).isNotNull() & isnull(name)


@cache
def field_problem(name: str) -> Column:
    """Return the validation error code for field ``name``, or null if it is valid.

    The code is the first of ``too_long``, ``bad_date``, ``bad_integer`` and ``out_of_range`` that
    applies. Requires :func:`cast_keeping_raw_text`.
    """
    error = when(length(text_of(name)) > FEED_WIDTHS[name], "too_long")
    if name in DATE_FIELDS:
        return error.when(is_unreadable(name), "bad_date")
    if name in INTEGER_FIELDS:
        integer_error = when(is_integer_text(text_of(name)), "out_of_range").otherwise(
            "bad_integer"
        )
        return error.when(is_unreadable(name), integer_error)
    return error


def first_field_error(fields: Sequence[str] = FEED_FIELDS) -> Column:
    """Return the first :func:`field_problem` in ``fields``, e.g. ``bad_date: bus_dt``, or null."""
    return coalesce(*(concat(field_problem(name), lit(f": {name}")) for name in fields))


def _fail_unless_null(name: str) -> Column:
    message = concat(lit(f"unreadable {name}: "), col(name))
    return when(isnotnull(name), raise_error(message))
