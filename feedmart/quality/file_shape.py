"""Header validation and column type inference for feed files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    when,
)

from feedmart.functions.dates import parse_date
from feedmart.schemas import DATE_FIELDS, FEED_FIELDS, LAKE_DATE_PATTERN

# One bit flag per value type, so the types in a column can be aggregated with a bitwise OR.
_INT = 1
_BIGINT = 2
_HUGE_INTEGER = 4
_DECIMAL = 8
_DATE = 16
_TEXT = 32


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all raw values, per file and feed field.

    ``leading_zeros`` counts the values that would lose digits if read as numbers.
    """
    # Scan fields in batches: all twelve at once generate more code than the JVM will compile.
    batches = [
        FEED_FIELDS[start : start + 4] for start in range(0, len(FEED_FIELDS), 4)
    ]
    return reduce(
        DataFrame.union, (_infer_types(lines, columns) for columns in batches)
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header from its unparsed lines. Return the status (``ok``,
    ``reordered``, ``mismatch`` or ``no_header``), missing columns and repeated header count.
    """
    expected_cols = array(*map(lit, FEED_FIELDS))
    is_first_line = col("line_no") == 1
    # The cheap underscore check short-circuits the split for nearly all data lines.
    is_header = col("line_text").contains("_") & (
        _parse_header_names(col("line_text")) == expected_cols
    )
    file_stats = lines.groupBy("feed_file").agg(
        count_if(~is_first_line).alias("data_lines"),
        count_if(~is_first_line & is_header).alias("inner_headers"),
    )
    headers = (
        lines.filter(is_first_line)
        .groupBy("feed_file")
        .agg(min_by("line_text", "line_id"))
    )
    actual_cols = coalesce(_parse_header_names(col("header")), array())
    missing_cols = array_except(expected_cols, actual_cols)
    status = (
        when(actual_cols == expected_cols, "ok")
        .when(
            (size(missing_cols) == 0) & (size(actual_cols) == len(FEED_FIELDS)),
            "reordered",
        )
        .when(size(missing_cols) == len(FEED_FIELDS), "no_header")
        .otherwise("mismatch")
    )
    return file_stats.join(
        headers.toDF("feed_file", "header"), "feed_file", "left"
    ).select(
        "feed_file",
        status.alias("status"),
        when(size(missing_cols) > 0, array_join(missing_cols, ",")).alias(
            "missing_columns"
        ),
        "data_lines",
        "inner_headers",
    )


def _infer_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    def describe(name: str) -> Column:
        text = col(name)
        type_flag = col(f"{name}_kind")
        type_mask = bit_or(type_flag)
        inferred_type = (
            when(type_mask.isNull(), "empty")
            .when(type_mask < _BIGINT, "int")
            .when(type_mask < _HUGE_INTEGER, "bigint")
            .when(type_mask < _DATE, "double")
            .when(type_mask == _DATE, "date")
            .otherwise("string")
        )
        has_leading_zero = (type_flag < _DECIMAL) & text.startswith("0") & (text != "0")
        return struct(
            lit(name).alias("column_name"),
            inferred_type.alias("inferred_type"),
            count(type_flag).alias("non_null"),
            count_if(has_leading_zero).alias("leading_zeros"),
        )

    classified = lines.withColumns(
        {f"{name}_kind": _infer_value_type(name) for name in columns}
    )
    stats = classified.groupBy("feed_file").agg(
        array(*map(describe, columns)).alias("columns")
    )
    return stats.select("feed_file", inline("columns"))


def _infer_value_type(name: str) -> Column:
    text = col(name)
    integer_width = (
        when(text.try_cast("int").isNotNull(), _INT)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_HUGE_INTEGER)
    )
    integer_flag = when(text.rlike(r"\A[+-]?[0-9]++\z"), integer_width)
    date_flag = when(parse_date(text, LAKE_DATE_PATTERN).isNotNull(), _DATE)
    # Skip parsing for values that start with a letter, then try the most likely type first.
    return coalesce(
        when(text >= "A", _TEXT),
        *(
            (date_flag, integer_flag)
            if name in DATE_FIELDS
            else (integer_flag, date_flag)
        ),
        when(text.rlike(r"\A[+-]?[0-9]++(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), _DECIMAL),
        when(text.isNotNull(), _TEXT),
    )


def _parse_header_names(line: Column) -> Column:
    without_bom = regexp_replace(line, r"\A\uFEFF", "")
    return split(trim(lower(without_bom)), " *, *")
