"""Read CSV feeds from files or from raw text lines already loaded into a table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    from_csv,
    isnotnull,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType

from feedmart.operators.feed_types import (
    TYPED_FIELDS,
    is_unreadable,
    cast_keeping_raw_text,
)
from feedmart.schemas import FEED_FIELDS, FEED_TEXT, WAREHOUSE_DATE_PATTERN, struct

OnMalformed = Literal["keep", "drop", "fail"]

_PARSE_MODES = {"keep": "PERMISSIVE", "drop": "DROPMALFORMED", "fail": "FAILFAST"}


@dataclass(frozen=True)
class CsvDialect:
    """Delimiter and quoting options for a CSV feed. Embedded quotes are escaped by doubling.

    An empty ``quote`` disables quoting. ``multi_line`` allows line breaks in quoted fields, but
    makes files non-splittable, so each is read by a single task.
    """

    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    multi_line: bool = False

    def line_options(self) -> dict[str, str | bool]:
        """Return Spark CSV options for a single line, preserving whitespace around values."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def file_options(self) -> dict[str, str | bool]:
        """Return Spark CSV options for whole files."""
        return {
            **self.line_options(),
            "header": self.header,
            "multiLine": self.multi_line,
        }


STANDARD_CSV = CsvDialect()


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None,
    dialect: CsvDialect = STANDARD_CSV,
    on_malformed: OnMalformed = "keep",
    check_header: bool = False,
    date_pattern: str | None = None,
) -> DataFrame:
    """Read CSV files, directories or globs into one DataFrame. Empty fields become null.

    Fields map to ``schema`` by position; with ``check_header``, a mismatched header fails the
    read. Without a schema, types are inferred, which takes an extra pass over the files and
    strips leading zeros from IDs.
    """
    reader = spark.read.options(**dialect.file_options(), recursiveFileLookup=True)
    return reader.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=not check_header,
        mode=_parse_mode(on_malformed),
        dateFormat=date_pattern,
    )


def parse_typed_lines(
    lines_df: DataFrame,
    dialect: CsvDialect = STANDARD_CSV,
    date_pattern: str = WAREHOUSE_DATE_PATTERN,
    on_malformed: OnMalformed = "keep",
) -> DataFrame:
    """Parse ``line_text`` into the twelve typed feed fields, skipping headers and blank lines.

    A line is malformed if it has the wrong number of fields or an unparseable date or integer.
    ``on_malformed`` selects whether to keep such lines (with their parseable fields, and the raw
    text in ``corrupt_record``), drop them or fail the job.
    """
    _parse_mode(on_malformed)
    is_data = trim("line_text") != ""
    if dialect.header:
        is_data &= col("line_no") != 1
    options = {key: str(value) for key, value in dialect.line_options().items()}
    options["columnNameOfCorruptRecord"] = "misshapen"
    schema = struct(FEED_TEXT, misshapen=StringType()).simpleString()
    parsed_df = lines_df.filter(is_data).withColumn(
        "text", from_csv("line_text", schema, options)
    )
    typed_df = cast_keeping_raw_text(
        parsed_df.select("line_id", "line_text", "text.*"), date_pattern
    )

    is_malformed = reduce(or_, map(is_unreadable, TYPED_FIELDS), isnotnull("misshapen"))
    if on_malformed == "drop":
        typed_df = typed_df.filter(~is_malformed)
    elif on_malformed == "fail":
        message = concat(lit("malformed line: "), "line_text")
        typed_df = typed_df.filter(assert_true(~is_malformed, message).isNull())
    corrupt_record = when(is_malformed, col("line_text")).alias("corrupt_record")
    return typed_df.select("line_id", *FEED_FIELDS, corrupt_record)


def _parse_mode(on_malformed: OnMalformed) -> str:
    if on_malformed not in _PARSE_MODES:
        raise ValueError(f"unknown treatment of malformed lines: {on_malformed!r}")
    return _PARSE_MODES[on_malformed]
