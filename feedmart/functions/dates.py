"""Date parsing and calendar arithmetic that is independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_DAY_FIRST_PATTERN = r"\A *([0-9]{1,2})([-/])([0-9]{1,2})\2(?!0000)([0-9]{4}) *\z"


def parse_date(text: Column, pattern: str) -> Column:
    """Parse ``text`` strictly with ``pattern``, returning null if it is not a valid date.

    Patterns made of ``dd``, ``MM``, ``yyyy`` and separators are parsed by position, which is much
    cheaper than the general date parser used for all other patterns.
    """
    parts = re.findall("y+|M+|d+|[A-Za-z'\\[]", pattern)
    if sorted(parts) != sorted(_DATE_PART_PATTERNS):
        return try_to_date(text, pattern)
    regex = re.sub(
        "yyyy|MM|dd",
        lambda match: _DATE_PART_PATTERNS[match.group()],
        re.escape(pattern),
    )
    # Slicing bytes avoids scanning for character boundaries.
    text_bytes = text.cast("binary")
    pattern_bytes = pattern.encode()
    dash = lit(b"-")
    year, month, day = (
        text_bytes.substr(pattern_bytes.index(p.encode()) + 1, len(p))
        for p in _DATE_PART_PATTERNS
    )
    iso = concat(year, dash, month, dash, day).cast("string")
    return when(text.rlike(rf"\A{regex}\z"), iso.try_cast("date"))


def parse_day_first(text: Column) -> Column:
    """Parse a day, month and four-digit year separated by dashes or slashes; null if invalid.

    Surrounding spaces and single-digit days and months are accepted; ambiguous formats are not.
    """
    iso = regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1")
    return when(text.rlike(_DAY_FIRST_PATTERN), iso.try_cast("date"))


def day_parts(date: Column) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` as zero-padded strings; null for a null date."""
    iso = date.cast("string")
    return {
        "year": iso.substr(1, 4),
        "month": iso.substr(6, 2),
        "day": iso.substr(9, 2),
    }


def time_slot(timestamp: Column | str, micros: int) -> Column:
    """Return the index of the ``micros``-wide bucket containing ``timestamp``, from the epoch."""
    epoch_micros = unix_micros(timestamp)
    return call_function("div", epoch_micros - pmod(epoch_micros, micros), lit(micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_slot(timestamp, MICROS_PER_DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return timestamp_micros(unix_date(date).cast("bigint") * MICROS_PER_DAY)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of the month containing ``date``."""
    return trunc(date, "month")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    local_regex = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    zoned = when(text.rlike(local_regex + r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"), text)
    return zoned.when(text.rlike(local_regex + r"\z"), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )
