"""Test column expressions against reference implementations in plain Python."""

from __future__ import annotations

import json
import re
from datetime import date
from random import Random
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import array_size, col

from feedmart.functions import dates, numbers, text
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.session import temporary_settings
from feedmart.sources.notifications import parse_records
from tests.awkward_tables import (
    MALFORMED_BODIES,
    GOOD_DATES,
    EDGE_CASE_DATES,
    EDGE_CASE_INTEGERS,
)
from tests.comparing import collect_rows
from tests.rows import at, make_df, line, make_lines_df, make_message, record


def evaluate(spark, function, values, data_type="string") -> dict:
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, input_df.select(function(col("value"))).toArrow()[0].to_pylist())
    )


def mutate_strings(originals: list[str], alphabet: str, count: int = 3000) -> list[str]:
    """Return ``originals`` plus variants with one or two characters replaced, added or removed."""
    rng = Random(0)

    def mutate(value: str) -> str:
        index = rng.randrange(len(value) + 1)
        return (
            value[:index]
            + rng.choice(["", *alphabet])
            + value[index + rng.randrange(2) :]
        )

    mutated = [mutate(rng.choice(originals)) for _ in range(count)]
    return sorted({*originals, *mutated, *map(mutate, mutated)})


def to_date_or_none(day: str, month: str, year: str) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


@pytest.mark.parametrize("separator", "-/")
def test_parse_date_requires_valid_date_and_exact_pattern(spark, separator):
    def expected(value: str) -> date | None:
        match = re.fullmatch(
            separator.join(["([0-9]{2})", "([0-9]{2})", "([0-9]{4})"]), value
        )
        return match and to_date_or_none(*match.groups())

    originals = [
        value.replace("-", separator) for value in GOOD_DATES + EDGE_CASE_DATES[1:]
    ]
    values = mutate_strings(originals, "0123-/ T+\t\né")
    pattern = separator.join(["dd", "MM", "yyyy"])
    actual = evaluate(spark, lambda value: dates.parse_date(value, pattern), values)
    assert actual == {value: expected(value) for value in values}


@pytest.mark.parametrize(
    "pattern, value",
    [
        ("yyyyMMdd", "20240601"),
        ("d/M/yyyy", "1/6/2024"),
        ("dd MMM yyyy", "01 Jun 2024"),
    ],
)
def test_parse_date_supports_other_patterns(spark, pattern, value):
    actual = evaluate(
        spark, lambda column: dates.parse_date(column, pattern), [value, "x"]
    )
    assert actual == {value: date(2024, 6, 1), "x": None}


def test_parse_day_first_accepts_padding_and_either_separator(spark):
    def expected(value: str) -> date | None:
        match = re.fullmatch(
            r"([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})", value.strip(" ")
        )
        return match and to_date_or_none(*match.group(1, 3, 4))

    values = mutate_strings(GOOD_DATES + EDGE_CASE_DATES[1:], "0123-/ \n")
    assert evaluate(spark, dates.parse_day_first, values) == {
        v: expected(v) for v in values
    }


@pytest.mark.parametrize("kind, bits", [("smallint", 16), ("bigint", 64)])
def test_parse_integer_rejects_malformed_and_out_of_range_values(spark, kind, bits):
    def expected(value: str) -> int | None:
        is_integer = re.fullmatch("[+-]?[0-9]+", value.strip(" "))
        in_range = is_integer and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        return int(value) if in_range else None

    values = mutate_strings(
        [*EDGE_CASE_INTEGERS[1:], str(2**63 - 1), str(-(2**63))], "089+-. e\t\n"
    )
    actual = evaluate(spark, lambda value: numbers.parse_integer(value, kind), values)
    assert actual == {value: expected(value) for value in values}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_64_bit_overflow(spark, ansi):
    amounts_df = make_df(spark, [(2**62,), (2**62,), (None,)], "amount bigint")
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="overflows 64 bits"):
            amounts_df.agg(numbers.checked_sum("amount")).collect()


def test_object_keys_are_decoded_once(spark):
    keys = [
        "clients+top%2B1.csv",
        "%2525",
        "100%",
        "%C3%A9%F0%9F%98%80",
        "%FF%C3.csv",
        "%+1%-1",
    ]
    values = mutate_strings(keys, "%2Cg+é", count=300)
    assert evaluate(spark, text.decode_object_key, values) == {
        v: unquote_plus(v) for v in values
    }


def test_is_json_object_accepts_only_complete_objects(spark):
    def expected(value: str) -> bool:
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    values = mutate_strings(
        [*MALFORMED_BODIES[1:], '{"a":"}]","_marker":[1]}'], '{}[],":1 ', count=600
    )
    assert evaluate(spark, text.is_json_object, values) == {
        v: expected(v) for v in values
    }


def test_parse_records_returns_null_on_any_json_syntax_error(spark):
    def expected(value: str) -> int | None:
        try:
            records = json.loads(value).get("Records")
        except ValueError:
            return None
        return len(records) if isinstance(records, list) else None

    values = mutate_strings(
        [make_message(1, record(), record())["body"]], '{}[],":1 ', count=1500
    )
    actual = evaluate(spark, lambda body: array_size(parse_records(body)), values)
    assert actual == {value: expected(value) for value in values}


def test_timestamp_functions_ignore_session_time_zone(spark):
    expected = {
        "1969-12-31T23:59:59.999999Z": at("1969-12-31 23:59:59.999999"),
        "2024-01-05T23:30:00": at("2024-01-05 23:30"),
        "2024-01-06T01:30:00+02:00": at("2024-01-05 23:30"),
        "2024-02-30T00:00:00Z": None,
        "2024": None,
    }
    timestamps = list(filter(None, expected.values()))
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, dates.parse_instant, list(expected)) == expected
        utc_dates = evaluate(spark, dates.utc_date, timestamps, "timestamp")
    assert utc_dates == {timestamp: timestamp.date() for timestamp in timestamps}


def test_cast_feed_fields_is_idempotent(spark):
    typed_df = cast_feed_fields(make_lines_df(spark, line(1), line(2, bus_dt="soon")))
    assert collect_rows(cast_feed_fields(typed_df)) == collect_rows(typed_df)


def test_strict_cast_accepts_nulls_and_reports_unparseable_value(spark):
    null_amount_df = cast_feed_fields(
        make_lines_df(spark, line(1, inqr_amt=None)), strict=True
    )
    assert collect_rows(null_amount_df, "inqr_amt") == [(None,)]
    with pytest.raises(Exception, match="unreadable inqr_amt: 12.7"):
        cast_feed_fields(
            make_lines_df(spark, line(1, inqr_amt="12.7")), strict=True
        ).collect()
