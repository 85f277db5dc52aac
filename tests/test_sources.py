"""Tests for reading CSV files, text lines and notifications. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
from datetime import date

import pytest

from feedmart import schemas
from feedmart.operators.feed_types import TYPED_FIELDS, cast_feed_fields
from feedmart.quality.queries import csv_typed_read
from feedmart.sources.csv_feeds import CsvDialect, parse_typed_lines, read_csv
from feedmart.sources.notifications import decode_events
from tests.comparing import query_duckdb, collect_rows
from tests.rows import (
    HEADER,
    make_df,
    make_message,
    record,
    make_unparsed_lines,
    warehouse_text,
    write_csv,
    write_feed,
)

CLIENTS_SCHEMA = schemas.DIM_CLIENTS


def create_unparsed_df(spark, *lines):
    return make_df(
        spark, make_unparsed_lines({"a.csv": [HEADER, *lines]}), schemas.UNPARSED_LINES
    )


def test_read_csv_loads_directory_recursively_by_path_or_uri(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        CLIENTS_SCHEMA.names,
        [("007", 'Arc, "the" firm'), (" 8 ", "")],
    )
    write_csv(
        tmp_path / "later" / "b.csv", CLIENTS_SCHEMA.names, [CLIENTS_SCHEMA.names]
    )
    expected = [(" 8 ", None), ("007", 'Arc, "the" firm'), ("client_id", "client_name")]
    assert collect_rows(read_csv(spark, str(tmp_path), CLIENTS_SCHEMA)) == expected
    assert collect_rows(read_csv(spark, tmp_path.as_uri(), CLIENTS_SCHEMA)) == expected


def test_schema_inference_uses_header_names_and_strips_leading_zeros(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", ["id", "name"], [("007", "Arc")])
    inferred_df = read_csv(spark, path, schema=None)
    assert inferred_df.dtypes == [("id", "int"), ("name", "string")]
    assert collect_rows(inferred_df) == [(7, "Arc")]


def test_typed_schema_parses_dates_with_given_pattern(spark, tmp_path):
    path = write_feed(tmp_path / "a.csv", {})
    typed_df = read_csv(
        spark, path, schemas.FEED_TYPED, date_pattern=schemas.LAKE_DATE_PATTERN
    )
    assert collect_rows(typed_df, "bus_dt", "client_id", "inqr_amt") == [
        (date(2024, 1, 5), "007", 100)
    ]


@pytest.mark.parametrize(
    "dialect, content, name",
    [
        (CsvDialect(delimiter="|", header=False), "007|Arc, Ltd", "Arc, Ltd"),
        (CsvDialect(quote=""), 'id,name\n007,"Arc"', '"Arc"'),
        (CsvDialect(multi_line=True), 'id,name\n007,"Arc\nLtd"', "Arc\nLtd"),
    ],
)
def test_read_csv_supports_dialects(spark, tmp_path, dialect, content, name):
    (tmp_path / "a.csv").write_text(content)
    assert collect_rows(read_csv(spark, str(tmp_path), CLIENTS_SCHEMA, dialect)) == [
        ("007", name)
    ]


def test_read_csv_keeps_drops_or_fails_on_wrong_field_count(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        CLIENTS_SCHEMA.names,
        [("1", "Arc"), ("2",), ("3", "Bow", "x")],
    )
    assert collect_rows(read_csv(spark, path, CLIENTS_SCHEMA)) == [
        ("1", "Arc"),
        ("2", None),
        ("3", "Bow"),
    ]
    assert collect_rows(read_csv(spark, path, CLIENTS_SCHEMA, on_malformed="drop")) == [
        ("1", "Arc")
    ]
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, path, CLIENTS_SCHEMA, on_malformed="fail").collect()


def test_check_header_rejects_swapped_columns(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", ["client_name", "client_id"], [("Arc", "007")])
    assert collect_rows(read_csv(spark, path, CLIENTS_SCHEMA)) == [("Arc", "007")]
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, path, CLIENTS_SCHEMA, check_header=True).collect()


def test_parse_typed_lines_flags_drops_or_fails_on_malformed_lines(spark):
    quoted_line = warehouse_text(case_own_nm='"Lee, ""Desk"""')
    malformed_lines = [
        warehouse_text(inqr_amt="12.7"),
        warehouse_text() + ",",
        "05/01/2024,1",
    ]
    lines_df = create_unparsed_df(spark, quoted_line, "", "  ", *malformed_lines)
    assert collect_rows(
        parse_typed_lines(lines_df), "line_id", "case_own_nm", "corrupt_record"
    ) == [
        (1, 'Lee, "Desk"', None),
        (4, "Kim Vale", malformed_lines[0]),
        (5, "Kim Vale", malformed_lines[1]),
        (6, None, malformed_lines[2]),
    ]
    assert collect_rows(
        parse_typed_lines(lines_df, on_malformed="drop"), "line_id"
    ) == [(1,)]
    with pytest.raises(Exception, match="malformed line"):
        parse_typed_lines(lines_df, on_malformed="fail").collect()
    with pytest.raises(ValueError, match="unknown treatment"):
        parse_typed_lines(lines_df, on_malformed="ignore")


def test_parse_typed_lines_accepts_dialect_and_date_pattern(spark):
    lines_df = create_unparsed_df(spark, "2024.01.05;1;'IQ;1';;;;;;;;;")
    typed_df = parse_typed_lines(
        lines_df, CsvDialect(delimiter=";", quote="'"), "yyyy.MM.dd"
    )
    actual = collect_rows(typed_df, "bus_dt", "inqr_id", "corrupt_record")
    assert actual == [(date(2024, 1, 5), "IQ;1", None)]


def test_csv_typed_read_matches_python_csv_reader(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    field_count = len(schemas.FEED_FIELDS)
    lines = query_duckdb(
        data_dir,
        "FROM investigation_lines WHERE line_no <> 1 AND trim(line_text) <> ''",
    )
    fields_by_line = {
        row["line_id"]: next(csv.reader([row["line_text"]])) for row in lines
    }
    raw_records = {
        line_id: {
            name: value or None for name, value in zip(schemas.FEED_FIELDS, fields)
        }
        for line_id, fields in fields_by_line.items()
    }
    landed_df = make_df(
        spark,
        [{"line_id": line_id} | row for line_id, row in raw_records.items()],
        schemas.LANDED_LINES,
    )
    expected_df = cast_feed_fields(
        landed_df.drop(*schemas.DELIVERY), schemas.WAREHOUSE_DATE_PATTERN
    )
    corrupt_line_ids = {
        row.line_id
        for row in expected_df.collect()
        if len(fields_by_line[row.line_id]) != field_count
        or any(
            row[name] is None and raw_records[row.line_id][name]
            for name in TYPED_FIELDS
        )
    }

    actual_df = csv_typed_read(spark, str(data_dir))
    assert collect_rows(actual_df.drop("corrupt_record")) == collect_rows(expected_df)
    assert dict(collect_rows(actual_df, "line_id", "corrupt_record")) == {
        row["line_id"]: row["line_text"] if row["line_id"] in corrupt_line_ids else None
        for row in lines
    }


def test_decode_events_returns_all_records_or_first_only(spark):
    message = make_message(
        1, record(key="clients+top%2B1.csv"), record(key="b.csv", size="many")
    )
    messages_df = make_df(spark, [message], schemas.NOTIFICATIONS)
    columns = ("record_no", "object_key", "size_bytes")
    expected = [(1, "clients top+1.csv", 10), (2, "b.csv", None)]
    assert collect_rows(decode_events(messages_df), *columns) == expected
    assert (
        collect_rows(decode_events(messages_df, first_only=True), *columns)
        == expected[:1]
    )
