"""Tests for running analyst SQL queries and warehouse load scripts."""

from __future__ import annotations

from datetime import date

import pytest

from feedmart.plans.lake import build_lake
from feedmart.plans.sql_access import SqlConsole, read_bundled_script, query_frames
from feedmart.sinks.catalog import Database
from feedmart.sources.replay import export_feed
from feedmart.workspace import unique_name
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def console(spark, tmp_path) -> SqlConsole:
    return SqlConsole(Database(spark, unique_name("test"), str(tmp_path / "database")))


def test_runs_load_script_in_warehouse_dialect(console, tmp_path):
    (tmp_path / "cases.csv").write_text(
        "id,in,out\n007,30/12/2023,02/01/2024\n007,01/01/2024,\n"
    )
    result_df = console.run(f"""
        CREATE TABLE landed (id varchar(5) NOT NULL, opened varchar(20), closed varchar(20));
        CREATE TABLE cases (id varchar(5), opened date, days smallint, note varchar(9));
        copy landed from '{tmp_path}/cases.csv'
            iam_role 'made-up' ignoreheader as 1 delimiter ',' region 'made-up';
        INSERT INTO cases (days, id, opened)
        SELECT TO_DATE (closed, 'DD/MM/YYYY') - TO_DATE (opened, 'DD/MM/YYYY') AS days,
               public.landed.id, TO_DATE (opened, 'DD/MM/YYYY')
        FROM public.landed LIMIT 10;
        TRUNCATE TABLE landed;
        SELECT id, opened, days, note, (SELECT count(*) FROM landed) FROM public.cases;
        """)
    assert collect_rows(result_df) == [
        ("007", date(2023, 12, 30), 3, None, 0),
        ("007", date(2024, 1, 1), None, None, 0),
    ]


def test_bundled_script_builds_same_mart_as_lake(spark, console, awkward_dir, tmp_path):
    source_tables = dict(
        transactions="investigations", clients="clients_all", top_clients="clients_top"
    )
    feeds = {
        name: export_feed(spark, awkward_dir, table)
        for name, table in source_tables.items()
    }
    console.run(read_bundled_script("load_mart"), **feeds)
    lake = build_lake(
        spark, *feeds.values(), str(tmp_path / "lake"), unique_name("test")
    )
    for name, table in lake.tables.items():
        script_df = console.database.read(name)
        assert_same_rows(script_df, table.read().select(script_df.columns))


@pytest.mark.parametrize(
    "call",
    [
        "to_date('15/06/2020', 'dd/mm/yyyy')",
        "TRY_TO_DATE('😀 2020-06-15', '😀 YYYY-mm-DD')",
        "to_date(trim(trim(trim(replace('15,06,20', ',', '')))), /* ) */ 'ddmmyy')",
        "to_date('15 Jun 2020 23:05', 'dd mon yyyy hh24:mi')",
        "(WITH one AS (SELECT to_date('15/06/2020', 'dd/mm/yyyy')) SELECT * FROM one)",
    ],
)
def test_date_patterns_are_case_insensitive(console, call):
    assert collect_rows(console.run(f"SELECT {call}")) == [(date(2020, 6, 15),)]


@pytest.mark.parametrize(
    "query, rows",
    [
        ("SELECT id FROM cases WHERE closed - opened > :days", [(2,)]),
        (
            "SELECT (closed - opened) + 1, closed - id - opened FROM cases",
            [(6, 4), (9, 6)],
        ),
        ("SELECT avg(closed-opened), max(closed) - min(opened) FROM cases", [(6.5, 8)]),
        ("SELECT closed - (closed - opened) - opened FROM cases", [(0,), (0,)]),
        (
            "SELECT id FROM cases GROUP BY id HAVING max(closed - opened) = :days",
            [(1,)],
        ),
        ("SELECT sum(closed - opened) OVER (ORDER BY id) FROM cases", [(5,), (13,)]),
        (
            "WITH slow AS (SELECT *, opened + :days AS due FROM cases WHERE closed - opened > 5)"
            " SELECT (closed - due) * 2 FROM slow WHERE 5 IN (SELECT closed - opened FROM cases)",
            [(6,)],
        ),
        (
            "CREATE TABLE took AS (SELECT closed - opened AS days FROM cases);"
            " CREATE VIEW twice AS SELECT 2 * (closed - opened) AS days FROM cases;"
            " SELECT typeof(days), days - 1 FROM (TABLE took UNION ALL TABLE twice)",
            [("int", 4), ("int", 7), ("int", 9), ("int", 15)],
        ),
    ],
)
def test_date_subtraction_returns_integer_in_any_clause(console, query, rows):
    console.run(
        "CREATE TABLE cases AS SELECT id, DATE '2024-01-01' AS opened, closed"
        " FROM VALUES (1, DATE '2024-01-06'), (2, DATE '2024-01-09') AS given(id, closed)"
    )
    assert collect_rows(console.run(query, days=5)) == rows


def test_string_literals_comments_and_parameters_are_not_rewritten(console):
    # Synthetic SQL injection attempt.
    injection_payload = "'; DROP TABLE cases; --"
    result_df = console.run(
        "-- first; it's a comment\nSELECT 'public.x; {y}' /* ; */, :given; -- last",
        given=injection_payload,
    )
    assert collect_rows(result_df) == [("public.x; {y}", injection_payload)]


@pytest.mark.parametrize(
    "script, complaint",
    [
        ("-- nothing;", "no statement"),
        ("COPY t FROM 'x' GZIP", "unsupported COPY options: GZIP"),
        ("SELECT to_date('1/6/2020', 'd/m/yyyy')", "unsupported date pattern"),
        (
            "SELECT to_date('01/06/2020 10:30', 'dd/MM/yyyy HH24:mm')",
            "unsupported date pattern",
        ),
        ("SELECT to_date('01/06/2020', lower('DD/MM/YYYY'))", "must be a literal"),
        ("SELECT * FROM absent", "TABLE_OR_VIEW_NOT_FOUND"),
    ],
)
def test_invalid_script_raises_and_restores_current_database(
    spark, console, script, complaint
):
    with pytest.raises(Exception, match=complaint):
        console.run(script)
    assert spark.catalog.currentDatabase() == "default"


def test_query_frames_scopes_table_names_to_one_query(spark):
    query = "WITH few AS (SELECT id FROM numbers WHERE id < :bound) SELECT id, '{x}' FROM few"
    result_df = query_frames(query, {"numbers": spark.range(5)}, bound=2)
    assert collect_rows(result_df) == [(0, "{x}"), (1, "{x}")]
    assert not spark.catalog.tableExists("numbers")
