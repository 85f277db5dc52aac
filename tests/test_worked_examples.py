"""Boundary tests for queries, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date

import pytest

from feedmart.cli import discover_queries
from tests.comparing import sorted_rows
from tests.rows import BUCKET, at, line, make_message, record, write_raw_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
FIFTH = date(2024, 1, 5)
LANDED_AT = at("2024-01-05 07:00")
FIRST = at("2024-01-05 23:59")
SECOND = at("2024-01-10")
THIRD = at("2024-01-20")
CLIENTS = {
    "clients_all": [
        ("007", "Arc"),
        ("007", "Arc AG"),
        ("008", "Bay"),
        ("001", None),
        (None, "?"),
    ],
    "clients_all_deliveries": [
        *(("007", "Arc AG", landed_at) for landed_at in (FIRST, THIRD)),
        ("008", "Bay", FIRST),
        ("008", None, SECOND),
        ("009", " arc  ag", SECOND),
        ("009", " arc  ag", THIRD),
    ],
    "clients_top": [("007", "N"), ("007", "Y"), ("008", "y"), ("008", "y")],
}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a named query on generated transaction lines.

    Each dict of field overrides produces one line, with a distinct inquiry ID by default.
    """

    def run_query(name: str, *line_overrides: dict, **tables: list) -> list[tuple]:
        lines = [
            line(n, **{"inqr_id": f"IQ{n}", **overrides})
            for n, overrides in enumerate(line_overrides)
        ]
        data_dir = write_raw_tables(tmp_path, investigations=lines, **tables)
        return sorted_rows(discover_queries()[name](spark, data_dir).toArrow())

    return run_query


def took(days: int, **fields: str | None) -> dict:
    """Return overrides for a case entered on Wednesday, 10 January, and first resolved ``days`` later."""
    return {
        "case_entr_dt": "10-01-2024",
        "frst_rslv_dt": f"{10 + days:02d}-01-2024",
        **fields,
    }


def of(*client_ids: str | None) -> list[dict]:
    return [{"client_id": client_id} for client_id in client_ids]


def make_object_row(
    key: str, size: int = 10, etag: str = "e1", bucket: str = BUCKET
) -> tuple:
    return bucket, key, LANDED_AT, size, etag, "text/csv"


def test_summ_per_delivery(run):
    assert run(
        "summ_per_delivery", {}, {"inqr_id": None}, {"landed": "2024-01-10"}
    ) == [
        ("a.csv", LANDED_AT, FIFTH, "007", 6, 3.0, 200, 1),
        ("a.csv", SECOND, FIFTH, "007", 3, 3.0, 100, 1),
    ]


def test_mart_rollup_distinguishes_null_groups_from_totals(run):
    rows = run("mart_rollup", {}, {"inqr_amt_ccy": None})
    assert [row[:4] + row[-1:] for row in rows if row[0] in (0, 1, 6, 7)] == [
        (0, JANUARY, 1, None, 1),
        (0, JANUARY, 1, "USD", 1),
        (1, JANUARY, 1, None, 2),
        (6, None, None, None, 1),
        (6, None, None, "USD", 1),
        (7, None, None, None, 2),
    ]


def test_amount_outliers_exceed_ten_times_the_percentile(run):
    large_amounts = [{"inqr_amt": "1001", "inqr_amt_ccy": " usd"}, {"inqr_amt": "1000"}]
    assert run("amount_outliers", *large_amounts, *[{}] * 198) == [
        ("IQ0", "007", "USD", 1001, 100)
    ]


def test_repeat_inquiries_are_at_most_seven_days_apart(run):
    cases = [{"case_entr_dt": f"{day:02d}-01-2024"} for day in (1, 8, 16, 16)]
    assert run("repeat_inquiries", *cases, {"inqr_amt_ccy": "usd"}) == [
        ("IQ1", "IQ0", "007", 100, 7),
        ("IQ3", "IQ2", "007", 100, 0),
    ]


def test_share_within_tat_uses_inclusive_bounds(run):
    cases = [
        took(9, inqr_id="IQ1"),
        *map(took, (0, 5, 6, 7, -1)),
        {"frst_rslv_dt": None},
    ]
    assert run("share_within_tat", *cases) == [(JANUARY, 1, 6, 4, 2, 0.5)]


def test_top_client_service_levels(run):
    cases = [*map(took, range(1, 11)), took(4, client_id="008", bus_dt="07-01-2024")]
    assert run(
        "top_client_service_levels", *cases, took(2, bus_dt="08-01-2024"), **CLIENTS
    ) == [
        (JANUARY, False, 1, 4.0, 4, 4, 4),
        (JANUARY, True, 10, 5.5, 5, 9, 10),
        (date(2024, 1, 8), True, 1, 2.0, 2, 2, 2),
    ]


def test_owner_scorecard_interpolates_median_for_even_count(run):
    cases = [
        took(1, case_own_nm=" KIM vale", calc_rslv_dt="soon", ropn_cn="0"),
        took(4, calc_rslv_dt=None, client_id="7"),
        took(-1, ropn_cn=None, client_id=None),
    ]
    assert run("owner_scorecard", *cases) == [("kim vale", 3, 2, 1, 2.5, 0.5)]


def test_open_case_backlog_counts_cases_older_than_thirty_days(run):
    open_case = {"case_entr_dt": "06-12-2023", "frst_rslv_dt": None}
    resolved_case = {
        "case_entr_dt": "05-01-2024",
        "frst_rslv_dt": "06-01-2024",
        "landed": "2024-01-06",
    }
    assert run("open_case_backlog", open_case, resolved_case) == [
        (FIFTH, 1, 2, 15.0, 0),
        (date(2024, 1, 6), 1, 1, 31.0, 1),
    ]


def test_entry_cohort_resolution(run):
    cases = [*map(took, (0, 6, 7, -1)), took(0, frst_rslv_dt=None)]
    week_start = date(2024, 1, 8)
    expected = [(week_start, 0, 4, 2, 0.5), (week_start, 1, 4, 1, 0.75)]
    assert run("entry_cohort_resolution", *cases) == expected


def test_client_value_ranking_breaks_ties_by_id(run):
    rows = run(
        "client_value_ranking",
        *of("008", *(f"{n:03d}" for n in range(7, 18))),
        **CLIENTS,
    )
    assert [*rows[:2], *rows[9:]] == [
        (JANUARY, "USD", 1, "008", "Bay", 200, 2),
        (JANUARY, "USD", 2, "007", "Arc AG", 100, 1),
        (JANUARY, "USD", 10, "016", None, 100, 1),
    ]


def test_client_rolling_tat_spans_calendar_days(run):
    cases = [
        took(2 * n, bus_dt=f"{day:02d}-01-2024") for n, day in enumerate((1, 7, 8, 29))
    ]
    assert [row[2:] for row in run("client_rolling_tat", *cases)] == [
        (1, 1.0, 1, 1.0),
        (2, 2.0, 2, 2.0),
        (2, 4.0, 3, 3.0),
        (1, 7.0, 3, 5.0),
    ]


def test_client_month_change_includes_month_after_last_activity(run):
    assert run("client_month_change", {"case_entr_dt": "31-12-2023"}, {}, {}, {}) == [
        ("007", date(2023, 12, 1), 1, 0, None),
        ("007", JANUARY, 3, 1, 2.0),
        ("007", FEBRUARY, 0, 3, -1.0),
    ]


def test_client_concentration(run):
    assert run(
        "client_concentration", *of("9", "9", "008", "007", None), **CLIENTS
    ) == [
        ("007", 1, 2, 0.75, True),
        ("008", 1, 3, 1.0, False),
        ("9", 2, 1, 0.5, False),
    ]


def test_dimension_key_conflicts(run):
    assert run("dimension_key_conflicts", **CLIENTS) == [
        ("dim_clients", None, 1, 1, "null_key"),
        ("dim_clients", "007", 2, 2, "conflict"),
        ("dim_clients_top", "007", 2, 2, "conflict"),
        ("dim_clients_top", "008", 2, 1, "repeat"),
    ]


def test_client_coverage(run):
    assert run(
        "client_coverage", *of("007", "008", "009", "7", "7", None), **CLIENTS
    ) == [
        ("001", "idle", 0, None, None),
        ("009", "late", 1, LANDED_AT, SECOND),
        ("7", "unknown", 2, LANDED_AT, None),
    ]


def test_client_id_repairs(run):
    clients = [("007", "Arc"), ("08", "Bay"), ("008", "Cove")]
    actual = run("client_id_repairs", *of("007", " 7", "8", "70"), clients_all=clients)
    assert actual == [(" 7", 1, 1, "007"), ("8", 1, 2, None)]


def test_detail_star_lookup(run):
    assert run("detail_star_lookup", *of("007", "001", None), **CLIENTS) == [
        (0, "IQ0", "007", "Arc AG", "Y", True),
        (1, "IQ1", "001", None, None, True),
        (2, "IQ2", None, None, None, False),
    ]


def test_clients_upsert_retains_removed_clients(run):
    assert run("clients_upsert", **CLIENTS) == [
        ("001", None, False, None),
        ("007", "Arc AG", True, THIRD),
        ("008", None, False, SECOND),
        ("009", " arc  ag", True, THIRD),
    ]


def test_clients_delivery_diff(run):
    assert run("clients_delivery_diff", **CLIENTS) == [
        (FIRST, "001", "removed", None, None),
        (SECOND, "007", "removed", "Arc AG", None),
        (SECOND, "008", "renamed", "Bay", None),
        (SECOND, "009", "added", None, " arc  ag"),
        (THIRD, "007", "added", None, "Arc AG"),
        (THIRD, "008", "removed", None, None),
    ]


def test_clients_name_history_adds_new_version_for_returning_client(run):
    assert run("clients_name_history", **CLIENTS) == [
        ("007", FIRST, SECOND, "Arc AG", 1, False),
        ("007", THIRD, None, "Arc AG", 2, True),
        ("008", FIRST, SECOND, "Bay", 1, False),
        ("008", SECOND, THIRD, None, 2, False),
        ("009", SECOND, None, " arc  ag", 1, True),
    ]


def test_top_flag_as_of_applies_client_list_from_its_landing_date(run):
    cases = [
        {"bus_dt": day} for day in ("04-01-2024", "05-01-2024", "10-01-2024", None)
    ]
    top_client_rows = [("007", "N", FIRST), ("008", "Y", SECOND)]
    rows = run(
        "top_flag_as_of", *cases, clients_top_deliveries=top_client_rows, **CLIENTS
    )
    assert [row[3:] for row in rows] == [
        (None, "Y"),
        (FIRST, "N"),
        (SECOND, None),
        (None, "Y"),
    ]


def test_client_identity_groups_match_names_transitively(run):
    clients = [
        ("c", "Arc  AG"),
        ("b", " arc ag"),
        ("b", "Bay"),
        ("a", "bay"),
        ("x", " "),
        ("y", " "),
    ]
    assert run("client_identity_groups", clients_all=clients) == [
        *((client_id, "a", 3) for client_id in "abc"),
        ("x", "x", 1),
        ("y", "y", 1),
    ]


def test_event_object_metadata(run):
    records = [record(key="a+b"), record(key="a+b", etag="old"), record(key="a%2Bb")]
    events = [make_message(1, *records, record(name="ObjectRemoved:Delete"))] * 2
    assert run(
        "event_object_metadata",
        feed_events=events,
        feed_objects=[make_object_row("a b")],
    ) == [
        (1, 1, BUCKET, "a b", "text/csv", 10, LANDED_AT, "current"),
        (1, 2, BUCKET, "a b", "text/csv", 10, LANDED_AT, "replaced"),
        (1, 3, BUCKET, "a+b", None, None, None, "missing"),
    ]


def test_object_event_reconcile_uses_latest_record(run):
    delete_record = record(key="d", name="ObjectRemoved:Delete")
    events = [make_message(1, *(record(key=key) for key in "abcd"), delete_record)]
    objects = [
        make_object_row("a"),
        make_object_row("b", etag="new"),
        make_object_row("d"),
        make_object_row("e"),
    ]
    assert run("object_event_reconcile", feed_events=events, feed_objects=objects) == [
        (BUCKET, "b", "other_version", LANDED_AT, LANDED_AT),
        (BUCKET, "c", "vanished", LANDED_AT, None),
        (BUCKET, "d", "unannounced", LANDED_AT, LANDED_AT),
        (BUCKET, "e", "unannounced", None, LANDED_AT),
    ]


def test_feed_schedule_gaps(run):
    names = [
        "0103_1",
        "0103_2",
        "0103_3 (manual)",
        "0105_2",
        "0105_2+fix",
        "0105_4",
        "0230_1",
    ]
    objects = [
        make_object_row(f"opt2/large/investigations_2024{name}.csv") for name in names
    ]
    assert run("feed_schedule_gaps", feed_objects=objects) == [
        (BUCKET, date(2024, 1, 4), 0, "1,2,3"),
        (BUCKET, FIFTH, 1, "1,3"),
    ]


def test_feed_size_anomalies_differ_from_median_more_than_tenfold(run):
    sizes = (0, 9, 10, 90, 110, 200, 1000, 1001)
    objects = [make_object_row(f"opt2/large/{size}.csv", size) for size in sizes]
    assert [row[2:] for row in run("feed_size_anomalies", feed_objects=objects)] == [
        (0, 100.0, "empty"),
        (1001, 100.0, "large"),
        (9, 100.0, "small"),
    ]


def test_nan_values_and_nested_object_keys_are_dead_lettered(run):
    events = [
        make_message(1)
        | {"body": json.dumps({"Records": [record(size=float("nan"))]})},
        make_message(2, record(key={"a": 1}, etag=["e"])),
        make_message(3, record(key='{"a":1}')),
    ]
    decoded = run("event_decode", feed_events=events)
    assert [row[:1] + row[5:] for row in decoded] == [
        (2, None, 10, None),
        (3, '{"a":1}', 10, "e1"),
    ]
    dead_letters = run("event_dead_letters", feed_events=events)
    assert [row[::2] for row in dead_letters] == [(1, "bad_json"), (2, "missing_field")]


def test_business_day_completeness_counts_first_arrivals(run):
    resent_lines = [{"inqr_id": "same", "landed": f"2024-01-0{day}"} for day in (5, 7)]
    assert run(
        "business_day_completeness", *resent_lines, {"bus_dt": "01-01-2024"}
    ) == [
        (JANUARY, 1, 0, 1, 4, 1.0),
        (FIFTH, 1, 1, 0, 0, 0.0),
        *((date(2024, 1, day), 0, 0, 0, None, None) for day in (6, 7)),
    ]


def test_delivery_rule_checks(run):
    cases = [
        {"frst_rslv_dt": "01-01-2024"},
        {"client_id": None, "frst_rslv_dt": "31-12-2023"},
        {"last_ropned_dt": "06-01-2024"},
        {"ropn_cn": "0"},
        {"last_ropned_dt": None},
    ]
    assert run("delivery_rule_checks", *cases) == [
        ("a.csv", LANDED_AT, 5, 1, 1, 1, 2, 1, 1)
    ]


def test_repeated_lines_reference_earliest_landed_line(run):
    line_overrides = [
        {"landed": "2024-01-06"},
        {},
        {},
        {"file": "b.csv"},
        {"inqr_amt": "0100"},
    ]
    assert run(
        "repeated_lines",
        *({"inqr_id": None, **overrides} for overrides in line_overrides),
    ) == [
        (0, "a.csv", 1, "resent_file"),
        (2, "a.csv", 1, "same_delivery"),
        (3, "b.csv", 1, "other_file"),
    ]


def test_csv_schema_inference(run):
    fields = {
        "prpc_lob_seq_id": "2147483647",
        "ropn_cn": "2147483648",
        "inqr_amt": "1e3",
    }
    rows = run(
        "csv_schema_inference",
        fields | {"case_own_nm": None, "calc_rslv_dt": "31-02-2024"},
    )
    assert {row[1]: row[2:] for row in rows}.items() >= {
        ("prpc_lob_seq_id", ("int", 1, 0)),
        ("ropn_cn", ("bigint", 1, 0)),
        ("inqr_amt", ("double", 1, 0)),
        ("client_id", ("int", 1, 1)),
        ("bus_dt", ("date", 1, 0)),
        ("calc_rslv_dt", ("string", 1, 0)),
        ("case_own_nm", ("empty", 0, 0)),
    }


def test_summ_declared_widths_overflow_above_smallint_max(run):
    cases = [
        {"client_id": day, "frst_rslv_dt": f"{day}-09-2113"} for day in ("17", "18")
    ]
    assert run("summ_declared_widths", *cases, took(-1), took(-4)) == [
        (FIFTH, "007", -3, -1, 200, 2, False),
        (FIFTH, "17", 32767, 32767, 100, 1, False),
        (FIFTH, "18", None, None, 100, 1, True),
    ]


def test_warehouse_lake_reconcile(run):
    max_length_case = {"client_id": "008", "case_own_nm": "q" * 100}
    cases = [{}, {"case_own_nm": "q" * 101}, {"inqr_amt": "1.5"}, max_length_case]
    assert run("warehouse_lake_reconcile", *cases) == [
        (FIFTH, "007", 3, 1, 200, 100, 100)
    ]


def test_mart_checks(run):
    assert run("mart_checks", {}, {"client_id": None, "inqr_id": None}, **CLIENTS) == [
        ("dim_clients", 5, 1, None, None),
        ("dim_clients_top", 4, 0, None, None),
        ("fact_detail", 3, 1, 2, 300),
        ("fact_summ", 2, 1, 2, 300),
        ("feed", 2, 1, 1, 200),
    ]


def test_detail_profile_orders_each_column_by_its_type(run):
    amounts = [{"inqr_amt": amount} for amount in ("8", "10", "12", "many")]
    column_stats = {row[0]: row[1:] for row in run("detail_profile", *amounts)}
    assert column_stats["inqr_amt"] == (3, 1, 10.0, 2.0, "8", "12")
    assert column_stats["bus_dt"] == (4, 0, None, None, "2024-01-05", "2024-01-05")


def test_previews_sort_nulls_last_and_limit_to_ten_rows(run):
    cases = [{"bus_dt": None}, *of(None, *"987654321")]
    assert [row[2] for row in run("summ_preview", *cases)] == [*"123456789", None]
    assert [row[1] for row in run("detail_preview", *cases)] == [1, 10, *range(2, 10)]
