"""Tests that captures are checked against the URL list entries in effect at fetch time."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import unix_seconds

from feedmart.llm.url_filters import VERDICT_COLUMNS, judge_captures, validity_intervals
from tests.comparing import collect_rows
from tests.llm.corpora import make_df, get_physical_plan, with_conflicting_columns

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, allows boolean, pattern string, listed boolean, effective_at timestamp"


def hour(hours_since_epoch: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(hours=hours_since_epoch)


def reference_verdict(
    host: str, path: str, fetched_at: datetime, entries: list[tuple]
) -> tuple:
    """Compute the expected verdict by replaying all list entries up to ``fetched_at``."""
    state = {}
    for list_name, allows, pattern, listed, effective_at in sorted(
        entries, key=lambda entry: entry[:2:-1]
    ):
        if effective_at <= fetched_at:
            state[list_name, allows, pattern] = listed
    matches = []
    for (list_name, allows, pattern), listed in state.items():
        domain, slash, path_prefix = pattern.partition("/")
        in_domain = f".{host}".endswith(f".{domain}")
        if listed and in_domain and f"{path}/".startswith(f"{slash}{path_prefix}/"):
            matches.append(
                (-domain.count("."), -pattern.count("/"), allows, list_name, pattern)
            )
    *_, allows, list_name, pattern = min(matches, default=(True, None, None))
    return not allows, list_name, pattern


def test_builds_validity_intervals_from_entries(spark):
    history = [
        (False, 0),
        (True, 1),
        (True, 2),
        (False, 3),
        (False, 4),
        (False, 5),
        (True, 5),
    ]
    entries = [
        ("spam", False, "a.example", listed, hour(offset)) for listed, offset in history
    ]
    entries += [(None, None, "HTTP://B.Example./x/", None, hour(7))] * 2
    entries += [
        ("spam", False, pattern, True, hour(1)) for pattern in (None, "", "/path")
    ]
    entries += [("spam", False, "undated.example", True, None)]
    intervals_df = validity_intervals(
        with_conflicting_columns(
            make_df(spark, entries, ENTRIES_SCHEMA), "valid_to", "previous"
        )
    )
    hour_columns = {
        name: unix_seconds(name) / 3600 for name in ("valid_from", "valid_to")
    }
    assert collect_rows(intervals_df.withColumns(hour_columns)) == [
        (None, False, "b.example/x", 7, None),
        ("spam", False, "a.example", 1, 3),
        ("spam", False, "a.example", 5, None),
    ]


def test_verdicts_match_reference_implementation(crowded):
    rng = random.Random(1)
    hosts = ["a.example"] * 4 + [
        "www.a.example",
        "x.www.a.example",
        "aa.example",
        "b.example",
    ]
    paths = ["", "", "/p", "/p/q", "/pq", "/p/q/r"]
    url_lists = [("ads", False), ("spam", False), ("fine", True)]

    def generate_visit() -> tuple[str, str, datetime]:
        return rng.choice(hosts), rng.choice(paths), hour(rng.randint(-99, 99))

    entries = [
        (*rng.choice(url_lists), host + path, rng.random() < 0.4, effective_at)
        for host, path, effective_at in (generate_visit() for _ in range(250))
    ]
    visits = [generate_visit() for _ in range(900)]
    captures = [
        (n, f"https://{host}{path}?q=/p", fetched_at)
        for n, (host, path, fetched_at) in enumerate(visits)
    ]
    verdicts_df = judge_captures(
        make_df(crowded, captures, CAPTURES_SCHEMA),
        make_df(crowded, entries, ENTRIES_SCHEMA),
    )
    expected = [
        (n, *reference_verdict(*visit, entries)) for n, visit in enumerate(visits)
    ]
    assert (
        collect_rows(verdicts_df, "page_id", "blocked", "list_name", "pattern")
        == expected
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_handles_edge_case_urls_and_interval_boundaries(spark):
    entries = [
        ("spam", False, "bad.example", offset == 1, hour(offset)) for offset in (1, 50)
    ]
    one_microsecond = timedelta(microseconds=1)
    cases = [
        (" HTTP://user:pw@WWW.Bad.Example.:8080/x#y", hour(1), True),
        ("bad.example/no/scheme", hour(50) - one_microsecond, True),
        (f"//{'a.' * 50_000}bad.example{'/b' * 50_000}", hour(2), True),
        ("http://bad.example", hour(50), False),
        ("http://bad.example", hour(1) - one_microsecond, False),
        ("http://bad.example", None, False),
        ("http://bad.example@good.example/bad.example", hour(2), False),
        ("http://notbad.example", hour(2), False),
        *(
            (url, hour(2), False)
            for url in (None, "", "http://[::1]:80/", "???", "http://.../")
        ),
    ]
    rows = [(n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(cases)] * 2
    captures_df = with_conflicting_columns(
        make_df(spark, rows, CAPTURES_SCHEMA), "address", "time", "blocked", "day"
    )
    verdicts_df = judge_captures(captures_df, make_df(spark, entries, ENTRIES_SCHEMA))
    assert verdicts_df.columns == [
        *captures_df.drop("blocked").columns,
        *VERDICT_COLUMNS,
    ]
    expected = sorted([(n, case[2], "time") for n, case in enumerate(cases)] * 2)
    assert collect_rows(verdicts_df, "page_id", "blocked", "time") == expected


def test_empty_lists_block_nothing(spark):
    captures_df = make_df(spark, [(None, "http://a.example", hour(1))], CAPTURES_SCHEMA)
    verdicts_df = judge_captures(captures_df, make_df(spark, [], ENTRIES_SCHEMA))
    assert collect_rows(verdicts_df, *VERDICT_COLUMNS) == [
        (False, None, None, None, None)
    ]
