"""Generate small raw tables in which nearly every row is an edge case.

All data is synthetic, including the corrupt lines and messages. Values are sampled repeatedly from
small pools so that ties, duplicates, null keys and skewed keys occur throughout.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random
from urllib.parse import quote_plus

from feedmart.schemas import DATE_FIELDS
from tests.rows import (
    BUCKET,
    HEADER,
    at,
    line,
    make_message,
    record,
    make_unparsed_lines,
    warehouse_text,
    write_raw_tables,
)

GOOD_DATES = [
    "20-11-2023",
    "27-12-2023",
    "28-12-2023",
    "31-12-2023",
    "03-01-2024",
    "04-01-2024",
    "24-01-2024",
    "29-02-2024",
]
EDGE_CASE_DATES = [
    None,
    "01-01-1900",
    "31-12-2199",
    "10-10-1582",
    "07-03-0023",
    "01-01-0000",
    "29-02-2023",
    "31-04-2024",
    "00-01-2024",
    "3-1-2024",
    "03/01/2024",
    "3/1/2024 ",
    "03-01/2024",
    " 03-01-2024",
    "2024-01-03",
    "03-01-24",
    "03-01-2024 00:00",
    "٠٣-٠١-٢٠٢٤",
    "n/a",
    "a date far too long to fit",
]
EDGE_CASE_INTEGERS = [
    None,
    " 2 ",
    "+3",
    "-1",
    "01",
    "-0",
    "32767",
    "32768",
    "-32768",
    "-32769",
    "1.0",
    "1e2",
    "1,000",
    "1 0",
    "+",
    "２",
    "0000000000002",
    "2147483648",
    "99999999999999999999",
]
CLIENTS = ["007"] * 6 + ["008", "009", "7", "007 ", "010", "011", "x" * 51, "#1", None]
OWNERS = [
    "Kim Vale",
    " kim vale ",
    "ÉMILE",
    "émile",
    'Lee, "Desk"',
    "back\\slash",
    "q" * 101,
    None,
]
CURRENCIES = ["USD"] * 6 + [
    "usd",
    " EUR",
    "EUR",
    "€",
    "several currencies, see notes",
    None,
]
CLIENT_NAMES = [
    "Arc Ltd",
    " arc  ltd ",
    "Arc, Ltd",
    'The "Best" Co',
    "Éa",
    "éa",
    "ｚ",
    "😀",
    " ",
    "n" * 101,
    "n" * 100,
    None,
]
FLAGS = ["Y", "Y", "N", "y", "YES", "Y ", None]
DELIVERIES = [
    ("opt2/large/investigations_20231228_1.csv", "2023-12-28 07:00"),
    ("opt2/large/investigations_20231228_1.csv", "2023-12-28 07:30"),
    ("opt2/large/investigations_20231228_1.csv", "2024-01-31 23:59:59.999999"),
    ("opt2/large/investigations_20231231_2 (révisé)+1%.csv", "2023-12-31 13:00"),
    ("no_folder.csv", "2024-01-03 19:00"),
    ("NO_FOLDER.csv", "2024-01-03 19:00"),
    ("opt2/large/" + "long/" * 60 + "name.csv", "2024-01-24 00:00"),
    ("opt2/large/investigations_20240201_1.csv", "2024-02-01 00:00"),
]
LIST_LANDINGS = [
    "2023-12-28 07:30",
    "2023-12-28 23:00",
    "2024-01-04 00:00",
    "2024-01-25 12:00",
]
OBJECT_KEYS = [file for file, _ in DELIVERIES] + [
    "opt2/large/investigations_20231228_2.csv.csv",
    "opt2/large/investigations_20231228_31.csv",
    "opt2/large/investigations_20231230_4.csv",
    "opt2/large/investigations_20240230_1.csv",
    "opt2/large/investigations_20231229_1.CSV",
    "opt2/large/",
    "opt2/small/clients_all.csv",
    "opt3/small/clients_top.csv",
    "opt3/small/Clients_Top.csv",
    "opt3/large/a.csv",
    "OPT2/large/a.csv",
]
MALFORMED_BODIES = [
    None,
    "",
    "  ",
    "\t",
    "gateway timed out",
    "null",
    "7",
    "[]",
    "{}",
    '{"Records":null}',
    '{"Records":{}}',
    '{"Records":[]}',
    '{"Records":"[{}]"}',
    '{"records":[{}]}',
    '{"Records":[{}]',
    '{"Records":[{}]} trailing',
    '{"Records":[{}]}]',
    '{"Records":[{}]},{}',
    '[{"Records":[{}]}]',
    ' {\n"Records" : [ {} , null, 5, {"s3": "x"} ] } ',
    "{'Records':[{}]}",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all raw tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    return write_raw_tables(
        data_dir,
        investigations=_generate_landed_lines(rng),
        investigation_lines=_generate_unparsed_lines(rng),
        clients_all=_generate_client_list(rng, CLIENT_NAMES),
        clients_top=_generate_client_list(rng, FLAGS),
        clients_all_deliveries=_generate_list_updates(rng, CLIENT_NAMES),
        clients_top_deliveries=_generate_list_updates(rng, FLAGS),
        feed_events=_generate_messages(rng),
        feed_objects=_generate_objects(rng),
    )


def _generate_fields(rng: Random, edge_case_rate: float) -> dict:
    def sample_value(typical_values: list, edge_cases: list) -> str | None:
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    return {name: sample_value(GOOD_DATES, EDGE_CASE_DATES) for name in DATE_FIELDS} | {
        "prpc_lob_seq_id": sample_value(["1", "2"], EDGE_CASE_INTEGERS),
        "inqr_id": rng.choice(
            ["HOT", None, *(f"IQ{rng.randrange(600)}" for _ in range(4))]
        ),
        "client_id": rng.choice(CLIENTS),
        "ropn_cn": sample_value(["0", "0", "1", "2"], EDGE_CASE_INTEGERS),
        "inqr_amt": sample_value(
            ["100", "100", "250", str(rng.randrange(900))], EDGE_CASE_INTEGERS
        ),
        "inqr_amt_ccy": rng.choice(CURRENCIES),
        "case_own_nm": rng.choice(OWNERS),
    }


def _generate_landed_lines(rng: Random) -> list[dict]:
    rows = [_generate_fields(rng, 0.15) for _ in range(600)]
    rows += rng.choices(rows, k=40) + [rows[0]] * 30
    rows += [dict.fromkeys(rows[0])] * 3
    ids = rng.sample(range(-1000, 10_000), len(rows))
    return [line(n, *rng.choice(DELIVERIES), **fields) for n, fields in zip(ids, rows)]


def _generate_unparsed_lines(rng: Random) -> list[dict]:
    def generate_line() -> str:
        fields = {
            name: value or "" for name, value in _generate_fields(rng, 0.05).items()
        }
        return warehouse_text(
            **fields | {n: fields[n].replace("-", "/") for n in DATE_FIELDS}
        )

    valid_line = warehouse_text()
    malformed_lines = [
        "",
        "  ",
        "TRAILER,3",
        valid_line + ",",
        "," * 11,
        HEADER.upper(),
        f'"{valid_line}"',
    ]
    lines = make_unparsed_lines(
        {
            "opt3/large/clean.csv": [
                HEADER,
                valid_line,
                valid_line,
                warehouse_text(case_own_nm="😀" * 100),
            ],
            "opt3/large/dirty é.csv": [
                "\ufeff" + HEADER,
                *(generate_line() for _ in range(80)),
                *malformed_lines,
            ],
            "opt3/large/only_header.csv": [HEADER.replace(",", " , ")],
            "opt3/large/reordered.csv": [
                ",".join(reversed(HEADER.split(","))),
                generate_line(),
            ],
            "opt3/large/renamed.csv": [
                HEADER.replace("ropn_cn", "count") + ",bus_dt",
                generate_line(),
            ],
            "opt3/large/no_header.csv": [generate_line() for _ in range(40)],
            "no_first_line.csv": [HEADER, valid_line],
        }
    )
    return lines[:-2] + lines[-1:]


def _generate_client_list(rng: Random, values: list) -> list[tuple]:
    ids = [
        *rng.choices(CLIENTS[5:], k=9),
        *(f"idle{n}" for n in rng.sample(range(8), 6)),
    ]
    return [(client_id, rng.choice(values)) for client_id in ids] + [
        ("steady", values[0])
    ] * 2


def _generate_list_updates(rng: Random, values: list) -> list[tuple]:
    rows = [
        (*row, at(landed_at))
        for landed_at in LIST_LANDINGS
        for row in _generate_client_list(rng, values)
    ]
    return rows + [(None, values[0], at("2024-01-10"))]


def _generate_messages(rng: Random) -> list[dict]:
    def generate_record() -> dict:
        day = rng.randrange(1, 9)
        hour = rng.choice([0, 2, 8, 16, 23])
        event_time = (
            f"2024-01-{day:02d}T{hour:02d}:00:00{rng.choice(['', '.000001', '.250'])}Z"
        )
        return record(
            time=rng.choice([event_time] * 8 + [None, "soon"]),
            key=rng.choice(
                [*(quote_plus(key, "/") for key in OBJECT_KEYS), "100%+%2525%zz", None]
            ),
            name=rng.choice(
                ["ObjectCreated:Put"] * 6 + ["ObjectRemoved:Delete", "created", None]
            ),
            bucket=rng.choice([BUCKET] * 4 + ["other", "unlisted", None]),
            size=rng.choice([0, 10, 2**40, None, "many"]),
            etag=rng.choice(["e1", "e1", "e2", None]),
        )

    messages = [
        make_message(
            n,
            *(generate_record() for _ in range(rng.choice([1, 1, 3]))),
            received=received_at,
        )
        for n, received_at in enumerate(
            rng.choices(["2024-01-04 08:05", "2024-01-03 19:30"], k=120)
        )
    ]
    event_record = record(key=DELIVERIES[0][0])
    for n, time in enumerate(
        ["06:59:59", "07:00", "07:45", "08:00", "08:00:00.000001", "08:31"]
    ):
        messages.append(
            make_message(
                200 + n, event_record, event_record, received=f"2023-12-28 {time}"
            )
        )
    bodies = [
        *MALFORMED_BODIES,
        json.dumps({"trace": "t" * 5000, "Records": [record()]}, indent=2),
    ]
    messages += [
        make_message(300 + n) | {"body": body} for n, body in enumerate(bodies)
    ]
    return messages + rng.choices(messages, k=30)


def _generate_objects(rng: Random) -> list[tuple]:
    keys = [*dict.fromkeys(OBJECT_KEYS), *(f"opt3/large/{n}.csv" for n in range(25))]
    timestamps = [
        at("2024-01-01 00:00"),
        at("2024-01-08 23:59:59"),
        at("2024-01-02 01:00"),
    ]
    sizes = [0, 9, 10, 100, 100, 100, 100, 101, 1000, 1001, 2**62]
    objects = [
        (
            bucket,
            key,
            rng.choice(timestamps),
            rng.choice(sizes),
            "e1",
            rng.choice(["text/csv", None]),
        )
        for bucket in (BUCKET, "other")
        for key in keys
        if rng.random() < 0.85
    ]
    return objects + [("without feeds", "notes.txt", timestamps[0], 1, "e1", None)]
