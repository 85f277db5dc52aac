"""Tests for WARC read/write round trips and predicate pushdown that skips filtered-out payloads."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import zlib
from datetime import UTC, datetime
from itertools import chain

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from feedmart.llm import warc
from feedmart.llm.warc_format import (
    MalformedArchive,
    format_record,
    gzip_member,
    read_records,
)
from feedmart.llm.warc_source import WarcReader
from feedmart.llm.warc_splits import plan_splits
from feedmart.workspace import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic records mimicking a third-party writer, with a folded header and an invalid date.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Date: never\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Date: 2024-01-05T10:00:00Z\r\nX-Note: one\r\n two\r\n"
    b"Content-Type: application/http\r\nContent-Length: 25\r\n\r\n"
    b"HTTP/1.0 404 No\r\n\r\nbo\r\ndy\r\n\r\n",
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def residual_filters(df) -> str:
    """Return the physical plan's filters that were not pushed down to the source."""
    return " ".join(
        line for line in get_physical_plan(df).splitlines() if " Filter " in line
    )


def read_all(content: bytes, predicate=bool, with_blocks: bool = True) -> list:
    return list(
        read_records(io.BufferedReader(io.BytesIO(content)), predicate, with_blocks)
    )


def test_pages_round_trip_with_deduplicated_payloads(crowded, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né😀"
    long_html = prose(1, 900_000)
    rows = [(5, "u5", "same"), (2, "u2", "same"), (2, "u2", "same"), (9, None, "same")]
    rows += [
        (3, "a\r\nWARC-Type: x", None),
        (4, "", ""),
        (6, "u6", warc_like_html),
        (7, "ü", long_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(crowded, [*rows, (None, "u", "same")], PAGES_SCHEMA), "payload", "first"
    )
    archive_dir = str(tmp_path / "odd name 100%")
    warc.archive_pages(pages_df, archive_dir)
    assert collect_rows(warc.page_inventory(crowded, archive_dir)) == [
        (None, 4, digest("same"), "response", None, "u"),
        *[(2, 4, digest("same"), "response", None, "u2")] * 2,
        (3, 0, digest(""), "response", None, "a%0D%0AWARC-Type: x"),
        (4, 0, digest(""), "revisit", 3, ""),
        (5, 4, digest("same"), "revisit", 2, "u5"),
        (
            6,
            len(warc_like_html.encode()),
            digest(warc_like_html),
            "response",
            None,
            "u6",
        ),
        (7, len(long_html.encode()), digest(long_html), "response", None, "ü"),
        (9, 4, digest("same"), "revisit", 2, None),
    ]
    revisits_df = warc.read_warc(crowded, archive_dir).filter("record_type = 'revisit'")
    assert collect_rows(revisits_df, "http_status", "payload") == [(200, b"")] * 3
    input_df = pages_df.select("page_id", "url", "html").fillna({"html": ""})
    expected_df = input_df.replace("a\r\nWARC-Type: x", "a%0D%0AWARC-Type: x")
    assert collect_rows(
        warc.restore_pages(crowded, archive_dir), *input_df.columns
    ) == collect_rows(expected_df)


def test_empty_input_restores_no_pages(spark, tmp_path):
    warc.archive_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert warc.restore_pages(spark, str(tmp_path)).isEmpty()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")],
        PAGES_SCHEMA,
    )
    warc.archive_pages(pages_df, str(tmp_path), min_revisit_bytes=3)
    inventory_df = warc.page_inventory(spark, str(tmp_path))
    assert collect_rows(inventory_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_archives_pages_from_non_active_session(spark, tmp_path):
    session = spark.newSession()
    warc.archive_pages(
        make_df(session, [(None, None, None)], PAGES_SCHEMA), str(tmp_path)
    )
    assert collect_rows(
        warc.page_inventory(session, str(tmp_path)), "payload_bytes"
    ) == [(0,)]


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "_hidden").write_text("not an archive")
    columns = (
        "record_type",
        "date",
        "http_status",
        "payload",
        col("other_headers")["x-note"],
    )
    actual = (
        warc.read_warc(spark, str(tmp_path))
        .select(*columns)
        .orderBy("record_type")
        .toArrow()
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        *[
            (
                "response",
                datetime(2024, 1, 5, 10, tzinfo=UTC),
                404,
                b"bo\r\ndy",
                "one two",
            )
        ]
        * 3,
        *[("warcinfo", None, None, b"info", None)] * 3,
    ]


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    record_types = ["request", "response", "metadata"]
    uris = [f"http://h{n}.example/" if n % 4 else None for n in range(12)]
    rows = [
        (record_types[n % 3], uri, datetime(2024, 1, 1 + n), b"x" * n)
        for n, uri in enumerate(uris)
    ]
    schema = "record_type string, target_uri string, date timestamp, payload binary"
    warc.write_warc(make_df(spark, rows, schema), str(tmp_path), level=0, fileBytes=300)
    stored_df = materialize(warc.read_warc(spark, str(tmp_path)))
    assert stored_df.count() == 12 and len(list(tmp_path.glob("*.warc"))) > 3
    for condition in [
        "record_type IN ('request', 'metadata') AND content_length BETWEEN 3 AND 8",
        "target_uri NOT LIKE '%h1%' AND target_uri LIKE 'http%' AND record_type <> 'request'",
        "date >= TIMESTAMP '2024-01-05 00:00:00Z' AND NOT target_uri <=> 'http://h5.example/'",
        "target_uri IS NULL AND length(payload) > 0",
    ]:
        pushdown_df = warc.read_warc(spark, str(tmp_path), condition)
        assert (
            collect_rows(pushdown_df, "record_id")
            == collect_rows(stored_df.filter(condition), "record_id")
            != []
        )
        assert condition.split()[0] not in residual_filters(pushdown_df)


def test_dataframe_is_reusable_with_different_predicates(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = warc.read_warc(
        spark, str(tmp_path), "content_length > 0", payloads=False
    )
    response_df, warcinfo_df = (
        records_df.filter(records_df.record_type == kind)
        for kind in ("response", "warcinfo")
    )
    assert collect_rows(response_df.union(warcinfo_df), "record_type") == [
        ("response",),
        ("warcinfo",),
    ]
    assert records_df.count() == 2


def test_skipped_payloads_are_not_decompressed():
    # The first payload is deliberately corrupted so that decompressing it fails.
    corrupt_member = bytearray(
        gzip_member(format_record({"N": "1"}, random.randbytes(9000)), 1)
    )
    corrupt_member[5000] ^= 0xFF
    valid_member = gzip_member(record := format_record({"N": "2"}, b"fine"), 1)
    assert gzip.decompress(valid_member) == record
    assert [
        block
        for _, block in read_all(corrupt_member + valid_member, lambda h: h["n"] == "2")
    ] == [b"fine"]
    assert len(read_all(corrupt_member + valid_member, with_blocks=False)) == 2
    with pytest.raises(Exception, match="incorrect data check"):
        read_all(corrupt_member + valid_member)


@pytest.mark.parametrize("with_blocks", [True, False])
@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        THIRD_PARTY_RECORDS[1][:30],
        THIRD_PARTY_RECORDS[1][:-8],
        gzip_member(THIRD_PARTY_RECORDS[1], 1)[:-3],
        b"WARC/1.0\n\n",
    ],
)
def test_malformed_archive_raises(content, with_blocks):
    with pytest.raises(MalformedArchive):
        read_all(content, with_blocks=with_blocks)


def test_files_are_packed_into_partitions_by_size(tmp_path):
    for name, size in {"a": 250, "b": 60, "c": 40, "d": 30, "e": 30}.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), StructType(), 100, 1).partitions()
    names = [
        "".join(split.path[-1] for split in partition.splits)
        for partition in partitions
    ]
    assert names == ["a", "bc", "de"]


def read_in_ranges(path, range_bytes: int) -> list[list[bytes]]:
    """Return the record blocks read from each byte range of an archive, in file order."""
    partitions = plan_splits([(str(path), path.stat().st_size)], range_bytes, 1)
    blocks_by_split = []
    for split in sorted(chain.from_iterable(partitions), key=lambda split: split.start):
        with split.open() as archive:
            blocks_by_split.append(
                [block for _, block in read_records(archive, bool, True)]
            )
    return blocks_by_split


@pytest.mark.parametrize("range_bytes", [997, 20_000, 300_000])
@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("compress", [gzip.compress, gzip_member])
def test_reads_each_record_once_regardless_of_split_boundaries(
    tmp_path, compress, level, range_bytes
):
    def build_archive(blocks: list[bytes]) -> bytes:
        return b"".join(compress(format_record({}, block), level) for block in blocks)

    rng = random.Random(1)
    blocks = [rng.randbytes(rng.choice([0, 40, 3000])) for _ in range(200)]
    # Simulate crawled archives, whose gzip members appear verbatim inside the outer archive's members.
    blocks[50], blocks[120] = build_archive(blocks[:3]), build_archive(blocks * 2)
    blocks += [b"\x1f\x8b\x08" * 500, build_archive(blocks[:20])]
    (path := tmp_path / "large.warc.gz").write_bytes(build_archive(blocks))
    blocks_by_split = read_in_ranges(path, range_bytes)
    assert (
        list(chain.from_iterable(blocks_by_split)) == blocks
        and sum(map(bool, blocks_by_split)) > 1
    )


def test_single_member_gzip_is_read_by_first_split(tmp_path):
    blocks = [random.Random(n).randbytes(900) for n in range(20)]
    records = b"".join(format_record({}, block) for block in blocks)
    (path := tmp_path / "whole.warc.gz").write_bytes(gzip.compress(records))
    first_split, *other_splits = read_in_ranges(path, 2000)
    assert first_split == blocks and len(other_splits) > 5 and not any(other_splits)


def test_truncation_near_split_boundary_raises(tmp_path):
    members = [
        gzip_member(format_record({}, random.Random(n).randbytes(900)), 1)
        for n in range(9)
    ]
    # The archive is deliberately truncated.
    (path := tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-500])
    with pytest.raises(MalformedArchive):
        read_in_ranges(path, 1000)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    records_df = spark.range(3000, numPartitions=1).selectExpr(
        "string(id) AS record_id"
    )
    warc.write_warc(records_df, str(tmp_path))
    stored_df = warc.read_warc(spark, str(tmp_path), partitionBytes=50_000)
    assert collect_rows(stored_df, "record_id") == collect_rows(records_df)
    assert stored_df.select(spark_partition_id()).distinct().count() > 5


def test_payloads_are_decoded_only_when_decode_is_enabled(spark, tmp_path):
    page = "<p>é</p>\r\n0\r\n\r\n".encode()

    def encode_chunked(body: bytes) -> bytes:
        return b"3;note=1\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (
            body[:3],
            len(body) - 3,
            body[3:],
        )

    chunked_header = "Transfer-Encoding: Chunked"
    gzip_header = "content-encoding:gzip"
    # The last three bodies are deliberately corrupt or undecodable.
    cases = [
        ("X-Content-Encoding: gzip", page, page),
        (chunked_header, encode_chunked(page), page),
        (
            f"{chunked_header}\r\n{gzip_header}",
            encode_chunked(gzip.compress(page)),
            page,
        ),
        ("Content-Encoding: deflate, identity", zlib.compress(page), page),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15), page),
        (chunked_header, b"", b""),
        (chunked_header, encode_chunked(page)[:-9], None),
        (gzip_header, page, None),
        ("Content-Encoding: br", page, None),
    ]
    rows = [
        (str(n), "application/http", f"HTTP/1.1 200 OK\r\n{headers}", body)
        for n, (headers, body, _) in enumerate(cases)
    ]
    schema = "record_id string, content_type string, http_head string, payload binary"
    warc.write_warc(make_df(spark, rows, schema), str(tmp_path))
    for decode, expected_index in ((False, 1), (True, 2)):
        actual = collect_rows(
            warc.read_warc(spark, str(tmp_path), decode=decode), "record_id", "payload"
        )
        assert actual == [
            (str(n), case[expected_index]) for n, case in enumerate(cases)
        ]


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("executor lost")

    records_df = spark.range(50_000, numPartitions=2).selectExpr(
        "string(id) AS record_id"
    )
    warc.write_warc(records_df.mapInArrow(fail_once, records_df.schema), str(tmp_path))
    stored_df = warc.read_warc(spark, str(tmp_path), payloads=False)
    assert (
        tuple(stored_df.agg(count("*"), count_distinct("record_id")).first())
        == (50_000,) * 2
    )
