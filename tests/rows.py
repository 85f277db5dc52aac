"""Builders for small test inputs. All names, ids and messages are synthetic."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart import schemas
from feedmart.sources.raw import TABLES

HEADER = ",".join(schemas.FEED_FIELDS)
BUCKET = "example-landing-00000"

# A reopened case with a first turnaround time of 2 days and a last turnaround time of 1 day.
DEFAULT_FIELDS = {
    "bus_dt": "05-01-2024",
    "prpc_lob_seq_id": "1",
    "inqr_id": "IQ1",
    "client_id": "007",
    "calc_rslv_dt": "05-01-2024",
    "case_entr_dt": "01-01-2024",
    "frst_rslv_dt": "03-01-2024",
    "last_ropned_dt": "04-01-2024",
    "ropn_cn": "1",
    "inqr_amt": "100",
    "inqr_amt_ccy": "USD",
    "case_own_nm": "Kim Vale",
}


def at(timestamp: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def line(
    line_id: int, file: str = "a.csv", landed: str = "2024-01-05 07:00", **overrides
) -> dict:
    """Build a landed transaction line from the default fields and ``overrides``."""
    return (
        {"line_id": line_id, "feed_file": file, "landed_at": at(landed)}
        | DEFAULT_FIELDS
        | overrides
    )


def warehouse_text(**overrides: str) -> str:
    """Build a warehouse CSV line from the default fields and ``overrides``."""
    warehouse_dates = {
        name: DEFAULT_FIELDS[name].replace("-", "/") for name in schemas.DATE_FIELDS
    }
    return ",".join((DEFAULT_FIELDS | warehouse_dates | overrides).values())


def make_unparsed_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build numbered raw lines from ``files``, giving the files consecutive landing dates."""
    numbered_lines = [
        (name, f"2024-02-{day:02d}", line_no, text)
        for day, (name, texts) in enumerate(files.items(), 1)
        for line_no, text in enumerate(texts, 1)
    ]
    return [
        dict(
            line_id=n,
            feed_file=name,
            landed_at=at(day),
            line_no=line_no,
            line_text=text,
        )
        for n, (name, day, line_no, text) in enumerate(numbered_lines)
    ]


def record(
    time: str | None = "2024-01-05T07:00:00.000Z",
    key: str | None = "opt2/large/a.csv",
    name: str | None = "ObjectCreated:Put",
    bucket: str | None = BUCKET,
    size: object = 10,
    etag: str | None = "e1",
) -> dict:
    """Build a single S3 event notification record."""
    s3_object = {"key": key, "size": size, "eTag": etag}
    return {
        "eventTime": time,
        "eventName": name,
        "s3": {"bucket": {"name": bucket}, "object": s3_object},
    }


def make_message(
    message_id: int, *records: object, received: str = "2024-01-05 07:01"
) -> dict:
    """Build an S3 event notification message containing ``records``."""
    body = json.dumps({"Records": list(records)})
    return {"message_id": message_id, "received_at": at(received), "body": body}


def as_arrow(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Convert dict or tuple ``rows`` to an Arrow table."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(as_arrow(rows, schema), schema)


def make_lines_df(spark: SparkSession, *lines: dict) -> DataFrame:
    """Create a DataFrame of landed transaction lines."""
    return make_df(spark, lines, schemas.LANDED_LINES)


def write_raw_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            as_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Write a CSV file with a header, quoting fields where needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def write_feed(path: Path, *row_overrides: dict) -> str:
    """Write a transaction file with one line per override dict, merged over the default fields."""
    rows = [list((DEFAULT_FIELDS | overrides).values()) for overrides in row_overrides]
    return write_csv(path, schemas.FEED_FIELDS, rows)
