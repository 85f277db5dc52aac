"""The ``warc`` Spark data source for reading and writing web archives.

The reader packs small files into partitions and splits large gzipped files across several.
Predicates on header columns are evaluated before a record's block is read, and blocks are skipped
entirely unless the schema includes one of ``BLOCK_COLUMNS``.

Read options: ``partitionBytes``, ``minPartitions``, ``decode`` and ``pushDown``. With ``decode``,
HTTP payloads are dechunked and decompressed, or set to null if decoding fails. Spark 4.1 applies
the most recently pushed predicates to every scan of a loaded DataFrame, so set ``pushDown`` only
when all scans use the same filter; :func:`feedmart.llm.warc.read_warc` guarantees this.

Write options: ``fileBytes``, the size at which a task rolls over to a new file, and the gzip
``level`` (0 for uncompressed files).
"""

from __future__ import annotations

import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.llm import files
from feedmart.llm.http_messages import decode_body, split_http
from feedmart.llm.warc_format import (
    Headers,
    MalformedArchive,
    format_record,
    gzip_member,
    read_records,
)
from feedmart.llm.warc_splits import Split, plan_splits

# Maps each header column to its Spark type and WARC field name.
HEADER_COLUMNS = {
    "record_type": ("string", "WARC-Type"),
    "record_id": ("string", "WARC-Record-ID"),
    "date": ("timestamp", "WARC-Date"),
    "target_uri": ("string", "WARC-Target-URI"),
    "content_type": ("string", "Content-Type"),
    "payload_digest": ("string", "WARC-Payload-Digest"),
    "refers_to": ("string", "WARC-Refers-To"),
    "profile": ("string", "WARC-Profile"),
    "content_length": ("bigint", "Content-Length"),
}
# HTTP messages are parsed into these columns; any other block becomes the payload unchanged.
BLOCK_COLUMNS = {"http_status": "int", "http_head": "string", "payload": "binary"}

HEADER_SCHEMA = ", ".join(
    [*(f"{name} {dtype}" for name, (dtype, _) in HEADER_COLUMNS.items())]
    + ["other_headers map<string, string>", "file string"]
)
SCHEMA = ", ".join(
    [HEADER_SCHEMA, *(f"{name} {dtype}" for name, dtype in BLOCK_COLUMNS.items())]
)

_COLUMN_TO_FIELD = {name: field.lower() for name, (_, field) in HEADER_COLUMNS.items()}
_NAMED_FIELDS = frozenset(_COLUMN_TO_FIELD.values())
_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_NULL_TESTS = (api.IsNull, api.IsNotNull, api.EqualNullSafe)
_BATCH_ROWS, _BATCH_BYTES = 4096, 2**22
_DEFAULT_DATE = datetime.fromtimestamp(0, UTC)


class WarcDataSource(api.DataSource):
    """Data source with one row per WARC record, using ``SCHEMA`` or any subset of its columns."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        min_partitions = int(self.options.get("minPartitions", 1))
        reader_class = WarcPushdownReader if self._is_set("pushDown") else WarcReader
        path = self.options["path"]
        should_decode = self._is_set("decode")
        return reader_class(
            path, schema, partition_bytes, min_partitions, should_decode
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or write to a new folder"
            )
        file_bytes = int(self.options.get("fileBytes", 2**28))
        level = int(self.options.get("level", 1))
        return WarcWriter(self.options["path"], file_bytes, level, uuid.uuid4().hex)

    def _is_set(self, option: str) -> bool:
        return self.options.get(option, "false").lower() == "true"


@dataclass
class FileGroup(api.InputPartition):
    """The file splits read by one task."""

    splits: list[Split]


@dataclass
class WarcReader(api.DataSourceReader):
    """Reader for records matching all ``conditions``. A malformed archive fails the job."""

    path: str
    schema: StructType
    partition_bytes: int
    min_partitions: int
    decodes: bool = False
    conditions: tuple[api.Filter, ...] = ()

    def partitions(self) -> list[FileGroup]:
        archives = files.list_visible_files(self.path)
        return [
            *map(
                FileGroup,
                plan_splits(archives, self.partition_bytes, self.min_partitions),
            )
        ]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        payload_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.splits)):
            rows.append(row)
            payload_bytes += len(row.get("payload") or b"")
            if len(rows) >= _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: Split) -> Iterator[dict]:
        header_cols = [name for name in self.schema.names if name in HEADER_COLUMNS]
        include_blocks = any(name in BLOCK_COLUMNS for name in self.schema.names)
        try:
            with split.open() as archive:
                for headers, block in read_records(
                    archive, self._is_wanted, include_blocks
                ):
                    row = {name: _header_value(headers, name) for name in header_cols}
                    extras = [
                        field
                        for field in headers.items()
                        if field[0] not in _NAMED_FIELDS
                    ]
                    row.update(other_headers=extras, file=split.path)
                    yield (
                        row
                        if block is None
                        else row | self._block_values(headers, block)
                    )
        except (MalformedArchive, EOFError, zlib.error) as exc:
            raise MalformedArchive(f"{split.path}: {exc}") from exc

    def _block_values(self, headers: Headers, block: bytes) -> dict:
        if not headers.get("content-type", "").lower().startswith("application/http"):
            return {"payload": block}
        status, head, body = split_http(block)
        payload = decode_body(head, body) if self.decodes else body
        return {"http_status": status, "http_head": head, "payload": payload}

    def _is_wanted(self, headers: Headers) -> bool:
        return all(
            _evaluate_filter(condition, headers) for condition in self.conditions
        )


class WarcPushdownReader(WarcReader):
    """Reader that supports predicate pushdown on header columns."""

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.conditions = tuple(filter(_is_header_filter, filters))
        return [condition for condition in filters if not _is_header_filter(condition)]


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The paths of the archives staged by one task."""

    paths: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writer that appends archives to a directory, making them visible only once the job succeeds.

    Any column may be missing or null. The defaults are type ``resource``, a random ID, the Unix
    epoch as the date, and an empty payload. If present, ``http_head`` is prepended to the block.
    """

    folder: str
    file_bytes: int
    level: int
    job: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = (
            self._record(row) for batch in iterator for row in _iter_batch_rows(batch)
        )
        part_id = TaskContext.get().partitionId()
        suffix = ".warc.gz" if self.level else ".warc"
        paths = []
        for first_record in records:
            filename = f"part-{part_id:05d}-{len(paths):03d}-{self.job}{suffix}"
            path, stream = files.create_staged_file(self.folder, filename)
            paths.append(path)
            with stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= self.file_bytes:
                        break
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        files.commit_staged_files(
            path for message in messages for path in message.paths
        )

    def _record(self, row: dict) -> bytes:
        row["record_type"] = row.get("record_type") or "resource"
        row["record_id"] = row.get("record_id") or f"<urn:uuid:{uuid.uuid4()}>"
        row["date"] = (row.get("date") or _DEFAULT_DATE).astimezone(UTC).isoformat()[
            :-6
        ] + "Z"
        headers = {field: row.get(name) for name, (_, field) in HEADER_COLUMNS.items()}
        extras = row.get("other_headers") or ()
        headers.update(
            field for field in extras if field[0].lower() not in _NAMED_FIELDS
        )
        block = row.get("payload") or b""
        if (head := row.get("http_head")) is not None:
            block = head.encode("latin-1") + b"\r\n\r\n" + block
        record = format_record(headers, block)
        return gzip_member(record, self.level) if self.level else record


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, batch.num_rows, 256):
        yield from batch[start : start + 256].to_pylist()


def _header_value(headers: Headers, column: str) -> object:
    value = headers.get(_COLUMN_TO_FIELD[column])
    if column == "content_length":
        return int(value)
    if column == "date" and value is not None:
        try:
            timestamp = datetime.fromisoformat(value)
        except ValueError:
            return None
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return value


def _is_header_filter(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in _COMPARISONS or isinstance(condition, _NULL_TESTS)
    return is_supported and condition.attribute[0] in HEADER_COLUMNS


def _evaluate_filter(condition: api.Filter, headers: Headers) -> bool | None:
    """Evaluate ``condition`` with SQL three-valued logic: a comparison with null returns None."""
    if isinstance(condition, api.Not):
        result = _evaluate_filter(condition.child, headers)
        return None if result is None else not result
    value = _header_value(headers, condition.attribute[0])
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_TESTS):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
