"""Event-driven ingestion: load files from a landing bucket in response to its notifications."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    desc,
    isnull,
    row_number,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from feedmart import landing_area, storage
from feedmart.arrivals.dispatch import Dispatcher, route_arrivals
from feedmart.frames import create_literal_df
from feedmart.plans.lake import Lake
from feedmart.plans.warehouse import ClientFile, Warehouse
from feedmart.schemas import struct
from feedmart.sinks.tables import ParquetTable
from feedmart.sources.landed_files import LandedFile, is_safe_object_key
from feedmart.streaming.runner import for_each_batch

REQUEST = struct(
    object_key=StringType(), event_time=TimestampType(), target=StringType()
)
OUTCOMES = struct(
    REQUEST,
    status=StringType(),
    accepted_lines=LongType(),
    rejected_lines=LongType(),
    error=StringType(),
)
MAX_ATTEMPTS = 3

_LAKE_TOP_LIST = landing_area.LAKE_CLIENTS + landing_area.TOP_LIST

# Maps each loaded ``feed_file`` to its (accepted, rejected) line counts.
_Counts = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class Bucket:
    """A landing bucket, readable at ``uri``.

    If ``keeps_versions`` is set, each version is stored at ``uri/<event_micros>/key``.
    """

    name: str
    uri: str
    keeps_versions: bool = False

    def find(
        self, spark: SparkSession, key: str, event_micros: int
    ) -> LandedFile | None:
        """Return the file an event refers to, or ``None`` if it is missing or its key is unsafe."""
        root = self.uri.rstrip("/")
        path = (
            f"{root}/{event_micros}/{key}" if self.keeps_versions else f"{root}/{key}"
        )
        if not (is_safe_object_key(key) and storage.is_file(spark, path)):
            return None
        return LandedFile(path, storage.uri(spark, f"{root}/{key}"), event_micros)


@dataclass(frozen=True)
class _LoadRequest:
    key: str
    event_micros: int
    target: str
    file: LandedFile | None

    def outcome(
        self, status: str, counts: tuple = (0, 0), error: str | None = None
    ) -> tuple:
        return self.key, self.event_micros, self.target, status, *counts, error


class Site:
    """A landing bucket and its downstream lake and warehouse, both stored under ``root``.

    The warehouse is registered in the catalog as ``database`` and the lake as ``<database>_lake``.
    """

    def __init__(
        self, spark: SparkSession, bucket: Bucket, root: str, database: str
    ) -> None:
        self.spark = spark
        self.bucket = bucket
        self.root = root
        self.lake = Lake(spark, f"{root}/lake")
        self.lake_database = f"{database}_lake"
        self.warehouse = Warehouse(spark, database, f"{root}/warehouse")
        self.dispatcher = Dispatcher(spark, root)
        self.audit = ParquetTable(
            spark, f"{root}/request_audit", struct(OUTCOMES, logged_at=TimestampType())
        )

    def catch_up(self, messages: DataFrame) -> None:
        """Run :meth:`serve` on each available micro-batch of the ``messages`` stream, then stop."""
        for_each_batch(messages, self.root, lambda batch, _: self.serve(batch))

    def serve(self, messages: DataFrame) -> None:
        """Load the files for new events in ``messages`` and write each outcome to the audit table.

        A request is ``missing`` if its file is not found, and ``superseded`` if a newer file
        replaces it. A ``failed`` request does not block the others and is retried with later
        batches, up to ``MAX_ATTEMPTS`` attempts in total. Loads overwrite their previous output, so
        the same messages can safely be reprocessed after an interruption.
        """
        self.dispatcher.record_dead_letters(messages)
        outcomes, pending_by_key = [], defaultdict(list)
        # Collect one row per request, since the driver needs the file paths to read them.
        for key, event_micros, target, overwrite_key, is_stale in self._open_requests(
            messages
        ).collect():
            request = _LoadRequest(
                key,
                event_micros,
                target,
                self.bucket.find(self.spark, key, event_micros),
            )
            if request.file and not is_stale:
                pending_by_key[overwrite_key].append(request)
            else:
                outcomes.append(
                    request.outcome("superseded" if request.file else "missing")
                )
        while latest_to_older := {
            pending.pop(): pending for pending in pending_by_key.values() if pending
        }:
            for request, result in self._load(list(latest_to_older)):
                if isinstance(result, Exception):
                    outcomes.append(request.outcome("failed", error=str(result)[:1000]))
                    continue
                outcomes.append(request.outcome("loaded", result))
                outcomes += [
                    older.outcome("superseded") for older in latest_to_older[request]
                ]
                latest_to_older[request].clear()
        entries = create_literal_df(self.spark, outcomes, OUTCOMES.simpleString())
        self.audit.append(
            entries.withColumn("logged_at", current_timestamp()).coalesce(1)
        )

    def requests(self) -> DataFrame:
        """Return each request's current status, marking replaced loads as ``superseded``."""
        is_loaded = col("status") == "loaded"
        last_loaded = col("last_loaded")
        attempt_window = Window.partitionBy(*REQUEST.names).orderBy(desc("logged_at"))
        entries = self.audit.read().withColumn("age", row_number().over(attempt_window))
        latest_attempts = _with_last_loaded(entries.filter(col("age") == 1))
        is_superseded = is_loaded & (col("event_time") < last_loaded)
        overrides = {"status": "superseded", "accepted_lines": 0, "rejected_lines": 0}
        updated_cols = {
            name: when(is_superseded, value).otherwise(col(name))
            for name, value in overrides.items()
        }
        return latest_attempts.withColumns(updated_cols).select(*OUTCOMES.names)

    def _open_requests(self, messages: DataFrame) -> DataFrame:
        """Return pending requests, oldest first, flagging those superseded by a newer load."""
        arrivals = route_arrivals(messages).filter(
            col("bucket_name") == self.bucket.name
        )
        incoming = arrivals.select(*REQUEST.names).dropna()
        has_failed = col("status") == "failed"
        history = (
            incoming.unionByName(self.audit.read(), allowMissingColumns=True)
            .groupBy(*REQUEST.names)
            .agg(
                F.max(when(~has_failed, col("status"))).alias("status"),
                count_if(has_failed).alias("failures"),
            )
        )
        is_pending = isnull("status") & (col("failures") < MAX_ATTEMPTS)
        is_stale = col("event_time") < col("last_loaded")
        pending = (
            _with_last_loaded(history)
            .filter(is_pending)
            .orderBy("event_time", "object_key")
        )
        event_micros = unix_micros("event_time")
        return pending.select(
            "object_key", event_micros, "target", _overwrite_key(), is_stale
        )

    def _load(
        self, requests: Sequence[_LoadRequest]
    ) -> Iterator[tuple[_LoadRequest, tuple | Exception]]:
        """Load client lists individually, then batch-load the transactions that depend on them."""
        batch_loaders = {
            "lake_facts": self._load_lake,
            "stg_investigations": self._load_warehouse,
        }
        for request in requests:
            if request.target not in batch_loaders:
                yield from _load_with_bisection(self._load_list, [request])
        for target, loader in batch_loaders.items():
            if batch := [request for request in requests if request.target == target]:
                yield from _load_with_bisection(loader, batch)

    def _load_list(self, requests: Sequence[_LoadRequest]) -> _Counts:
        (request,) = requests
        if request.target != "lake_dimensions":
            load_id = self.warehouse.refresh_dimension(
                ClientFile(request.key, request.file.path)
            )
            return {
                request.file.feed_file: self._audited(request.target, load_id)[
                    request.key
                ]
            }
        table = "dim_clients_top" if request.key == _LAKE_TOP_LIST else "dim_clients"
        self.lake.load_dimension(table, storage.literal_path(request.file.path))
        self.lake.register(self.lake_database, days=())
        return {request.file.feed_file: (self.lake.tables[table].read().count(), 0)}

    def _load_lake(self, requests: Sequence[_LoadRequest]) -> _Counts:
        days = self.lake.load_files([request.file for request in requests])
        self.lake.register(self.lake_database, days)
        file_names = [(request.file.feed_file,) for request in requests]
        counts = self.lake.stored_lines(days).groupBy("feed_file").count()
        loaded_counts = counts.join(
            create_literal_df(self.spark, file_names, "feed_file string"), "feed_file"
        )
        return {
            feed_file: (line_count, 0)
            for feed_file, line_count in loaded_counts.collect()
        }

    def _load_warehouse(self, requests: Sequence[_LoadRequest]) -> _Counts:
        load_id = self.warehouse.replace_files([request.file for request in requests])
        return self._audited("fact_detail", load_id)

    def _audited(self, target: str, load_id: int) -> _Counts:
        is_this_load = (col("target") == target) & (col("load_id") == load_id)
        entries = self.warehouse.read("load_audit").filter(is_this_load)
        counts = entries.select("feed_file", "data_lines", "bad_lines").collect()
        return {
            feed_file: (total - rejected, rejected)
            for feed_file, total, rejected in counts
        }


def _load_with_bisection(
    loader: Callable[[Sequence[_LoadRequest]], _Counts],
    requests: Sequence[_LoadRequest],
) -> Iterator[tuple[_LoadRequest, tuple | Exception]]:
    """Yield each request with its line counts or error, bisecting and retrying failed batches."""
    try:
        counts = loader(requests)
    except (PySparkException, Py4JJavaError) as error:
        if mid := len(requests) // 2:
            yield from _load_with_bisection(loader, requests[:mid])
            yield from _load_with_bisection(loader, requests[mid:])
        else:
            yield requests[0], error
    else:
        yield from (
            (request, counts.get(request.file.feed_file, (0, 0)))
            for request in requests
        )


def _overwrite_key() -> Column:
    """Return the key a load overwrites: the target for full client lists, else the object key."""
    key, target = col("object_key"), col("target")
    is_full_client_list = target.isin("lake_dimensions", "dim_clients") & (
        key != _LAKE_TOP_LIST
    )
    return when(is_full_client_list, target).otherwise(key)


def _with_last_loaded(requests: DataFrame) -> DataFrame:
    loaded_event_time = when(col("status") == "loaded", col("event_time"))
    return requests.withColumn(
        "last_loaded",
        F.max(loaded_event_time).over(Window.partitionBy(_overwrite_key())),
    )
