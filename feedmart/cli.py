"""Command-line interface. Run with ``python -m feedmart COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import importlib
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.arrivals.folder_sync import FolderSync
from feedmart.arrivals.site import Bucket, Site
from feedmart.plans.backfill import Backfill
from feedmart.plans.lake import FeedFormat, Lake, WriteMode, build_lake
from feedmart.plans.sql_access import SqlConsole
from feedmart.plans.warehouse import ClientFile, Warehouse
from feedmart.quality.stored_mart import StoredMart
from feedmart.session import build_session, bytes_per_batch
from feedmart.sources.file_streams import stream_parquet
from feedmart.sources.raw import read_table, stream_all_lists, stream_table
from feedmart.streaming.arrival_mart import ArrivalMart
from feedmart.workspace import scratch_scope

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "quality",
    "clients",
    "arrivals",
    "reports",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return all jobs that run on a directory of raw tables, keyed by name."""
    modules = [
        importlib.import_module(f"feedmart.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        args.run(build_session(settings=_parse_key_values(args.conf)), args)


def _lake(spark: SparkSession, args: Namespace) -> None:
    """Build the whole lake from the three CSV feeds."""
    feeds = (args.transactions, args.clients, args.top_clients)
    build_lake(spark, *feeds, args.root, args.database, _feed_format(args), args.mode)


def _lake_clients(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the lake's two dimension tables."""
    Lake(spark, args.root).load_dimensions(args.clients, args.top_clients)


def _lake_transactions(spark: SparkSession, args: Namespace) -> None:
    """Load the transaction feed into the lake's two fact tables."""
    lake = Lake(spark, args.root, _feed_format(args))
    lake.load_facts(args.transactions, args.mode)
    lake.register(args.database)


def _lake_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the lake from the archive month by month, resuming where the last run stopped."""
    lake = Lake(spark, args.root, _feed_format(args))
    Backfill(lake, replace_resent=True).run(
        read_table(spark, args.data_dir, "investigations")
    )
    lake.register(args.database)


def _lake_stream(spark: SparkSession, args: Namespace) -> None:
    """Load the transactions and top-client lists archived since the last run, then stop."""
    lake = Lake(spark, args.root, _feed_format(args))
    ArrivalMart(lake).catch_up(
        stream_table(spark, args.data_dir, "investigations"),
        stream_all_lists(spark, args.data_dir, "clients_top"),
    )
    lake.register(args.database)


def _lake_restamp(spark: SparkSession, args: Namespace) -> None:
    """Refresh the flags in the lake's detail fact table from the current top-client list."""
    _write_or_show(Lake(spark, args.root).restamp(), args.output)


def _lake_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the lake's detail fact table."""
    Lake(spark, args.root).compact()


def _warehouse_clients(spark: SparkSession, args: Namespace) -> None:
    """Refresh a warehouse dimension from a client file, routing by its object key."""
    Warehouse(spark, args.database, args.root).refresh_dimension(
        ClientFile(args.key, args.path)
    )


def _warehouse_transactions(spark: SparkSession, args: Namespace) -> None:
    """Load new transaction files into the warehouse."""
    Warehouse(spark, args.database, args.root).load_files(
        args.paths, args.all_or_nothing
    )


def _warehouse_replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess lines that the warehouse rejected only for quoting or date format errors."""
    Warehouse(spark, args.database, args.root).replay_rejects()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Load files added or overwritten since the last run into the lake."""
    lake = Lake(spark, args.root, _feed_format(args))
    FolderSync(lake, args.landing).sync()
    lake.register(args.database)


def _manifest(spark: SparkSession, args: Namespace) -> None:
    """List the files in a synced folder with their row counts and totals in the lake."""
    _write_or_show(
        FolderSync(Lake(spark, args.root), args.landing).manifest(), args.output
    )


def _dispatch(spark: SparkSession, args: Namespace) -> None:
    """Run the loads triggered by notifications received since the last run, then stop."""
    site = Site(spark, Bucket(args.bucket, args.bucket_uri), args.root, args.database)
    batch_bytes = bytes_per_batch(spark)
    site.catch_up(
        stream_parquet(spark, args.notifications, schemas.NOTIFICATIONS, batch_bytes)
    )
    _write_or_show(site.requests().orderBy("event_time", ascending=False), args.output)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Verify, count, profile or preview the tables of a lake or a warehouse."""
    mart = StoredMart(spark, args.root)
    checks = {
        "verify": mart.verify,
        "totals": mart.totals,
        "profile": lambda: mart.profile(args.table),
        "preview": lambda: mart.preview(args.table),
    }
    _write_or_show(checks[args.what](), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script against a lake or a warehouse."""
    if args.warehouse:
        database = Warehouse(spark, args.database, args.root).database
    else:
        database = Lake(spark, args.root).register(args.database)
    script = args.script.read_text("utf-8")
    _write_or_show(
        SqlConsole(database).run(script, **_parse_key_values(args.parameter)),
        args.output,
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of raw tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def _parse_key_values(assignments: Sequence[str]) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in assignments)


def _feed_format(args: Namespace) -> FeedFormat:
    return FeedFormat(args.date_pattern, strict=args.strict, check_header=args.strict)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


_ARGUMENTS = {
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
    "--root": {"required": True, "help": "folder or URI of the mart"},
    "--database": {
        "default": "feedmart",
        "help": "catalog database (default: %(default)s)",
    },
    "--transactions": {"required": True, "help": "CSV file or folder of transactions"},
    "--clients": {"required": True, "help": "CSV file or folder of all clients"},
    "--top-clients": {"required": True, "help": "CSV file or folder of top clients"},
    "--notifications": {
        "required": True,
        "help": "Parquet folder of storage notifications",
    },
    "--bucket": {
        "required": True,
        "help": "name of the landing bucket in the notifications",
    },
    "--bucket-uri": {"required": True, "help": "where that bucket can be read"},
    "--date-pattern": {
        "default": schemas.LAKE_DATE_PATTERN,
        "help": "default: %(default)s",
    },
    "--mode": {"choices": get_args(WriteMode), "default": "replace_all"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a wrong header or an unreadable value",
    },
    "--all-or-nothing": {
        "action": "store_true",
        "help": "refuse files that have a bad line",
    },
    "--table": {"default": "fact_detail", "help": "the table to profile or preview"},
    "--warehouse": {
        "action": "store_true",
        "help": "the root is a warehouse, not a lake",
    },
    "--parameter": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    "--output": {
        "help": "new Parquet folder for the result (default: show its first rows)"
    },
    "landing": {"help": "landing folder, laid out like the bucket"},
    "what": {"choices": ["verify", "totals", "profile", "preview"]},
    "key": {"help": "object key under which the file arrived"},
    "path": {"help": "where the file can be read"},
    "paths": {"nargs": "+", "help": "files, or folders of them"},
    "script": {"type": Path, "help": "local file of SQL statements"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "folder of the raw tables"},
}
_LAKE_OPTIONS = ["--root", "--database", "--date-pattern", "--strict"]
_COMMANDS = {
    "lake": (
        _lake,
        ["--transactions", "--clients", "--top-clients", "--mode", *_LAKE_OPTIONS],
    ),
    "lake-clients": (_lake_clients, ["--clients", "--top-clients", "--root"]),
    "lake-transactions": (
        _lake_transactions,
        ["--transactions", "--mode", *_LAKE_OPTIONS],
    ),
    "lake-backfill": (_lake_backfill, ["data_dir", *_LAKE_OPTIONS]),
    "lake-stream": (_lake_stream, ["data_dir", *_LAKE_OPTIONS]),
    "lake-restamp": (_lake_restamp, ["--root", "--output"]),
    "lake-compact": (_lake_compact, ["--root"]),
    "warehouse-clients": (_warehouse_clients, ["key", "path", "--root", "--database"]),
    "warehouse-transactions": (
        _warehouse_transactions,
        ["paths", "--root", "--database", "--all-or-nothing"],
    ),
    "warehouse-replay": (_warehouse_replay, ["--root", "--database"]),
    "follow": (_follow, ["landing", *_LAKE_OPTIONS]),
    "manifest": (_manifest, ["landing", "--root", "--output"]),
    "dispatch": (
        _dispatch,
        [
            "--notifications",
            "--bucket",
            "--bucket-uri",
            "--root",
            "--database",
            "--output",
        ],
    ),
    "check": (_check, ["what", "--root", "--table", "--output"]),
    "sql": (
        _sql,
        ["script", "--root", "--database", "--warehouse", "--parameter", "--output"],
    ),
    "query": (_query, ["name", "data_dir", "--output"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("feedmart", description="Build and query the inquiry mart.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
