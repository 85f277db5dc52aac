"""Route storage notifications to load requests or the dead-letter table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    format_string,
    isnotnull,
    lit,
    trim,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from feedmart import landing_area
from feedmart.frames import filter_without_pushdown
from feedmart.functions.text import is_json_object, json_scalar_to_string
from feedmart.schemas import struct
from feedmart.sinks.tables import ParquetTable
from feedmart.sources.notifications import decode_events, is_creation, parse_records

REQUEST_KEY = ("message_id", "record_no")
LOAD_REQUESTS = struct(
    message_id=LongType(),
    record_no=IntegerType(),
    bucket_name=StringType(),
    object_key=StringType(),
    feed_class=StringType(),
    target=StringType(),
    subject=StringType(),
    notice=StringType(),
)
DEAD_LETTERS = struct(
    message_id=LongType(),
    received_at=TimestampType(),
    reason=StringType(),
    body=StringType(),
)

# Maps each landing prefix to its (feed class, target).
ROUTES = {
    landing_area.LAKE_CLIENTS: ("small", "lake_dimensions"),
    landing_area.LAKE_TRANSACTIONS: ("large", "lake_facts"),
    landing_area.WAREHOUSE_CLIENTS: ("small", "dim_clients"),
    landing_area.WAREHOUSE_TRANSACTIONS: ("large", "stg_investigations"),
}


class Dispatcher:
    """Records load requests and dead letters in tables under ``root``. Does not send email.

    Messages that are already recorded are skipped, so batches may overlap.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.requests = ParquetTable(spark, f"{root}/load_requests", LOAD_REQUESTS)
        self.dead_letters = ParquetTable(spark, f"{root}/dead_letters", DEAD_LETTERS)

    def record_requests(self, messages: DataFrame) -> None:
        """Append new rows from :func:`load_requests` to the request table."""
        self.requests.append_new(load_requests(messages), REQUEST_KEY)

    def record_dead_letters(self, messages: DataFrame) -> None:
        """Append new rows from :func:`find_invalid_messages` to the dead-letter table."""
        self.dead_letters.append_new(find_invalid_messages(messages), ["message_id"])


def route_arrivals(messages: DataFrame) -> DataFrame:
    """Return object-created events under a landing prefix, adding ``feed_class`` and ``target``."""
    key = col("object_key")
    routes = [
        when(key.startswith(prefix), array(lit(feed_class), lit(target)))
        for prefix, (feed_class, target) in ROUTES.items()
    ]
    route = coalesce(*routes)
    target = when(key == landing_area.TOP_LIST_KEY, "dim_clients_top").otherwise(
        route[1]
    )
    arrivals = decode_events(messages).filter(is_creation() & route.isNotNull())
    return arrivals.withColumns({"feed_class": route[0], "target": target})


def load_requests(messages: DataFrame) -> DataFrame:
    """Build one load request per distinct :func:`route_arrivals` record, with notification text."""
    detail_cols = ("bucket_name", "object_key", "size_bytes", "feed_class", "target")
    unique_arrivals = (
        route_arrivals(messages).select(*REQUEST_KEY, *detail_cols).distinct()
    )
    notice_cols = {
        "subject": format_string(
            landing_area.ARRIVED_SUBJECT, "feed_class", "object_key"
        ),
        "notice": landing_area.size_notice(col("size_bytes")),
    }
    return unique_arrivals.withColumns(notice_cols).select(*LOAD_REQUESTS.names)


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that fail validation, with the first matching ``reason``."""
    body, records = col("body"), col("records")
    reason = (
        when(
            array_size(records) > 0,
            when(exists(records, _is_missing_required_field), "missing_field"),
        )
        .when(body.isNull() | (trim(body) == ""), "empty")
        .when(is_json_object(body), "no_records")
        .otherwise("bad_json")
    )
    classified = messages.withColumn("records", parse_records(body)).withColumn(
        "reason", reason
    )
    return (
        filter_without_pushdown(classified, isnotnull("reason"))
        .select(*DEAD_LETTERS.names)
        .distinct()
    )


def _is_missing_required_field(record: Column) -> Column:
    bucket = record["s3"]["bucket"]
    s3_object = record["s3"]["object"]
    event_name = json_scalar_to_string(record["eventName"])
    etag = json_scalar_to_string(s3_object["eTag"])
    required_fields = [
        record["eventTime"],
        event_name,
        json_scalar_to_string(bucket["name"]),
        json_scalar_to_string(s3_object["key"]),
    ]
    missing_size_or_etag = is_creation(event_name) & (
        s3_object["size"].isNull() | etag.isNull()
    )
    return reduce(
        or_, (field.isNull() for field in required_fields), missing_size_or_etag
    )
