"""Parse the JSON notifications that object storage sends when a file is created or deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    startswith,
    transform,
)
from pyspark.sql.types import ArrayType, StringType, VariantType

from feedmart.functions.dates import parse_instant
from feedmart.functions.numbers import parse_integer
from feedmart.functions.text import (
    decode_object_key,
    json_scalar_to_string,
    parse_json_object,
)
from feedmart.schemas import struct

# Values are read untyped and cast later, so a malformed value does not affect the other fields.
RECORD = struct(
    eventTime=StringType(),
    eventName=VariantType(),
    s3=struct(
        bucket=struct(name=VariantType()),
        object=struct(key=VariantType(), size=StringType(), eTag=VariantType()),
    ),
)


def parse_records(body: Column) -> Column:
    """Parse the ``Records`` array with the ``RECORD`` schema; null if missing or not valid JSON."""
    records = parse_json_object(body, struct(Records=ArrayType(RECORD)))["Records"]
    # One schema mismatch fails the whole array, so fall back to parsing each record separately.
    raw_records = parse_json_object(body, struct(Records=ArrayType(StringType())))[
        "Records"
    ]
    return coalesce(
        records, transform(raw_records, lambda text: from_json(text, RECORD))
    )


def is_creation(event_name: Column | str = "event_name") -> Column:
    """Return a predicate that matches ``ObjectCreated`` events."""
    return startswith(event_name, lit("ObjectCreated:"))


def decode_events(messages: DataFrame, first_only: bool = False) -> DataFrame:
    """Explode each message into one row per record, keeping only the first if ``first_only``.

    Messages with invalid JSON produce no rows. Missing or malformed values become null.
    """
    records = parse_records(col("body"))
    if first_only:
        records = F.slice(records, 1, 1)
    return messages.select("*", posexplode(records).alias("place", "record")).select(
        "message_id",
        "received_at",
        (col("place") + 1).alias("record_no"),
        parse_instant(col("record.eventTime")).alias("event_time"),
        json_scalar_to_string(col("record.eventName")).alias("event_name"),
        json_scalar_to_string(col("record.s3.bucket.name")).alias("bucket_name"),
        decode_object_key(json_scalar_to_string(col("record.s3.object.key"))).alias(
            "object_key"
        ),
        parse_integer(col("record.s3.object.size"), "bigint").alias("size_bytes"),
        json_scalar_to_string(col("record.s3.object.eTag")).alias("etag"),
    )
