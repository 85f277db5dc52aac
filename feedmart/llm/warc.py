"""Archive web pages as WARC records with deduplicated payloads, and restore them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    current_timestamp,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
)

from feedmart import storage
from feedmart.llm.batches import prepare_workers
from feedmart.llm.expressions import let
from feedmart.llm.warc_source import HEADER_SCHEMA, SCHEMA, WarcDataSource
from feedmart.operators.joins import join_lookup
from feedmart.workspace import materialize, releases_scratch, scratch_scope

# Values defined by the WARC standard, and the HTTP status line and headers written for each page.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_PAGE_ID_FIELD = "Page-ID"
# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable predicate pushdown."""
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
    **options: int | bool,
) -> DataFrame:
    """Read the records at ``path`` matching ``condition``; headers only if ``payloads`` is false.

    Header predicates in ``condition`` are pushed down to the reader. Later filters are not, since
    Spark would apply one of them to every scan of the DataFrame. ``options`` go to the data source.
    """
    register(spark)
    reader = spark.read.format("warc").schema(SCHEMA if payloads else HEADER_SCHEMA)
    defaults = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        "pushDown": True,
    }
    records = reader.load(storage.qualified(spark, path), **(defaults | options))
    # The non-deterministic filter is a barrier: Spark cannot push later predicates past it.
    return records.filter(condition).filter(spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: str, **options: int) -> None:
    """Append ``records`` to ``output_dir``, using the WARC data source's columns and options."""
    spark = records.sparkSession
    register(spark)
    storage.make_folder(spark, output_dir)
    # Spark resolves the writer in the thread's active session, which may not be the DataFrame's.
    with _use_active_session(spark):
        records.write.save(
            storage.qualified(spark, output_dir), "warc", "append", **options
        )


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of ``payload`` in uppercase base32."""

    def hex_to_base32(digest: Column) -> Column:
        parts = (
            conv(substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        joined = concat(*(lpad(part, 8, "0") for part in parts))
        return translate(joined, _SPARK_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


@scratch_scope()
def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: Column | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), dated now by default.

    The payload is the UTF-8 HTML, or empty if that is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the rest become revisit records. Duplicates of that row and pages with a null ID are also
    written as responses. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    can_revisit = isnotnull("page_id") & (length(payload) >= min_revisit_bytes)
    content_hash = when(can_revisit, unhex(sha2(payload, 256))).alias("content")
    date = (current_timestamp() if fetched_at is None else fetched_at).alias("date")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash, date
    )
    id_bounds = F.min("page_id").alias("first"), F.max("page_id").alias("last")
    id_ranges = hashed_pages.groupBy("content").agg(*id_bounds)
    duplicates = id_ranges.filter(isnotnull("content") & (col("first") < col("last")))
    with_first_id = join_lookup(
        hashed_pages, materialize(duplicates.drop("last")), ["content"]
    )

    is_revisit = (col("page_id") > col("first")).eqNullSafe(True)
    page_id_header = create_map(lit(_PAGE_ID_FIELD), col("page_id").cast("string"))
    records = with_first_id.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        "date",
        col("url").alias("target_uri"),
        lit(_HTTP_RESPONSE).alias("content_type"),
        concat(lit("sha1:"), payload_digest(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("first")).alias("refers_to"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        page_id_header.alias("other_headers"),
        lit(_HTTP_HEAD).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, output_dir)


@releases_scratch
def page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return metadata for each page that :func:`archive_pages` wrote to ``path``.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. A revisit takes
    them from the response whose page ID is ``refers_to``; they are null if it is missing.
    """
    metadata_cols = "page_id", "record_type", "url", "record_id"
    responses = materialize(
        _read_page_records(spark, path, "response").select(
            *metadata_cols,
            length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
        )
    )
    revisits = materialize(
        _read_page_records(spark, path, "revisit").select(*metadata_cols)
    )
    originals = responses.drop("record_type", "url").withColumnRenamed(
        "page_id", "refers_to"
    )
    resolved = join_lookup(
        revisits, originals.distinct(), ["record_id"], sized_like=originals
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


@releases_scratch
def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Restore the ``page_id``, ``url``, ``html`` and ``fetched_at`` saved by :func:`archive_pages`.

    Null HTML is restored as an empty string, and line breaks in URLs stay escaped. Duplicate rows
    are preserved. A revisit's HTML is null if its response is missing.
    """
    metadata_cols = "record_id", "page_id", "url", col("date").alias("fetched_at")
    html = col("payload").cast("string").alias("html")
    responses = _read_page_records(spark, path, "response").select(*metadata_cols, html)
    revisits = materialize(
        _read_page_records(spark, path, "revisit").select(*metadata_cols)
    )
    ref_ids = revisits.select("record_id").distinct()
    originals = join_lookup(
        responses.select("record_id", "html"), ref_ids, ["record_id"], "inner"
    )
    resolved = join_lookup(revisits, materialize(originals.distinct()), ["record_id"])
    return responses.unionByName(resolved).select(
        "page_id", "url", "html", "fetched_at"
    )


def _read_page_records(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Read pages of one ``record_type``; ``record_id`` points to the record storing the payload."""
    is_response = record_type == "response"
    records = read_warc(
        spark, path, col("record_type") == record_type, payloads=is_response
    )
    page_id = try_element_at("other_headers", lit(_PAGE_ID_FIELD.lower()))
    return records.withColumns(
        {
            "page_id": page_id.try_cast("bigint"),
            "url": col("target_uri"),
            "record_id": col("record_id" if is_response else "refers_to"),
        }
    )


@contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(previous.get() if previous.isDefined() else None)


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page ID and payload, so a revisit can compute its response's ID."""
    digest = md5(concat_ws(" ", col(page_id_col), sha1("payload")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
