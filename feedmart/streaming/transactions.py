"""Streaming jobs over transaction lines: running totals and inquiry change tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DateType, LongType, ShortType, StringType, TimestampType

from feedmart.functions.text import normalize_owner_name
from feedmart.operators.dimensions import with_is_top
from feedmart.operators.facts import LANDING_ORDER, summarise, to_detail
from feedmart.operators.feed_types import cast_feed_fields
from feedmart.operators.joins import join_lookup
from feedmart.operators.ordered import latest_per_key, with_previous
from feedmart.schemas import struct
from feedmart.sinks.tables import ParquetTable
from feedmart.streaming.runner import BATCH, for_each_batch
from feedmart.workspace import materialize

_TRACKED_FIELDS = struct(
    calc_rslv_dt=DateType(), ropn_cn=ShortType(), owner=StringType()
)
_INQUIRY_STATE = struct(
    _TRACKED_FIELDS, inqr_id=StringType(), landed_at=TimestampType(), line_id=LongType()
)
INQUIRY_CHANGES = struct(
    line_id=LongType(),
    change_type=StringType(),
    inqr_id=StringType(),
    landed_at=TimestampType(),
)


def track_daily_totals(
    lines: DataFrame, top_clients: DataFrame, root: str
) -> DataFrame:
    """Maintain and return the summary measures per business day for top and other clients.

    There are only two rows per day, so each batch overwrites the whole table.
    """
    totals = summarise(with_is_top(to_detail(lines), top_clients), ["bus_dt", "is_top"])
    table = ParquetTable(
        lines.sparkSession, f"{root}/daily_totals", totals.schema.toNullable()
    )
    for_each_batch(totals, root, lambda batch, _: table.overwrite(batch), "complete")
    return table.read()


def track_inquiries(lines: DataFrame, root: str, compact_every: int = 8) -> DataFrame:
    """Log when an inquiry is ``new``, ``resolved``, ``reopened`` or ``handed_over``; return the log.

    An inquiry's lines must arrive in landing order across batches, or the job fails before logging
    an incorrect change. Order within a batch does not matter. State is stored in a table rather
    than in per-key streaming state, so a heavily skewed inquiry ID can be split across tasks.
    Batches are idempotent: each writes only its own partition of both tables and depends only on
    earlier ones. Every ``compact_every`` batches, the state is compacted to one row per inquiry.
    """
    spark = lines.sparkSession
    state = ParquetTable(
        spark, f"{root}/last_seen", struct(_INQUIRY_STATE, BATCH), BATCH.names
    )
    change_log = ParquetTable(
        spark, f"{root}/changes", struct(INQUIRY_CHANGES, BATCH), BATCH.names
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            state.rewrite(lambda stored: _compact_state(stored, batch_id))
        records = batch.withColumn("batch_id", lit(batch_id))
        state.replace_partitions(latest_per_key(records, ["inqr_id"], LANDING_ORDER))
        if batch_id:
            prev_state = materialize(_get_previous_state(state.read(), batch_id))
            _validate_landing_order(prev_state, batch)
            records = records.unionByName(prev_state)
        lagged = with_previous(
            records, ["inqr_id"], LANDING_ORDER, _TRACKED_FIELDS.names
        )
        change_log.replace_partitions(
            _detect_changes(lagged.filter(col("batch_id") == batch_id))
        )

    inquiry_lines = cast_feed_fields(lines).filter(isnotnull("inqr_id"))
    normalized = inquiry_lines.withColumn("owner", normalize_owner_name("case_own_nm"))
    for_each_batch(normalized.select(*_INQUIRY_STATE.names), root, process_batch)
    return change_log.read().select(*INQUIRY_CHANGES.names)


def _compact_state(state: DataFrame, batch_id: int) -> DataFrame:
    latest = latest_per_key(
        state.filter(col("batch_id") < batch_id), ["inqr_id"], LANDING_ORDER
    )
    return latest.withColumn("batch_id", lit(batch_id - 1))


def _validate_landing_order(prev_state: DataFrame, batch: DataFrame) -> None:
    sort_key = F.struct(*LANDING_ORDER)
    first_lines = batch.groupBy("inqr_id").agg(F.min(sort_key).alias("first"))
    if (
        violation := prev_state.join(first_lines, "inqr_id")
        .filter(col("first") <= sort_key)
        .first()
    ):
        raise ValueError(
            f"line {violation['first'].line_id} of inquiry {violation.inqr_id!r} is out of order: "
            f"it does not follow line {violation.line_id} of an earlier batch"
        )


def _get_previous_state(state: DataFrame, batch_id: int) -> DataFrame:
    """Return the latest state from earlier batches for each inquiry in this batch."""
    current_ids = state.filter(col("batch_id") == batch_id).select("inqr_id")
    history = state.filter(col("batch_id") < batch_id)
    matched = join_lookup(history, current_ids, ["inqr_id"], "left_semi")
    return latest_per_key(matched, ["inqr_id"], LANDING_ORDER)


def _detect_changes(df: DataFrame) -> DataFrame:
    resolved_on = col("calc_rslv_dt")
    prev_resolved_on = col("previous.calc_rslv_dt")
    conditions = {
        "new": isnull("previous"),
        "resolved": coalesce(resolved_on > prev_resolved_on, resolved_on.isNotNull()),
        "reopened": col("ropn_cn") > col("previous.ropn_cn"),
        "handed_over": col("owner") != col("previous.owner"),
    }
    change_types = array(
        *(when(condition, change) for change, condition in conditions.items())
    )
    return df.withColumn("change_type", explode(change_types)).dropna(
        subset="change_type"
    )
