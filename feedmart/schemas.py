"""Central schema definitions for the mart's feeds, dimensions and fact tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Date formats used by the lake and warehouse feeds.
LAKE_DATE_PATTERN = "dd-MM-yyyy"
WAREHOUSE_DATE_PATTERN = "dd/MM/yyyy"

# Maximum length in characters of each transaction field, in file order.
FEED_WIDTHS = {
    "bus_dt": 20,
    "prpc_lob_seq_id": 10,
    "inqr_id": 100,
    "client_id": 50,
    "calc_rslv_dt": 20,
    "case_entr_dt": 20,
    "frst_rslv_dt": 20,
    "last_ropned_dt": 20,
    "ropn_cn": 10,
    "inqr_amt": 100,
    "inqr_amt_ccy": 20,
    "case_own_nm": 100,
}
# Maximum field lengths for the two client feeds.
CLIENT_WIDTHS = {"client_id": 50, "client_name": 100, "top_client_ind": 1}

FEED_FIELDS = tuple(FEED_WIDTHS)
DATE_FIELDS = (
    "bus_dt",
    "calc_rslv_dt",
    "case_entr_dt",
    "frst_rslv_dt",
    "last_ropned_dt",
)
INTEGER_FIELDS = {
    "prpc_lob_seq_id": ShortType(),
    "ropn_cn": ShortType(),
    "inqr_amt": LongType(),
}

# A delivery is identified by file and landing time, so a resent file is a new delivery.
DELIVERY_FIELDS = struct(feed_file=StringType(), landed_at=TimestampType())
DELIVERY = tuple(DELIVERY_FIELDS.names)
LINE_ORIGIN = struct(struct(line_id=LongType()), DELIVERY_FIELDS)

_TEXT_TYPES = dict.fromkeys(FEED_FIELDS, StringType())
FEED_TEXT = struct(**_TEXT_TYPES)
FEED_TYPED = struct(
    **(_TEXT_TYPES | dict.fromkeys(DATE_FIELDS, DateType()) | INTEGER_FIELDS)
)
LANDED_LINES = struct(LINE_ORIGIN, FEED_TEXT)
UNPARSED_LINES = struct(LINE_ORIGIN, line_no=LongType(), line_text=StringType())

DIM_CLIENTS = struct(client_id=StringType(), client_name=StringType())
DIM_CLIENTS_TOP = struct(client_id=StringType(), top_client_ind=StringType())
DIMENSIONS = {"dim_clients": DIM_CLIENTS, "dim_clients_top": DIM_CLIENTS_TOP}
CLIENT_LISTS = struct(DIM_CLIENTS, landed_at=TimestampType())
TOP_LISTS = struct(DIM_CLIENTS_TOP, landed_at=TimestampType())

FEED_WITH_TAT = struct(FEED_TYPED, first_tat=IntegerType(), last_tat=IntegerType())
FACT_DETAIL = struct(FEED_WITH_TAT, top_client_ind=StringType())
# Incremental loads store lineage columns so that they can locate each row later.
TRACED_DETAIL = struct(FEED_WITH_TAT, LINE_ORIGIN)
# A delivery may be loaded in named parts. If a client is listed more than once, each of its lines
# fans out to one row per listing, and all but one are flagged with is_copy.
LAKE_DETAIL = struct(FACT_DETAIL, LINE_ORIGIN, part=StringType(), is_copy=BooleanType())

SUMMARY_GRAIN = ("bus_dt", "client_id")
FACT_SUMM = struct(
    bus_dt=DateType(),
    client_id=StringType(),
    total_tat=LongType(),
    avg_tat=DoubleType(),
    total_value=LongType(),
    rslv_cnt=LongType(),
)

DAY_PARTS = struct(year=StringType(), month=StringType(), day=StringType())

NOTIFICATIONS = struct(
    message_id=LongType(), received_at=TimestampType(), body=StringType()
)
STORED_OBJECTS = struct(
    bucket_name=StringType(),
    object_key=StringType(),
    modified_at=TimestampType(),
    size_bytes=LongType(),
    etag=StringType(),
    content_type=StringType(),
)
