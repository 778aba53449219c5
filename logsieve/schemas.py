"""Declared schemas of the input tables and of the records the jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCESS_LINES = _struct(
    ("line_id", LongType()), ("file_path", StringType()), ("line_no", LongType()),
    ("ingested_ts", TimestampType()), ("value", StringType()))

PACKED_PAYLOADS = _struct(
    ("payload_id", LongType()), ("sent_ts", TimestampType()), ("value", StringType()))

APP_LOG_LINES = _struct(
    ("file_path", StringType()), ("line_no", LongType()),
    ("ingested_ts", TimestampType()), ("value", StringType()))

SHIPPED_DOCS = _struct(
    ("doc_id", LongType()), ("message", StringType()), ("event_ts", TimestampType()),
    ("ingested_ts", TimestampType()), ("codec", StringType()),
    ("log_type", StringType()), ("agent_host", StringType()))

SEARCH_RESPONSES = _struct(
    ("response_id", LongType()), ("polled_ts", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()))

TRAIN_LINES = _struct(("line_id", LongType()), ("value", StringType()))

EVENTS = _struct(
    ("event_id", LongType()), ("ts", TimestampNTZType()), ("user_id", LongType()),
    ("event_type", StringType()), ("value", DoubleType()), ("props", StringType()))

TABLES: dict[str, StructType] = {
    "access_lines": ACCESS_LINES,
    "packed_payloads": PACKED_PAYLOADS,
    "app_log_lines": APP_LOG_LINES,
    "shipped_docs": SHIPPED_DOCS,
    "search_responses": SEARCH_RESPONSES,
    "train_lines": TRAIN_LINES,
    "events": EVENTS,
}

#: The ten fields of an access entry plus the request time as a timestamp.
ACCESS_RECORD = _struct(
    ("ip_address", StringType()), ("client_identd", StringType()),
    ("user_id", StringType()), ("date", StringType()), ("time", StringType()),
    ("method", StringType()), ("endpoint", StringType()), ("protocol", StringType()),
    ("response_code", IntegerType()), ("content_size", LongType()),
    ("event_ts", TimestampType()))

ACCESS_FIELDS = [f.name for f in ACCESS_RECORD.fields]

#: A parsed access line: its id, then the record.
PARSED_ACCESS_LINE = StructType([StructField("line_id", LongType(), True)] + ACCESS_RECORD.fields)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the declared columns, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

#: A stored log document in flat form, with its routing columns.
STORED_DOC = _struct(
    ("doc_id", LongType()), ("message", StringType()), ("event_ts", TimestampType()),
    ("ingested_ts", TimestampType()), ("codec", StringType()),
    ("log_type", StringType()), ("agent_host", StringType()),
    ("destination", StringType()), ("ingest_date", DateType()))

ANOMALY = _struct(
    ("line_id", LongType()), ("score", LongType()), ("response_code", IntegerType()),
    ("endpoint", StringType()), ("method", StringType()), ("ip_address", StringType()))

STATUS_COUNT = _struct(("response_code", IntegerType()), ("n", LongType()))

SEARCH_STATUS = _struct(
    ("response_id", LongType()), ("polled_ts", TimestampType()),
    ("status", StringType()), ("n_hits", IntegerType()), ("total", LongType()),
    ("capped", BooleanType()))
