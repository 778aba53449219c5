"""Jobs that collect, tag, fold, route and store log lines, as a log shipper
does on its way into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import ingest
from logsieve.session import new_work_dir
from logsieve.sources import store
from logsieve.sources.tables import read_table

ENTRY_COLUMNS = ["file_path", "line_no", "message", "ingested_ts", "codec", "log_type"]
DOC_COLUMNS = ["doc_id", "message", "event_ts", "ingested_ts", "codec", "log_type", "agent_host"]


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access line as a plain access-log message."""
    lines = read_table(spark, data_dir, "access_lines").select("line_id", F.col("value").alias("message"))
    return ingest.tag_source(lines, ingest.ACCESS_LOG)


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored document's destination index."""
    docs = read_table(spark, data_dir, "shipped_docs").select("doc_id", "log_type")
    return ingest.route_by_type(docs)


def folded_entries(app_lines: DataFrame) -> DataFrame:
    """Application log lines folded into entries (stack traces joined)."""
    return ingest.fold_multiline(app_lines)


def fold_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per application log entry, continuation lines joined by newlines."""
    return folded_entries(read_table(spark, data_dir, "app_log_lines")).select(
        "file_path", "line_no", "n_lines", "message", "ingested_ts")


def access_entries(access_lines: DataFrame) -> DataFrame:
    """Access lines as plain access-log entries, one per line."""
    rows = access_lines.select("file_path", "line_no", F.col("value").alias("message"), "ingested_ts")
    return ingest.tag_source(rows, ingest.ACCESS_LOG)


def application_entries(app_lines: DataFrame) -> DataFrame:
    """Folded application log entries tagged as such."""
    return ingest.tag_source(folded_entries(app_lines).drop("n_lines"), ingest.APPLICATION_LOG)


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line and every folded application entry, in one flow."""
    return ingest.merge_sources(
        access_entries(read_table(spark, data_dir, "access_lines")),
        application_entries(read_table(spark, data_dir, "app_log_lines"))).select(*ENTRY_COLUMNS)


def ship_logs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ship access and application entries into the routed store; the store read back.

    Entries are keyed by (file, first line). Given the ``path`` of an earlier run, new
    access lines are added, and application files are folded anew, since an entry may have gained lines.
    """
    path = path or f"{new_work_dir(spark, 'store')}/entries"
    access, application = (store.with_ingest_date(ingest.route_by_type(entries)) for entries in (
        access_entries(read_table(spark, data_dir, "access_lines")),
        application_entries(read_table(spark, data_dir, "app_log_lines"))))
    store.upsert_routed(access, path, ["file_path", "line_no"])
    store.replace_routed(application.select(*access.columns), path, ["file_path"], new_work_dir(spark, "staging"))
    return store.read_entries(spark, path)


def routed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "shipped_docs")
    return store.with_ingest_date(ingest.route_by_type(docs))


def routed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every document under its destination and ingest day; read back."""
    path = f"{new_work_dir(spark, 'store')}/docs"
    docs = routed_docs(spark, data_dir)
    store.append_routed(docs, path)
    return store.read_store(spark, path, store.store_schema(docs)).select(
        *DOC_COLUMNS, "destination", "ingest_date")


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered document into the routed store, each id once; read back."""
    path = f"{new_work_dir(spark, 'store')}/docs"
    docs = routed_docs(spark, data_dir)
    store.upsert_routed(docs, path, ["doc_id"])
    return store.read_store(spark, path, store.store_schema(docs)).select(*DOC_COLUMNS, "destination")
