"""Jobs that parse access lines, relay payloads and the training log, and count
what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.access import reject_reason
from logsieve.operators import counts, parsing
from logsieve.operators.relay import without_rereads
from logsieve.schemas import ACCESS_FIELDS, PARSED_ACCESS_LINE, conform
from logsieve.session import new_work_dir
from logsieve.sources.quarantine import write_split
from logsieve.sources.tables import read_table


def parsed_access_lines(spark: SparkSession, data_dir: str, dialect: str = "zoneless") -> DataFrame:
    """Accepted access lines with their line columns and the parsed fields."""
    return parsing.parse_access_logs(read_table(spark, data_dir, "access_lines"), "value", dialect)


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request records of every accepted access line (zoneless dialect)."""
    return conform(parsed_access_lines(spark, data_dir), PARSED_ACCESS_LINE)


def parse_access_logs_clf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request records in the standard dialect (zone offsets, '-' sizes)."""
    return conform(parsed_access_lines(spark, data_dir, "clf"), PARSED_ACCESS_LINE)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access lines the zoneless parser rejects: ``line_id``, ``value``."""
    return parsing.rejected_lines(read_table(spark, data_dir, "access_lines")).select("line_id", "value")


def store_parsed_lines(spark: SparkSession, data_dir: str, path: str,
                       dialect: str = "zoneless") -> tuple[DataFrame, DataFrame]:
    """Parse every access line once and store the result under ``path``:
    typed records and rejected lines, partitioned by ingest day, written in one
    pass. Reports over a large store can then read the typed table instead of
    parsing again. Returns (records, rejected) read back."""
    lines = read_table(spark, data_dir, "access_lines")
    tagged = parsing.tag_entries(lines, "value", dialect).withColumn("ingest_date", F.to_date("ingested_ts"))
    return write_split(tagged, path, rejected_only=["value"], partition_by=["ingest_date"])


def rejected_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected access line with the first part of the entry format it breaks."""
    rejected = parsing.rejected_lines(read_table(spark, data_dir, "access_lines"))
    return rejected.select("line_id", reject_reason("value").alias("reason"))


def top_endpoints_per_status(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most requested endpoints for each response status."""
    return counts.top_per_group(parsed_access_lines(spark, data_dir), "response_code", "endpoint", n)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per response status over all accepted access lines."""
    return counts.status_counts(parsed_access_lines(spark, data_dir))


def status_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per source file and response status."""
    return counts.status_counts(parsed_access_lines(spark, data_dir), by=["file_path"])


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` accepted requests by ingest time, then line id."""
    return (parsed_access_lines(spark, data_dir)
            .orderBy("ingested_ts", "line_id").limit(n)
            .select("ingested_ts", "line_id", "ip_address", "method", "endpoint",
                    "response_code", "content_size"))


def error_share_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request volume and share of 5xx responses, each line once."""
    return counts.hourly_error_share(parsed_access_lines(spark, data_dir))


def ingest_delay_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-to-ingest delay per hour of request time, each line once."""
    return counts.ingest_delay(parsed_access_lines(spark, data_dir))


def distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per day of request time."""
    return counts.distinct_clients_per_day(parsed_access_lines(spark, data_dir))


def late_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files ranked by the share of their lines ingested over a minute late."""
    return counts.late_files(parsed_access_lines(spark, data_dir))


def split_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay payloads cut at every comma: ``payload_id``, ``pos``, ``entry``."""
    return parsing.split_payloads(read_table(spark, data_dir, "packed_payloads")
                                  .select("payload_id", "value"))


def split_payloads_url_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay payloads cut only where a new entry starts."""
    return parsing.split_payloads(read_table(spark, data_dir, "packed_payloads")
                                  .select("payload_id", "value"), url_safe=True)


def rebuild_relay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relayed entry once: payloads without the entries that repeat the end of the one before."""
    return without_rereads(read_table(spark, data_dir, "packed_payloads"))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payload: pieces, rejected pieces and whether all pieces parse."""
    return parsing.payload_check(read_table(spark, data_dir, "packed_payloads")
                                 .select("payload_id", "value"))


def _parse_pieces(spark: SparkSession, df: DataFrame, id_col: str, name: str) -> tuple[DataFrame, DataFrame]:
    pieces = parsing.split_payloads(df.select(id_col, "value"))
    tagged = parsing.tag_entries(pieces, "entry")
    accepted, rejected = write_split(tagged, new_work_dir(spark, name), rejected_only=["entry"])
    return (accepted.select(id_col, "pos", *ACCESS_FIELDS),
            rejected.select(id_col, "pos", "entry"))


def packed_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed relay entries and the quarantined pieces, both keyed by payload and position."""
    return _parse_pieces(spark, read_table(spark, data_dir, "packed_payloads"),
                         "payload_id", "packed-entries")


def parse_packed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every accepted relay entry; rejected pieces are quarantined."""
    return packed_entries(spark, data_dir)[0]


def training_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed training entries and the quarantined pieces, keyed by line and position."""
    return _parse_pieces(spark, read_table(spark, data_dir, "train_lines"),
                         "line_id", "training-entries")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed training entries alone, for reports: nothing is written."""
    pieces = parsing.split_payloads(read_table(spark, data_dir, "train_lines").select("line_id", "value"))
    return parsing.parse_access_logs(pieces, "entry").select("line_id", "pos", *ACCESS_FIELDS)


def parse_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the training log; rejected pieces are quarantined."""
    return training_entries(spark, data_dir)[0]

