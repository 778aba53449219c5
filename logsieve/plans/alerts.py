"""Jobs that read anomaly alerts and errors back from the application log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.alerts import ALERT_PATTERN, alert_columns, record_time
from logsieve.operators.asof import with_latest
from logsieve.operators.ingest import fold_lines
from logsieve.plans.parsing import parsed_access_lines
from logsieve.sources.tables import read_table


def alert_records(app_lines: DataFrame) -> DataFrame:
    """Alert warnings as typed anomaly records, each (file, line) once.

    Lines are filtered by the alert pattern first, so only alert lines are
    split into fields and de-duplicated.
    """
    alerts = app_lines.where(F.col("value").rlike(ALERT_PATTERN))
    return (alerts.select("file_path", "line_no", *alert_columns(F.col("value")))
                  .dropDuplicates(["file_path", "line_no"]))


def parse_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert warnings of the application log: time, logger, score, status, endpoint, method."""
    return alert_records(read_table(spark, data_dir, "app_log_lines"))


def alert_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged alerts per hour and response status, with the largest score."""
    return (parse_alert_lines(spark, data_dir)
            .groupBy(F.date_trunc("hour", "log_ts").alias("hour"), "response_code")
            .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("max_score")))


def trace_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest request that fits each logged alert, which most likely caused it, and its client.

    A request fits if it has the alert's status, endpoint and method and was ingested by the time of the alert.
    """
    alerts = parse_alert_lines(spark, data_dir).drop("logger")
    traced = with_latest(alerts, parsed_access_lines(spark, data_dir), ["response_code", "endpoint", "method"],
                         "log_ts", "ingested_ts", ["line_id", "ip_address"])
    delay = (F.unix_micros("log_ts") - F.unix_micros("latest.at")) / F.lit(1e6)
    return traced.select("file_path", "line_no", "log_ts", "score", "response_code", "endpoint", "method",
                         "latest.line_id", "latest.ip_address", delay.alias("delay"))


def error_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The faults behind the logged errors: each stack trace of a logger, how often and since when it occurs, and an example.

    A record runs to the next line that starts with a time, so causes stay with their error. Its trace
    is its indented lines; errors without any share an empty one. The example is the earliest.
    """
    lines = read_table(spark, data_dir, "app_log_lines")
    records = fold_lines(lines, record_time(F.col("value")).isNotNull()).withColumn("first", F.get("lines", F.lit(0)))
    logger = F.regexp_extract("first", "^.{23} - ([^ ]+) - ERROR - ", 1)
    errors = records.select("file_path", "line_no", "lines", record_time(F.col("first")).alias("at"), logger.alias("logger")
                            ).where("at is not null and logger != ''")
    frames = F.filter("lines", lambda line: line.rlike(r"^[ \t][ \t\r]*[^ \t\r]"))
    trace = F.array_join(F.transform(frames, lambda line: F.rtrim(line, F.lit("\r"))), "\n")
    return (errors.groupBy("logger", trace.alias("trace"))
            .agg(F.count("*").alias("n_errors"), F.min("at").alias("first_ts"), F.max("at").alias("last_ts"),
                 F.min_by(F.array_join("lines", "\n"), F.struct("at", "file_path", "line_no")).alias("example")))
