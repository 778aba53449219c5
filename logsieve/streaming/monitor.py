"""The live monitor: parse arriving access lines, count statuses per batch,
score every accepted line with the saved detector and record anomalies,
alerts and rejected lines.

The detector is loaded once when the monitor starts. Each batch is parsed once
and written as the batch's parsed records (raw text kept only for rejected
lines), which every other output then reads: the parse is not repeated, and
the lineage of the outputs is cut at durable storage, so a lost executor
costs a re-read, not a re-parse. Every output is written by the executors
under ``batch_id=<id>`` and replaced if the batch is replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from logsieve.functions.alerts import alert_line
from logsieve.operators import detector as det
from logsieve.operators import parsing
from logsieve.operators.counts import status_counts
from logsieve.sources.sinks import write_batch, write_text_lines
from logsieve.streaming.common import run_batches, window_partials

POLL_SECONDS = 10


@dataclass(frozen=True)
class MonitorPaths:
    """Where a monitor writes; each is a table partitioned by ``batch_id``."""

    root: str

    @property
    def parsed(self) -> str:
        return f"{self.root}/parsed"

    @property
    def status_counts(self) -> str:
        return f"{self.root}/status_counts"

    @property
    def window_counts(self) -> str:
        return f"{self.root}/window_status_counts"

    @property
    def anomalies(self) -> str:
        return f"{self.root}/anomalies"

    @property
    def anomaly_windows(self) -> str:
        return f"{self.root}/anomaly_window_counts"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _batch_writer(detector: det.Detector, paths: MonitorPaths, keys: list[str],
                  keep: list[str], text_col: str, arrival_col: str | None,
                  threshold: float, count_by: list[str]):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The raw text is only kept for rejected lines, which go to quarantine.
        tagged = parsing.tag_entries(batch, text_col)
        tagged = tagged.withColumn(text_col, F.when(~F.col(parsing.ACCEPTED), F.col(text_col)))
        write_batch(tagged, paths.parsed, batch_id)
        held = spark.read.schema(tagged.schema).parquet(f"{paths.parsed}/batch_id={int(batch_id)}")
        accepted = held.where(F.col(parsing.ACCEPTED))
        write_batch(status_counts(accepted, by=count_by), paths.status_counts, batch_id)
        if arrival_col:
            write_batch(window_partials(accepted, arrival_col, POLL_SECONDS, ["response_code"]),
                        paths.window_counts, batch_id)
        rejected = held.where(~F.col(parsing.ACCEPTED)).select(*keep, text_col)
        write_batch(rejected, paths.rejects, batch_id)
        scored = det.score(accepted.drop(parsing.ACCEPTED, text_col), detector)
        flagged = det.anomalies(scored, threshold).select(
            *keys, "score", "response_code", "endpoint", "method", "ip_address",
            "event_ts", *([arrival_col] if arrival_col else []))
        write_batch(flagged, paths.anomalies, batch_id)
        written = spark.read.schema(flagged.schema).parquet(f"{paths.anomalies}/batch_id={int(batch_id)}")
        if arrival_col:
            clock = F.col(arrival_col)
            write_batch(written.groupBy(F.window(arrival_col, f"{POLL_SECONDS} seconds").start
                                        .alias("window_start"))
                               .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("max_score")),
                        paths.anomaly_windows, batch_id)
        else:
            clock = F.current_timestamp()
        lines = written.select(alert_line(clock, F.col("score"), F.col("response_code"),
                                          F.col("endpoint"), F.col("method")).alias("line"))
        write_text_lines(lines, "line", f"{paths.alerts}/batch_id={int(batch_id)}")
    return process


def detect(lines: DataFrame, detector: det.Detector, threshold: float = det.THRESHOLD,
           text_col: str = "value", observe_as: str | None = None) -> DataFrame:
    """Anomalies of a stream (or batch) of access lines, as a DataFrame.

    Stateless: parse, score with the frozen models and filter, so it runs in
    append mode with no state; rejected lines are simply left out. With
    ``observe_as``, each micro-batch also reports ``anomalies`` and
    ``max_score`` as observed metrics of that name (in the query's progress),
    computed while the batch is written, with no extra job.
    """
    scored = det.score(parsing.parse_access_logs(lines, text_col), detector)
    flagged = det.anomalies(scored, threshold)
    if observe_as:
        flagged = flagged.observe(observe_as, F.count(F.lit(1)).alias("anomalies"),
                                  F.max("score").alias("max_score"))
    return flagged


def preview_sink(parsed: DataFrame, n: int = 10, trigger: dict | None = None,
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print the first ``n`` rows of every batch to the console."""
    writer = parsed.writeStream.format("console").option("numRows", str(n)).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def monitor_lines(lines: DataFrame, detector: det.Detector, root: str,
                  trigger: dict | None = None, threshold: float = det.THRESHOLD) -> StreamingQuery:
    """Monitor a stream of access lines (``line_id``, ``value``, ``ingested_ts`` ...)."""
    paths = MonitorPaths(root)
    keep = [c for c in lines.columns if c != "value"]
    fn = _batch_writer(detector, paths, ["line_id"], keep, "value", "ingested_ts", threshold, [])
    return run_batches(lines, fn, paths.checkpoint, trigger)


def monitor_payloads(payloads: DataFrame, detector: det.Detector, root: str,
                     trigger: dict | None = None, threshold: float = det.THRESHOLD) -> StreamingQuery:
    """Monitor a stream of comma-packed relay payloads (``payload_id``, ``value``).

    Each payload is cut at every comma; pieces that do not parse are
    quarantined with their payload id and position and the batch goes on.
    Status counts are kept per payload.
    """
    paths = MonitorPaths(root)
    pieces = parsing.split_payloads(payloads.select("payload_id", "value"))
    fn = _batch_writer(detector, paths, ["payload_id", "pos"], ["payload_id", "pos"], "entry",
                       None, threshold, ["payload_id"])
    return run_batches(pieces, fn, paths.checkpoint, trigger)


ANOMALY_LINE = StructType([
    StructField("line_id", LongType()), StructField("score", LongType()),
    StructField("response_code", IntegerType()), StructField("endpoint", StringType()),
    StructField("method", StringType()), StructField("ip_address", StringType()),
    StructField("event_ts", TimestampType()), StructField("ingested_ts", TimestampType()),
    StructField("batch_id", IntegerType())])

ANOMALY_PIECE = StructType([
    StructField("payload_id", LongType()), StructField("pos", IntegerType()),
    StructField("score", LongType()), StructField("response_code", IntegerType()),
    StructField("endpoint", StringType()), StructField("method", StringType()),
    StructField("ip_address", StringType()), StructField("event_ts", TimestampType()),
    StructField("batch_id", IntegerType())])

ANOMALY_WINDOW = StructType([
    StructField("window_start", TimestampType()), StructField("n", LongType()),
    StructField("max_score", LongType()), StructField("batch_id", IntegerType())])


def read_anomalies(spark: SparkSession, root: str, schema: StructType = ANOMALY_LINE) -> DataFrame:
    return spark.read.schema(schema).parquet(MonitorPaths(root).anomalies)


def read_anomaly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies per arrival window: partial counts of every batch summed."""
    parts = spark.read.schema(ANOMALY_WINDOW).parquet(MonitorPaths(root).anomaly_windows)
    return parts.groupBy("window_start").agg(F.sum("n").alias("n"), F.max("max_score").alias("max_score"))
