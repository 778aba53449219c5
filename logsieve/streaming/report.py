"""The monitor's report to its operator: what arrived in every 10 seconds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsieve.operators import detector as det
from logsieve.operators import parsing
from logsieve.streaming.common import run_batches
from logsieve.streaming.windows import read_windows, update_windows

REPORT = "window_start timestamp, n_lines bigint, n_rejected bigint, status_counts string, n_anomalies bigint, max_score bigint"


def window_parts(lines: DataFrame, detector: det.Detector, threshold: float, seconds: int) -> DataFrame:
    """Per (window of arrival, status): lines, anomalies and the largest score among these. Rejected lines have no status."""
    scored = det.score(parsing.tag_entries(lines.select("value", "ingested_ts")), detector)
    anomaly = F.when(F.col("score") > threshold, F.col("score"))
    return (scored.groupBy(F.window("ingested_ts", f"{seconds} seconds").start.alias("window_start"), "response_code")
            .agg(F.count("*").alias("n"), F.count(anomaly).alias("n_anomalies"), F.max(anomaly).alias("max_score")))


def summary(parts: DataFrame, *by: str) -> DataFrame:
    """The report's columns for each value of ``by``, or for all parts together."""
    per_status = parts.groupBy(*by, "response_code").agg(
        F.sum("n").alias("n"), F.sum("n_anomalies").alias("n_anomalies"), F.max("max_score").alias("max_score"))
    counts = F.array_sort(F.collect_list(F.when(F.col("response_code").isNotNull(), F.struct("response_code", "n"))))
    shown = F.transform(counts, lambda c: F.format_string("(%d, %d)", c["response_code"], c["n"]))
    return per_status.groupBy(*by).agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(F.col("response_code").isNull(), F.col("n")).otherwise(0)).alias("n_rejected"),
        F.array_join(shown, " ").alias("status_counts"), F.sum("n_anomalies").alias("n_anomalies"), F.max("max_score").alias("max_score"))


def report_stream(lines: DataFrame, detector: det.Detector, root: str, trigger: dict | None = None,
                  threshold: float = det.THRESHOLD, seconds: int = 10, show: Callable[[str], None] = print) -> StreamingQuery:
    """Keep the report of a stream of access lines (``value``, ``ingested_ts``) and show every batch's counts as it is done.

    A line counts in the window of its arrival, in whatever batch it is read; ``batch_report`` gives each window's record.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parts = window_parts(batch, detector, threshold, seconds).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            update_windows(parts, root, batch_id, lambda reached: summary(reached, "window_start"))
            for r in summary(parts).where("n_lines > 0").collect():
                show(f"batch {batch_id}: {r.n_lines} lines, {r.n_rejected} rejected, {r.n_anomalies} anomalies; {r.status_counts}")
        finally:
            parts.unpersist()
    return run_batches(lines, process, f"{root}/_checkpoint", trigger)


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    """One record for each window with at least one line."""
    return read_windows(spark, root, REPORT)
