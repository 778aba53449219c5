"""Counting and summarising parsed request records.

Every aggregate here is a hash aggregation with a map-side partial step, so a
status or file that holds a large share of all rows is pre-counted in each
task before the shuffle and never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.operators.ordering import numbered


def status_counts(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Requests per ``response_code`` (and ``by`` columns): ``n``."""
    return parsed.groupBy(*by, "response_code").agg(F.count(F.lit(1)).alias("n"))


def windowed_status_counts(parsed: DataFrame, time_col: str = "ingested_ts",
                           size: str = "10 seconds", watermark: str | None = None) -> DataFrame:
    """Requests per (tumbling window of ``time_col``, status): ``window_start``,
    ``response_code``, ``n``.

    On a stream with a ``watermark`` this runs in append mode, emitting each
    window once when the watermark passes its end; rows later than the
    watermark are dropped by Spark. Where every late row must count, use the
    per-batch partial counts of ``logsieve.streaming.jobs`` instead.
    """
    rows = parsed.withWatermark(time_col, watermark) if watermark else parsed
    return (rows.where(F.col(time_col).isNotNull())
                .groupBy(F.window(time_col, size).alias("w"), "response_code")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("w.start").alias("window_start"), "response_code", "n"))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop copies of a row, shuffling only the named (narrow) columns."""
    return df.select(*cols).distinct()


def hourly_error_share(parsed: DataFrame, id_col: str = "line_id",
                       ts_col: str = "event_ts") -> DataFrame:
    """Per hour of request time: ``n``, ``n_5xx`` and their ``share``.

    Each ``id_col`` counts once; copies are removed on three narrow columns
    before the hourly aggregation.
    """
    rows = distinct_rows(
        parsed.where(F.col(ts_col).isNotNull()).select(
            F.date_trunc("hour", ts_col).alias("hour"), id_col,
            F.col("response_code").between(500, 599).alias("is_5xx")),
        ["hour", id_col, "is_5xx"])
    return (rows.groupBy("hour")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if("is_5xx").alias("n_5xx"))
                .withColumn("share", F.col("n_5xx") / F.col("n")))


def ingest_delay(parsed: DataFrame, id_col: str = "line_id", event_col: str = "event_ts",
                 ingest_col: str = "ingested_ts", late_after: float = 60.0) -> DataFrame:
    """Per hour of request time: ``n``, ``n_late``, ``max_delay``, ``mean_delay``.

    The delay is ingest time minus request time in seconds, microseconds kept.
    """
    delay = (F.unix_micros(F.col(ingest_col)) - F.unix_micros(F.col(event_col))) / F.lit(1e6)
    rows = distinct_rows(
        parsed.where(F.col(event_col).isNotNull()).select(
            F.date_trunc("hour", event_col).alias("hour"), id_col, delay.alias("delay")),
        ["hour", id_col, "delay"])
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay") > late_after).alias("n_late"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"))


def distinct_clients_per_day(parsed: DataFrame, ts_col: str = "event_ts",
                             client_col: str = "ip_address", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (parsed.where(F.col(ts_col).isNotNull())
                  .groupBy(F.to_date(ts_col).alias("day"))
                  .agg(F.approx_count_distinct(client_col, rsd).cast("double").alias("n_clients_est")))


def top_per_group(df: DataFrame, group: str, item: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent ``item`` values per ``group`` value: ``rank``, ``n``.

    Counted with a partial aggregation; the ranking is a window group limit,
    so only ``n`` rows per group and task cross the shuffle.
    """
    counted = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(item).asc())
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(group, "rank", item, "n")


def late_files(parsed: DataFrame, id_col: str = "line_id", event_col: str = "event_ts",
               ingest_col: str = "ingested_ts", late_after: float = 60.0) -> DataFrame:
    """Per source file: lines, lines ingested more than ``late_after`` seconds
    after their request, that share, the worst delay, and a rank by share."""
    delay = (F.unix_micros(F.col(ingest_col)) - F.unix_micros(F.col(event_col))) / F.lit(1e6)
    rows = distinct_rows(parsed.where(F.col(event_col).isNotNull())
                               .select("file_path", id_col, delay.alias("delay")),
                         ["file_path", id_col, "delay"])
    per_file = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > late_after).alias("n_late"),
        F.max("delay").alias("max_delay"))
    per_file = per_file.withColumn("share_late", F.col("n_late") / F.col("n"))
    ranked = numbered(per_file, [F.col("share_late").desc(), F.col("file_path")], "rank")
    return ranked.select((F.col("rank") + 1).cast("int").alias("rank"), "file_path", "n", "n_late", "share_late", "max_delay")
