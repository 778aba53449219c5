"""Select stored documents by ingest time, cap each poll, and pack polls.

A poll returns the documents ingested in ``[now - 10 s, now)``, at most 500,
first by ingest time and then by document id. Polls repeated every 10 seconds
are tumbling windows of ingest time; receivers that reconnect every 2 seconds
see sliding windows.

The per-window cap is ``row_number() <= n``. Spark plans that as a window
group limit with a partial step before the shuffle, so a burst window ships at
most ``n`` rows per map task and never gathers the whole burst in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCESS_LOG = "access_log"
POLL_SECONDS = 10
POLL_CAP = 500
POLL_ORDER = ("ingested_ts", "doc_id")


def as_utc(ts: dt.datetime) -> dt.datetime:
    """Naive datetimes are taken as UTC."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


def access_documents(docs: DataFrame, log_type: str = ACCESS_LOG, id_col: str = "doc_id",
                     where: Column | None = None) -> DataFrame:
    """Documents of exactly ``log_type``, each id once.

    Copies of one id are identical, so the optional ``where`` filter is applied
    before removing them; only the surviving rows are shuffled.
    """
    rows = docs.where(F.col("log_type") == F.lit(log_type))
    if where is not None:
        rows = rows.where(where)
    return rows.dropDuplicates([id_col])


def in_range(ts_col: str, gte: dt.datetime, lt: dt.datetime) -> Column:
    """Half-open ``gte <= ts < lt``; both bounds are literals, so they reach the scan."""
    c = F.col(ts_col)
    return (c >= F.lit(as_utc(gte))) & (c < F.lit(as_utc(lt)))


def ingested_between(df: DataFrame, gte: dt.datetime, lt: dt.datetime,
                     ts_col: str = "ingested_ts", date_col: str = "ingest_date") -> DataFrame:
    """Rows with ``gte <= ts < lt``.

    On a store partitioned by ingest date the matching date bounds are added
    as well, so whole days outside the range are pruned before any file is
    opened.
    """
    rows = df.where(in_range(ts_col, gte, lt))
    if date_col in df.columns:
        first, last = as_utc(gte).date(), as_utc(lt).date()
        rows = rows.where((F.col(date_col) >= F.lit(first)) & (F.col(date_col) <= F.lit(last)))
    return rows


def trailing(ts_col: str, now: dt.datetime, seconds: int = POLL_SECONDS) -> Column:
    """``now - seconds <= ts < now``."""
    now = as_utc(now)
    return in_range(ts_col, now - dt.timedelta(seconds=seconds), now)


def top_n(df: DataFrame, n: int = POLL_CAP, order: Sequence[str] = POLL_ORDER) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    Planned as a take-ordered (per-task top-n, then merge), so the ranking
    window only ever sees ``n`` rows.
    """
    first = df.orderBy(*order).limit(n)
    return first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def poll_window(ts_col: str = "ingested_ts", seconds: int = POLL_SECONDS,
                slide_seconds: int | None = None) -> Column:
    """Tumbling (or sliding) windows aligned on the epoch."""
    size = f"{seconds} seconds"
    if slide_seconds is None:
        return F.window(ts_col, size)
    return F.window(ts_col, size, f"{slide_seconds} seconds")


def with_poll_window(df: DataFrame, ts_col: str = "ingested_ts", seconds: int = POLL_SECONDS,
                     slide_seconds: int | None = None) -> DataFrame:
    """Adds ``window_start`` and ``window_end``; sliding windows repeat each row."""
    w = poll_window(ts_col, seconds, slide_seconds)
    return (df.withColumn("__w", w)
              .withColumn("window_start", F.col("__w.start"))
              .withColumn("window_end", F.col("__w.end"))
              .drop("__w"))


def cap_per_window(df: DataFrame, n: int = POLL_CAP, by: str = "window_start",
                   order: Sequence[str] = POLL_ORDER) -> DataFrame:
    """At most ``n`` rows per ``by`` value, first by ``order``, with a 1-based ``rank``."""
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def pack(ranked: DataFrame, by: Sequence[str], rank_col: str = "rank",
         message_col: str = "message", sep: str = ",") -> DataFrame:
    """One payload per group: non-null messages joined by ``sep`` in rank order.

    Groups are bounded by the cap, so the collected list per group is small.
    """
    kept = F.filter(F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"),
                                                         F.col(message_col).alias("m")))),
                    lambda s: s["m"].isNotNull())
    return (ranked.groupBy(*by)
                  .agg(kept.alias("__kept"))
                  .select(*by, F.size("__kept").cast("long").alias("n"),
                          F.array_join(F.transform("__kept", lambda s: s["m"]), sep).alias("payload")))


def window_counts(df: DataFrame, cap: int = POLL_CAP, by: str = "window_start") -> DataFrame:
    """Per window: documents matched, returned after the cap, and dropped.

    The cap keeps ``min(matched, cap)`` rows, so no ranking is needed here.
    """
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias("n_matched"))
              .select(by, F.least(F.col("n_matched"), F.lit(cap).cast("long")).alias("n_returned"),
                      "n_matched")
              .withColumn("n_dropped", F.col("n_matched") - F.col("n_returned")))


def busiest_window_start(docs: DataFrame, ts_col: str = "ingested_ts",
                         seconds: int = POLL_SECONDS) -> dt.datetime | None:
    """Start of the window holding most documents (earliest on ties), or None."""
    row = (docs.groupBy(F.unix_seconds(poll_window(ts_col, seconds).start).alias("s"))
               .agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("s")).limit(1).collect())
    return dt.datetime.fromtimestamp(row[0]["s"], dt.timezone.utc) if row else None
