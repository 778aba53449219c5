"""Jobs that fetch recent access documents from the store, as a poller or relay
would, and decode exported search responses.

Jobs that take an instant default to the end of the busiest 10-second poll of
the data (the moment a poll is most likely to hit its cap); ``logs_between``
defaults to the UTC day holding that poll.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.operators import retrieval as r
from logsieve.operators.ordering import with_previous
from logsieve.session import new_work_dir
from logsieve.sources import search
from logsieve.sources.quarantine import write_split
from logsieve.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipped_docs")


def default_now(spark: SparkSession, data_dir: str, seconds: int = r.POLL_SECONDS) -> dt.datetime:
    """End of the busiest poll window of access documents."""
    docs = _docs(spark, data_dir).where(F.col("log_type") == r.ACCESS_LOG)
    start = r.busiest_window_start(docs, seconds=seconds)
    if start is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return start + dt.timedelta(seconds=seconds)


def _message_rows(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "message", F.col("event_ts").alias("date"), "ingested_ts")


def recent_logs(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                seconds: int = r.POLL_SECONDS) -> DataFrame:
    """Access documents ingested in ``[now - seconds, now)``."""
    now = now or default_now(spark, data_dir, seconds)
    docs = r.access_documents(_docs(spark, data_dir), where=r.trailing("ingested_ts", now, seconds))
    return _message_rows(docs)


def logs_between(spark: SparkSession, data_dir: str, gte: dt.datetime | None = None,
                 lt: dt.datetime | None = None) -> DataFrame:
    """Access documents ingested in ``[gte, lt)``."""
    if gte is None or lt is None:
        day = default_now(spark, data_dir).replace(hour=0, minute=0, second=0, microsecond=0)
        gte, lt = gte or day, lt or day + dt.timedelta(days=1)
    docs = r.access_documents(_docs(spark, data_dir), where=r.in_range("ingested_ts", gte, lt))
    return _message_rows(docs)


def _candidates(spark: SparkSession, data_dir: str, now: dt.datetime, seconds: int) -> DataFrame:
    return r.access_documents(_docs(spark, data_dir), where=r.trailing("ingested_ts", now, seconds))


def capped_poll(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                seconds: int = r.POLL_SECONDS, n: int = r.POLL_CAP) -> DataFrame:
    """The first ``n`` documents of one trailing poll, ranked."""
    now = now or default_now(spark, data_dir, seconds)
    kept = r.top_n(_candidates(spark, data_dir, now, seconds), n)
    return kept.select("rank", "doc_id", "message", "ingested_ts")


def fetch_recent_logs(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                      seconds: int = r.POLL_SECONDS, cap: int = r.POLL_CAP) -> DataFrame:
    """One relay payload: the first ``cap`` messages of the trailing poll, comma-joined.

    Takes ``cap + 1`` documents in order, so whether the poll was capped is
    known without counting every candidate.
    """
    now = now or default_now(spark, data_dir, seconds)
    first = _candidates(spark, data_dir, now, seconds).orderBy(*r.POLL_ORDER).limit(cap + 1)
    ordered = F.array_sort(F.collect_list(F.struct("ingested_ts", "doc_id", "message")))
    summary = first.agg(F.count(F.lit(1)).alias("m"), ordered.alias("rows"))
    kept = F.slice("rows", 1, cap)
    messages = F.filter(F.transform(kept, lambda x: x["message"]), lambda m: m.isNotNull())
    return summary.select(
        F.lit(r.as_utc(now)).alias("now"), F.size(kept).cast("long").alias("n_hits"),
        F.size(messages).cast("long").alias("n_messages"),
        F.array_join(messages, ",").alias("payload"), (F.col("m") > cap).alias("capped"))


def _windowed(spark: SparkSession, data_dir: str, slide: int | None = None) -> DataFrame:
    return r.with_poll_window(r.access_documents(_docs(spark, data_dir)), slide_seconds=slide)


def poll_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access document with its 10-second poll window."""
    return _windowed(spark, data_dir).select("window_start", "window_end", "doc_id",
                                             "ingested_ts", "message")


def sliding_poll_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each access document in the five 10-second windows that slide every 2 seconds."""
    return _windowed(spark, data_dir, slide=2).select("window_start", "window_end", "doc_id")


def capped_poll_windows(spark: SparkSession, data_dir: str, n: int = r.POLL_CAP) -> DataFrame:
    """At most ``n`` documents per poll window, ranked by ingest time and id."""
    return r.cap_per_window(_windowed(spark, data_dir), n).select("window_start", "rank", "doc_id", "message")


def message_counts(spark: SparkSession, data_dir: str, n: int = r.POLL_CAP) -> DataFrame:
    """Per poll window: documents returned after the cap, matched, and dropped."""
    return r.window_counts(_windowed(spark, data_dir), n)


def pack_messages(spark: SparkSession, data_dir: str, n: int = r.POLL_CAP) -> DataFrame:
    """Each poll window's kept messages as one comma-joined payload."""
    return r.pack(capped_poll_windows(spark, data_dir, n), ["window_start"])


def decode_search_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported response: status, hits returned, total matched, capped."""
    return search.summarize(search.with_decoded(read_table(spark, data_dir, "search_responses")))


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message row per hit of every valid response; invalid bodies are quarantined."""
    decoded = search.with_decoded(read_table(spark, data_dir, "search_responses"))
    tagged = decoded.select("response_id", "status", "decoded", "body",
                            (F.col("status") != "invalid").alias("accepted"))
    valid, _ = write_split(tagged, new_work_dir(spark, "search-responses"), rejected_only=["body"])
    return search.explode_hits(valid)


def busiest_polls(spark: SparkSession, data_dir: str, n: int = 10, cap: int = r.POLL_CAP) -> DataFrame:
    """The ``n`` poll windows with the most access documents (earliest first on
    ties), with what the cap returned and dropped: a top-n report."""
    counts = r.window_counts(_windowed(spark, data_dir), cap)
    top = counts.orderBy(F.col("n_matched").desc(), F.col("window_start")).limit(n)
    w = Window.orderBy(F.col("n_matched").desc(), F.col("window_start"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "window_start",
                      "n_matched", "n_returned", "n_dropped")


def poll_gaps(spark: SparkSession, data_dir: str, seconds: int = r.POLL_SECONDS, bucket_seconds: int = 600) -> DataFrame:
    """Stretches of ingest time that no successful poll covered, and the access documents that arrived in them.

    A poll covers the ``seconds`` before it. Gaps are cut at multiples of ``bucket_seconds``, so that
    documents meet the gaps of their own bucket only.
    """
    polls = search.with_decoded(read_table(spark, data_dir, "search_responses")).where("status = 'ok'")
    covered = F.col("polled_ts") - F.make_dt_interval(secs=F.lit(seconds))
    gaps = (with_previous(polls.select("polled_ts").distinct(), "polled_ts", "polled_ts")
            .select(F.col("previous").alias("gap_start"), covered.alias("gap_end")).where("gap_start < gap_end"))
    bucket = lambda at: F.floor(F.unix_seconds(at) / bucket_seconds)
    pieces = gaps.select("*", F.explode(F.sequence(bucket("gap_start"), bucket("gap_end"))).alias("bucket"))
    docs = (_docs(spark, data_dir).where(F.col("log_type") == r.ACCESS_LOG).select("doc_id", "ingested_ts").distinct()
            .withColumn("bucket", bucket("ingested_ts")))
    missed = (docs.join(pieces, "bucket").where("gap_start <= ingested_ts and ingested_ts < gap_end")
              .groupBy("gap_start").agg(F.count("*").alias("n")))
    return gaps.join(missed, "gap_start", "left").select("gap_start", "gap_end", F.coalesce("n", F.lit(0)).alias("n_documents"))
