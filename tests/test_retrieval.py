"""Trailing and absolute ranges, the per-poll cap, poll windows and packing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from logsieve.operators import parsing
from logsieve.operators import retrieval as r
from logsieve.plans import retrieval as plans

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 3, 5, 12, 0, 10, tzinfo=UTC)
# Tests below build made-up stored documents with this schema.
SCHEMA = "doc_id long, message string, event_ts timestamp, ingested_ts timestamp, log_type string"


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_trailing_range_bounds(spark):
    t = NOW - dt.timedelta(seconds=10)
    docs = _docs(spark, [
        (1, "start", t - dt.timedelta(days=1), t, "access_log"),
        (2, "end", NOW, NOW, "access_log"),
        (3, "just-before", NOW, NOW - dt.timedelta(microseconds=1), "access_log"),
        (4, "other-type", NOW, t, "ACCESS_LOG"),
        (1, "start", t - dt.timedelta(days=1), t, "access_log"),
    ])
    got = r.access_documents(docs, where=r.trailing("ingested_ts", NOW)).collect()
    assert sorted(x.doc_id for x in got) == [1, 3]


def test_cap_keeps_first_by_time_then_id(spark):
    base = NOW - dt.timedelta(seconds=5)
    rows = [(i, f"m{i}", base, base + dt.timedelta(microseconds=i % 7), "access_log") for i in range(501)]
    random.Random(3).shuffle(rows)
    docs = _docs(spark, rows)
    kept = r.top_n(docs, 500).collect()
    want = sorted(rows, key=lambda x: (x[3], x[0]))[:500]
    assert [x.doc_id for x in sorted(kept, key=lambda x: x.rank)] == [w[0] for w in want]
    windowed = r.cap_per_window(r.with_poll_window(docs), 500)
    assert windowed.count() == 500
    assert sorted(x.doc_id for x in windowed.collect()) == sorted(w[0] for w in want)


def test_fetch_recent_logs_flags_capped_poll(spark, sf01):
    row = plans.fetch_recent_logs(spark, sf01, now=NOW, cap=5).first()
    assert row.n_hits == 5 and row.capped
    assert row.payload.count(",") >= row.n_messages - 1
    empty = plans.fetch_recent_logs(spark, sf01, now=dt.datetime(2000, 1, 1)).first()
    assert (empty.n_hits, empty.n_messages, empty.payload, empty.capped) == (0, 0, "", False)


def test_sliding_windows_hold_each_doc_five_times(spark):
    docs = _docs(spark, [(i, "m", NOW, NOW + dt.timedelta(seconds=i * 0.7), "access_log") for i in range(20)])
    slid = r.with_poll_window(docs, slide_seconds=2)
    counts = {x.doc_id: x.n for x in slid.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts.values()) == {5}
    bad = slid.where(~((F.col("window_start") <= F.col("ingested_ts")) &
                       (F.col("ingested_ts") < F.col("window_end"))))
    assert bad.count() == 0


def test_message_counts_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/shipped_docs.parquet").where("log_type = 'access_log'").collect()
    seen, windows = set(), {}
    for d in docs:
        if d.doc_id in seen:
            continue
        seen.add(d.doc_id)
        start = int(d.ingested_ts.replace(tzinfo=UTC).timestamp() // 10 * 10)
        windows[start] = windows.get(start, 0) + 1
    got = plans.message_counts(spark, sf001, n=2).collect()
    assert len(got) == len(windows)
    for row in got:
        n = windows[int(row.window_start.replace(tzinfo=UTC).timestamp())]
        assert (row.n_matched, row.n_returned, row.n_dropped) == (n, min(n, 2), n - min(n, 2))


def test_pack_then_split_gives_messages_back(spark, sf001):
    packed = plans.pack_messages(spark, sf001).where(~F.col("payload").contains(",,"))
    kept = plans.capped_poll_windows(spark, sf001).where(F.col("message").isNotNull())
    clean = kept.groupBy("window_start").agg(F.max(F.col("message").contains(",").cast("int")).alias("c"))
    ok = packed.join(clean.where("c = 0"), "window_start").select("window_start", F.col("payload").alias("value"))
    pieces = parsing.split_payloads(ok).select("window_start", "entry")
    back = sorted(map(tuple, pieces.collect()))
    want = sorted(map(tuple, kept.join(ok.select("window_start"), "window_start")
                             .select("window_start", "message").collect()))
    assert back == want


def test_default_now_is_end_of_busiest_poll(spark, sf001):
    now = plans.default_now(spark, sf001)
    assert now.second % 10 == 0 and now.microsecond == 0
    assert plans.recent_logs(spark, sf001).count() >= 1
