"""Search-response decoding and alert lines."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from logsieve.functions.alerts import alert_columns, alert_line
from logsieve.plans import alerts, retrieval
from logsieve.schemas import APP_LOG_LINES, SEARCH_RESPONSES, SHIPPED_DOCS
from logsieve.sources import search

# Made-up search responses: valid, escaped Unicode, truncated, failed, no hits.
BODIES = [
    (1, '{"hits":{"total":{"value":3,"relation":"gte"},"hits":['
        '{"_source":{"@timestamp":"2025-03-05T08:00:00Z","message":"caf\\u00e9",'
        '"event":{"ingested":"2025-03-05T08:00:01.5Z"}}},'
        '{"_source":{"@timestamp":"2025-03-05T08:00:02Z","event":{"ingested":"2025-03-05T08:00:03Z"}}}]}}'),
    (2, '{"hits":{"total":{"value":1,"relation":"eq"},"hits":[{"_source":{"message":"café","message2":null}}]}}'),
    (3, '{"hits":{"total":{"value":1,"relat'),
    (4, None),
    (5, '{"hits":{"total":{"value":0,"relation":"eq"},"hits":[]}}'),
]


def _decoded(spark):
    df = spark.createDataFrame([(i, dt.datetime(2025, 3, 5), 200, b) for i, b in BODIES],
                               "response_id long, polled_ts timestamp, http_status int, body string")
    return search.with_decoded(df)


def test_summary_statuses(spark):
    got = {r.response_id: (r.status, r.n_hits, r.total, r.capped)
           for r in search.summarize(_decoded(spark)).collect()}
    assert got == {1: ("ok", 2, 3, True), 2: ("ok", 1, 1, False), 3: ("invalid", None, None, False),
                   4: ("failed", None, None, False), 5: ("ok", 0, 0, False)}


def test_hits_in_order_with_nulls(spark):
    hits = search.explode_hits(_decoded(spark)).orderBy("response_id", "pos").collect()
    assert [(h.response_id, h.pos) for h in hits] == [(1, 0), (1, 1), (2, 0)]
    assert hits[0].message == hits[2].message == "café"
    assert hits[1].message is None
    assert hits[0].ingested_ts == dt.datetime(2025, 3, 5, 8, 0, 1, 500000)
    assert hits[2].ingested_ts is None and hits[2].date is None


def test_alert_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 10, 123000), 198, 500, "/news", "POST")],
                               "ts timestamp, score long, code int, endpoint string, method string")
    line = df.select(alert_line(F.col("ts"), F.col("score"), F.col("code"), F.col("endpoint"),
                                F.col("method")).alias("line")).first().line
    assert line == "2024-01-01 00:00:10,123 - detector - WARNING - (198, 500, '/news', 'POST')"
    lines = spark.createDataFrame([(line,), (line + "\r",), (line + " trailing",), ("INFO x",)], "line string")
    parsed = lines.select(*alert_columns(F.col("line"))).collect()
    assert parsed[0] == parsed[1]
    assert (parsed[0].score, parsed[0].response_code, parsed[0].endpoint, parsed[0].method) == (198, 500, "/news", "POST")
    assert parsed[0].log_ts == dt.datetime(2024, 1, 1, 0, 0, 10, 123000)
    assert parsed[2].score is None and parsed[3].score is None


def test_alerts_for_detected_anomalies_read_back_exactly(spark, sf001):
    from logsieve.plans import detection
    flagged = detection.flagged_lines(spark, sf001)
    lines = detection.alert_rows(flagged)
    back = lines.select("line_id", *alert_columns(F.col("line")))
    got = sorted((r.line_id, r.score, r.response_code, r.endpoint, r.method, r.logger) for r in back.collect())
    want = sorted((r.line_id, r.score, r.response_code, r.endpoint, r.method, "detector")
                  for r in flagged.collect())
    assert got == want and got
    times = {r.line_id: r.log_ts for r in back.collect()}
    for r in flagged.collect():
        assert times[r.line_id] == r.ingested_ts.replace(microsecond=r.ingested_ts.microsecond // 1000 * 1000)


def test_hits_as_messages(spark):
    messages = search.to_messages(search.explode_hits(_decoded(spark))).collect()
    assert sorted((m.message or "", m.date or "") for m in messages) == sorted(
        [("café", "2025-03-05T08:00:00Z"), ("", "2025-03-05T08:00:02Z"), ("café", "")])


def test_validity_is_judged_by_the_json_alone(spark):
    # Made-up bodies: valid JSON of another shape, and text that only looks valid.
    valid = ["[]", "{}", '{"hits": {"total": 3, "hits": []}}']
    invalid = ['{"hits": {}} x', "{'hits': {}}", '{"hits": {', "", '{"a": NaN}', "{}, {}"]
    rows = search.with_decoded(spark.createDataFrame([(b,) for b in valid + invalid], "body string"))
    assert {r.body: r.status for r in rows.collect()} == dict.fromkeys(valid, "ok") | dict.fromkeys(invalid, "invalid")


def _traces(lines):
    """Plain count of errors by (logger, trace) over {(file, line number): text}."""
    records, faults = [], defaultdict(list)
    for (path, _), value in sorted(lines.items()):
        stamp = re.match(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - ", value, re.A)
        try:
            at = dt.datetime.strptime(stamp[1], "%Y-%m-%d %H:%M:%S,%f") if stamp else None
        except ValueError:
            at = None
        if at:
            records.append((path, at, [value]))
        elif records and records[-1][0] == path:
            records[-1][2].append(value)
    for _, at, found in records:
        error = re.match(r".{23} - ([^ ]+) - ERROR - ", found[0], re.S)
        if error:
            frames = [line.rstrip("\r") for line in found if line[:1] in (" ", "\t") and line.strip(" \t\r")]
            faults[error[1], "\n".join(frames)].append((at, "\n".join(found)))
    return faults


def test_errors_are_grouped_by_trace(spark, sf01, data_root, scratch):
    # Made-up lines: no record yet, an impossible date, a cause, a blank line, carriage returns, an error without a trace.
    t = "2025-03-05 08:00:0"
    made = ["\tat lost", f"{t}1,000 - app - ERROR - x", "\tat a\r", "Caused by: y", "", "  \r", "    at b\r\r", "2025-02-31 08:00:00,000 - app - ERROR - z",
            f"{t}2,000 - app - ERROR - w\r", f"{t}3,000 - my app - ERROR - v", f"{t}4,500 - app - ERROR - x2", "\tat a", "    at b", f"{t}5,000 - app - INFO - ", "\tat c"]
    rows = [("f", i, dt.datetime(2025, 3, 5), v) for i, v in enumerate(made)]
    spark.createDataFrame(rows + rows[2:5], APP_LOG_LINES).write.parquet(f"{scratch}/app_log_lines.parquet")
    for folder in (scratch, sf01, os.path.join(data_root, "odd")):
        lines = spark.read.parquet(f"{folder}/app_log_lines.parquet").collect()
        want = _traces({(r.file_path, r.line_no): r.value for r in lines})
        got = alerts.error_traces(spark, folder).collect()
        assert {(r.logger, r.trace): (r.n_errors, r.first_ts, r.last_ts) for r in got} == {
            k: (len(found), min(found)[0], max(found)[0]) for k, found in want.items()}
        assert len(got) == len(want) and all(r.example in {text for _, text in want[r.logger, r.trace]} for r in got)
        assert folder != scratch or {r.trace: r.n_errors for r in got} == {"\tat a\n    at b": 2, "": 1}


def test_gaps_between_polls(spark, scratch):
    # Made-up polls: touching ones, one that failed, one repeated; documents at both ends of the gap.
    start = dt.datetime(2025, 3, 5, 8)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    polls = [(1, at(0), 200, "{}"), (2, at(10), 200, "{}"), (3, at(500), 500, None), (4, at(2000), 200, "{}"), (5, at(2000), 200, "{}"), (6, at(3000), 200, "{")]
    docs = [(i, "m", None, at(s), None, kind, "h") for i, (s, kind) in enumerate(
        [(9, "access_log"), (10, "access_log"), (700, "access_log"), (700, "ACCESS_LOG"), (1989, "access_log"), (1990, "access_log"), (2500, "access_log")])]
    spark.createDataFrame(polls, SEARCH_RESPONSES).write.parquet(f"{scratch}/search_responses.parquet")
    spark.createDataFrame(docs + docs[:3], SHIPPED_DOCS).write.parquet(f"{scratch}/shipped_docs.parquet")
    assert [tuple(r) for r in retrieval.poll_gaps(spark, scratch).collect()] == [(at(10), at(1990), 3)]
    assert retrieval.poll_gaps(spark, scratch, seconds=2000).collect() == []
