"""Row numbers, previous rows and latest earlier rows against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from logsieve.operators.asof import with_latest
from logsieve.operators.ordering import numbered, with_previous
from logsieve.operators.relay import without_rereads
from logsieve.plans import alerts, parsing
from logsieve.sources.tables import read_table


def test_rows_are_numbered_and_know_the_one_before(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("ab"), rng.choice([None, "", "x", "yy"])) for i in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "i int, g string, v string").repartition(7)
    rows.sort()
    assert [tuple(r) for r in numbered(df, [F.col("i")], "no").orderBy("i").collect()] == [(*r, at) for at, r in enumerate(rows)]
    for group in "ab":
        mine = [r for r in rows if r[1] == group][::-1]
        got = numbered(df, [F.desc("i")], "no", by="g").where(F.col("g") == group).orderBy("no").collect()
        assert [tuple(r) for r in got] == [(*r, at) for at, r in enumerate(mine)]
    before = [None, *[r[2] for r in rows]]
    assert [r.previous for r in with_previous(df, "i", "v").orderBy("i").collect()] == before[:-1]
    assert numbered(df.limit(0), [F.col("i")], "no").collect() == with_previous(df.limit(0), "i", "v").collect() == []


def unrepeated(payloads):
    out, last = set(), []
    for i, value in sorted(payloads):
        if value:
            entries = value.split(",")
            k = max(k for k in range(min(len(last), len(entries)) + 1) if entries[:k] == last[len(last) - k:])
            out |= {(i, pos, e) for pos, e in enumerate(entries) if pos >= k}
            last = entries
    return out


def test_rereads_are_found_as_a_plain_loop_finds_them(spark, sf01, data_root):
    rng = random.Random(2)
    # Few different entries, so that payloads overlap in many ways, wholly and with themselves.
    made = [(i, ",".join(rng.choices(["a", "b", ""], k=rng.randint(1, 6)))) for i in range(300)]
    made += [(1000, "x,y,z"), (1001, ""), (1002, None), (1003, "y,z"), (1004, "y,z"), (1005, "z,y,z"), (1006, ",")]
    got = without_rereads(spark.createDataFrame(made, "payload_id bigint, value string").repartition(5)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == unrepeated(made)
    for folder in (sf01, os.path.join(data_root, "odd")):
        table = read_table(spark, folder, "packed_payloads").select("payload_id", "value").collect()
        got = parsing.rebuild_relay_log(spark, folder).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == unrepeated(map(tuple, table))


def test_latest_earlier_row_equals_a_plain_search(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 5)
    at = lambda: start + dt.timedelta(seconds=rng.choice([rng.randint(0, 7200), 0, 60, 120]))
    rows = [(i, rng.choice(["hot", "hot", "cold", "rare", None]), rng.choice([at(), None]) if i % 9 == 0 else at()) for i in range(200)]
    others = [(i, rng.choice(["hot", "hot", "hot", "cold", "none", None]), at()) for i in range(400)]
    others += others[:50]
    got = with_latest(spark.createDataFrame(rows, "i int, k string, t timestamp"),
                      spark.createDataFrame(others, "j int, k string, u timestamp"), ["k"], "t", "u", ["j"]).collect()
    assert len(got) == len(rows)
    for r in got:
        fits = [(u, j) for j, k, u in others if k == r.k and r.k and r.t and u <= r.t]
        assert (tuple(r.latest) if r.latest else None) == (max(fits) if fits else None)


def test_alerts_are_traced_to_the_latest_fitting_request(spark, sf001, data_root):
    for folder in (sf001, os.path.join(data_root, "odd")):
        requests = {}
        for r in parsing.parsed_access_lines(spark, folder).collect():
            requests.setdefault((r.response_code, r.endpoint, r.method), []).append((r.ingested_ts, r.line_id, r.ip_address))
        got, logged = alerts.trace_alerts(spark, folder).collect(), alerts.parse_alert_lines(spark, folder).collect()
        assert {(r.file_path, r.line_no) for r in got} == {(r.file_path, r.line_no) for r in logged} and len(got) == len(logged)
        for r in got:
            best = max((q for q in requests.get((r.response_code, r.endpoint, r.method), []) if q[0] <= r.log_ts), default=None)
            assert (r.line_id, r.ip_address, r.delay) == (
                (best[1], best[2], (r.log_ts - best[0]).total_seconds()) if best else (None, None, None))
        assert any(r.line_id for r in got)
