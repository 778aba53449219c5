"""Access-entry parsing, payload splitting and counting."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logsieve.operators import parsing
from logsieve.plans import parsing as plans

# Made-up access lines for the tests, including deliberately broken variants.
BASE = '192.0.2.1 - lb1 [05/Mar/2024:08:15:30 ] "GET /news HTTP/1.0" 200 512'

# (line, accepted by zoneless, accepted by clf)
CASES = [
    (BASE, True, True),
    (BASE.replace("192.0.2.1", "not-an-ip"), True, True),
    (BASE + ' "https://ref.example.test/" "agent/1.0"', True, True),
    (BASE.replace(" 512", " 512abc"), True, True),
    (BASE.replace("05/Mar", "31/Feb"), True, True),
    (BASE.replace("08:15:30 ]", "08:15:30 -0700]"), False, True),
    (BASE.replace(" 512", " -"), False, True),
    (BASE.replace("08:15:30 ]", "08:15:30]"), False, False),
    (BASE.replace(" 200 ", " 20 "), False, False),
    (BASE.replace(" 200 ", " 2000 "), False, False),
    (BASE.replace(" HTTP/1.0", ""), False, False),
    (" " + BASE, False, False),
    ("", False, False),
    (BASE.replace("05/Mar/2024:08:15:30", "05/Mar/2024"), False, False),
    (BASE.replace("08:15:30 ]", "08:15:30\t]"), True, True),
]


def _frame(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")


@pytest.mark.parametrize("dialect,slot", [("zoneless", 1), ("clf", 2)])
def test_accept_reject_cases(spark, dialect, slot):
    df = _frame(spark, [c[0] for c in CASES])
    got = {r.line_id for r in parsing.parse_access_logs(df, dialect=dialect).collect()}
    want = {i for i, c in enumerate(CASES) if c[slot]}
    assert got == want
    rejected = {r.line_id for r in parsing.rejected_lines(df, dialect=dialect).collect()}
    assert rejected == set(range(len(CASES))) - want


def test_fields_of_base_line(spark):
    row = parsing.parse_access_logs(_frame(spark, [BASE])).first()
    assert (row.ip_address, row.client_identd, row.user_id) == ("192.0.2.1", "-", "lb1")
    assert (row.date, row.time) == ("05/Mar/2024", "08:15:30")
    assert (row.method, row.endpoint, row.protocol) == ("GET", "/news", "HTTP/1.0")
    assert (row.response_code, row.content_size) == (200, 512)
    assert row.event_ts == dt.datetime(2024, 3, 5, 8, 15, 30)


def test_invalid_date_gives_null_time_and_clf_offset(spark):
    df = _frame(spark, [BASE.replace("05/Mar", "31/Feb"),
                        BASE.replace("08:15:30 ]", "08:15:30 -0700]").replace(" 512", " -")])
    rows = {r.line_id: r for r in parsing.parse_access_logs(df, dialect="clf").collect()}
    assert rows[0].event_ts is None and rows[0].date == "31/Feb/2024"
    assert rows[1].event_ts == dt.datetime(2024, 3, 5, 15, 15, 30)
    assert rows[1].time == "08:15:30" and rows[1].content_size is None


def test_fail_mode_raises(spark):
    df = _frame(spark, [BASE, "broken"])
    with pytest.raises(Exception, match="Invalid logline"):
        parsing.parse_access_logs(df, on_error="fail").collect()
    assert parsing.parse_access_logs(_frame(spark, [BASE]), on_error="fail").count() == 1


def test_parse_runs_the_pattern_once(spark):
    plan = parsing.parse_access_logs(_frame(spark, [BASE]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_split_round_trip_and_empty(spark):
    df = spark.createDataFrame([(1, "a,b,,c"), (2, ""), (3, ",")], "payload_id long, value string")
    rows = parsing.split_payloads(df).groupBy("payload_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "entry"))),
                                 lambda s: s["entry"]), ",").alias("back"),
        F.count(F.lit(1)).alias("n")).collect()
    got = {r.payload_id: (r.back, r.n) for r in rows}
    assert got == {1: ("a,b,,c", 4), 2: ("", 1), 3: (",", 2)}


def test_url_safe_split_keeps_url_commas(spark):
    second = BASE.replace("/news", "/search?q=a,b")
    df = spark.createDataFrame([(1, BASE + "," + second)], "payload_id long, value string")
    plain = parsing.split_payloads(df).count()
    safe = parsing.split_payloads(df, url_safe=True).orderBy("pos").collect()
    assert plain == 3
    assert [r.entry for r in safe] == [BASE, second]


def test_payload_check(spark):
    df = spark.createDataFrame([(1, BASE + "," + BASE), (2, ""), (3, BASE + ",x")],
                               "payload_id long, value string")
    got = {r.payload_id: (r.n_pieces, r.n_rejected, r.valid)
           for r in parsing.payload_check(df).collect()}
    assert got == {1: (2, 0, True), 2: (1, 1, False), 3: (2, 1, False)}


def _python_accepts(value):
    # Brute-force check with Python's re in ASCII mode.
    pattern = re.compile(r'^(\S+) (\S+) (\S+) \[([\w:/]+)\s\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)', re.ASCII)
    m = value is not None and pattern.search(value)
    return bool(m) and ":" in m.group(4)


def test_parse_agrees_with_brute_force_on_table(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet").select("line_id", "value")
    want = sorted(r.line_id for r in lines.collect() if _python_accepts(r.value))
    got = sorted(r.line_id for r in plans.parse_access_logs(spark, sf001).select("line_id").collect())
    assert got == want
    total = lines.count()
    assert plans.rejected_lines(spark, sf001).count() + len(got) == total


def test_status_counts_sum_to_accepted(spark, sf001):
    counts = plans.status_counts(spark, sf001)
    assert counts.agg(F.sum("n")).first()[0] == plans.parse_access_logs(spark, sf001).count()
    per_file = plans.status_counts_per_file(spark, sf001).groupBy("response_code").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, per_file.collect())) == sorted(map(tuple, counts.collect()))


def test_quarantine_keeps_every_piece(spark, sf001):
    accepted, rejected = plans.training_entries(spark, sf001)
    pieces = plans.split_payloads(spark, sf001)
    assert pieces.count() > 0
    train = spark.read.parquet(f"{sf001}/train_lines.parquet")
    n_pieces = train.select(F.size(F.split("value", ",", -1)).alias("k")).agg(F.sum("k")).first()[0]
    assert accepted.count() + rejected.count() == n_pieces


def test_reject_reasons(spark):
    from logsieve.functions.access import reject_reason
    lines = {
        "": "empty",
        " " + BASE: "client",
        BASE.replace("08:15:30 ]", "08:15:30 -0700]"): "stamp",
        BASE.replace("08:15:30 ]", "08:15:30]"): "stamp",
        BASE.replace("05/Mar/2024:08:15:30", "05/Mar/2024"): "stamp_colon",
        BASE.replace(" HTTP/1.0", ""): "request",
        BASE.replace(" 200 ", " 20 "): "status",
        BASE.replace(" 512", " -"): "size",
    }
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.value: r.reason for r in df.select("value", reject_reason("value").alias("reason")).collect()}
    assert got == lines


def test_parse_once_then_report(spark, sf001, scratch):
    records, rejected = plans.store_parsed_lines(spark, sf001, f"{scratch}/parsed")
    counts = sorted(map(tuple, records.groupBy("response_code").agg(F.count(F.lit(1)).alias("n")).collect()))
    assert counts == sorted(map(tuple, plans.status_counts(spark, sf001).collect()))
    assert sorted(r.line_id for r in rejected.collect()) == sorted(
        r.line_id for r in plans.rejected_lines(spark, sf001).collect())
    day = records.select("ingest_date").first()[0]
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = records.where(F.col("ingest_date") == day)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):]
    assert "(ingest_date" in filters[:filters.index("]")]


def test_recommended_settings_apply(spark):
    from logsieve.session import RECOMMENDED_CONF, apply_recommended_conf
    apply_recommended_conf(spark)
    assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())


def test_work_folders_live_under_the_checkpoint_dir(spark):
    from logsieve.session import checkpoint_root, new_work_dir
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
