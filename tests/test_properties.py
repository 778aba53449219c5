"""Round-trip laws: render -> pack -> split -> parse gives the fields back, and
accepted plus rejected is every input row."""

from __future__ import annotations

import datetime as dt
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsieve.operators import parsing

TOKEN = st.text(alphabet=string.ascii_letters + string.digits + "._-:/?=&%@[]\"'", min_size=1, max_size=12)
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@st.composite
def entries(draw):
    stamp = draw(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 1, 1)))
    return {
        "ip_address": draw(TOKEN), "client_identd": draw(TOKEN), "user_id": draw(TOKEN),
        "stamp": stamp.replace(microsecond=0),
        "method": draw(TOKEN), "endpoint": draw(TOKEN), "protocol": draw(TOKEN),
        "response_code": draw(st.integers(100, 999)), "content_size": draw(st.integers(0, 10 ** 12)),
        "tail": draw(st.sampled_from(["", ' "-" "agent"', " extra"])),
    }


def render(e) -> str:
    s = e["stamp"]
    stamp = f"{s.day:02d}/{MONTHS[s.month - 1]}/{s.year:04d}:{s.hour:02d}:{s.minute:02d}:{s.second:02d}"
    return (f'{e["ip_address"]} {e["client_identd"]} {e["user_id"]} [{stamp} ] '
            f'"{e["method"]} {e["endpoint"]} {e["protocol"]}" {e["response_code"]} {e["content_size"]}{e["tail"]}')


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(entries(), min_size=1, max_size=40))
def test_render_pack_split_parse_round_trip(spark, batch):
    payload = ",".join(render(e) for e in batch)
    df = spark.createDataFrame([(1, payload)], "payload_id long, value string")
    pieces = parsing.split_payloads(df)
    clean = [e for e in batch if "," not in render(e)]
    parsed = parsing.parse_access_logs(pieces, "entry").orderBy("pos").collect()
    if len(clean) == len(batch):
        assert len(parsed) == len(batch)
        for row, e in zip(parsed, batch):
            assert (row.ip_address, row.client_identd, row.user_id) == (e["ip_address"], e["client_identd"], e["user_id"])
            assert (row.method, row.endpoint, row.protocol) == (e["method"], e["endpoint"], e["protocol"])
            assert (row.response_code, row.content_size) == (e["response_code"], e["content_size"])
            assert row.event_ts == e["stamp"]
    total = pieces.count()
    assert parsing.rejected_lines(pieces, "entry").count() + len(parsed) == total


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(max_size=30), max_size=30))
def test_split_then_join_gives_payload_back(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "payload_id long, value string")
    back = (parsing.split_payloads(df).groupBy("payload_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "entry"))),
                                          lambda s: s["entry"]), ",").alias("value")))
    assert sorted(map(tuple, back.collect())) == sorted(enumerate(values))


LINE = st.sampled_from(["ERROR failed", "\tat a.B", "  frame", "", "Caused by: x", "\r", "INFO ok", " "])
