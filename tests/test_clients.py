"""Client reports against plain Python over the same parsed requests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import median

from logsieve.operators import parsing
from logsieve.plans import clients
from logsieve.schemas import ACCESS_LINES
from logsieve.sources.tables import read_table


def _requests(spark, folder, table):
    rows = parsing.parse_access_logs(read_table(spark, folder, table, ACCESS_LINES), "value", "clf").where("event_ts is not null")
    by_client = defaultdict(list)
    for r in {r.line_id: r for r in rows.collect()}.values():
        by_client[r.ip_address].append((r.event_ts, r.line_id, r.endpoint))
    return {ip: sorted(found) for ip, found in by_client.items()}


def test_floods(spark, sf001):
    want = set()
    for ip, found in _requests(spark, sf001, "gateway_lines").items():
        minutes = Counter(at.replace(second=0, microsecond=0) for at, _, _ in found)
        usual = median(minutes.values())
        want |= {(ip, m, n, float(usual)) for m, n in minutes.items() if n > 5 * usual}
    assert want and set(map(tuple, clients.client_floods(spark, sf001).collect())) == want


def test_sessions(spark, sf001):
    want = []
    for ip, found in _requests(spark, sf001, "access_lines").items():
        visit = [found[0]]
        for request in [*found[1:], None]:
            if request is None or request[0] - visit[-1][0] > dt.timedelta(minutes=30):
                want.append((ip, visit[0][0], visit[-1][0], len(visit), visit[0][2], visit[-1][2]))
                visit = []
            visit.append(request)
    assert sorted(map(tuple, clients.client_sessions(spark, sf001).collect())) == sorted(want)


def test_unusual_visits(spark, sf001):
    visits = []
    for ip, found in _requests(spark, sf001, "gateway_lines").items():
        for before, request in zip([None, *found], found):
            if before is None or request[0] - before[0] > dt.timedelta(minutes=30):
                visits.append((ip, request[0], []))
            visits[-1][2].append(request[2])
    steps = Counter(step for _, _, pages in visits for step in zip(pages, pages[1:]))
    leaving = Counter()
    for (page, _), n in steps.items():
        leaving[page] += n
    want = {}
    for ip, start, pages in visits:
        taken = list(zip(pages, pages[1:]))
        if taken:
            want[ip, start] = (len(taken), sum(-math.log(steps[s] / leaving[s[0]]) for s in taken) / len(taken))
    got = clients.unusual_visits(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        n, surprise = want[r.ip_address, r.session_start]
        assert r.n_steps == n and math.isclose(r.surprise, surprise, abs_tol=1e-9)


def test_a_visit_without_choices_is_no_surprise(spark, scratch):
    # Made-up visits: every page left leads to the same next page; one client only ever asks once.
    asked = [("10.0.0.1", "08:00:00", "/"), ("10.0.0.1", "08:10:00", "/a"), ("10.0.0.1", "08:40:00", "/"), ("10.0.0.1", "09:10:01", "/b"),
             ("10.0.0.2", "08:00:00", "/")]
    rows = [(i, "f", i, dt.datetime(2025, 3, 3), f'{ip} - - [03/Mar/2025:{at} +0000] "GET {page} HTTP/1.1" 200 5')
            for i, (ip, at, page) in enumerate(asked)]
    spark.createDataFrame(rows + rows[:2], ACCESS_LINES).write.parquet(f"{scratch}/gateway_lines.parquet")
    got = clients.unusual_visits(spark, scratch).collect()
    assert [(r.ip_address, r.n_steps, r.surprise) for r in got] == [("10.0.0.1", 2, 0.0)]


def _write_requests(spark, scratch, asked):
    rows = [(i, "f", i, dt.datetime(2025, 3, 3), f'{ip} - - [03/Mar/2025:{at} +0000] "GET /{i} HTTP/1.1" 200 5') for i, (ip, at) in enumerate(asked)]
    spark.createDataFrame(rows + rows[:3], ACCESS_LINES).write.parquet(f"{scratch}/access_lines.parquet")


def test_sessions_with_other_gaps(spark, scratch):
    # Made-up requests, some of them copied, with pauses of exactly the gap and one second more.
    _write_requests(spark, scratch, [("10.0.0.1", at) for at in ("07:59:59", "08:00:00", "08:00:10", "08:00:21", "10:00:21", "12:00:22")])
    for gap, sizes in ((0, [1] * 6), (10, [3, 1, 1, 1]), (7200, [5, 1])):
        found = clients.client_sessions(spark, scratch, gap_seconds=gap).orderBy("session_start").collect()
        assert [r.n_requests for r in found] == sizes
        assert found[0].first_endpoint == "/0" and found[-1].last_endpoint == "/5"


def test_requests_are_sorted_once(spark, scratch):
    _write_requests(spark, scratch, [("10.0.0.1", "08:00:00")] * 3)
    plan = clients.client_sessions(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    # Requests once, then the sums of their blocks by client and by visit.
    assert plan.count("+- Sort [") == 3
