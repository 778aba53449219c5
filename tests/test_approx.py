"""Approximate reports and the payload monitor, against brute-force answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F
from logsieve.plans import detection
from logsieve.plans import parsing as parse_plans


def test_distinct_clients_within_five_percent(spark, sf01):
    exact = {}
    for r in parse_plans.parse_access_logs(spark, sf01).where(F.col("event_ts").isNotNull()).collect():
        exact.setdefault(r.event_ts.date(), set()).add(r.ip_address)
    got = {r.day: r.n_clients_est for r in parse_plans.distinct_clients_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    for day, clients in exact.items():
        assert abs(got[day] - len(clients)) <= 0.05 * len(clients)


def test_score_quantiles_rank_bound(spark, sf01):
    scores = sorted(r.score for r in detection.anomaly_scores(spark, sf01).collect())
    n = len(scores)
    for r in detection.score_quantiles_approx(spark, sf01).collect():
        lo, hi = bisect.bisect_left(scores, r.score_estimate), bisect.bisect_right(scores, r.score_estimate)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.q, r.score_estimate, lo, hi, target)


def test_normalized_detector_report_is_consistent(spark, sf001):
    report = detection.train_detector_normalized(spark, sf001).collect()
    assert sum(r.n_rows for r in report) == detection.training_rows(spark, sf001).count()
    assert len({r.silhouette for r in report}) == 1 and -1.0 <= report[0].silhouette <= 1.0
    assert all(0.0 <= r.center_code <= 1.0 for r in report)
