"""The detector: encoding, k-means fit, scoring arithmetic and model files."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from logsieve.operators import detector as det
from logsieve.operators import features as feat
from logsieve.operators import parsing
from logsieve.plans import detection
from logsieve.schemas import ACCESS_LINES

# Made-up training entries: 2xx and 3xx statuses over a few endpoints.
def _entry(code, endpoint="/", method="GET"):
    return f'192.0.2.1 - - [05/Mar/2024:08:15:30 ] "{method} {endpoint} HTTP/1.0" {code} 10'


TRAIN = ([_entry(200, "/"), _entry(200, "/news"), _entry(201, "/", "POST"), _entry(200, "/blog")] * 5
         + [_entry(301, "/"), _entry(302, "/news", "POST")] * 3)


@pytest.fixture(scope="module")
def small_model(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(TRAIN)], "line_id long, value string")
    rows = parsing.parse_access_logs(df)
    return det.fit_detector(rows), rows


def _frame(spark, entries):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(entries)], "line_id long, value string")
    return parsing.parse_access_logs(df)


def test_clusters_numbered_by_status(small_model):
    model, _ = small_model
    centers = model.centers()
    assert centers[0][0] < 250 < centers[1][0]


def test_fixed_point_and_cost(spark, small_model):
    model, rows = small_model
    scored = det.score(rows, model, keep_features=True)
    data = scored.select(vector_to_array("features").alias("x"), "cluster", "sq_distance").collect()
    x = np.array([r.x for r in data])
    labels = np.array([r.cluster for r in data])
    centers = np.array(model.centers())
    for k in range(len(centers)):
        assert np.allclose(x[labels == k].mean(axis=0), centers[k])
    brute = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (brute.argmin(axis=1) == labels).all()
    assert np.allclose([r.sq_distance for r in data], brute.min(axis=1))


def test_closed_form_matches_dense_distance_with_unseen_values(spark, small_model):
    model, _ = small_model
    rows = _frame(spark, [_entry(200, "/unseen"), _entry(500, "/", "DELETE"), _entry(403), _entry(100)])
    scored = det.score(rows, model, keep_features=True).collect()
    centers = np.array(model.centers())
    for r in scored:
        x = r.features.toArray()
        d = ((x - centers) ** 2).sum(axis=1)
        assert r.cluster == int(d.argmin())
        assert math.isclose(r.sq_distance, d.min(), rel_tol=1e-12, abs_tol=1e-9)
    unseen = [r for r in scored if r.endpoint == "/unseen"][0]
    assert unseen.features.toArray()[1:1 + len(feat.vocabularies(model.features)["endpoint"])].sum() == 0


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(100.5 ** 2,), (101.5 ** 2,), (100.4 ** 2,)], "sq double")
    got = [r[0] for r in df.select(det.rounded_score(F.col("sq"))).collect()]
    assert got == [100, 102, 100]


def test_category_index_matches_encoder(spark, small_model):
    model, rows = small_model
    idx = {(r.feature, r.label): r.idx for r in feat.category_index(rows).collect()}
    for name, labels in feat.vocabularies(model.features).items():
        assert [idx[(name, label)] for label in labels] == list(range(len(labels)))


def test_feature_cells_match_vector(spark, small_model):
    model, _ = small_model
    rows = feat.featurize(_frame(spark, [_entry(200, "/news", "POST"), _entry(404, "/x")]), model.features)
    for r in rows.select(vector_to_array("features").alias("x"),
                         feat.feature_cells(model.features).alias("cells")).collect():
        dense = {i: v for i, v in enumerate(r.x) if v != 0}
        assert dense == {c.slot: c.value for c in r.cells}


def test_save_load_same_scores(spark, small_model, scratch):
    model, rows = small_model
    path = f"{scratch}/model"
    det.save_detector(model, path)
    det.save_detector(model, path)
    loaded = det.load_detector(path)
    a = sorted(map(tuple, det.score(rows, model).select("line_id", "cluster", "score").collect()))
    b = sorted(map(tuple, det.score(rows, loaded).select("line_id", "cluster", "score").collect()))
    assert a == b


def test_silhouette_matches_brute_force(spark, sf001):
    model = detection.saved_detector(spark, sf001)
    scored = det.score(detection.training_rows(spark, sf001), model, keep_features=True)
    data = scored.select(vector_to_array("features").alias("x"), "cluster").collect()
    x = np.array([r.x for r in data])
    lab = np.array([r.cluster for r in data])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    got = detection.silhouette(spark, sf001).first()[0]
    assert math.isclose(got, float(np.mean(s)), rel_tol=1e-9)


def test_report_and_anomaly_law(spark, sf001):
    report = {r.cluster: r for r in detection.train_detector(spark, sf001).collect()}
    assert report[0].center_code < 250 < report[1].center_code
    total = detection.clustering_cost(spark, sf001).first()
    assert math.isclose(report[0].cost + report[1].cost, total.cost, rel_tol=1e-9)
    assert report[0].n_rows + report[1].n_rows == total.n_rows
    flagged = detection.detect_anomalies_batch(spark, sf001).collect()
    assert flagged and all(r.score > 100 for r in flagged)
    assert {r.response_code >= 403 for r in flagged} == {True}
    scores = detection.anomaly_scores(spark, sf001)
    assert scores.count() == scores.select("line_id").distinct().count()


def test_written_anomalies_replace_on_rerun(spark, sf001, scratch):
    from logsieve.sources.sinks import write_batch
    rows = detection.flagged_lines(spark, sf001)
    write_batch(rows, f"{scratch}/t", 7)
    write_batch(rows, f"{scratch}/t", 7)
    assert spark.read.parquet(f"{scratch}/t").count() == rows.count()


def test_scoring_plan_has_no_python(spark, sf001):
    plan = detection.scored_access_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Exchange hashpartitioning" not in plan


def test_scores_are_the_same_when_labels_are_too_many_to_broadcast(spark, small_model):
    model, _ = small_model
    rows = _frame(spark, [_entry(200, "/news", "POST"), _entry(404, "/x"), _entry(302, "/", "PUT"), _entry(500, "/blog")])
    cols = ["line_id", "cluster", "sq_distance", "score"]
    want = sorted(map(tuple, det.score(rows, model).select(*cols).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, det.score(rows, model).select(*cols).collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_normalized_distances_match_dense_vectors(spark, small_model):
    _, rows = small_model
    model = det.fit_detector(rows, normalize=True)
    centers = np.array(model.centers())
    seen = _frame(spark, [_entry(200, "/news", "POST"), _entry(404, "/x"), _entry(302, "/", "PUT")])
    for r in det.score(seen, model, keep_features=True).collect():
        d = ((r.normFeatures.toArray() - centers) ** 2).sum(axis=1)
        assert r.cluster == int(d.argmin())
        assert math.isclose(r.sq_distance, d.min(), rel_tol=1e-9, abs_tol=1e-12)


def test_fit_reports_centres_that_still_move(small_model):
    with pytest.raises(RuntimeError, match="settled"):
        det.fit_detector(small_model[1], max_iter=1)


def test_training_drift_counts_each_value(spark, sf001):
    rows = detection.training_drift(spark, sf001).collect()
    assert all(len(r.label) == 3 for r in rows if r.feature == "response_code")
    fields = ["response_code", "endpoint", "method"]
    train = Counter((f, str(r[f])) for r in detection.training_rows(spark, sf001).collect() for f in fields)
    lines = {r.line_id: r for r in detection.parsed_access_lines(spark, sf001).collect()}
    live = Counter((f, str(r[f])) for r in lines.values() for f in fields)
    assert {(r.feature, r.label): (r.n_train, r.n_live) for r in rows} == {k: (train[k], live[k]) for k in train | live}
    for f in fields:
        assert math.isclose(sum(r.live_share for r in rows if r.feature == f), 1.0)
        assert math.isclose(sum(r.train_share for r in rows if r.feature == f), 1.0)


def test_anomalies_are_explained_by_what_they_share(spark, sf001):
    requests = {r.line_id: r for r in detection.parsed_access_lines(spark, sf001).collect()}
    anomalous = {r.line_id for r in detection.anomaly_scores(spark, sf001).where("score > 100").collect()}
    seen, found = Counter(), Counter()
    for line_id, r in requests.items():
        single = [(f, r[f]) for f in detection.TRAITS]
        for traits in [(s, ("", "")) for s in single] + list(itertools.combinations(single, 2)):
            seen[sum(traits, ())] += 1
            found[sum(traits, ())] += line_id in anomalous
    usual = len(anomalous) / len(requests)
    for share in (0.01, 0.2):
        got = {tuple(r)[:4]: tuple(r)[4:] for r in detection.explain_anomalies(spark, sf001, share).collect()}
        assert got == {t: (seen[t], n, pytest.approx(n / seen[t] / usual)) for t, n in found.items() if n and n >= share * len(anomalous)}


def test_nothing_to_explain_without_anomalies(spark, sf001, scratch):
    for table in ("train_lines", "access_lines"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows if table == "train_lines" else rows.limit(0)).write.parquet(f"{scratch}/{table}.parquet")
    assert detection.explain_anomalies(spark, scratch).collect() == []


def test_training_drift_keeps_leading_zeros(spark, scratch):
    line = '10.0.0.1 - - [02/Mar/2025:08:15:30 ] "GET / HTTP/1.1" 099 5'
    spark.createDataFrame([(1, line)], "line_id bigint, value string").write.parquet(f"{scratch}/train_lines.parquet")
    spark.createDataFrame([], ACCESS_LINES).write.parquet(f"{scratch}/access_lines.parquet")
    assert {r.label for r in detection.training_drift(spark, scratch).collect()} == {"099", "/", "GET"}


def test_flag_boundary_on_training_log(spark, sf01):
    model = detection.saved_detector(spark, sf01)
    endpoints = ["/", "/news", "/never-seen"]
    methods = ["GET", "POST", "PATCH"]
    codes = [100, 200, 301, 400, 401, 402, 403, 404, 500, 501, 599]
    entries = [_entry(c, e, m) for c in codes for e in endpoints for m in methods]
    scored = det.score(_frame(spark, entries), model).collect()
    for r in scored:
        assert (r.score > det.THRESHOLD) == (r.response_code >= 403), (r.response_code, r.endpoint, r.method, r.score)
    at_402 = [r for r in scored if r.response_code == 402]
    assert all(100 < math.sqrt(r.sq_distance) < 101 for r in at_402)
