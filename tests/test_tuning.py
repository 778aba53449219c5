"""Fits with several numbers of clusters against many plain k-means runs."""

from __future__ import annotations

import numpy as np
import pytest

from logsieve.operators import detector as det
from logsieve.operators import features as feat
from logsieve.plans import detection, parsing, tuning


def least_cost(rows: list[tuple], k: int, tries: int = 100) -> float:
    """The cheapest of many k-means fits of one-hot encoded rows."""
    rng = np.random.default_rng(0)
    distinct, weights = np.unique(np.array(rows, dtype=object).astype(str), axis=0, return_counts=True)
    points = np.column_stack([distinct[:, 0].astype(float), *[(distinct[:, [c]] == np.unique(distinct[:, c])) for c in (1, 2)]])
    best = np.inf
    for _ in range(tries):
        centres = points[[rng.choice(len(points))]]
        while len(centres) < k:
            away = ((points[:, None] - centres) ** 2).sum(2).min(1) * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=away / away.sum())]])
        for _ in range(50):
            nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([np.average(points[nearest == j], axis=0, weights=weights[nearest == j]) if (nearest == j).any()
                                else centres[j] for j in range(k)])
        best = min(best, (((points[:, None] - centres) ** 2).sum(2).min(1) * weights).sum())
    return best


def test_every_count_is_fitted_well(spark, sf01):
    found = {r.k: r for r in tuning.compare_cluster_counts(spark, sf01).collect()}
    assert set(found) == {2, 3, 4, 5, 6}
    rows = [(r.response_code, r.endpoint, r.method) for r in parsing.training_rows(spark, sf01).collect()]
    for k, r in found.items():
        assert r.cost <= 1.1 * least_cost(rows, k) and 0 < r.silhouette <= 1
    assert found[2].cost == pytest.approx(detection.clustering_cost(spark, sf01).first().cost)
    assert found[2].silhouette == pytest.approx(detection.silhouette(spark, sf01).first().silhouette)


@pytest.mark.parametrize("lines, counts", [([], set()), (["200", "200"], set()), (["200", "404", "200"], {2})])
def test_no_more_clusters_than_distinct_rows(spark, scratch, lines, counts):
    rows = [(i, f'10.0.0.1 - - [02/Mar/2025:08:15:30 ] "GET / HTTP/1.1" {code} 5') for i, code in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, value string").write.parquet(f"{scratch}/train_lines.parquet")
    assert {r.k for r in tuning.compare_cluster_counts(spark, scratch, restarts=2).collect()} == counts


def test_fits_run_in_few_tasks(spark, sf001, monkeypatch):
    parts, fit = [], tuning.best_fit

    def recorded(rows, k, restarts):
        parts.append(rows.rdd.getNumPartitions())
        return fit(rows, k, restarts)

    monkeypatch.setattr(tuning, "best_fit", recorded)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        tuning.compare_cluster_counts(spark, sf001, counts=[2], restarts=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(parts) <= 8


@pytest.mark.parametrize("k", [2, 3, 4])
def test_counted_rows_have_the_silhouette_of_all_rows(spark, k):
    counts = {(200, "/", "GET"): 5, (201, "/news", "GET"): 1, (301, "/", "POST"): 3, (302, None, "GET"): 2, (500, "/", "GET"): 1}
    distinct = spark.createDataFrame([(*row, float(n)) for row, n in counts.items()],
                                     "response_code int, endpoint string, method string, weight double")
    every = distinct.selectExpr("*", "explode(sequence(1, int(weight))) as copy")
    detector = det.fit_detector(every, k=k)
    assert det.silhouette(det.score(feat.featurize(distinct, detector.features), detector), detector, weight="weight") == pytest.approx(
        det.silhouette(det.score(every, detector, keep_features=True), detector))
