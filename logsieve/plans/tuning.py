"""Jobs that help to choose the detector's settings."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import detector as det
from logsieve.operators import features as feat
from logsieve.plans.parsing import training_rows
from logsieve.sources.sinks import stored


def best_fit(rows: DataFrame, k: int, restarts: int, at_once: int = 8) -> KMeansModel:
    """The cheapest of several k-means fits of weighted rows (``features``, ``weight``), each from another start."""

    @inheritable_thread_target(rows.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="weight", maxIter=200, tol=1e-12).fit(rows)

    with ThreadPool(at_once) as pool:
        return min(pool.map(fit, range(1, restarts + 1)), key=lambda model: model.summary.trainingCost)


def compare_cluster_counts(spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 7), restarts: int = 12) -> DataFrame:
    """Cost and silhouette of the detector with each number of clusters, to choose it by.

    Training rows repeat a lot, so the log is parsed once, and fits, costs and silhouettes are taken from the distinct rows,
    weighted by how often they occur. k-means depends on its start, so the best of ``restarts`` fits counts. A number above
    that of distinct rows is left out.
    """
    fields = [feat.NUMERIC, *feat.CATEGORICAL]
    counted = training_rows(spark, data_dir).groupBy(*fields).agg(F.count("*").cast("double").alias("weight"))
    # Read back, the few rows lie in few partitions, however many the shuffle had; each step of each fit runs a task for each.
    distinct = stored(counted, "distinct-training-rows")
    n_rows = distinct.count()
    counts = [k for k in counts if k <= n_rows]
    if not counts:
        return spark.createDataFrame([], "k int, cost double, silhouette double")
    model = feat.fit_features(distinct)
    rows = feat.featurize(distinct, model).persist()
    try:
        found = []
        for k in counts:
            detector = det.Detector(model, best_fit(rows, k, restarts))
            scored = det.score(rows, detector)
            cost = scored.agg(F.sum(F.col("weight") * F.col("sq_distance"))).first()[0]
            found.append((k, cost, det.silhouette(scored, detector, weight="weight")))
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "k int, cost double, silhouette double")
