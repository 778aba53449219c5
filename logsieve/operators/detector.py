"""The request-clustering detector: k-means over the feature encoding.

Training fits the feature model and k-means (k = 2, seed 1 by default) and
numbers the clusters by ascending status coordinate, so cluster ids do not
depend on the order k-means happened to produce. Scoring assigns each row to
its nearest centre and reports the Euclidean distance rounded half to even;
a row is an anomaly when that rounded score exceeds the threshold (100).

Scoring uses the one-hot structure instead of dense vectors. For a centre
``c`` and a row with status ``s`` and active one-hot slots ``A``::

    |x - c|^2 = (v s - c_0)^2 + sum_{j >= 1} c_j^2 + sum_{a in A} v (v - 2 c_a)

where ``v`` is 1, or one over the row's L1 norm if features are normalised. The
middle term is a constant per centre and each row has at most one active slot
per category, so the cost per row is constant whatever the vocabulary.

The values ``c_a`` are small tables of training labels, one per category, made
once per detector and joined by label. Spark knows their size: it broadcasts
those that fit its threshold and shuffles for wider ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import features as feat

THRESHOLD = 100.0
FEATURE_MODEL_DIR = "features"
CLUSTER_MODEL_DIR = "kmeans"


@dataclass
class Detector:
    """A fitted feature model and k-means model, plus the cluster renumbering."""

    features: PipelineModel
    kmeans: KMeansModel

    @property
    def normalized(self) -> bool:
        return self.kmeans.getFeaturesCol() == feat.NORM_FEATURES

    @property
    def order(self) -> list[int]:
        """k-means index of our cluster 0, 1, ... (ascending status coordinate)."""
        raw = self.kmeans.clusterCenters()
        return sorted(range(len(raw)), key=lambda i: (float(raw[i][0]), i))

    def centers(self) -> list[list[float]]:
        """Centres in our numbering, each as a list of slot values."""
        raw = self.kmeans.clusterCenters()
        return [[float(v) for v in raw[i]] for i in self.order]

    @cached_property
    def constants(self) -> list[tuple[float, float]]:
        """Per centre its status coordinate and the sum of its other squared coordinates."""
        return [(c[0], float(sum(v * v for v in c[1:]))) for c in self.centers()]

    @cached_property
    def slot_tables(self) -> dict[str, DataFrame]:
        """Per category a table of its training labels with each centre's value in their slot."""
        offsets, _ = feat.slot_offsets(self.features)
        centers, tables = np.array(self.centers()), {}
        for name, labels in feat.vocabularies(self.features).items():
            values = centers[:, offsets[name]:offsets[name] + len(labels)]
            columns = {_label(name): pa.array(labels, pa.string())} | {
                _slot(name, k): pa.array(v) for k, v in enumerate(values)}
            tables[name] = SparkSession.active().createDataFrame(pa.table(columns))
        return tables


@dataclass
class _Moved(Detector):
    """The detector with other centres, to measure distances from."""

    moved: list[list[float]]

    def centers(self) -> list[list[float]]:
        return self.moved


def _label(name: str) -> str:
    return f"__{name}_label"


def _slot(name: str, k: int) -> str:
    return f"__{name}_slot{k}"


def fit_detector(train: DataFrame, k: int = 2, seed: int = 1, normalize: bool = False,
                 max_iter: int = 100, tol: float = 1e-12) -> Detector:
    """Fit the feature model and k-means on parsed training rows.

    k-means iterates until no centre moves by more than ``tol``, which only
    allows for rounding. So the assignment is stable: every row is in its nearest
    centre's cluster and every centre is the mean of its rows. If that takes
    ``max_iter`` iterations or more, a RuntimeError says so.

    The rows are held (memory, spilling to disk) while the encoder and k-means
    pass over them, so the input is read and parsed once.
    """
    level = train.storageLevel
    owned = not (level.useMemory or level.useDisk)
    train = train.select("response_code", "endpoint", "method")
    rows_in = train.persist(StorageLevel.MEMORY_AND_DISK) if owned else train
    try:
        model = feat.fit_features(rows_in, normalize=normalize)
        rows = feat.featurize(rows_in, model)
        kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol,
                        featuresCol=feat.NORM_FEATURES if normalize else feat.FEATURES).fit(rows)
    finally:
        if owned:
            rows_in.unpersist()
    if kmeans.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means hasn't settled within {max_iter} iterations; allow more with max_iter")
    return Detector(model, kmeans)


def save_detector(detector: Detector, path: str) -> None:
    """Save both models below ``path``, replacing earlier copies there."""
    detector.features.write().overwrite().save(f"{path}/{FEATURE_MODEL_DIR}")
    detector.kmeans.write().overwrite().save(f"{path}/{CLUSTER_MODEL_DIR}")


def load_detector(path: str) -> Detector:
    """Load both models saved by ``save_detector``; nothing is refitted."""
    return Detector(PipelineModel.load(f"{path}/{FEATURE_MODEL_DIR}"),
                    KMeansModel.load(f"{path}/{CLUSTER_MODEL_DIR}"))


def rounded_score(sq_distance: Column) -> Column:
    """Euclidean distance rounded half to even (100.5 -> 100, 101.5 -> 102)."""
    return F.bround(F.sqrt(sq_distance), 0).cast("long")


def _distances(detector: Detector) -> list[Column]:
    """Squared distance to each centre, for rows joined with the detector's slot tables."""
    status = F.col(feat.NUMERIC).cast("double")
    scale = F.lit(1.0)
    if detector.normalized:
        norm = F.abs(status) + sum(F.col(_label(name)).isNotNull().cast("int") for name in detector.slot_tables)
        scale = F.when(norm > 0, 1 / norm).otherwise(1.0)
    sums = []
    for k, (code, others) in enumerate(detector.constants):
        total = (scale * status - code) ** 2 + others
        for name in detector.slot_tables:
            total += F.coalesce(scale * (scale - 2 * F.col(_slot(name, k))), F.lit(0.0))
        sums.append(total)
    return sums


def _with_distances(df: DataFrame, detector: Detector) -> tuple[DataFrame, list[str]]:
    """``df`` with the squared distance to each centre, and the names of those columns."""
    rows, dists = df, _distances(detector)
    for name, table in detector.slot_tables.items():
        rows = rows.join(table, F.col(name) == F.col(_label(name)), "left")
    names = [f"__d{i}" for i in range(len(dists))]
    return rows.select(*df.columns, *[d.alias(n) for d, n in zip(dists, names)]), names


def score(df: DataFrame, detector: Detector, keep_features: bool = False) -> DataFrame:
    """Adds ``cluster`` (nearest centre, ties to the lower number), ``sq_distance``
    and ``score``; with ``keep_features`` also the encoded feature columns."""
    if keep_features:
        df = feat.featurize(df, detector.features)
    rows, tmp = _with_distances(df, detector)
    cluster, best = F.lit(0), F.col(tmp[0])
    for i, t in enumerate(tmp[1:], start=1):
        cluster = F.when(F.col(t) < best, F.lit(i)).otherwise(cluster)
        best = F.least(best, F.col(t))
    return rows.select(*df.columns, cluster.cast("int").alias("cluster"),
                       best.alias("sq_distance"), rounded_score(best).alias("score"))


def anomalies(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows whose rounded score is strictly above ``threshold``."""
    return scored.where(F.col("score") > threshold)


def center_cells(detector: Detector) -> list[tuple[int, int, float]]:
    """``(cluster, slot, value)`` for every slot of every centre, zeros included."""
    return [(k, j, v) for k, c in enumerate(detector.centers()) for j, v in enumerate(c)]


def silhouette(featurized_scored: DataFrame, detector: Detector, weight: str | None = None) -> float:
    """Mean squared-Euclidean silhouette of rows carrying ``cluster``.

    ``weight`` names a column that says for how many equal rows each row stands. The result is that of all those rows.
    """
    if weight:
        return _counted_silhouette(featurized_scored, detector, weight)
    evaluator = ClusteringEvaluator(
        featuresCol=detector.kmeans.getFeaturesCol(), predictionCol="cluster",
        metricName="silhouette", distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(featurized_scored))


def _counted_silhouette(rows: DataFrame, detector: Detector, weight: str) -> float:
    """The silhouette of rows that each stand for ``weight`` equal ones.

    Spark's evaluator leaves a row's whole weight out of its cluster's mean, but only one row is the row itself. A row's mean
    squared distance to a cluster is that to the cluster's mean plus the mean squared distance of the cluster's rows to it.
    """
    features, n = F.col(detector.kmeans.getFeaturesCol()), F.col(weight)
    means = rows.groupBy("cluster").agg(Summarizer.mean(features, n).alias("mean")).orderBy("cluster").collect()
    apart, names = _with_distances(rows, _Moved(detector.features, detector.kmeans, [r["mean"].toArray().tolist() for r in means]))
    members = [F.col("cluster") == r["cluster"] for r in means]
    sums = apart.agg(*[F.sum(F.when(m, n)) for m in members], *[F.sum(F.when(m, n * F.col(d))) for m, d in zip(members, names)]).first()
    sizes, spreads = sums[:len(means)], sums[len(means):]
    to = [F.col(d) + spread / size for d, spread, size in zip(names, spreads, sizes)]
    own = F.coalesce(*[F.when(m, t * (size / (size - 1)) if size > 1 else None) for m, t, size in zip(members, to, sizes)])
    other = F.array_min(F.array(*[F.when(~m, t) for m, t in zip(members, to)]))
    value = F.when(own != other, (other - own) / F.greatest(own, other)).otherwise(0.0)  # 0 for a row alone in its cluster
    return float(apart.agg(F.sum(n * value) / F.sum(n)).first()[0])
