"""Jobs that train the detector, describe it and score access lines with it.

Training reads the training log, quarantines entries that do not parse, fits
the feature model and k-means and saves both models. Scoring jobs load the
saved models; within one application the detector trained on a data folder is
saved once and loaded by every later job (a data folder's tables are taken as
immutable; ``train_detector`` refits and replaces the saved copy).
"""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from logsieve.functions.alerts import alert_line
from logsieve.operators import detector as det
from logsieve.operators import features as feat
from logsieve.plans.parsing import parsed_access_lines, training_entries, training_rows
from logsieve.session import new_work_dir
from logsieve.sources.sinks import stored, write_batch, write_text_lines

_SAVED: dict[tuple[str, str], str] = {}
_LOADED: dict[tuple[str, str], det.Detector] = {}

ANOMALY_COLUMNS = ["line_id", "score", "response_code", "endpoint", "method", "ip_address"]

#: What anomalies may have in common.
TRAITS = ("ip_address", "user_id", "method", "endpoint", "protocol")


def _key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(data_dir)


def fit_and_save(spark: SparkSession, data_dir: str, normalize: bool = False,
                 path: str | None = None) -> tuple[det.Detector, str, DataFrame]:
    """Fit the detector on the training log and save it; returns it, its path
    and the training rows it learnt from."""
    rows, _ = training_entries(spark, data_dir)
    model = det.fit_detector(rows, normalize=normalize)
    path = path or new_work_dir(spark, "detector-normalized" if normalize else "detector")
    det.save_detector(model, path)
    _LOADED.pop((spark.sparkContext.applicationId, path), None)
    if not normalize:
        _SAVED[_key(spark, data_dir)] = path
    return model, path, rows


def detector_path(spark: SparkSession, data_dir: str) -> str:
    """Where the detector for this data folder is saved; trains it on first use."""
    key = _key(spark, data_dir)
    if key not in _SAVED:
        fit_and_save(spark, data_dir)
    return _SAVED[key]


def saved_detector(spark: SparkSession, data_dir: str) -> det.Detector:
    """The saved detector for this data folder, loaded from storage once per
    application (a re-save through this module drops the loaded copy)."""
    path = detector_path(spark, data_dir)
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        _LOADED[key] = det.load_detector(path)
    return _LOADED[key]


def _centers_frame(spark: SparkSession, model: det.Detector) -> DataFrame:
    schema = StructType([StructField("cluster", IntegerType()), StructField("center_code", DoubleType())])
    return spark.createDataFrame([(k, c[0]) for k, c in enumerate(model.centers())], schema)


def detector_report(spark: SparkSession, model: det.Detector, rows: DataFrame) -> DataFrame:
    """Per cluster: ``n_rows``, ``center_code``, ``cost`` and the overall ``silhouette``."""
    scored = det.score(rows, model, keep_features=True)
    sil = det.silhouette(scored, model)
    per_cluster = scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sq_distance").alias("cost"))
    return (_centers_frame(spark, model).join(per_cluster, "cluster", "left")
            .select("cluster", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "center_code",
                    F.coalesce("cost", F.lit(0.0)).alias("cost"),
                    F.lit(sil).alias("silhouette")))


def fit_and_flag(training: DataFrame, access: DataFrame, model_path: str,
                 threshold: float = det.THRESHOLD) -> tuple[det.Detector, DataFrame]:
    """Fit the detector on parsed ``training`` rows, save it to ``model_path``
    and return it with the anomalies among the parsed ``access`` rows."""
    model = det.fit_detector(training)
    det.save_detector(model, model_path)
    return model, det.anomalies(det.score(access, model), threshold)


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the detector; report its clusters, cost and silhouette."""
    key = _key(spark, data_dir)
    model, _, rows = fit_and_save(spark, data_dir, path=_SAVED.get(key))
    return detector_report(spark, model, rows)


def train_detector_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the detector on L1-normalised features and report it like ``train_detector``."""
    model, _, rows = fit_and_save(spark, data_dir, normalize=True)
    return detector_report(spark, model, rows)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training endpoints and methods numbered by descending frequency."""
    return feat.category_index(training_rows(spark, data_dir))


def training_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each status, endpoint and method occurs in training and in live traffic.

    Training entries count with their repeats, live lines once each. A value
    with ``n_train = 0`` is one the detector has never seen.
    """
    fields = [feat.NUMERIC, *feat.CATEGORICAL]
    live = _one_per_line(parsed_access_lines(spark, data_dir), ["line_id", *fields])
    both = (training_rows(spark, data_dir).select(F.lit(1).alias("train"), *fields)
            .unionByName(live.select(F.lit(0).alias("train"), *fields)))
    # A status is the three digits of its entry, 099 included.
    label = lambda f: F.lpad(F.col(f).cast("string"), 3, "0") if f == feat.NUMERIC else F.col(f)
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), label(f).alias("label")) for f in fields]))
    counted = both.select("train", values).groupBy("feature", "label").agg(
        F.sum("train").alias("n_train"), F.sum(1 - F.col("train")).alias("n_live"))
    totals = counted.groupBy("feature").agg(F.sum("n_train").alias("all_train"), F.sum("n_live").alias("all_live"))
    share = lambda n, total: F.coalesce(F.try_divide(n, total), F.lit(0.0))
    return counted.join(totals, "feature").select(
        "feature", "label", "n_train", "n_live",
        share("n_train", "all_train").alias("train_share"), share("n_live", "all_live").alias("live_share"))


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot of every fitted centre."""
    model = saved_detector(spark, data_dir)
    return spark.createDataFrame(det.center_cells(model), "cluster int, slot int, value double")


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's nearest cluster."""
    scored = det.score(training_rows(spark, data_dir), saved_detector(spark, data_dir))
    return scored.select("line_id", "pos", "response_code", "cluster")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the training rows."""
    model = saved_detector(spark, data_dir)
    value = det.silhouette(det.score(training_rows(spark, data_dir), model, keep_features=True), model)
    return spark.createDataFrame([(value,)], "silhouette double")


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances over the training rows."""
    scored = det.score(training_rows(spark, data_dir), saved_detector(spark, data_dir))
    return scored.agg(F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost"),
                      F.count(F.lit(1)).alias("n_rows"))


def _one_per_line(df: DataFrame, cols: list[str]) -> DataFrame:
    # Copies of a line are identical, so dropping repeats of the narrow
    # projection keeps each line_id exactly once.
    return df.select(*cols).distinct()


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero feature slots of each parsed access line, each line once."""
    model = saved_detector(spark, data_dir)
    rows = feat.featurize(parsed_access_lines(spark, data_dir), model.features)
    cols = ["line_id", feat.NUMERIC] + [feat.index_col(c) for c in feat.CATEGORICAL]
    _, n_slots = feat.slot_offsets(model.features)
    cells = _one_per_line(rows, cols).select("line_id", F.inline(feat.feature_cells(model.features)))
    return cells.select("line_id", "slot", "value", F.lit(n_slots).alias("n_slots"))


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature vectors scaled to unit L1 norm, non-zero slots only."""
    model = saved_detector(spark, data_dir)
    rows = feat.featurize(training_rows(spark, data_dir), model.features)
    cells = rows.select("line_id", "pos", feat.feature_cells(model.features).alias("cells"))
    norm = F.aggregate("cells", F.lit(0.0), lambda acc, c: acc + F.abs(c["value"]))
    return (cells.select("line_id", "pos", F.inline("cells"), norm.alias("norm"))
                 .select("line_id", "pos", "slot", (F.col("value") / F.col("norm")).alias("value")))


def scored_access_lines(spark: SparkSession, data_dir: str, model: det.Detector | None = None) -> DataFrame:
    """Every accepted access line with cluster, squared distance and score."""
    model = model or saved_detector(spark, data_dir)
    return det.score(parsed_access_lines(spark, data_dir), model)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance and rounded score of each parsed line, each line once."""
    return _one_per_line(scored_access_lines(spark, data_dir),
                         ["line_id", "cluster", "sq_distance", "score"])


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the detector (twice, the second replacing the first), load it, and score."""
    path = new_work_dir(spark, "detector-copy")
    model = saved_detector(spark, data_dir)
    det.save_detector(model, path)
    det.save_detector(model, path)
    loaded = det.load_detector(path)
    return _one_per_line(scored_access_lines(spark, data_dir, loaded), ["line_id", "cluster", "score"])


def flagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous access lines with request and ingest time; copies kept."""
    scored = scored_access_lines(spark, data_dir)
    return det.anomalies(scored).select(*ANOMALY_COLUMNS, "event_ts", "ingested_ts")


def record_anomalies(spark: SparkSession, data_dir: str, batch_id: int = 0) -> tuple[str, str]:
    """Write the anomalies of one batch run to the anomaly table and their alert
    lines to the alert log; returns both locations.

    A rerun of the same batch replaces its rows. Alert lines are rendered from
    the written table, so scoring runs once.
    """
    root = new_work_dir(spark, "anomalies")
    table, alerts = f"{root}/table", f"{root}/alerts"
    write_batch(flagged_lines(spark, data_dir), table, batch_id)
    written = spark.read.parquet(table)
    write_text_lines(alert_rows(written), "line", f"{alerts}/batch_id={batch_id}")
    return table, alerts


def alert_rows(anomaly_rows: DataFrame) -> DataFrame:
    """``line_id`` and the alert line of each anomaly, clocked by its ingest time."""
    return anomaly_rows.select("line_id", alert_line(
        F.col("ingested_ts"), F.col("score"), F.col("response_code"),
        F.col("endpoint"), F.col("method")).alias("line"))


def detect_anomalies_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every parsed access line with the saved detector; the anomalies,
    as written to the anomaly table."""
    table, _ = record_anomalies(spark, data_dir)
    return spark.read.parquet(table).select(*ANOMALY_COLUMNS)


def write_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly table read back, with request time."""
    table, _ = record_anomalies(spark, data_dir)
    return spark.read.parquet(table).select(*ANOMALY_COLUMNS, "event_ts")


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert line per anomaly, clocked by the line's ingest time."""
    return alert_rows(flagged_lines(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per response status, with the largest score."""
    return (flagged_lines(spark, data_dir).groupBy("response_code")
            .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("max_score")))


def anomalies_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per client address: count, largest score, distinct statuses."""
    return (flagged_lines(spark, data_dir).groupBy("ip_address")
            .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("max_score"),
                 F.count_distinct("response_code").alias("n_codes")))


def score_quantiles_approx(spark: SparkSession, data_dir: str,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate score quantiles over the anomaly scores (rank error well under 1%)."""
    scores = anomaly_scores(spark, data_dir)
    est = scores.agg(F.percentile_approx("score", list(quantiles), 10000).alias("est"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("est")[i].cast("long").alias("score_estimate"))
            for i, q in enumerate(quantiles)]
    return est.select(F.inline(F.array(*rows)))


def anomaly_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of request time: requests, anomalies and their share, each line once."""
    scored = scored_access_lines(spark, data_dir).where(F.col("event_ts").isNotNull())
    rows = _one_per_line(scored.select(F.date_trunc("hour", "event_ts").alias("hour"), "line_id",
                                       (F.col("score") > det.THRESHOLD).alias("anomalous")),
                         ["hour", "line_id", "anomalous"])
    return (rows.groupBy("hour")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("anomalous").alias("n_anomalies"))
                .withColumn("rate", F.col("n_anomalies") / F.col("n")))


def _traits(df: DataFrame) -> DataFrame:
    """A row for every value of one of TRAITS, every two values together, and the row as a whole (all texts empty)."""
    none = F.lit("")

    def trait(*fields: str):
        named = [x for f in fields for x in (F.lit(f), F.col(f))] + [none] * (4 - 2 * len(fields))
        return F.struct(*[x.alias(name) for x, name in zip(named, ("field_1", "value_1", "field_2", "value_2"))])

    found = [trait(*fields) for n in (0, 1, 2) for fields in combinations(TRAITS, n)]
    return df.select(F.inline(F.array(*found)))


def explain_anomalies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Clients, pages and other traits, alone or two together, that at least ``share`` of all anomalies have.

    ``lift`` says how many times as many anomalies there are among requests with them as among all. The anomalies, which are few,
    choose the traits; requests are only counted for these.
    """
    scored = scored_access_lines(spark, data_dir)
    anomalous = _traits(_one_per_line(det.anomalies(scored), ["line_id", *TRAITS]))
    names = anomalous.columns
    found = stored(anomalous.groupBy(*names).agg(F.count("*").alias("n_anomalies")), "traits")
    total = found.where("field_1 = ''").first()
    n_anomalies = total.n_anomalies if total else 0
    # Each of the 16 kinds of traits has at most 1 / share rows here, so the table is small enough for every task.
    common = F.broadcast(found.where(F.col("n_anomalies") >= share * n_anomalies))
    requests = _traits(_one_per_line(scored, ["line_id", *TRAITS])).join(common, names)
    counted = stored(requests.groupBy(*names, "n_anomalies").agg(F.count("*").alias("n_requests")), "explained")
    whole = counted.where("field_1 = ''").first()
    usual = whole.n_anomalies / whole.n_requests if whole else 1.0
    return counted.where("field_1 != ''").select(
        *names, "n_requests", "n_anomalies", (F.col("n_anomalies") / F.col("n_requests") / F.lit(usual)).alias("lift"))
