"""The detector's feature encoding: status code, one-hot endpoint, one-hot method.

Categories are numbered by descending training frequency, ties by ascending
text. A value not seen in training, or null, falls into an extra bucket that
the one-hot encoder drops, so it sets no slot. Slot 0 holds the status code,
unscaled; then one slot per training endpoint; then one per training method.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.operators.ordering import numbered

NUMERIC = "response_code"
CATEGORICAL = ("endpoint", "method")
FEATURES = "features"
NORM_FEATURES = "normFeatures"


def index_col(name: str) -> str:
    return f"{name}_idx"


def feature_pipeline(numeric: str = NUMERIC, categorical: Sequence[str] = CATEGORICAL,
                     normalize: bool = False) -> Pipeline:
    """Index, one-hot encode and assemble; optionally L1-normalise into ``normFeatures``."""
    cats = list(categorical)
    indexer = StringIndexer(inputCols=cats, outputCols=[index_col(c) for c in cats],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[index_col(c) for c in cats],
                            outputCols=[f"{c}_vec" for c in cats])
    assembler = VectorAssembler(inputCols=[numeric] + [f"{c}_vec" for c in cats], outputCol=FEATURES)
    stages = [indexer, encoder, assembler]
    if normalize:
        stages.append(Normalizer(inputCol=FEATURES, outputCol=NORM_FEATURES, p=1.0))
    return Pipeline(stages=stages)


def fit_features(df: DataFrame, normalize: bool = False) -> PipelineModel:
    return feature_pipeline(normalize=normalize).fit(df)


def featurize(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply a fitted feature model; adds the ``*_idx`` columns and ``features``."""
    return model.transform(df)


def vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    """Training labels per categorical column, in slot order."""
    indexer = model.stages[0]
    return dict(zip(indexer.getInputCols(), [list(ls) for ls in indexer.labelsArray]))


def slot_offsets(model: PipelineModel) -> tuple[dict[str, int], int]:
    """First slot of each categorical block, and the total number of slots."""
    offsets, nxt = {}, 1
    for name, labels in vocabularies(model).items():
        offsets[name] = nxt
        nxt += len(labels)
    return offsets, nxt


def feature_cells(model: PipelineModel) -> Column:
    """Array of ``(slot, value)`` for the non-zero slots of each row's vector.

    Built from the category indices, so its cost does not grow with the
    vocabulary the way a dense vector would.
    """
    offsets, _ = slot_offsets(model)
    vocab = vocabularies(model)
    cells = [F.struct(F.lit(0).alias("slot"), F.col(NUMERIC).cast("double").alias("value"))]
    for name, first in offsets.items():
        idx = F.col(index_col(name)).cast("int")
        cells.append(F.when(idx < len(vocab[name]),
                            F.struct((idx + first).alias("slot"), F.lit(1.0).alias("value"))))
    return F.filter(F.array(*cells), lambda c: c.isNotNull() & (c["value"] != 0))


def category_index(train: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """``(feature, label, idx, n)`` for each training value, numbered as the encoder does.

    Counted with a partial aggregation; only the distinct labels are ranked, over all tasks.
    """
    per_feature = [train.where(F.col(c).isNotNull())
                        .groupBy(F.lit(c).alias("feature"), F.col(c).alias("label"))
                        .agg(F.count(F.lit(1)).alias("n")) for c in categorical]
    counted = per_feature[0]
    for more in per_feature[1:]:
        counted = counted.unionByName(more)
    ranked = numbered(counted, [F.col("n").desc(), F.col("label").asc()], "idx", by="feature")
    return ranked.select("feature", "label", F.col("idx").cast("int").alias("idx"), "n")
