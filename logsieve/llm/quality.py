"""Quality rules: fixed limits first, then boosted trees over document statistics.

One pass over the texts leaves a narrow table of statistics. The trees learn
from a bounded sample of labelled documents and score that table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.boosting import Trees, fit
from logsieve.llm.common import mix64, read, saved, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_digits", "n_chars")
SYMBOLS, SPACES, DIGITS = b"#*$%&|<>", b" \t\n\v\f\r", b"0123456789"

#: What the trees see, and the direction in which each may move the score: more
#: symbols, repeated lines or repeated phrases never make a document better.
FEATURES = {
    "symbols per word": -1, "repeated lines": -1, "repeated words": -1, "distinct words": 0, "word length": 0,
    "digits": 0, "words per line": 0, "words": 0,
}


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    windows = mix64(mix64(hashes[:-2]) + hashes[1:-1]) * np.uint64(3) + hashes[2:]
    _, which, n = np.unique(windows, return_inverse=True, return_counts=True)
    again = n[which] > 1
    covered = np.zeros(len(hashes), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def count(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; all 0 for null."""
    raw = (text or "").encode()
    found = raw.split()
    hashes = word_hashes(found)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_chars = len(text or "")
    without = lambda characters: len(raw) - len(raw.translate(None, characters))
    return (len(found), n_chars - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(hashes), len(lines), len(set(found)), without(DIGITS), n_chars)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS for each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([count(t) for t in batch["text"]], columns=COUNTS, dtype="int64")
            yield pd.concat([batch[["doc_id"]], counts], axis=1)

    return docs.select("doc_id", "text").mapInPandas(run, ", ".join(f"{c} bigint" for c in ("doc_id", *COUNTS)))


def features(counts: pd.DataFrame) -> np.ndarray:
    """A row of FEATURES for each row of COUNTS."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    per_word = 1 / np.maximum(c["n_words"], 1)
    return np.stack([c["n_symbols"] * per_word, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
                     c["n_repeat_words"] * per_word, c["n_distinct_words"] * per_word, c["word_chars"] * per_word,
                     c["n_digits"] / np.maximum(c["n_chars"], 1), c["n_words"] / np.maximum(c["n_lines"], 1),
                     c["n_words"]], 1)


def train(stats: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees | None:
    """Trees fitted on about ``max_rows`` labelled documents, picked by hash, or all if there are fewer; None without both classes."""
    labelled = labels.where("quality is not null").select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, labelled.count()))
    picked = labelled.where(F.xxhash64("doc_id").bitwiseAND(2 ** 63 - 1) <= int(share * (2 ** 63 - 1024)))
    rows = stats.join(picked, "doc_id").orderBy("doc_id", "quality").toPandas()
    if rows["quality"].nunique() < 2:
        return None
    return fit(features(rows), rows["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def judge(stats: DataFrame, trees: Trees | None, least: float = 0.5) -> DataFrame:
    """Adds base_failed and kept.

    The base rules reject documents under 50 words, and those with over half of
    their words in repeated three-word windows. Others stay if the trees give at least
    ``least``; without trees, all of them stay.
    """

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(trees.score(features(counts)) if trees else np.ones(len(counts)))

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (score(F.struct(*COUNTS)) >= least))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, whether it fails a base rule, and whether it is kept."""
    stats = saved(statistics(read(spark, data_dir, "documents")), "statistics")
    return judge(stats, train(stats, read(spark, data_dir, "labels"))).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept")
