"""Near-duplicates by circulant MinHash, banding and exact verification.

A document is the set of its word shingles. One permutation scatters the
shingles over the 32-bit integers; a second one, shifted by one more step for
each coordinate, gives the whole signature. Documents that agree in a band of coordinates
are candidates. Candidates form clusters, and inside clusters links are decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import early_filters, mix64, read, saved, word_hashes, words
from logsieve.llm.components import components

#: At a similarity of 0.8, 32 bands of 4 coordinates miss one pair in 20 million.
BANDS, ROWS = 32, 4

#: Shifts of the second permutation, one for each coordinate.
SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(0x9E3779B1))[:, None]

#: Shingles that one verification task holds at most, up to twice over.
TASK_SHINGLES = 2_000_000


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z as lower case; a shorter text is one run."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = word_hashes([w.lower() for w in found])
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for at in range(size):
        runs = mix64(runs + hashes[at:len(hashes) - size + 1 + at])
    return np.unique(runs)


def signature(runs: np.ndarray) -> np.ndarray:
    """The BANDS * ROWS circulant MinHash coordinates of a set."""
    scattered = (mix64(runs) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(SHIFTS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(scattered), 4096):
        x = scattered[at:at + 4096] + SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        least = np.minimum(least, x.min(1))
    return least


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_id (a hash of the whole set), the signature and a key for each band; null without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                runs = shingles(text, size)
                if not len(runs):
                    rows.append((0, None, None, None))
                    continue
                least = signature(runs)
                key = place
                for column in least.reshape(BANDS, ROWS).T:
                    key = mix64(key + column)
                set_id = int(mix64(runs * np.uint64(3)).sum().astype(np.int64))
                rows.append((len(runs), set_id, least.astype("<u2").tobytes(), key.astype(np.int64)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(
                rows, columns=["n_shingles", "set_id", "signature", "keys"])], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_shingles bigint, set_id bigint, signature binary, keys array<bigint>")


def candidates(sets: DataFrame, least: float = 0.3, settled: float = 0.68, rounds: int = 4) -> DataFrame:
    """Edges (a, b) that connect any two documents that share a bucket and may be near-copies.

    In each bucket, every document meets the first one. Their signatures disagree in a share of
    coordinates that is a distance: if a document agrees with the first one in ``settled``, so do its near-copies in ``least``,
    and the bucket has nothing more to tell about it. The others go on among themselves.
    What is still there after some rounds stays together, for the exact check to part.
    """

    @F.pandas_udf("double")
    def agreement(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([np.mean(np.frombuffer(p, "<u2") == np.frombuffer(q, "<u2")) for p, q in zip(x, y, strict=True)])

    signed = sets.select("doc_id", "signature")
    waiting, found = sets.select("doc_id", F.explode("keys").alias("key")), []
    for _ in range(rounds):
        met = meetings(waiting)
        pairs = (met.select("a", "b").distinct().join(signed.toDF("a", "x"), "a").join(signed.toDF("b", "y"), "b")
                 .select("a", "b", agreement("x", "y").alias("alike")))
        pairs = saved(pairs, "meetings")
        found.append(pairs.where(F.col("alike") >= least).select("a", "b"))
        waiting = saved(met.join(pairs.where(F.col("alike") < settled), ["a", "b"]).select(F.col("b").alias("doc_id"), "key"), "waiting")
        if waiting.isEmpty():
            break
        signed = saved(signed.join(waiting.select("doc_id").distinct(), "doc_id", "left_semi"), "signatures")
    else:
        found.append(meetings(waiting).select("a", "b"))
    return reduce(DataFrame.union, found)


def meetings(keyed: DataFrame) -> DataFrame:
    """(key, a, b): each document b of a bucket (doc_id, key) with the first one, a."""
    shared = saved(keyed.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    return saved(keyed.withColumnRenamed("doc_id", "b").join(shared, "key").where("a < b"), "bucket-members")


class Cluster:
    """The sets of some documents, indexed by shingle."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        _, self.runs, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.owners = owners[np.argsort(self.runs, kind="stable")]
        self.counts, self.starts = counts, np.concatenate([[0], counts.cumsum()])
        self.ends = self.sizes.cumsum()

    def linked(self, i: int, percent: int) -> np.ndarray:
        """Places of the sets whose shared part makes at least ``percent`` of the union with set i."""
        own = self.runs[self.ends[i] - self.sizes[i]:self.ends[i]]
        n = self.counts[own]
        at = np.repeat(self.starts[own] - np.concatenate([[0], n.cumsum()[:-1]]), n) + np.arange(n.sum())
        both = np.bincount(self.owners[at], minlength=len(self.sizes))
        return np.flatnonzero(100 * both >= percent * (self.sizes + self.sizes[i] - both))

    def roots(self, percent: int) -> np.ndarray:
        """For each set the first one of its component.

        A link is seen from either end, so the sets of the largest component needn't be looked up
        once all others have been.
        """
        root = np.arange(len(self.sizes))
        waiting = np.ones(len(root), bool)
        while True:
            open_roots, sizes = np.unique(root[waiting], return_counts=True)
            if len(open_roots) < 2:
                return root
            i = int(np.flatnonzero(waiting & (root == open_roots[np.argmin(sizes)]))[0])
            waiting[i] = False
            met = np.unique(root[self.linked(i, percent)])
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]


def verified(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that span the components of exact links inside each cluster (doc_id, cluster, n_shingles).

    Small clusters share a task. One with more than TASK_SHINGLES is dealt to
    several blocks, and every two of its blocks meet in a task.
    """
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    n_bins = int(clusters.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]) // TASK_SHINGLES * 2 + 16
    blocks = F.ceil(F.col("total") / TASK_SHINGLES)
    block = F.pmod(F.xxhash64("doc_id"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    dealt = (clusters.join(sizes, "cluster").withColumns({"blocks": blocks, "block": block}).withColumn("other", other)
             .withColumn("meeting", F.when(F.col("blocks") > 1, F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))
                         .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(n_bins)))))

    def run(members: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, group in members.groupby("cluster"):
            ids = group["doc_id"].to_numpy()
            root = Cluster([shingles(t, size) for t in group["text"]]).roots(percent)
            edges.append(pd.DataFrame({"a": ids[root], "b": ids})[root != np.arange(len(ids))])
        return pd.concat(edges)

    dealt = saved(dealt.select("doc_id", "cluster", "meeting", "blocks"), "dealt").where("blocks > 0").drop("blocks")
    with early_filters(docs.sparkSession):
        return saved(docs.select("doc_id", "text").join(dealt, "doc_id")
                     .groupBy("meeting").applyInPandas(run, "a bigint, b bigint"), "links")


def near_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each document its number of shingles, its component and whether it is the one kept.

    Documents are linked if they share at least ``percent`` of the union of their
    shingles of ``size`` words. component_id is the smallest doc_id that links
    reach, and that document is kept. Texts without a word link with nothing. Ids must be unique.
    """
    sets = saved(sketches(docs, size), "sketches")
    # Equal sets count as one document from here on.
    same = saved(sets.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first")), "sets")
    firsts = saved(sets.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "firsts")
    clusters = components(candidates(firsts)).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = saved(clusters.join(sets.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    found = components(verified(docs, clusters, size, percent)).select(F.col("id").alias("first"), "component")
    component = F.coalesce("component", "first", "doc_id")
    return (sets.join(same, ["set_id", "n_shingles"], "left").join(found, "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_groups(read(spark, data_dir, "documents"), size=2)


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near-copies of earlier ones, on five-word shingles. Those without an id stay."""
    return docs.join(near_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")
