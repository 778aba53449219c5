"""Exact deduplication by merging digest runs up a tree.

Each input partition is a leaf: a run of (digest, length, document) entries. In
every round ``fan_in`` neighbouring runs exchange their entries, and equal ones
merge into one that retains the document to keep and the number of copies. The
last round leaves one run, spread over all tasks by digest. Copies disappear at
the lowest level where they meet, so a text that fills a third of the corpus
reaches later rounds as one entry per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import read, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, n_bytes, run) per document; letters A-Z count as lower case and null as empty."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    return docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"),
                       F.octet_length(text).alias("n_bytes"), F.spark_partition_id().alias("run"))


def merge_runs(entries: DataFrame, leaves: int = 4096, fan_in: int = 16, keep: str = "smallest") -> DataFrame:
    """One row (text_sha256, n_bytes, keep_id, group_size) per distinct text.

    Entries merge only if digest and length both agree, at every level. The
    aggregate retains a struct, which Spark merges by sorting each run.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    runs = entries.select("text_sha256", "n_bytes", F.pmod("run", F.lit(leaves)).alias("run"),
                          F.struct("doc_id").alias("best"), F.lit(1).cast("bigint").alias("group_size"))
    while leaves > 1:
        leaves = -(-leaves // fan_in)
        runs = runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "text_sha256", "n_bytes").agg(
            best("best").alias("best"), F.sum("group_size").alias("group_size"))
    return runs.select("text_sha256", "n_bytes", F.col("best.doc_id").alias("keep_id"), "group_size")


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For each document the copy that stays, the number of copies and whether it is the one kept.

    Null and empty texts form one group. An empty table gives no rows.
    """
    entries = saved(digests(docs), "digests")
    copied = merge_runs(entries, keep=keep).where("group_size > 1")
    return entries.join(copied, ["text_sha256", "n_bytes"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def latest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the latest copy (largest id) of its text."""
    return exact_groups(read(spark, data_dir, "documents"), keep="largest")
