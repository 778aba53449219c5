"""Mix sources to target weights by exact word budgets.

Every document gets a key drawn by hashing its id, which orders its source at
random but alike on every run. Prefix sums of document sizes in that order are
computed in two steps: sums per key range, then a running sum inside the one
range where a source's budget ends. So no task ever holds a whole source. A
budget above the source's size takes full passes first (epochs), and the cut
falls in the last, incomplete pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.common import WORD, n_words, put_back, read, saved, with_rest

#: Columns that ``mix`` adds, its working columns included.
ADDED = ("size", "key", "source_size", "weight", "limit", "level", "target", "passes", "rest_words", "cut_source", "cut_key", "cut_share", "part")

#: Documents per key range, the most that one running sum orders.
RANGE_ROWS = 50_000


def sized(docs: DataFrame) -> DataFrame:
    """Adds a document's size in words and its random key, a non-negative integer."""
    return docs.withColumns({"size": n_words(F.col("text")),
                             "key": F.xxhash64("doc_id").bitwiseAND((1 << 63) - 1)})


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds each source's target to (source, source_size).

    Weights repeat over the sources in code-point order, null last. Together the
    targets make ``share`` times all words; none exceeds ``most`` times its source,
    and what that frees is shared out by weight. So a target is the lesser of its
    limit and weight * level, where the level is the largest solution over the
    ways to split the sources, sorted by limit / weight, into full and open ones.
    The table has one row per source, which is why its windows may be global.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rank = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources
            .withColumns({"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank),
                          "limit": most * F.col("source_size")})
            .withColumn("level", (share * F.sum("source_size").over(everything) - full) / still_open)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def cuts(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its target, full passes, and where the last pass ends.

    Documents with a key below ``cut_key`` are in the last pass, later ones are
    not, and ``cut_share`` of the words at that key are.
    """
    rows = saved(sized(docs).select("source", "size", "key"), "sizes")
    bits = max(0, (rows.count() // RANGE_ROWS).bit_length())
    rows = rows.withColumn("range", F.shiftright("key", 62 - bits))
    by_range = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    budgets = targets(by_range.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budgets = budgets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
                                 ).withColumn("rest_words", F.floor("target") - F.col("passes") * F.col("source_size"))
    budgets = saved(budgets, "budgets")

    def crossing(sums: DataFrame, order: str) -> DataFrame:
        """The one row of each source in which the running sum reaches the rest of its budget."""
        before = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
        return sums.withColumn("before", F.col("start") + before).where("before < rest_words and rest_words <= before + words")

    of_source = F.col("b.source").eqNullSafe(F.col("r.source"))
    last = crossing(by_range.alias("r").join(budgets.alias("b"), of_source)
                    .select("r.*", "rest_words", F.lit(0).alias("start")), "range")
    inside = (rows.alias("r").join(last.alias("b"), of_source & (F.col("r.range") == F.col("b.range")))
              .groupBy("r.source", "key", "rest_words", F.col("before").alias("start")).agg(F.sum("size").alias("words")))
    cut = crossing(inside, "key").select("source", F.col("key").alias("cut_key"),
                                         ((F.col("rest_words") - F.col("before")) / F.col("words")).alias("cut_share"))
    # Written, so that Spark knows how small it is and needn't shuffle documents by source to meet it.
    return saved(budgets.alias("b").join(cut.alias("r"), of_source, "left").select(
        "b.*", F.coalesce("cut_key", F.lit(-1)).alias("cut_key"), F.coalesce("cut_share", F.lit(0.0)).alias("cut_share")), "cuts")


def mix(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with source_size, target, passes (whole copies taken) and part (leading words of one more copy).

    Null texts have no words. A null source is a source of its own. Documents
    with equal ids share one key, and the cut takes an equal share of each. Columns of ``docs`` named in ADDED are left out.
    """
    docs = docs.drop(*ADDED)
    found = cuts(docs, **how).withColumnRenamed("source", "cut_source")
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share")).cast("bigint")).otherwise(0))
    return (sized(docs).join(found, F.col("source").eqNullSafe(F.col("cut_source")))
            .withColumn("passes", F.col("passes") + ((part == F.col("size")) & (part > 0)).cast("int"))
            .withColumn("part", F.when(part < F.col("size"), part).otherwise(0)))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    return mix(read(spark, data_dir, "documents")).select(
        "doc_id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
        (F.col("passes") * F.col("size") + F.col("part")).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus itself: whole copies as often as taken, and the document at each cut up to its last word taken."""
    mixed = mix(with_rest(docs, "doc_id", "text", "source"), **how)
    leading = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"([\\x20\\x09-\\x0D]*{WORD})"), F.lit(1)), 1, F.col("part").cast("int")), "")
    copies = F.array_repeat(F.col("text"), F.col("passes").cast("int"))
    texts = F.when(F.col("part") > 0, F.concat(copies, F.array(leading))).otherwise(copies)
    return mixed.withColumn("text", F.explode(texts)).select(*put_back(
        docs.columns, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source"), n_chars=F.length("text").cast("bigint")))
