"""Line deduplication by a deletion-neighbourhood join, in DataFrame functions only.

Two lines count as copies if their edit distance is at most one word, which may be changed, added or
left out. Each line emits a hash of itself and of every variant with one word missing. Lines whose variants at
the same place are equal differ in that word; a variant equal to a whole line has one word more. Such lines are compared
word by word, and the earliest one stays. In a short line one word is much of what it says, so short lines
count as copies only if all their words are equal; their ids show that without any variants.

Since an edit leaves one half of a line as it was, only lines that share a half with a
different line need variants at all. That keeps the number of hashes far below the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import put_back, read, saved, with_rest

#: Words per block of a running combination; it keeps the work on very long lines in proportion to their length.
BLOCK = 256


def text_lines(text: Column) -> Column:
    """The lines of a text, with a plain space for every character that separates words."""
    for blank in "\t\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, "\n")


def line_words(line: Column) -> Column:
    # Splitting at one plain character takes no regular expression.
    return F.array_remove(F.split(line, " "), "")


def lines(docs: DataFrame) -> DataFrame:
    """doc_id, pos (from 0) and line for every line of every text."""
    return docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))


def with_line_id(df: DataFrame) -> DataFrame:
    """Adds ``id``, 96 hashed bits that stand for the line's text."""
    return df.withColumn("id", F.struct(F.xxhash64("line").alias("x"), F.hash("line").alias("y")))


def halves(words: Column) -> Column:
    """Keys such that lines one edit apart share at least one: hashes of leading and trailing words."""
    n = F.size(words)

    def both_ends(k: Column) -> Column:
        return F.array(F.xxhash64(F.lit(0), k, F.slice(words, 1, k)), F.xxhash64(F.lit(1), k, F.slice(words, n - k + 1, k)))

    half = F.floor(n / 2).cast("int")
    # A line with one more word may have a half one word longer.
    return F.array_distinct(F.concat(both_ends(half), both_ends(half - 1)))


def with_running_xor(df: DataFrame, values: str, name: str) -> DataFrame:
    """Adds for each place of an array the combination of all values before it, and a last entry for all of them.

    Blocks first, then what lies before each block. Every step is a column of its own, so it is worked out once.
    """

    def step(done: Column, x: Column) -> Column:
        return F.array_append(done, F.element_at(done, -1).bitwiseXOR(x))

    start = F.array(F.lit(0).cast("bigint"))
    n_blocks = F.ceil(F.size(values) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda b: F.aggregate(F.slice(values, b * BLOCK + 1, BLOCK), start, step))
    before = F.aggregate("blocks", start, lambda done, b: step(done, F.element_at(b, -1)))
    # A block's last entry is the next one's first, so all but the very last entries are cut.
    inner = F.zip_with(F.slice("before", 1, F.size("before") - 1), "blocks", lambda total, b: F.transform(
        F.slice(b, 1, F.size(b) - 1), lambda x: x.bitwiseXOR(total)))
    return (df.withColumn("blocks", blocks).withColumn("before", before)
            .withColumn(name, F.array_append(F.flatten(inner), F.element_at("before", -1))).drop("blocks", "before"))


def variants(found: DataFrame) -> DataFrame:
    """Rows (first, key, slot): a hash of each line (slot -1), and of the line without the word at each slot.

    A line's hash combines hashes of its words with their places, so the words behind a gap count with
    their place less one.
    """
    placed = found.select("first", "n_words", F.transform("words", lambda w, i: F.xxhash64(w, i)).alias("here"),
                          F.reverse(F.transform("words", lambda w, i: F.xxhash64(w, i - 1))).alias("moved"))
    summed = with_running_xor(with_running_xor(placed, "here", "ahead"), "moved", "behind")
    without = F.zip_with(F.slice("ahead", 1, F.col("n_words")), F.reverse(F.slice("behind", 1, F.col("n_words"))),
                         lambda x, y: x.bitwiseXOR(y))
    keys = F.array_append(without, F.element_at("ahead", -1))
    return summed.select("first", "n_words", F.posexplode(keys).alias("slot", "key")).select(
        "first", "key", F.when(F.col("slot") < F.col("n_words"), F.col("slot")).otherwise(-1).alias("slot"))


def without_word(words: Column, slot: Column) -> Column:
    return F.when(slot < 0, words).otherwise(F.concat(F.slice(words, 1, slot), F.slice(words, slot + 2, F.size(words))))


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """(doc_id, pos) of the lines that copy an earlier line. Blank lines copy nothing.

    Earlier means a smaller doc_id, then a smaller position. A line of ``min_words`` words or more within
    the edit bound of any earlier such line goes with all its copies; of other equal lines the first stays.
    """
    found = lines(docs).where("trim(line) != ''").withColumn("words", line_words(F.col("line")))
    short = F.size("words") < min_words
    # Short lines are not compared word by word later, so their spacing is evened out here.
    found = with_line_id(found.withColumn("line", F.when(short, F.array_join("words", " ")).otherwise(F.col("line"))))
    every = saved(found.select("doc_id", "pos", "id", F.when(~short, halves(F.col("words"))).alias("halves")), "lines")
    distinct = saved(every.groupBy("id").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"),
                                             F.first("halves").alias("halves")), "distinct-lines")

    half = distinct.select("first", F.explode("halves").alias("half"))
    shared = saved(half.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    suspects = half.join(shared, "half", "left_semi").groupBy("first.doc_id").agg(F.collect_set("first.pos").alias("places"))
    texts = docs.select("doc_id", text_lines(F.col("text")).alias("lines")).join(suspects, "doc_id")
    words = saved(texts.select("doc_id", "lines", F.explode("places").alias("pos"))
                  .select(F.struct("doc_id", "pos").alias("first"), line_words(F.get("lines", F.col("pos"))).alias("words"))
                  .withColumn("n_words", F.size("words")), "suspects")

    keyed = saved(variants(words), "variants")
    earliest = saved(keyed.groupBy("key", "slot").agg(F.min("first").alias("other"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "earliest")
    changed = keyed.join(earliest, ["key", "slot"]).where("other < first").select(
        "first", "other", F.struct("slot", F.col("slot").alias("other")).alias("slots"))
    whole = saved(keyed.where("slot < 0").groupBy("key").agg(F.min("first").alias("whole")), "whole-lines")
    longer = saved(keyed.where("slot >= 0").join(whole, "key").select("first", "slot", "whole"), "longer-lines")
    added = longer.where("whole < first").select("first", "whole", F.struct("slot", F.lit(-1).alias("other")))
    left_out = (longer.where("first < whole").groupBy("whole").agg(F.min(F.struct("first", "slot")).alias("early"))
                .select("whole", "early.first", F.struct(F.lit(-1).alias("slot"), F.col("early.slot").alias("other"))))
    pairs = changed.union(added).union(left_out).groupBy("first", "other").agg(F.min("slots").alias("slots"))
    near = (pairs.join(words.select("first", "words"), "first")
            .join(words.select(F.col("first").alias("other"), F.col("words").alias("other_words")), "other")
            .where(without_word(F.col("words"), F.col("slots.slot")) == without_word(F.col("other_words"), F.col("slots.other")))
            .select("first").distinct().withColumn("near", F.lit(True)))

    copied = distinct.join(near, "first", "left").where("near or n > 1").select("id", "first", "near")
    return every.join(copied, "id").where(F.col("near") | (F.struct("doc_id", "pos") != F.col("first"))).select("doc_id", "pos")


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` with the remaining text, n_lines and n_removed, which replace columns of these names.

    Null texts stay null and count no line. Only equal rows may share an id; they count as one document and all stay.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    docs = with_rest(docs, "doc_id", "text")
    gone = repeated_lines(docs, min_words).groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("pos").alias("gone"))
    cut = docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left").withColumn("found_lines", F.split("text", "\n"))
    # References inside the function are to columns, which are worked out once and not for every line.
    rest = F.transform(F.array_except(F.sequence(F.lit(0), F.size("found_lines") - 1), F.col("gone")),
                       lambda i: F.get("found_lines", i))
    return cut.select(*put_back(columns, doc_id=F.col("doc_id")),
                      F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
                      F.when(F.col("text").isNull(), 0).otherwise(F.size("found_lines")).alias("n_lines"),
                      F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that copy earlier ones."""
    return without_repeated_lines(read(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def fresh_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines and without the documents of which nothing is left."""
    left = without_repeated_lines(with_rest(docs, "doc_id", "text")).where("n_removed = 0 or trim(text) != ''")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("rest.n_chars")).cast("bigint")
    return left.select(*put_back(docs.columns, **new))
