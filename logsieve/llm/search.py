"""Ranked lexical search over an index that is stratified by length.

A document's length enters its score only through a whole number, its normaliser, so documents with
equal normalisers form a stratum in which the score of a term depends on nothing but how often it occurs.
The index holds strata in blocks: for each term the documents with the highest count first.
A count's impact is worked out once for all of a block's documents that share it, and the highest ones bound what a
block can add to a query. Each query visits its most promising blocks first, then all others that can still
reach its best results so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.llm.common import LARGE_VALUES, mix64, read, saved, small_batches

#: What separates terms, ASCII characters other than letters and digits, becomes a space.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Most documents of a block, and postings after which it ends.
BLOCK = 512
POSTINGS = 200_000

#: Items that are searched at a time.
ITEMS = 500

#: Terms of the texts that one task indexes, and most tasks.
TASK_TERMS = 4_000_000
TASKS = 10_000

#: Arrays of a block, which the index holds as bytes.
ARRAYS = {"doc_ids": "<i8", "terms": "<i8", "term_ends": "<i4", "counts": "<i4", "count_ends": "<i4", "places": "<u2"}
INDEX = "normaliser bigint, block bigint, " + ", ".join(f"{name} binary" for name in ARRAYS)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, A-Z as lower case."""
    return (text or "").encode().translate(LETTERS).split()


def hashed(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).astype(np.int64)


def block_of(normaliser: int, docs: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """A row of the index: the postings of some documents (doc_id, terms, counts), by term, then falling count."""
    place = np.repeat(np.arange(len(docs)), [len(t) for _, t, _ in docs])
    term, count = np.concatenate([t for _, t, _ in docs]), np.concatenate([c for _, _, c in docs])
    order = np.lexsort((place, -count, term))
    term, count = term[order], count[order]
    ends = lambda changed: np.append(np.flatnonzero(changed) + 1, len(changed) + 1)
    count_ends = ends((term[1:] != term[:-1]) | (count[1:] != count[:-1]))
    term_of_count = term[count_ends - 1]
    term_ends = ends(term_of_count[1:] != term_of_count[:-1])
    arrays = {"doc_ids": [i for i, _, _ in docs], "terms": term_of_count[term_ends - 1], "term_ends": term_ends,
              "counts": count[count_ends - 1], "count_ends": count_ends, "places": place[order]}
    return pd.DataFrame([{"normaliser": normaliser, "block": docs[0][0]} | {
        name: np.asarray(values, ARRAYS[name]).tobytes() for name, values in arrays.items()}])


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[SimpleNamespace]:
    """Rows of the index, or of some of its columns, with their arrays."""
    for batch in batches:
        for row in batch.to_dict("records"):
            yield SimpleNamespace(**{name: np.frombuffer(v, ARRAYS[name]) if name in ARRAYS else v for name, v in row.items()})


def index(docs: DataFrame) -> tuple[DataFrame, int]:
    """The index of all documents with a term, and how many they are.

    Null and empty texts have no term. Texts move once, to tasks that each take a range of lengths with about the same
    number of terms in all. A length that fills several ranges is dealt over them by doc_id.
    """

    @F.pandas_udf("bigint")
    def length(texts: pd.Series) -> pd.Series:
        return pd.Series([len(terms(text)) for text in texts])

    lengths = saved(docs.groupBy(length("text").alias("length")).agg(F.count("*").alias("n")), "lengths").where("length > 0")
    n_docs, n_terms = lengths.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum(F.col("n") * F.col("length"))).first()
    if not n_docs:
        return docs.sparkSession.createDataFrame([], INDEX), 0
    n_tasks = min(TASKS, n_terms // TASK_TERMS + 2)
    shares = F.array(*[F.lit(i / n_tasks) for i in range(1, n_tasks)])
    edges = np.array(lengths.agg(F.percentile("length", shares, F.col("n") * F.col("length"))).first()[0])

    @F.pandas_udf("range int, normaliser bigint")
    def placed(doc_id: pd.Series, texts: pd.Series) -> pd.DataFrame:
        n = np.array([len(terms(text)) for text in texts], np.int64)
        low, high = np.searchsorted(edges, n), np.searchsorted(edges, n, "right")
        spread = mix64(doc_id.fillna(0).to_numpy(np.int64).view(np.uint64)) % (high - low + 1).astype(np.uint64)
        return pd.DataFrame({"range": low + spread.astype(np.int64), "normaliser": 10 + 90 * n * n_docs // n_terms})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, stratum = [], 0, None
        for batch in batches:
            for doc_id, text, m in batch.itertuples(index=False):
                if held and (m != stratum or len(held) == BLOCK or size >= POSTINGS):
                    yield block_of(stratum, held)
                    held, size = [], 0
                if found := Counter(terms(text)):
                    held.append((doc_id, hashed(list(found)), np.fromiter(found.values(), np.int32, len(found))))
                    size, stratum = size + len(found), m
        if held:
            yield block_of(stratum, held)

    dealt = docs.select("doc_id", "text", placed("doc_id", "text").alias("at")).select("doc_id", "text", "at.*").repartition(n_tasks, "range")
    return saved(dealt.sortWithinPartitions("range", "normaliser", "doc_id").select("doc_id", "text", "normaliser")
                 .mapInPandas(run, INDEX), "strata", LARGE_VALUES), n_docs


class Queries:
    """Some items as sets of terms, and the terms' weights."""

    def __init__(self, items: list[tuple[object, str | None]]) -> None:
        self.ids = [i for i, _ in items]
        found = [np.unique(hashed(list(terms(text)))) for _, text in items]
        self.terms, columns = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_inverse=True)
        self.columns = np.split(columns, np.cumsum([len(f) for f in found])[:-1])
        self.weights = np.zeros(len(self.terms), np.int64)

    def weigh(self, strata: DataFrame, n_docs: int) -> None:
        """Sets the weights by the number of documents that hold each term."""
        wanted = self.terms

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = np.zeros(len(wanted), np.int64)
            for block in blocks(batches):
                mine, theirs = matched(wanted, block.terms)
                held[mine] += np.diff(block.count_ends[block.term_ends - 1], prepend=0)[theirs]
            place = held.nonzero()[0]
            yield pd.DataFrame({"place": place, "n": held[place]})

        counted = (strata.select("terms", "term_ends", "count_ends").mapInPandas(run, "place bigint, n bigint")
                   .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
        self.weights[counted["place"]] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in counted["n"]]

    def sums(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each item the sum of the rows of ``values`` that belong to its terms; ``columns`` are the terms' places."""
        row = np.full(len(self.terms), len(columns))
        row[columns] = np.arange(len(columns))
        here = [row[of_item] for of_item in self.columns]
        return np.array([values[rows[rows < len(columns)]].sum(0) for rows in here])


def matched(wanted: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the common values of two sorted arrays, in either."""
    at = np.minimum(np.searchsorted(found, wanted), len(found) - 1)
    same = found[at] == wanted
    return np.flatnonzero(same), at[same]


def impacts(weights: np.ndarray, counts: np.ndarray, normaliser: int) -> np.ndarray:
    """What terms with these counts add to a document's score."""
    counts = counts.astype(np.int64)
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * normaliser))


def bounds(queries: Queries, block: SimpleNamespace) -> np.ndarray:
    """The most that any document of a block can score for each item."""
    mine, theirs = matched(queries.terms, block.terms)
    highest = block.counts[np.append(0, block.term_ends[:-1])[theirs]]
    return queries.sums(mine, impacts(queries.weights[mine], highest, block.normaliser)[:, None])[:, 0]


def scores(queries: Queries, block: SimpleNamespace) -> np.ndarray:
    """The score of every document of a block for each item."""
    mine, theirs = matched(queries.terms, block.terms)
    starts = np.append(0, block.term_ends[:-1])
    n_counts = (block.term_ends - starts)[theirs]
    row = np.repeat(np.arange(len(mine)), n_counts)
    group = np.arange(len(row)) + np.repeat(starts[theirs] - np.append(0, n_counts.cumsum()[:-1]), n_counts)
    values = impacts(queries.weights[mine][row], block.counts[group], block.normaliser)
    first = np.append(0, block.count_ends[:-1])[group]
    n_docs = block.count_ends[group] - first
    posting = np.arange(n_docs.sum()) + np.repeat(first - np.append(0, n_docs.cumsum()[:-1]), n_docs)
    table = np.zeros((len(mine), len(block.doc_ids)), np.int64)
    table[np.repeat(row, n_docs), block.places[posting]] = np.repeat(values, n_docs)
    return queries.sums(mine, table)


def best(found: pd.DataFrame, top: int) -> pd.DataFrame:
    """The first ``top`` rows (item, doc_id, score) of each item: highest score, then smallest doc_id."""
    return found.sort_values(["item", "score", "doc_id"], ascending=[True, False, True]).groupby("item").head(top)


def visit(strata: DataFrame, queries: Queries, least: np.ndarray, top: int) -> DataFrame:
    """The ``top`` documents (item, rank, doc_id, score) of each item in the given blocks.

    Documents that score below ``least`` don't count, and blocks that hold no others aren't scored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = np.maximum(least, 1)
        held = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype="int64")
        for block in blocks(batches):
            if (bounds(queries, block) < reached).all():
                continue
            item, place = np.nonzero((table := scores(queries, block)) >= reached[:, None])
            held = best(pd.concat([held, pd.DataFrame({
                "item": item, "doc_id": block.doc_ids[place], "score": table[item, place]})]), top)
            last = held.groupby("item")["score"].agg(["size", "min"])
            last = last[last["size"] == top]["min"]
            reached[last.index] = np.maximum(reached[last.index], last)
        yield held

    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (strata.mapInPandas(run, "item int, doc_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))


def promising(strata: DataFrame, queries: Queries, most: int) -> DataFrame:
    """(normaliser, block) of the ``most`` blocks with the highest bounds for each item."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        item = np.arange(len(queries.ids))
        highest, keys = np.zeros((most, len(item)), np.int64), np.zeros((most, len(item), 2), np.int64)
        for block in blocks(batches):
            bound, lowest = bounds(queries, block), highest.argmin(0)
            higher = bound > highest[lowest, item]
            highest[lowest[higher], item[higher]] = bound[higher]
            keys[lowest[higher], item[higher]] = block.normaliser, block.block
        place, item = highest.nonzero()
        yield pd.DataFrame({"normaliser": keys[place, item, 0], "block": keys[place, item, 1], "item": item, "bound": highest[place, item]})

    heads = strata.select("normaliser", "block", "terms", "term_ends", "counts")
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "normaliser", "block")
    return (heads.mapInPandas(run, "normaliser bigint, block bigint, item int, bound bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("normaliser", "block").distinct())


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` documents for each item (item_id, text).

    Equal scores are ranked by doc_id. Only scores above 0 count, so items without a known term have no rows.
    Documents with equal ids are ranked side by side. Items are searched in blocks of ITEMS.
    """
    spark, found = docs.sparkSession, []
    rows = items.select("item_id", "text").toLocalIterator()
    with small_batches(spark):
        strata, n_docs = index(docs)
        while block := [tuple(row) for _, row in zip(range(ITEMS), rows)]:
            queries = Queries(block)
            queries.weigh(strata, n_docs)
            least = np.zeros(len(block), np.int64)
            first = strata.join(F.broadcast(promising(strata, queries, 2)), ["normaliser", "block"], "left_semi")
            tenth = visit(first, queries, least, top).where(F.col("rank") == top).select("item", "score").toPandas()
            least[tenth["item"]] = tenth["score"]
            ids = F.array(*[F.lit(i).cast("bigint") for i in queries.ids])
            found.append(saved(visit(strata, queries, least, top).select(
                F.get(ids, F.col("item")).alias("item_id"), "rank", "doc_id", "score"), "found"))
    return reduce(DataFrame.union, found, spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint"))


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
