"""Language identification by fusing several kinds of evidence with Bayes' rule.

A text's likelihood under each language comes from hashed character trigrams.
To that the declared language (an attribute of the markup, or a column) adds how often
it is declared for texts of each language, and the host adds a prior. Hosts
with few texts lean on their address suffix, and suffixes on the whole corpus;
all these counts are grouped aggregates over every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import read, saved

#: Tags that say there is no single known language: undetermined, several, uncoded, no words.
NO_LANGUAGE = ("und", "mul", "mis", "zxx")
SLOTS = 1 << 14

#: Parts of a page that aren't its text.
MARKUP = r"(?is)<(script|style|nav|head)\b.*?</\1>|<!--.*?-->|<[^>]*>"


#: ASCII characters other than letters, which say nothing about the language, become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """A slot for every run of three bytes in the words of a text."""
    letters = b" ".join(text.lower().encode().translate(LETTERS).split())
    raw = np.frombuffer(b" %b " % letters, np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(65_599) + raw[1:-1]) * np.uint32(65_599) + raw[2:]
    return (mixed * np.uint32(2_654_435_761)) >> np.uint32(18)


def first_tag(declared: Column) -> Column:
    """The language part of a declaration such as en-US, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(declared, "^\\s*([A-Za-z]+)", 1)), F.lit(""))


def declared_languages(rows: DataFrame, least: int = 5, share: float = 1e-4) -> dict[str, int]:
    """The languages of a corpus, each with its number of texts: tags declared for ``least`` texts and this share of all."""
    tagged = saved(rows.where("text is not null").groupBy("declared").agg(F.count("*").alias("n"))
                   .where(F.length("declared").between(2, 3) & ~F.col("declared").isin(*NO_LANGUAGE)), "declared")
    total = tagged.agg(F.sum("n")).first()[0] or 0
    return {r.declared: r.n for r in tagged.where(F.col("n") >= max(least, share * total)).orderBy("declared").collect()}


def sample(rows: DataFrame, sizes: dict[str, int], most: int = 5_000) -> DataFrame:
    """About ``most`` texts of each language, picked by hash; all of them if it has fewer."""
    below = [x for tag, n in sizes.items() for x in (F.lit(tag), F.lit(int(min(1.0, most / n) * (2 ** 63 - 1024))))]
    picked = F.xxhash64(*rows.columns).bitwiseAND(2 ** 63 - 1) <= F.create_map(*below)[F.col("declared")]
    return rows.where(F.col("text").isNotNull() & F.col("declared").isin(*sizes) & picked).select("declared", "text")


def train(rows: DataFrame, sizes: dict[str, int]) -> np.ndarray:
    """Log-probabilities of trigram slots by language, in the order of ``sizes``.

    A last column stands for text in none of these languages: any trigram may occur in it, and those that
    the languages use somewhat more often. So a related language doesn't pass for a known one, yet text that mixes two known ones does.
    """
    languages = list(sizes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((len(languages), SLOTS), np.int64)
        for batch in batches:
            for declared, text in batch.itertuples(index=False):
                table[languages.index(declared)] += np.bincount(trigrams(text), minlength=SLOTS)
        language, slot = table.nonzero()
        yield pd.DataFrame({"language": language, "slot": slot, "n": table[language, slot]})

    table = np.zeros((SLOTS, len(languages)))
    if languages:
        counted = (sample(rows, sizes).mapInPandas(count, "language int, slot int, n bigint")
                   .groupBy("language", "slot").agg(F.sum("n").alias("n")).toPandas())
        table[counted["slot"], counted["language"]] += counted["n"]
    # A little is left for trigrams that the sample doesn't hold, whatever its size.
    table = 0.97 * table / np.maximum(1, table.sum(0)) + 0.03 / SLOTS
    other = 0.1 * table.sum(1) / max(1, len(languages)) + 0.9 / SLOTS
    return np.log(np.column_stack([table, other / other.sum()])).astype(np.float32)


def likelihoods(rows: DataFrame, model: np.ndarray, most: float = 50.0) -> DataFrame:
    """Replaces ``text`` by ``fit``, its log-likelihood under each language and under none.

    Neighbouring trigrams aren't independent, so a text counts as ``most``
    trigrams at most. ``fit`` is null if the text has no letter.
    """
    ids = [c for c in rows.columns if c != "text"]

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                if not text or not any(map(str.isalpha, text)):
                    out.append(None)
                    continue
                slots = trigrams(text)
                total = np.bincount(slots, minlength=SLOTS) @ model if len(slots) > SLOTS else model[slots].sum(0)
                out.append((total * min(1.0, most / len(slots))).tolist())
            yield pd.Series(out)

    return rows.select(*ids, F.pandas_udf(score, "array<double>")("text").alias("fit"))


def identify(rows: DataFrame, weight: float = 10.0, least: float = 0.5) -> DataFrame:
    """Adds language, confidence and kept to ``rows`` (any ids, text, declared, host, suffix).

    The languages are those the corpus declares often enough (see ``declared_languages``).
    ``weight`` is how many texts a suffix counts for in a host's prior, and the
    corpus in a suffix's. Rows without a letter or in another language have no language and aren't
    kept, nor are those whose best language has a probability under ``least``.
    Missing declarations, hosts and suffixes are values of their own.
    """
    ids = [c for c in rows.columns if c not in ("text", "declared", "host", "suffix")]
    rows = rows.select(*ids, "text", first_tag(F.col("declared")).alias("declared"),
                       F.coalesce("host", F.lit("")).alias("host"), F.coalesce("suffix", F.lit("")).alias("suffix"))
    sizes = declared_languages(rows)
    n_classes = len(sizes) + 1  # the last one is text in none of the languages
    best = F.coalesce(F.array_position("fit", F.array_max("fit")), F.lit(0))
    fitted = saved(likelihoods(rows, train(rows, sizes)).withColumn("best", best), "likelihoods")

    def counted(*by: str) -> DataFrame:
        """For each group an array with the number of its texts in each class."""
        found = (fitted.groupBy(*by, "best").agg(F.count("*").alias("n")).groupBy(*by)
                 .agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("found")))
        classes = F.array(*[F.lit(i + 1).cast("bigint") for i in range(n_classes)])
        return found.select(*by, F.transform(classes, lambda i: F.coalesce(F.col("found")[i], F.lit(0))).alias("n"))

    def smoothed(parent: str | Column) -> Column:
        """A group's counts as shares, drawn towards the parent's."""
        size = F.aggregate("n", F.lit(weight), lambda total, n: total + n)
        return F.zip_with("n", parent, lambda n, share: (n + weight * share) / size)

    def array(values: Iterable[float]) -> Column:
        return F.array(*[F.lit(float(v)) for v in values])

    overall = np.array(counted().first().n)
    corpus = array((overall + 1) / (overall.sum() + n_classes))
    suffixes = counted("suffix").select("suffix", smoothed(corpus).alias("above"))
    hosts = saved(counted("suffix", "host").join(suffixes, "suffix").select("suffix", "host", smoothed("above").alias("prior")), "hosts")

    # How often each declaration stands on texts of each class.
    usual = F.aggregate("n", F.lit(0.0), lambda total, n: total + n) * (weight / max(1, overall.sum()))
    declared = saved(counted("declared").select("declared", F.zip_with(
        "n", array(overall + weight), lambda n, size: (n + usual) / size).alias("declares")), "declarations")

    fused = (fitted.join(hosts, ["suffix", "host"]).join(declared, "declared")
             .withColumn("joint", F.zip_with("fit", F.zip_with("prior", "declares", lambda p, d: F.log(p * d)), lambda x, y: x + y))
             .withColumn("top", F.array_max("joint")))
    confidence = 1 / F.aggregate("joint", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    language = F.get(F.array(*map(F.lit, sizes), F.lit(None).cast("string")), F.array_position("joint", F.col("top")) - 1)
    return fused.select(*ids, language.alias("language"), confidence.alias("confidence"),
                        F.coalesce(language.isNotNull() & (confidence >= least), F.lit(False)).alias("kept"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """page_id, text, and the page's declared language, host and address suffix."""
    host = F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/:?#]+)", 1))
    return pages.select("page_id", F.regexp_replace("html", MARKUP, " ").alias("text"),
                        F.regexp_extract("html", "(?i)<html[^>]*\\blang\\s*=\\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, "([^.]+)$", 1).alias("suffix"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """doc_id, text, the language column as its declaration and the source as its host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
                       F.lit(None).cast("string").alias("suffix"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page; each row carries one of the two ids."""
    docs = document_evidence(read(spark, data_dir, "documents"))
    return identify(docs.unionByName(page_evidence(read(spark, data_dir, "pages")), allowMissingColumns=True)).select(
        "doc_id", "page_id", "language", "confidence", "kept")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is known, unchanged. Ids must be unique."""
    kept = identify(document_evidence(docs)).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
