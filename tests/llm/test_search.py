"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from logsieve.llm import search as lexical
from logsieve.llm.search import search

ITEMS = {1: "one Word two", 2: None, 3: "", 4: "unheard-of", 5: "a Ü中", 6: "changed0 changed1 abc fed cafe", 7: "one Word two"}


def tokens(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def ranking(texts: list[tuple[int, str | None]], items: dict[int, str | None], top: int) -> set[tuple[int, int, int, int]]:
    docs = [(i, found) for i, text in texts if (found := tokens(text))]
    total, out = sum(len(found) for _, found in docs), set()
    for item, text in items.items():
        scored = []
        for i, found in docs:
            m, score = 10 + 90 * len(found) * len(docs) // total, 0
            for t in set(tokens(text)) & set(found):
                df = sum(t in other for _, other in docs)
                tf = found.count(t)
                score += math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1))) * (10 ** 9 * tf // (1000 * tf + 8 * m))
            scored.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1) if s < 0}
    return out


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 3, "ITEMS": 4, "TASK_TERMS": 50}, {"POSTINGS": 100}])
def test_ranks_equal_scores_of_every_document(spark, docs, texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical, name, value)
    items = ITEMS | {10 + i: texts[i] for i in (0, 3, 100, 200, 305)}
    # Many equal documents tie, and share a stratum.
    copies = docs.where("doc_id = 311").drop("doc_id").crossJoin(spark.range(1000, 1040).select(F.col("id").alias("doc_id")))
    found = search(docs.unionByName(copies), spark.createDataFrame(list(items.items()), "item_id bigint, text string")).collect()
    every = list(texts.items()) + [(i, texts[311]) for i in range(1000, 1040)]
    assert {tuple(r) for r in found} == ranking(every, items, 10)
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_nothing_to_search(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert search(no_docs, items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
