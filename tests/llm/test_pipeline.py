"""The stages from documents to packed windows: what each does to other columns, and all of them on a small corpus."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline

#: Names that the stages use themselves.
CLASHING = ("key", "size", "part", "target", "passes", "source_size", "cut_source", "cut_key", "rest", "row", "found_lines", "n_lines",
            "n_removed", "gone", "gone_id", "kept", "component_id", "declared", "host", "fit", "best", "language", "text_sha256")

# Made-up texts: common English words, and one text of signs.
WORDS = "the of and that with this from they have which were been their would there about could other into".split()


def english(rng: np.random.Generator, n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(8)
    texts = {i: "\n".join(english(rng, 30) for _ in range(4)) for i in range(12)}
    texts[20] = texts[3].replace("the", "that", 1)  # a near copy; its other lines are copies
    texts[21] = texts[0].split("\n")[1] + "\n" + english(rng, 40)  # begins with a copied line
    texts |= {22: "12 34 + 56 = %% 78", 23: None, 24: ""}
    rows = [(i, t, "en", "s", None if t is None else len(t), *[f"{name} {i}" for name in CLASHING]) for i, t in texts.items()]
    names = ", ".join(f"{name} string" for name in CLASHING)
    return texts, spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {names}")


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_a_stage_leaves_other_columns_alone(spark, corpus, stage):
    texts, docs = corpus
    out = stage[1](spark, docs, "")
    assert out.schema.names == docs.schema.names
    rows = out.collect()
    assert {r.doc_id for r in rows} >= {*range(12), 21} and len(rows) < 2 * len(texts)
    for r in rows:
        assert [r[name] for name in CLASHING] == [f"{name} {r.doc_id}" for name in CLASHING]
        assert r.lang == "en" and r.source == "s" and r.n_chars == (None if r.text is None else len(r.text))


def test_a_small_corpus_from_documents_to_windows(spark, corpus, scratch):
    texts, docs = corpus
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: texts[i] for i in range(12)} | {21: texts[21].split("\n")[1]}
    # One source may take one and a half times its words: each document once, and half of the words again.
    words = Counter()
    for r in pieces:
        assert r.length == len(r.ids) // 4 and r.doc_id in want
        text = tokens.decode([x for x in np.frombuffer(r.ids, "<u4").tolist() if x != 1])
        words[r.doc_id] += len(text.split())
        assert r.length < r.doc_tokens or want[r.doc_id].startswith(text)
    sizes = {i: len(t.split()) for i, t in want.items()}
    assert all(sizes[i] <= words[i] <= 2 * sizes[i] for i in want)
    assert abs(sum(words.values()) - 1.5 * sum(sizes.values())) <= 1


def test_stages_of_an_empty_corpus(spark, corpus):
    docs = corpus[1].where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
