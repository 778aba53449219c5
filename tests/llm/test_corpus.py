"""Packing, mixing, quality, language and chat operators."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsieve.llm import boosting, quality
from logsieve.llm.chat import rotate
from logsieve.llm.language import document_evidence, identify, page_evidence, sample
from logsieve.llm.mixing import mix, mixed_documents
from logsieve.llm.packing import Packer, pack


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


@pytest.mark.parametrize("max_open", [4096, 2])
def test_packed_ids_read_back(docs, texts, vocabulary, max_open):
    window = 64
    tokens = Tokenizer.from_file(vocabulary + ".json")
    rows = pack(docs, vocabulary + ".tiktoken", window, max_open=max_open).collect()
    ids, windows = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4
        ids[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        whole = [x for _, part in sorted(ids[i].items()) for x in part]
        assert whole == tokens.encode(text or "", add_special_tokens=False).ids + [1]
    filled = []
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        filled.append(at)
    assert max(filled) == window and sum(n < window for n in filled) <= docs.rdd.getNumPartitions()


def test_packer_lowers_the_sum_of_squares():
    packer = Packer(10, 100)
    for i, n in enumerate([6, 6, 4]):
        packer.add(i, np.zeros(n, "<u4"))
    assert len(packer.full) == 1 and packer.level[6] == 1 and packer.n_open == 1


def test_mix_meets_every_target(docs):
    def taken_words(docs):
        words = (F.col("passes") * F.col("size") + F.col("part")).alias("taken")
        return mix(docs).select("doc_id", "size", "source", "source_size", "target", words).collect()

    mixed = taken_words(docs)
    assert {r.doc_id: r for r in taken_words(docs.repartition(5))} == {r.doc_id: r for r in mixed}
    assert len(mixed) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    level = dict(zip(sorted(s for s in sizes if s is not None), (5, 2, 1), strict=True)) | {None: 5}
    want, free, total = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:  # share out what is left until no source is over its limit
        unit = (total - sum(want.values())) / sum(level[s] for s in free)
        over = {s for s in free if unit * level[s] > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2.0 * sizes[s] for s in over}
        free -= over
    want |= {s: unit * level[s] for s in free}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    texts = mixed_documents(docs)
    assert texts.columns == docs.columns
    words = defaultdict(int)
    for r in texts.collect():
        words[r.source] += len((r.text or "").encode().split())
    assert words == {s: n for s, n in taken.items() if n or s in words}


def test_document_counts():
    text = "a b c\na b c\n\n#x é$ 12\na b c"
    counts = dict(zip(quality.COUNTS, quality.count(text), strict=True))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (12, 15, 2, 2, 9)
    assert quality.count(None) == quality.count("") == (0,) * len(quality.COUNTS)


def test_trees_keep_to_their_directions():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 2))
    y = (x[:, 0] + np.abs(x[:, 1] - 0.5) + 0.1 * rng.random(3000) > 0.8).astype(float)
    trees = boosting.fit(x[:2000], y[:2000], np.array([1, 0]))
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    assert (np.diff(trees.score(line)) >= -1e-12).all()


def test_counts_equal_a_plain_count(docs, texts):
    for r in quality.statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_empty_tables_and_repeated_rows(spark, docs, no_docs, vocabulary):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert pack(no_docs, vocabulary + ".tiktoken").collect() == mix(no_docs).collect() == rotate(turns).collect() == []
    assert quality.judge(quality.statistics(no_docs), quality.train(quality.statistics(no_docs), labels)).collect() == []
    twice = docs.union(docs)
    assert pack(twice, vocabulary + ".tiktoken").agg(F.sum("length")).first() == (2 * pack(docs, vocabulary + ".tiktoken").agg(F.sum("length")).first()[0],)
    assert quality.statistics(twice).count() == 2 * docs.count()
    assert mix(twice).agg(F.sum("size")).first()[0] == 2 * mix(docs).agg(F.sum("size")).first()[0]
    assert identify(document_evidence(twice)).count() == 2 * docs.count()


def test_quality_verdicts(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    stats = quality.statistics(docs)
    rows = quality.judge(stats, quality.train(stats, labels)).collect()
    assert len(rows) == docs.count()
    assert all(r.kept != r.base_failed for r in rows)  # without labels only the base rules decide
    assert {r.doc_id for r in rows if r.base_failed} >= {300, 301, 302, 303, 305}


def test_languages(spark):
    # Made-up texts; the word lists are common words of each language.
    words = {"en": "the of and that with this from they have which", "de": "der die und nicht mit ein auch sich werden durch",
             "fr": "les des est dans pour que une avec sur pas", "es": "los las del que una por con para como pero"}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 40)), lang if i % 5 else None, "h")
            for i, lang in enumerate(list(words) * 30)]
    rows += [(900, None, "en", None), (901, "12 34 !", None, "h"), (902, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: r for r in identify(document_evidence(docs)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].language == list(words)[i % 4] and got[i].kept for i in range(120))
    assert not any(got[i].kept for i in (900, 901, 902))
    assert identify(document_evidence(docs.limit(0))).collect() == []


def test_languages_are_those_the_corpus_declares(spark):
    # Made-up texts in five languages, one of which is never declared, and a tag too rare to learn from.
    words = {"en": "the of and that with this from they have which", "de": "der die und nicht mit ein auch sich werden durch",
             "pt": "não uma você isso também está são muito então pelo", "fi": "että hän mutta kuin olen tämä sitten niin myös joka",
             "es": "los las del que una por con para como pero"}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 40)), None if lang == "fi" else lang, "h") for i, lang in enumerate(list(words) * 20)]
    rows += [(900, "kun en hen dat nog", "nl", "h"), (901, " ".join(rng.choice(words["pt"].split(), 40)), "und", "h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: r for r in identify(document_evidence(docs)).collect()}
    for i, lang in enumerate(list(words) * 20):
        assert (got[i].language, got[i].kept) == ((None, False) if lang == "fi" else (lang, True))
    assert got[901].language == "pt" and got[900].language != "nl"


def test_a_sample_is_never_empty(spark):
    rows = spark.range(40_000).selectExpr("id as doc_id", "'a text' as text", "'en' as declared")
    assert 700 < sample(rows, {"en": 40_000}, most=1000).count() < 1300


def test_page_evidence(spark):
    page = '<html class="x" lang="de-AT"><head><title>t</title></head><script>var a;</script><p>Guten <b>Tag</b></p></html>'
    pages = spark.createDataFrame([(1, "https://www.Example.org:80/a?b", page), (2, None, None)], "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in page_evidence(pages).collect()}
    assert (rows[1].declared, rows[1].host, rows[1].suffix, rows[1].text.split()) == ("de-AT", "www.example.org", "org", ["Guten", "Tag"])
    assert rows[2].text is None


def test_each_speaker_takes_the_assistants_part(spark):
    # A made-up chat with a null speaker, a repeated turn, a marker in a text and rows that can't be placed.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
             (1, 3, None, None), (1, 70, "ann", "Bye"), (None, 1, "ann", "lost"), (2, None, "bob", "")]
    rows = rotate(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    by = {(r.conv_id, r.part, r.speaker): r for r in rows if r.part >= 0}
    assert set(by) == {(1, part, speaker) for part in (0, 1) for speaker in ("ann", "bob", "unknown")}
    ann = by[1, 0, "ann"]
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi < |im_end|><|im_end|>\n"]
    assert "<|im_start|>system\nBe kind." in ann.text and "<|im_start|>user name=bob\nHello" in ann.text
    assert ann.n_turns == 4 and len(rows) == 8


def test_every_participant_gets_every_part(spark):
    # A made-up chat in four parts, with instructions at the start, repeated, and new ones on the way.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "system", "Be brief."), (1, 3, "system", "Be kind."),
             (1, 70, "bob", "Hello"), (1, 130, "system", "Be funny."), (1, 131, "ann", "Ha"), (1, 200, "bob", "Bye"), (1, None, "bob", "Lost")]
    rows = rotate(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    by = {(max(r.part, -1), r.speaker): r for r in rows}
    assert len(rows) == len(by) and set(by) == {(part, speaker) for part in (-1, 0, 1, 2, 3) for speaker in ("ann", "bob")}

    def turn(who, text):
        return f"<|im_start|>{who}\n{text}<|im_end|>\n"

    kind, brief, funny = (turn("system", f"Be {how}.") for how in ("kind", "brief", "funny"))
    assert by[0, "bob"].text == kind + turn("user name=ann", "Hi") + brief + kind and by[0, "bob"].trained == []
    assert by[1, "ann"].text == brief + kind + turn("user name=bob", "Hello") and by[1, "ann"].n_turns == 3
    assert by[2, "ann"].text == brief + kind + funny + turn("assistant", "Ha")
    assert [by[3, "bob"].text[s.start:s.end] for s in by[3, "bob"].trained] == ["Bye<|im_end|>\n"]
    assert by[3, "ann"].text == brief + kind + funny + turn("user name=bob", "Bye")
    assert by[-1, "bob"].text == brief + kind + funny + turn("assistant", "Lost")
