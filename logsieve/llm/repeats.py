"""Find what repeats across a corpus: every window of so many units that also starts elsewhere.

Units are bytes or words. Equal windows share an anchor (see ``anchors``), so an anchor
with what surrounds it is a *setting*, and only settings of one anchor can hold equal windows:

1. One pass over the texts leaves a narrow row per anchor: its hash and that of its setting.
2. A setting that occurs twice repeats as a whole. Where an anchor has several
   settings, one copy of each is fetched.
3. These are dealt to blocks by anchor, and a block comparer finds the windows they share.
4. What repeats goes back to all places where its setting occurs.

An anchor with more settings than a block should hold has its windows counted by
hash instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.anchors import anchors, run_hashes, span_hashes
from logsieve.llm.common import early_filters, saved


@dataclass(frozen=True)
class Units:
    """How a text is cut into units, units are packed and unpacked, and each gets a 64-bit value."""

    cut: Callable[[str], Sequence]
    pack: Callable[[Sequence], bytes]
    unpack: Callable[[bytes], Sequence]
    values: Callable[[Sequence], np.ndarray]


@dataclass(frozen=True)
class Block:
    """Settings side by side: the values of all, and for each its start, end, anchor's place and anchor."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    anchor: np.ndarray


#: Given a block and the window's length, the first and last start of a repeated window in each setting; first is -1 without one.
Comparer = Callable[[Block, int], tuple[np.ndarray, np.ndarray]]

#: Settings that a block holds, about.
BLOCK_SETTINGS = 10_000


def occurrences(docs: DataFrame, units: Units, window: int, size: int) -> DataFrame:
    """A row per anchor: where it is, its hash, the hash of its setting, and how far that reaches to either side."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                found = []
                for doc_id, text in batch.iloc[first:first + 1000].itertuples(index=False):
                    values = units.values(units.cut(text or ""))
                    at, anchor = anchors(values, window, size)
                    if len(at):
                        left, right = np.minimum(at, window - size), np.minimum(len(values) - at, window)
                        setting = span_hashes(values, at - left, at + right) + left.astype(np.uint64)
                        found.append((np.full(len(at), doc_id), at, anchor.view(np.int64), setting.view(np.int64), left, right))
                if found:
                    yield pd.DataFrame(dict(zip(("doc_id", "at", "anchor", "setting", "before", "behind"),
                                                map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, at int, anchor bigint, setting bigint, before int, behind int")


def fetched(docs: DataFrame, wanted: DataFrame, units: Units) -> DataFrame:
    """Adds the packed units of each wanted setting (doc_id, at, anchor, setting, before, behind, and more)."""
    names = [c for c in wanted.columns if c != "doc_id"]
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*names)).alias("wanted")).where("doc_id is not null")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = []
                for text, settings in batch.iloc[first:first + 1000].itertuples(index=False):
                    cut = units.cut(text)
                    for s in settings:
                        rows.append((*(s[n] for n in names), units.pack(cut[s["at"] - s["before"]:s["at"] + s["behind"]])))
                yield pd.DataFrame(rows, columns=[*names, "piece"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema if f.name != "doc_id")
    return docs.select("doc_id", "text").join(lists, "doc_id").select("text", "wanted").mapInPandas(run, f"{schema}, piece binary")


REACH = "anchor bigint, setting bigint, first int, last int"


def compared(pieces: DataFrame, units: Units, window: int, compare: Comparer) -> DataFrame:
    """REACH of what repeats in each setting, relative to its anchor; ``last`` is exclusive."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anchor", "setting"])
        parts = [units.values(units.unpack(p)) for p in rows["piece"]]
        ends = np.cumsum([len(p) for p in parts])
        starts = ends - [len(p) for p in parts]
        at = starts + rows["before"].to_numpy()
        first, last = compare(Block(np.concatenate(parts), starts, ends, at, rows["anchor"].to_numpy()), window)
        out = pd.DataFrame({"anchor": rows["anchor"].to_numpy(), "setting": rows["setting"].to_numpy(),
                            "first": first - at, "last": last + window - at})
        return out[first >= 0]

    return pieces.groupBy("block").applyInPandas(run, REACH)


def counted(pieces: DataFrame, units: Units, window: int) -> DataFrame:
    """The same for anchors with very many settings, by counting their windows over the whole cluster."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                hashes = run_hashes(units.values(units.unpack(row.piece)), window)
                yield pd.DataFrame({"anchor": row.anchor, "setting": row.setting, "place": np.arange(len(hashes)) - row.before,
                                    "hash": hashes.view(np.int64)})

    windows = pieces.select("anchor", "setting", "before", "piece").mapInPandas(
        run, "anchor bigint, setting bigint, place int, hash bigint")
    same = ["anchor", "place", "hash"]
    twice = saved(windows.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").drop("n"), "windows-met-twice")
    return windows.join(twice, same).groupBy("anchor", "setting").agg(
        F.min("place").alias("first"), (F.max("place") + window).alias("last"))


def repeated_spans(docs: DataFrame, units: Units, window: int, size: int, compare: Comparer,
                   block_settings: int = BLOCK_SETTINGS) -> DataFrame:
    """(doc_id, spans): per document the spans (start, end) of units inside windows that also start elsewhere.

    Spans may overlap. Documents without any are left out, as are null and short texts. Only equal rows may
    share an id, and count as copies of each other. A text without an id counts as a source, but keeps all it has.
    """
    found = saved(occurrences(docs, units, window, size), "anchors")
    repeated = saved(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "anchors-met-twice")
    found = saved(found.join(repeated, "anchor"), "repeated-anchors")
    settings = found.groupBy("anchor", "setting", "before", "behind").agg(
        F.max(F.struct("doc_id", "at")).alias("place"), F.count("*").alias("n"))
    settings = saved(settings.select("anchor", "setting", "before", "behind", "place.*", "n"), "settings")
    several = saved(settings.groupBy("anchor").agg(F.count("*").alias("n_settings")).where("n_settings > 1"), "open-anchors")
    open_ones = settings.drop("n").join(several, "anchor")
    n_blocks = settings.count() // block_settings + 16
    block = F.when(F.col("n_settings") <= 2 * block_settings, F.pmod(F.xxhash64("anchor"), F.lit(n_blocks)).cast("int"))
    wanted = saved(open_ones.withColumn("block", block).drop("n_settings"), "wanted")
    with early_filters(docs.sparkSession):
        pieces = saved(fetched(docs, wanted, units), "pieces")
    reach = compared(pieces.where("block is not null"), units, window, compare)
    if not pieces.where("block is null").isEmpty():
        reach = reach.unionByName(counted(pieces.where("block is null"), units, window))
    whole = settings.where("n > 1").select("anchor", "setting", (-F.col("before")).alias("first"), F.col("behind").alias("last"))
    alone = settings.where("n = 1").select("anchor", "setting")
    reach = whole.unionByName(reach.join(alone, ["anchor", "setting"], "left_semi"))
    return (found.join(reach, ["anchor", "setting"]).groupBy("doc_id").agg(F.collect_list(
        F.struct((F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last")).alias("end"))).alias("spans")))


def left_over(n: int, spans: Sequence | None) -> tuple[np.ndarray, int]:
    """Which of ``n`` units lie in no span, and the number of separate runs that do."""
    edges = np.zeros(n + 1, np.int64)
    if spans is not None and len(spans):
        np.add.at(edges, [s["start"] for s in spans], 1)
        np.add.at(edges, [s["end"] for s in spans], -1)
    kept = edges.cumsum()[:n] == 0
    return kept, int((np.diff(kept, prepend=True) & ~kept).sum())


def rest(docs: DataFrame, spans: DataFrame, digest: Callable[[str, Sequence | None], tuple], schema: str) -> DataFrame:
    """``digest(text, spans)`` for every document; only texts with spans are shuffled to meet them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            rows = [digest(r.text or "", getattr(r, "spans", None)) for r in batch.itertuples(index=False)]
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=names)], axis=1)

    texts, full = docs.select("doc_id", "text"), f"doc_id bigint, {schema}"
    spans = saved(spans, "spans")
    with early_filters(docs.sparkSession):
        changed = saved(texts.join(spans.where("size(spans) > 0"), "doc_id").mapInPandas(run, full), "changed")
    every = texts.mapInPandas(run, full)
    names = [c for c in every.columns if c != "doc_id"]
    # A repeated row has its equal in ``changed``; one of them serves both.
    changed = changed.groupBy("doc_id").agg(*[F.first(c).alias(f"new_{c}") for c in names])
    return every.join(changed, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in names])
