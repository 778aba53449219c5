"""Remove repeated passages by relative Lempel-Ziv parsing.

Each reference block is indexed by its word windows. A text is factored
greedily against the block: where a window has a source elsewhere, the factor runs on as long
as both agree. A factor of at least a window's length is a repeated passage. Across a
factor's end another source may go on, so parsing resumes at the first window that
reaches over it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from logsieve.llm.anchors import run_hashes
from logsieve.llm.common import mix64, read, word_hashes, words
from logsieve.llm.repeats import Block, Units, left_over, repeated_spans, rest

WORDS = Units(cut=words, pack=b" ".join, unpack=bytes.split, values=word_hashes)


def sources(block: Block, window: int) -> np.ndarray:
    """The index: for each place of the block where an equal window starts elsewhere, or -1."""
    n = block.ends - block.starts - window + 1
    setting = np.repeat(np.arange(len(n)), n)
    start = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + block.starts[setting]
    # Equal windows have their anchor at the same place, which keeps a window from being its own source.
    key = mix64(run_hashes(block.values, window)[start] + mix64(
        block.anchor[setting].astype(np.uint64) + (block.at[setting] - start).astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    source = np.full(len(block.values) + 1, -1)
    source[start[order[:-1][same]]] = start[order[1:][same]]
    source[start[order[1:][same]]] = start[order[:-1][same]]
    return source


def factors(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The comparer: parses all texts of the block side by side, one factor or word per step."""
    source = sources(block, window)
    owner_end = np.repeat(block.ends, block.ends - block.starts)
    first, last = np.full(len(block.starts), -1), np.full(len(block.starts), -1)
    text, cursor = np.arange(len(block.starts)), block.starts.copy()
    while len(text):
        origin = source[cursor]
        found = np.flatnonzero(origin >= 0)
        i, j = cursor[found] + window, origin[found] + window
        room = np.minimum(block.ends[text[found]] - i, owner_end[j - 1] - j)
        length = np.zeros(len(found), np.int64)
        growing = np.flatnonzero(room > 0)
        while len(growing):
            growing = growing[block.values[i[growing] + length[growing]] == block.values[j[growing] + length[growing]]]
            length[growing] += 1
            growing = growing[length[growing] < room[growing]]
        hit = text[found]
        first[hit] = np.where(first[hit] < 0, cursor[found], first[hit])
        last[hit] = cursor[found] + length
        cursor[found] += length
        cursor += 1
        going = cursor + window <= block.ends[text]
        text, cursor = text[going], cursor[going]
    return first, last


def repeated_passages(docs: DataFrame, window: int = 35, **how) -> DataFrame:
    """(doc_id, spans) of the words inside runs of ``window`` words that also start elsewhere in the corpus."""
    return repeated_spans(docs, WORDS, window, (window + 1) // 2, factors, **how)


def digest(text: str, spans: Sequence | None) -> tuple[int, int, str]:
    found = words(text)
    kept, _ = left_over(len(found), spans)
    return len(found), len(found) - int(kept.sum()), hashlib.sha256(b" ".join(compress(found, kept))).hexdigest()


def without_repeated_passages(docs: DataFrame, window: int = 35, **how) -> DataFrame:
    """Per document its words, how many go, and a checksum of the others joined by spaces. Null has no words."""
    return rest(docs, repeated_passages(docs, window, **how), digest, "n_words bigint, n_removed bigint, kept_sha256 string")


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word passages that the corpus holds more than once."""
    return without_repeated_passages(read(spark, data_dir, "documents"))
