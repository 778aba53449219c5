"""Remove repeated byte strings with a difference-cover suffix sort, block by block.

The suffixes of a block are grouped by their first and last bytes within the
window. Longer ties aren't compared byte by byte: for any two places i and j
there is a shift below STRIDE that takes both onto the cover, whose places were ranked
beforehand. Only the cover's ranks are held, about a quarter of the places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from logsieve.llm.anchors import run_hashes
from logsieve.llm.common import mix64, read
from logsieve.llm.repeats import Block, Units, left_over, repeated_spans, rest

CODES = mix64(np.arange(1, 257, dtype=np.uint64))
BYTES = Units(cut=str.encode, pack=bytes, unpack=bytes, values=lambda raw: CODES[np.frombuffer(raw, np.uint8)])

#: The cover holds 0 to 7 and the multiples of 8, so every difference modulo 64 occurs between two of its members.
ROOT, STRIDE = 8, 64
COVER = np.array([r < ROOT or r % ROOT == 0 for r in range(STRIDE)])
#: SHIFT[i, j]: the smallest shift that takes both remainders onto the cover.
SHIFT = np.array([[next(s for s in range(STRIDE) if COVER[(i + s) % STRIDE] and COVER[(j + s) % STRIDE])
                   for j in range(STRIDE)] for i in range(STRIDE)])


def equal_suffixes(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The comparer: the first and last repeated window of each setting."""
    values = np.concatenate([block.values, np.zeros(window, np.uint64)])
    # Ranks of the cover's places by the window's inner part, all of it but STRIDE bytes.
    inner = run_hashes(values, window - STRIDE)
    on_cover = np.flatnonzero(COVER[np.arange(len(inner)) % STRIDE])
    rank = np.zeros(len(inner), np.int32)
    rank[on_cover] = np.unique(inner[on_cover], return_inverse=True)[1]
    ends = run_hashes(values, STRIDE)

    n = block.ends - block.starts - window + 1
    setting = np.repeat(np.arange(len(n)), n)
    start = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + block.starts[setting]
    # Equal windows have their anchor at the same place, which keeps a window from meeting itself.
    key = mix64(ends[start] + mix64(ends[start + window - STRIDE] + mix64(
        block.anchor[setting].astype(np.uint64) + (block.at[setting] - start).astype(np.uint64))))
    order = np.argsort(key, kind="stable")
    repeated = np.zeros(len(start), bool)
    key = key[order]
    while len(order) > 1:
        head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(head, append=len(order))
        first = np.repeat(order[head], size)
        i, j = start[order], start[first]
        shift = SHIFT[i % STRIDE, j % STRIDE]
        same = rank[i + shift] == rank[j + shift]
        n_same = np.add.reduceat(same.astype(np.int64), head)
        repeated[order[same & np.repeat(n_same > 1, size)]] = True
        order, key = order[~same], key[~same]
    hit = np.flatnonzero(repeated)
    first, last = np.full(len(n), -1), np.full(len(n), -1)
    last[setting[hit]] = start[hit]
    first[setting[hit[::-1]]] = start[hit[::-1]]
    return first, last


def repeated_bytes(docs: DataFrame, window: int = 200, **how) -> DataFrame:
    """(doc_id, spans) of the bytes inside strings of ``window`` bytes that also start elsewhere in the corpus."""
    return repeated_spans(docs, BYTES, window, window // 2, equal_suffixes, **how)


def digest(text: str, spans: Sequence | None) -> tuple[int, int, int, str]:
    raw = np.frombuffer(text.encode(), np.uint8)
    kept, n_spans = left_over(len(raw), spans)
    return len(raw), len(raw) - int(kept.sum()), n_spans, hashlib.sha256(raw[kept].tobytes()).hexdigest()


def without_repeated_bytes(docs: DataFrame, window: int = 200, **how) -> DataFrame:
    """Per document its size, what goes, in how many runs, and a checksum of what is left. Null counts as empty."""
    return rest(docs, repeated_bytes(docs, window, **how), digest, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that the corpus holds more than once."""
    return without_repeated_bytes(read(spark, data_dir, "documents"))
