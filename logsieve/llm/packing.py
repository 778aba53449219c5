"""Pack tokenised documents into fixed windows by sum-of-squares online packing.

Each task packs the documents of its own partition as they stream by, so
nothing is shuffled. Whole windows of a long document go out at once. What
remains of a document joins the open window whose fill level keeps the sum of
squared level counts smallest, which steers the task away from piling up
windows that nothing fits. Only open windows are held in memory.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import read

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "ids binary")

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """The encoding function of a byte-level vocabulary; special tokens in a text are ordinary text."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Packer:
    """Windows of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int, max_open: int) -> None:
        self.window, self.max_open, self.n_open = window, max_open, 0
        self.level = np.zeros(window + 1, np.int64)  # open windows by fill level
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.full: list[list[tuple]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for at in range(0, whole, self.window):
            self.full.append([(doc_id, at, ids[at:at + self.window], len(ids))])
        if whole < len(ids):
            self.place([(doc_id, whole, ids[whole:], len(ids))], len(ids) - whole)

    def place(self, pieces: list[tuple], size: int) -> None:
        """Moves one window from level g to g + size where that adds least to the sum of squares."""
        before, after = self.level[:self.window - size + 1], self.level[size:]
        added = 2 * (after - before) + 2
        added[0] -= 1        # a new window leaves no level
        added[-1] = 1 - 2 * before[-1]  # a filled one enters none
        added[1:][before[1:] == 0] = np.iinfo(np.int64).max
        g = int(np.argmin(added))
        held = self.take(g) if g else []
        self.put(held + pieces, g + size)
        if self.n_open > self.max_open:
            self.settle()

    def take(self, g: int) -> list[tuple]:
        self.level[g] -= 1
        self.n_open -= 1
        return self.open[g].pop()

    def put(self, pieces: list[tuple], g: int) -> None:
        if g == self.window:
            self.full.append(pieces)
        else:
            self.level[g] += 1
            self.n_open += 1
            self.open[g].append(pieces)

    def settle(self) -> None:
        """Pours the pieces of all open windows into full ones, cut at the borders; at most one stays open."""
        held, filled = [], 0
        for g in np.flatnonzero(self.level)[::-1].tolist():
            while self.level[g]:
                for doc_id, start, ids, n in self.take(g):
                    while len(ids):
                        part, ids = ids[:self.window - filled], ids[self.window - filled:]
                        held.append((doc_id, start, part, n))
                        start, filled = start + len(part), filled + len(part)
                        if filled == self.window:
                            self.put(held, filled)
                            held, filled = [], 0
        if held:
            self.put(held, filled)


def pack(docs: DataFrame, ranks_file: str, window: int = 2048, end_id: int = 1, max_open: int = 4096) -> DataFrame:
    """Pieces of all documents with their place: each id, ``end_id`` after each document included, lies in one piece.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    is just the end id. Sequence ids are unique; offsets in a sequence have no gaps. A task
    leaves at most one window partly filled. Beyond ``max_open`` open windows it
    pours them together, so its memory is bounded whatever the sizes.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = encoder(ranks_file), Packer(window, max_open)
        sequence = TaskContext.get().partitionId() << 33

        def placed() -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for pieces in packer.full:
                offset = 0
                for doc_id, start, ids, n in pieces:
                    rows.append((doc_id, start, len(ids), n, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            packer.full = []
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for at in range(0, len(batch), 500):
                for doc_id, text in batch.iloc[at:at + 500].itertuples(index=False):
                    packer.add(doc_id, np.array([*encode(text or ""), end_id], "<u4"))
                yield placed()
        packer.settle()
        packer.full += [packer.take(int(g)) for g in np.flatnonzero(packer.level)]
        yield placed()

    return docs.select("doc_id", "text").mapInPandas(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed corpus, with a checksum of its ids."""
    return place_pieces(read(spark, data_dir, "documents"))


def place_pieces(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Packs ``docs`` and replaces the ids by their checksum. The vocabulary is in TOKENIZER_DIR unless given."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(docs, ranks_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
