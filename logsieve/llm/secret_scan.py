"""Secret scans that look through encodings.

A text is scanned as it stands. Then every encoded part of it is unwrapped into a layer of its own,
which is scanned and searched for encoded parts in turn, until nothing is left to unwrap.
What is found in a layer is reported at the place of the original text that holds it.
"""

from __future__ import annotations

import bz2
import lzma
import re
import zlib
from binascii import a2b_base64
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import read

#: Kinds of secrets in the order in which equal places are listed.
KINDS = ("assign", "access", "hex")

#: A name such as "token", then a value.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: One character written as a URL escape, a Unicode escape, a character reference or in UTF-16. An escaped
#: percent sign or backslash that starts another escape goes with it, however often it was escaped itself.
ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})|\\(?:u005[Cc])*u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})"
                    r"|&#[xX]([0-9A-Fa-f]{1,5});?|&#([0-9]{1,6});?|([\x20-\x7e])\x00")

#: Base64 in several full lines, or in one run. Shorter runs hold no secret.
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}(?![^\r\n])|[A-Za-z0-9+/_-]{22,}={0,2}")

#: How compressed data starts, and what reads it.
COMPRESSED = re.compile("(\x1f\x8b\x08|x[\x01\x5e\x9c\xda])|(BZh[1-9]1AY&SY)|(\xfd7zXZ\x00)")

#: Characters of decompressed data that are held at a time.
PIECE = 1 << 22


@dataclass
class Layer:
    """A text, how it was unwrapped, and where its spans lie in the layer around it."""

    text: str
    path: str = ""
    around: Layer | None = None
    place: Callable[[int, int], tuple[int, int]] = field(default=lambda start, end: (start, end))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The part of the original text that holds a span of this layer."""
        layer = self
        while layer.around:
            start, end = layer.place(start, end)
            layer = layer.around
        return start, end

    def inner(self, name: str, text: str, place: Callable[[int, int], tuple[int, int]]) -> Layer:
        return Layer(text, f"{self.path}>{name}" if self.path else name, self, place)


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every secret that stands in a text as it is."""
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 12:
                yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def unescaped(layer: Layer) -> Iterator[Layer]:
    """Every line that holds escapes, with the characters they stand for."""
    text, done = layer.text, 0
    while first := ESCAPE.search(text, done):
        start = max(done, text.rfind("\n", done, first.start()) + 1)
        done = text.find("\n", first.end())
        done = len(text) if done < 0 else done
        parts, places, extra, at, length = [], [], [0], start, 0
        for m in ESCAPE.finditer(text, first.start(), done):
            digits = m[1] or m[2] or m[3] or m[4]
            code = int(digits, 16) if digits else int(m[5]) if m[5] else ord(m[6])
            parts += [text[at:m.start()], chr(code)]
            length += m.start() - at + 1
            places.append(length - 1)
            extra.append(m.end() - m.start() - 1)
            at = m.end()
        extra = list(accumulate(extra))

        def place(s: int, e: int, start=start, places=places, extra=extra) -> tuple[int, int]:
            return start + s + extra[bisect_left(places, s)], start + e + extra[bisect_left(places, e)]

        yield layer.inner("escapes", "".join(parts) + text[at:done], place)


def from_base64(layer: Layer) -> Iterator[Layer]:
    """The bytes behind every base64 run. As letters before it may look like a part of it, each way to align it is tried."""
    for m in BASE64.finditer(layer.text):
        at = [i for i in range(*m.span()) if layer.text[i] not in "\r\n="]
        run = "".join(map(layer.text.__getitem__, at)).replace("-", "+").replace("_", "/")
        for skip in range(4):
            part = run[skip:len(run) - ((len(run) - skip) % 4 == 1)]

            def place(s: int, e: int, at=at, skip=skip) -> tuple[int, int]:
                return at[skip + s * 4 // 3], at[min(skip - (-e * 4 // 3), len(at)) - 1] + 1

            yield layer.inner("base64", a2b_base64(part + "=" * (-len(part) % 4)).decode("latin-1"), place)


def pieces(data: memoryview, tool) -> Iterator[str]:
    """What compressed data holds, up to the first fault, in pieces that end with a line where they can."""
    held = ""
    try:
        for at in range(0, len(data), 1 << 16):
            chunk = data[at:at + (1 << 16)]
            while not tool.eof:
                out = tool.decompress(chunk, PIECE)
                held += out.decode("latin-1")
                if len(held) >= PIECE:
                    cut = held.rfind("\n") + 1 or len(held)
                    yield held[:cut]
                    held = held[cut:]
                chunk = getattr(tool, "unconsumed_tail", b"")
                if not chunk and len(out) < PIECE:
                    break
    except (zlib.error, lzma.LZMAError, OSError, EOFError):
        pass
    if held:
        yield held


def decompressed(layer: Layer) -> Iterator[Layer]:
    """What gzip, zlib, bzip2 and xz data in a layer holds. Found parts lie at the whole of the data.

    The original text is left out, as it holds characters and no bytes.
    """
    if not layer.around:
        return
    data = None
    for m in COMPRESSED.finditer(layer.text):
        data = data or memoryview(layer.text.encode("latin-1", "replace"))
        tool = zlib.decompressobj(47) if m[1] else bz2.BZ2Decompressor() if m[2] else lzma.LZMADecompressor()
        whole = (m.start(), len(data))
        for text in pieces(data[m.start():], tool):
            yield layer.inner("compressed", text, lambda s, e, whole=whole: whole)


def layers(text: str) -> Iterator[Layer]:
    """A text and all that is wrapped in it, outer layers first.

    Layers are made one by one, so few are held at a time. One that repeats
    another of the same place ends there: data can decompress to itself.
    """
    seen, waiting = set(), [iter([Layer(text)])]
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
            continue
        key = xxhash.xxh3_128_digest(layer.text.encode("utf-8", "surrogatepass")), layer.source(0, len(layer.text))
        if key not in seen:
            seen.add(key)
            yield layer
            waiting += [decompressed(layer), from_base64(layer), unescaped(layer)]


def secrets(text: str | None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, path) of every secret of a text, by start, then kind; the path names what it was wrapped in.

    A place counts once for each kind, with the path found first. Null and empty texts hold none.
    """
    found: dict[tuple[int, int, int], str] = {}
    for layer in layers(text) if text else ():
        for kind, start, end in matches(layer.text):
            start, end = layer.source(start, end)
            found.setdefault((start, KINDS.index(kind), end), layer.path)
    return [(KINDS[kind], start, end, path) for (start, kind, end), path in sorted(found.items())]


def scan(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, the secrets of each text (see ``secrets``); places count characters, ends are exclusive."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "path"), s)) for s in secrets(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, found array<struct<kind:string,start:bigint,end:bigint,path:string>>")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document shows openly, a digest of their places, and the places of all, wrapped ones included."""
    plain = F.filter("found", lambda s: s["path"] == "")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(plain["kind"]) - F.size(F.array_remove(plain["kind"], kind))
    return scan(read(spark, data_dir, "documents")).select(
        "doc_id", *[number(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
