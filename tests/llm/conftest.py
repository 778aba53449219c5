"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, key string"


def prose(rng: random.Random, n: int) -> str:
    """Made-up words, with a line break now and then."""
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + ("\n" if rng.random() < 0.05 else "") for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    shared, base = prose(rng, 60), prose(rng, 150)
    out: dict[int, str | None] = {i: prose(rng, rng.randint(5, 200)) for i in range(30)}
    out |= {100 + i: f"{prose(rng, 30)} {shared} {prose(rng, 20)}" for i in range(5)}
    for i in range(6):  # near copies with one to six words changed
        words = base.split(" ")
        for at in rng.sample(range(len(words)), i + 1):
            words[at] = "changed" + str(i)
        out[200 + i] = " ".join(words)
    out |= {300: None, 301: "", 302: " \n\t ", 303: "word", 304: "Word", 305: "a " * 400, 306: "ü中" * 150,
            307: "x" * 30_000, 308: base, 309: base.upper(), 310: base, 311: "one word   two"}
    return out


@pytest.fixture
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), "w", "k")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
