"""Small made-up corpora with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest


def made_up_words(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(["ba", "ce", "di", "fo", "gu"]) + rng.choice("klmnprst") + rng.choice("aeiou") for _ in range(count))


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Texts invented for the tests: copies, near copies, shared passages and lines, nulls, empty and long texts."""
    rng = random.Random(11)
    base, passage = made_up_words(rng, 300), made_up_words(rng, 60)
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "é" * 300), (7, "ab" * 400), (8, made_up_words(rng, 20_000))]
    for doc in range(10, 90):
        kind = doc % 8
        words = made_up_words(rng, rng.randrange(5, 200)).split()
        if kind == 0:
            text = base
        elif kind == 1:
            words = base.split()
            for _ in range(rng.randrange(1, 12)):
                words[rng.randrange(len(words))] = f"new{doc}"
            text = " ".join(words).upper() if doc % 3 == 0 else " ".join(words)
        elif kind == 2:
            text = " ".join(words[:20]) + "\n" + passage + "\n" + " ".join(words[20:])
        elif kind == 3:
            text = f"{' '.join(words)}\n  This line is in MANY documents \t\nshort\nshort\n"
        elif kind == 4:
            text = " ".join(words[:7]) * 30
        else:
            text = "  ".join(words)
        rows.append((doc, text))
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with extra columns whose names the operators use themselves, in several partitions."""
    return spark.createDataFrame([(i, t, "x", 1.5, None) for i, t in corpus], "doc_id long, text string, token string, quality double, start string").repartition(4)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
