"""Small documents with every kind of odd row; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, counts string"


def prose(rng: random.Random, n: int) -> str:
    words = [rng.choice("ba de ki lo mu na po ri su te va zo".split()) + rng.choice("ran sel tip von wex".split()) for _ in range(n)]
    return " ".join(word + ("." if k % 9 == 8 else "") for k, word in enumerate(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [(k, prose(rng, rng.randint(1, 120))) for k in range(40)]
    whole = prose(rng, 80)
    rows += [
        (50, None), (51, ""), (52, "  \n \t "), (53, whole), (54, whole), (54, whole), (55, whole.replace("ran", "rin", 1)),
        (56, "word " * 300), (57, "x" * 5000), (58, prose(rng, 9000)), (59, "Ünï  çödé ▁ 日本語\n\n tail "), (60, "<|endoftext|> </s> <0x0A>"),
        (61, "first text of this id"), (61, "second text of this id"), (None, "no id here"), (62, whole.upper()),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """With columns whose names clash with those that the operators add."""
    return spark.createDataFrame([(i, t, "en" if i and i % 2 else None, "s", None, "old", "old") for i, t in odd_texts], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_labels(spark):
    return spark.createDataFrame([*((k, k % 4 and 1) for k in range(40)), (50, None), (None, 1), (1, 0), (1, 1)], "doc_id long, quality int")


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
