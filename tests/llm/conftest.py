"""Small corpora for the corpus preparation tests."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    """Path of a tokenizer file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of n words from a seed."""

    def made_up(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))

    return made_up


@pytest.fixture(scope="session")
def table(spark):
    """Documents from (doc_id, text) rows, with columns whose names clash with those that operators add."""
    extra = "fingerprint string, component long, length int, score string, count int, n_tokens string, a int, b int, row int, part int"

    def documents(rows):
        schema = f"doc_id long, text string, {extra}"
        return spark.createDataFrame([(i, t, *[None] * 10) for i, t in rows], schema)

    return documents
