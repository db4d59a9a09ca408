"""Small documents shared by the corpus tests; all texts are made up."""

from __future__ import annotations

import pytest

LONG = "this made-up line is long enough to count as a shared line of boilerplate"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, bucket long"


def sentence(seed: int, words: int) -> str:
    """Words that depend on the seed, so that different seeds share none in a row."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100_003}" for i in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows: null, empty and blank texts, copies, near copies, shared lines, a long text, clashing columns."""
    base = sentence(1, 120)
    texts = [None, "", " \n\t", "one two", "one two", base, base.upper(), base + " tail", sentence(2, 30_000)]
    texts += [f"{sentence(10 + i, 12)}\n  {LONG.upper() if i % 2 else LONG}\n{sentence(30 + i, 3)}" for i in range(7)]
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, 0, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
