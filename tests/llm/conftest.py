"""Small tables with every oddity, made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Names that the operators use themselves must do no harm as columns of the input.
EXTRA = "lang string, source string, n_chars int, place int, row int, chunk int, part int, kept int, score int, n_bytes int, n_tokens int, shard int"


def invented(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeionrstéß") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated, nearly repeated and very long texts, with columns of clashing names."""
    long, other = invented(3000, 1), invented(120, 2)
    texts = [other, None, "", "  \n", other, other + " end", "x", long, invented(40, 3) + long[500:900], "a" * 5000, "AB " * 300, "<|endoftext|> is text", "it's 12 o'clock"]
    texts += [invented(30, k) for k in range(10, 30)] + [invented(30, 11)]
    rows = [(k, t, None, ["s", None, "t", ""][k % 4], k, 1, 2, 3, 4, 5, 6, 7, 8, 9) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3)


@pytest.fixture(scope="session")
def texts(odd_documents) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in odd_documents.select("doc_id", "text").collect()}
