"""Rows that the corpus tests share; all texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ra", "lo", "mi", "ten", "sor", "ka", "vel", "du") for b in ("n", "st", "ring", "", "mo", "lek", "fa")]


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text): null, empty, blank, tiny, repeated, very long and unusual texts; one row comes twice."""
    long = prose(1, 30_000)
    texts = [
        None, "", "   \n ", "a", "One.", prose(2, 60), prose(2, 60), prose(3, 60) + "\n" + prose(4, 40), long, long + " end",
        "日本語の文章です。 \u3000 ▁ x", "a\x00b  c\t\n d ", "!!! ### $$$", "ab" * 3000, "<|endoftext|> <s> it's 12,5",
    ]
    return [*enumerate(texts), (5, texts[5])]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows as documents, with further columns whose names the operators use themselves."""
    rows = [(i, t, "xx", float(i), [i], i) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, piece_ids array<int>, n_chars long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
