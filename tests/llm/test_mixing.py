"""Mixing sources: targets against a plain calculation, and what the hashes take against the targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagemill.llm import mixing

from .conftest import prose


def plain_targets(sizes: dict[str | None, int], most: int) -> dict[str | None, float]:
    """Shares of all words by weight; what is over a source's limit is shared again among the others."""
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    full: set[str | None] = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        target = {s: most * n if s in full else rest * weight[s] / sum(w for t, w in weight.items() if t not in full) for s, n in sizes.items()}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(8)
    sources = ["a", "Z", "é", "zz", None, "", "tiny", "𝄞", "￮"]
    rows = [(i, rnd.choices(sources, [9, 1, 3, 30, 4, 2, 0.1, 2, 1])[0], prose(i, rnd.choice([1, 5, 40, 200]))) for i in range(3000)]
    return [*rows, (5000, "a", None), (5001, "a", " \t\n"), (5002, "blank", ""), (5003, "tiny", "one word\x1cstill two")]


def test_sources_come_near_their_targets(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, source string, text string")
    found = mixing.mix_sources(docs.repartition(5)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.repeats
        target[r.source] = r.target
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in corpus}
    assert {r.doc_id: r.size for r in found} == words and all(r.source_size == sizes[r.source] for r in found)
    assert target == pytest.approx(plain_targets(sizes, 3)) and sum(target.values()) == pytest.approx(sum(words.values()))
    assert all(abs(taken[s] - target[s]) <= 100.5 for s in sizes)  # half a document of 200 words
    assert all(0 <= r.repeats <= 3 for r in found)
    again = mixing.mix_sources(docs.orderBy("text").repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_larger_budgets_take_the_same_documents_and_more(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, source string, text string")
    few, more = ({r.doc_id: r.repeats for r in mixing.mix_sources(docs, weights).filter("source = 'zz'").collect()} for weights in ((5, 2, 1), (5, 2, 1, 1, 1, 1, 9)))
    assert sum(few.values()) != sum(more.values())
    assert len({few[i] <= more[i] for i in few if few[i] != more[i]}) == 1


def test_odd_and_repeated_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, F.lit("s"))).withColumn("size", F.lit(1))
    docs = docs.union(docs.withColumn("doc_id", F.lit(None)))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 2 * odd_docs.count()
    assert mixing.mix_sources(no_docs.withColumn("source", F.lit("s"))).count() == 0
