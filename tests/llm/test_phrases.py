"""Collocations against a count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagemill.llm import phrases


def brute_force(rows: list[tuple[str | None, str | None]], support: int, reported: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {p[i : i + m] for p, a in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if f[p[i : i + m]] <= a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:reported])]
    return sorted(out)


@pytest.mark.parametrize("shard_words", [700, phrases.SHARD_WORDS])
def test_collocations_equal_brute_force(spark, shard_words):
    rnd = random.Random(5)
    common = ["New York city hall", "as well as", "ÉÉ x\x1cy", "in the middle of the night", "　 a a a a a a"]
    rows = []
    for i in range(400):
        words = [rnd.choice(common) if rnd.random() < 0.3 else rnd.choice("the of and to a in is".split()) + rnd.choice(["", ",", ".", "\t", "\x0b", "!x"]) for _ in range(30)]
        rows.append((rnd.choice(["en", "de", None, "und"]), " ".join(words)))
    rows += [("en", None), ("fr", ""), ("fr", "One two."), (None, "..."), *[rows[0]] * 20]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, phrase int").repartition(6)
    for support, reported in ((20, 2000), (8, 25)):
        found = phrases.collocations(docs, support, reported=reported, shard_words=shard_words).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, support, reported)


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [(10**13 + 1, 3 * 10**13, 10**14 + 7, 10**17 + 3), (100, 100, 100, 99), (7, 3, 1, 10**15)]
    rows = spark.createDataFrame(cases, "a long, l long, r long, n long").select("*", phrases.strength(*map(F.col, "alrn")).alias("score"))
    assert all(x.score == 1000 * x.a * x.n // (x.l * x.r) for x in rows.collect())


def test_odd_and_empty_tables_give_no_rows(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    assert phrases.collocations(odd_docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
