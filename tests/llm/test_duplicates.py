"""Near-duplicate groups, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pagemill.llm import multiset_fingerprint as mf
from pagemill.llm import near_duplicates as nd
from pagemill.llm import repeated_passages as rp
from pagemill.llm.arrow_text import held

from .conftest import WORDS, prose


def edited(text: str, seed: int, changes: int) -> str:
    rnd = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[rnd.randrange(len(words))] = "changed"
    return " ".join(words)


def test_signatures_estimate_similarity():
    base = prose(1, 400)
    texts = [base, edited(base, 2, 5), edited(base, 3, 20), base + " " + base, prose(9, 40)]
    owner, element = nd.elements(texts)
    signature = nd.signatures(owner, element, len(texts))
    pairs = [(a, b) for a in range(5) for b in range(a)]
    exact = nd.similarity([(texts[a], texts[b]) for a, b in pairs])
    near = np.array([(signature[a] == signature[b]).mean() for a, b in pairs])
    assert np.abs(near - exact).max() < 0.2 and np.abs(near - exact).mean() < 0.05


def test_near_duplicates_are_grouped(spark):
    rows, want = [], {}
    for g in range(30):
        base = prose(100 + g, 300)
        for k in range(1 + g % 5):
            want[len(rows)] = len(rows) - k
            rows.append((len(rows), edited(base, k, 4) if k > 1 else base))
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == want
    assert all(r.keep == (r.doc_id == r.group_id) for r in found)


def test_only_documents_without_a_partner_are_loners(spark):
    base = prose(1, 200)
    texts = [edited(base, k, k % 12) for k in range(60)]
    near = {i for i, a in enumerate(texts) for j, b in enumerate(texts) if i != j and nd.similarity([(a, b)])[0] >= nd.LEAST_SIMILARITY}
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, prose(7, 50)), (60, prose(8, 50)), (61, "")]
    found = {r.id for r in nd._sociable(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert near <= found and 60 not in found


def linked_groups(texts: list[str]) -> dict[int, int]:
    """The smallest number of each text's group, from all pairs."""
    group = list(range(len(texts)))
    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    for (a, b), near in zip(pairs, nd.similarity([(texts[a], texts[b]) for a, b in pairs]), strict=True):
        if near >= nd.LEAST_SIMILARITY and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def test_no_link_between_distant_copies_is_lost(spark):
    base = prose(39, 200)
    texts = [edited(base, k, 5) for k in range(150)]
    want = linked_groups(texts)
    assert len(set(want.values())) == 149  # one pair is similar enough, and no bucket has it alone
    found = nd.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in found.collect()} == want


def test_joining_pairs_equal_all_pairs():
    base = prose(1, 200)
    texts = [edited(base if k % 3 else prose(k % 2, 90), k, 1 + k % 6) for k in range(120)]
    group = list(range(len(texts)))
    for a, b in zip(*nd.joining_pairs(*nd.elements(texts), len(texts)), strict=True):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    assert dict(enumerate(group)) == linked_groups(texts)


def test_odd_documents_are_grouped(odd_docs, no_docs):
    found = sorted((r.doc_id, r.group_id) for r in nd.near_duplicate_groups(odd_docs).collect())
    assert found == [(0, 0), (1, 0), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5), (7, 7), (8, 8), (9, 8), *((i, i) for i in range(10, 15))]
    kept = nd.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 12
    assert nd.near_duplicate_groups(no_docs).count() == 0


def test_rows_without_an_id_of_their_own_are_kept(spark):
    a, b, c = (prose(k, 60) for k in (11, 12, 13))
    rows = [(None, a), (None, a), (None, b), (1, b), (2, a + " end"), (3, b + " end"), (3, c), (None, c + " end"), (None, prose(14, 60))]
    kept = nd.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(2, a + " end"), (1, b), (3, c), (0, prose(14, 60))])


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, str]]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - rp.WINDOW + 1):
            window = data[k : k + rp.WINDOW]
            gone[k : k + rp.WINDOW] |= window in seen
            seen.add(window)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def test_repeated_passages_equal_brute_force(spark, odd_rows, no_docs):
    rnd = random.Random(6)
    passages = [prose(s, 25) for s in range(8)]
    rows = dict(odd_rows)
    for i in range(20, 140):
        parts = [rnd.choice(passages)[rnd.randrange(30) :] if rnd.random() < 0.5 else " ".join(rnd.choices(WORDS, k=20)) for _ in range(6)]
        rows[i] = "é".join(parts)
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5)
    want = brute_force(list(rows.items()))
    for chunk in (rp.CHUNK, 5):  # 5: the common passages' edges fill more than a chunk
        found = rp.remove_repeats(docs, chunk).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == want
    assert rp.remove_repeats(no_docs).count() == 0


def test_documents_without_repeats_keep_their_columns(odd_docs):
    left = rp.without_repeats(odd_docs)
    assert left.columns == odd_docs.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert 6 not in rows and rows[0].text is None and rows[4].text == "One."


def test_fingerprints(spark):
    a, b, c = "One two.\nThree four.", "Three four. One two.", "Five!"
    row = spark.range(1).select(
        *(mf.multiset_hash(F.lit(t)).alias(n) for n, t in (("a", a), ("b", b), ("c", c), ("ac", a + " " + c), ("none", " ")))
    ).select(
        F.expr("a = b"), mf.combine(F.col("a"), F.col("c")) == F.col("ac"), mf.without(F.col("ac"), F.col("c")) == F.col("a"),
        mf.likeness(F.col("a"), F.col("b")), mf.likeness(F.col("a"), F.col("none")), mf.likeness(F.col("none"), F.col("none")),
    ).first()
    assert tuple(row) == (True, True, True, 1.0, 0.0, 1.0)


def test_likeness_follows_common_paragraphs(spark):
    lines = [prose(s, 8) for s in range(200)]
    texts = ["\n".join(lines[k : k + 100]) for k in (0, 0, 25, 50, 100)]
    rows = spark.createDataFrame([(texts[0], t) for t in texts], "a string, b string")
    near = [r[0] for r in rows.select(mf.likeness(mf.multiset_hash(F.col("a")), mf.multiset_hash(F.col("b")))).collect()]
    assert np.abs(np.array(near) - [1, 1, 0.6, 1 / 3, 0]).max() < 0.2


def test_next_row_wraps_around(spark, no_docs):
    docs = spark.range(0, 999, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")).repartition(7)
    found = {r.doc_id: r.next_text for r in mf.with_next(docs, ["text"]).collect()}
    assert found == {i: str(i + 3 if i < 996 else 0) for i in range(0, 999, 3)}
    assert mf.with_next(no_docs.select("doc_id", "text"), ["text"]).count() == 0


def test_workers_remember_few_words():
    """Most words of a large corpus are met once; remembering them all would fill a worker's memory."""
    for k in range(4):
        nd.elements([" ".join(f"w{k}x{i}" for i in range(50_000))])
    assert len(held(nd._Words)) <= 100_000
