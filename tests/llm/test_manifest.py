"""The Merkle manifest against trees that are built level by level."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from pagemill.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][k : k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def siblings_of(levels: list[list[str]], i: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        out += [x for k, x in enumerate(level[i - i % 3 : i - i % 3 + 3]) if k != i % 3]
        i //= 3
    return out


def test_log_has_nodes_in_the_order_of_completion():
    for n in range(1, 90):
        leaves = [h(str(i)) for i in range(n)]
        levels = levels_of(leaves)
        log = manifest.complete(leaves, manifest.height(n))
        assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
        assert all(log[manifest.place(k, i, n)] == x for k, level in enumerate(levels) for i, x in enumerate(level))
        for i in range(n):
            assert [s for step in manifest.steps(log, n, manifest.height(n), i) for s in step["siblings"]] == siblings_of(levels, i)


@pytest.mark.parametrize("run_height", [1, 2, manifest.HEIGHT])
def test_proofs_equal_plain_trees(spark, scratch, run_height):
    rnd = random.Random(run_height)
    rows = [(i, rnd.choice([None, "", "a", "a", "a", "a", "é", "z"]), rnd.choice([None, "x\ny", "日本"])) for i in range(120)]
    rows += [(500, "alone", "text"), (None, "a", "no id"), (7, rows[7][1], "same id"), (7, rows[7][1], "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    hashed = docs.withColumn("hash", manifest.leaf_hash({c: F.col(c) for c in docs.columns}))
    leaves = manifest.number_leaves(hashed)
    path = os.path.join(scratch, "manifest")
    manifest.write_manifest(leaves, path, run_height)
    root = manifest.manifest_root(spark, path)
    found = manifest.prove(leaves, path).withColumn("folded", manifest.folded(F.col("hash"), F.col("proof"))).collect()

    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(((r[0] is not None, r[0] or 0, h(*map(field, r)))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([x[2] for x in sorted(by_source[s])]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    assert root == top[-1][0] and len(found) == len(rows)
    for r in found:
        assert r.hash == h(*map(field, (r.doc_id, r.source, r.text))) and r.folded == root and r.subroot == trees[r.source][-1][0]
        want = siblings_of(trees[r.source], r.nth) + siblings_of(top, sources.index(r.source))
        assert [s for step in r.proof for s in step["siblings"]] == want and trees[r.source][0][r.nth] == r.hash


def test_changed_documents_fail_and_empty_tables_have_no_root(spark, scratch, odd_docs, no_docs):
    for k, docs in enumerate((odd_docs, no_docs)):
        leaves = manifest.number_leaves(docs.select("doc_id", F.lit("s").alias("source"), manifest.leaf_hash({"text": F.col("text")}).alias("hash")))
        path = os.path.join(scratch, str(k))
        manifest.write_manifest(leaves, path)
        root = manifest.manifest_root(spark, path)
        found = manifest.prove(leaves, path)
        assert found.count() == docs.count() and (root is None) == (k == 1)
        assert found.filter(manifest.folded(F.sha2("hash", 256), F.col("proof")) == F.lit(root)).count() == 0
