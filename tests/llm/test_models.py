"""Language, quality, vector search and URL rules."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pagemill.llm import language, quality, url_filter, vector_search

from .conftest import prose


def test_languages_of_held_out_documents(spark, small_dir):
    root = os.path.join(os.path.dirname(small_dir), "sf0.01")
    truth = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    found = language.predicted_languages(spark, root).join(truth, "doc_id").filter("held_out").collect()
    assert len(found) > 200
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98


def test_language_of_odd_documents(odd_docs, no_docs):
    samples = (("one", "ra lon mist"), ("two", "veda kuno"))
    rows = {r.doc_id: r for r in language.identify(odd_docs, samples).collect()}
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (0, 1, 2, 12))
    assert rows[5].lang == "xx" and 0 < rows[5].score <= 1
    assert language.identify(odd_docs, ()).filter("lang_pred != 'und'").count() == 0
    assert language.language_samples(no_docs) == ()
    assert language.keep_known_languages(odd_docs).columns == odd_docs.columns


def test_texts_in_unknown_languages_go_and_short_ones_stay(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet"))
    learned = docs.filter("lang in ('en', 'de')")
    known = [(-1, "The house was on the other side of the river."), (-2, "Das ist ein kleines Haus."), (-3, "Yes."), (-4, "In the morning, they went to the city")]
    unknown = [(-5, "Сегодня утром мы поехали на рынок и купили свежий хлеб, молоко и яблоки для всей семьи."), (-6, "1234 !!"), (-7, None)]
    added = spark.createDataFrame(known + unknown, "doc_id long, text string")
    kept = language.keep_known_languages(learned.unionByName(added, allowMissingColumns=True).unionByName(docs.filter("lang = 'fr'").withColumn("lang", F.lit(None).cast("string"))))
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {i for i in ids if i < 0} == {i for i, _ in known}
    share = lambda lang: np.mean([r.doc_id in ids for r in docs.filter(F.col("lang") == lang).select("doc_id").collect()])
    assert share("en") > 0.97 and share("de") > 0.97 and share("fr") < 0.1


def test_phrases_are_longest_matches():
    parser = language.CrossParser((("a", "abcab"), ("b", "bca")))
    # "abcabca" is "abcab" + "ca" in the first sample and "a" + "bca" + "bca" in the second.
    assert parser.phrases([parser.codes("abcabca")]).ravel().tolist() == [2, 3]


def test_quality_against_labels(spark, small_dir):
    root = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).select("doc_id", F.col("quality").alias("good"))
    found = quality.document_quality(spark, root).join(labels, "doc_id").collect()
    assert np.mean([r.keep == (r.good == 1) for r in found]) > 0.97


def test_looped_phrases_are_judged_alike_at_any_length():
    loop = prose(1, 25) + " "
    for repeats in (4, 40, 400):
        votes, buckets, shares = quality.describe(loop * repeats)
        assert votes[list(quality.LABELLERS).index("variety")] == (quality.BAD if repeats > 4 else quality.GOOD)
        assert (quality.BUCKETS - 2 in buckets) == (repeats > 4)


def test_fitted_accuracies_separate_made_up_labellers():
    rnd = np.random.default_rng(3)
    good = rnd.random(20_000) < 0.7
    votes = np.stack([np.where(rnd.random(len(good)) < right, good, ~good) for right in (0.95, 0.9, 0.8, 0.85)], axis=1).astype(int)
    votes[rnd.random(votes.shape) < 0.2] = quality.NOTHING
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior = quality.fit_labellers(patterns, counts.astype(float))[which.ravel()]
    assert np.mean((posterior > 0.5) == good) > 0.93 and abs(posterior.mean() - good.mean()) < 0.03


def test_quality_of_odd_documents(odd_docs, no_docs):
    rows = {r.doc_id: r for r in quality.score_quality(odd_docs).collect()}
    assert not any(rows[i].keep for i in (0, 1, 2)) and all(0 <= r.quality <= 1 for r in rows.values())
    assert quality.score_quality(no_docs).count() == 0
    assert quality.keep_good_documents(odd_docs).columns == odd_docs.columns


def test_quality_judges_rows_without_an_id_of_their_own(spark):
    good, junk = [prose(k, 80) for k in range(40)], ["### 12 $$ %% 9 == " * 20 + str(k) for k in range(10)]
    rows = [*enumerate(good), *((100 + k, t) for k, t in enumerate(junk)), (None, good[0]), (None, junk[0]), (1, junk[1])]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {*enumerate(good), (None, good[0])}


def test_nearest_equals_brute_force(spark):
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(700, 12)).astype("f4").astype(float)
    x[50:60] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [1.0, 2.0]), (1020, [3.0, 1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 700, 20):
        scores = (x * x[q]).sum(axis=1)
        want += [(q, k + 1, i) for k, i in enumerate([i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5])]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [*want, (1020, 1, 1003)]
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("com", "/x", "block")], "host string, path string, verdict string")
    cases = {
        "http://A.NET/en/1?q": ("a.net", "/en/1", "a.net/en/", "allow"), "https://b.a.net/en": ("b.a.net", "/en", "net/", "block"),
        "http://xa.net/en/": ("xa.net", "/en/", "net/", "block"), "http://net": ("net", "", None, "allow"), "x.com/x": ("", "", None, "allow"),
        "http://q.com/xyz#a": ("q.com", "/xyz", "com/x", "block"), "http://q.com?a=/x": ("q.com", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "a://b.net/c://d.com/x": ("b.net", "/c://d.com/x", "net/", "block"),
    }
    urls = spark.createDataFrame([(u, "mine") for u in [*cases, "http://net"]], "url string, host string")
    found = url_filter.judge_urls(urls, rules).collect()
    assert len(found) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in found)
    assert url_filter.judge_urls(urls.limit(0), rules).count() == 0
