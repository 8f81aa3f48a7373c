"""Table, analytics, title, media and sink operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.operators import analytics as an
from pagemill.operators import housing as hs
from pagemill.operators import media as md
from pagemill.operators import publish as pb
from pagemill.operators import titles as tt
from pagemill.operators.extract import custom_extractor, extract_fields, extract_links
from pagemill.sources.sinks import html_sink, report_sink


def test_label_value_and_alternating_pairs(spark):
    df = spark.createDataFrame(
        [(["面积", "楼层"], ["面积50㎡", "楼层高", "extra"], ["挂牌", "2026-3-5", "用途", "住宅", "孤"])],
        "labels array<string>, items array<string>, spans array<string>",
    )
    r = df.select(hs.label_value_pairs(F.col("labels"), F.col("items")).alias("a"),
                  hs.alternating_pairs(F.col("spans")).alias("b")).first()
    assert [(x.k, x.v) for x in r.a] == [("面积", "50㎡"), ("楼层", "高")]
    assert [(x.k, x.v) for x in r.b] == [("挂牌", "2026-3-5"), ("用途", "住宅")]


def test_attributes_to_columns(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"},), ({"a": "3"},)], "attrs map<string,string>")
    named = tb_rows(hs.attributes_to_columns(df, "attrs", {"x": "a", "y": "b"}).select("x", "y"))
    assert named == [("1", "2"), ("3", None)]
    found = hs.attributes_to_columns(df, "attrs", ["a", "b"])
    assert found.columns == ["attrs", "a", "b"]


def tb_rows(df):
    return [tuple(r) for r in df.collect()]


def test_sale_ratios_gate_on_built_area(spark):
    df = spark.createDataFrame(
        [(100.0, 50.0, 40.0), (100.0, 0.0, 40.0), (100.0, None, 40.0), (100.0, 50.0, 0.0)],
        "total_price double, built_area double, usable_area double",
    )
    got = [tuple(r) for r in hs.sale_ratios(df).select("usable_ratio", "built_unit_price", "usable_unit_price").collect()]
    assert got == [(0.8, 2.0, 2.5), (None, None, None), (None, None, None), (0.0, 2.0, None)]


def test_peer_relative_price_brute_force(spark):
    rnd = random.Random(4)
    rows = [("zq" if i % 5 else "bj", rnd.choice(["s1", "s2", None]), f"u{i:03d}",
             rnd.choice([None, 0.0, round(rnd.uniform(1, 9), 3)])) for i in range(120)]
    df = spark.createDataFrame(rows, "city string, station string, url string, p double")
    got = {r.url: (r.peer_mean, r.peer_ratio, r.rank) for r in
           an.peer_relative_price(df, ["city", "station"], "p", ["city"], "url").collect()}
    means = {}
    for c, s, _, p in rows:
        if s is not None and p is not None:
            means.setdefault((c, s), []).append(p)
    want = {}
    for c in {r[0] for r in rows}:
        mine = []
        for _, s, u, p in [r for r in rows if r[0] == c]:
            m = sum(means[(c, s)]) / len(means[(c, s)]) if (c, s) in means else None
            ratio = p / m if p is not None and m not in (None, 0) else None
            mine.append((u, m, ratio))
        mine.sort(key=lambda x: (x[2] is None, x[2] or 0, x[0]))
        for i, (u, m, ratio) in enumerate(mine, 1):
            want[u] = (m, ratio, i)
    assert set(got) == set(want)
    for u in want:
        gm, gr, gk = got[u]
        wm, wr, wk = want[u]
        assert gk == wk
        assert (gm is None and wm is None) or abs(gm - wm) < 1e-9
        assert (gr is None and wr is None) or abs(gr - wr) < 1e-9


def test_mean_by_dimensions_brute_force(spark):
    rows = [("s1", "高", 1.0, None), ("s1", None, 3.0, 2.0), ("s2", "高", None, 4.0), (None, "", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "station string, floor string, b double, u double")
    out = an.mean_by_dimensions(df, ["station", "floor"], {"mb": "b", "mu": "u"}, rank_by="mb", empty_is_null=True)
    got = {(r.dimension, r.value): (r.rows, r.mb, r.mu, r.rank) for r in out.collect()}
    assert got == {("station", "s1"): (2, 2.0, 2.0, 1), ("station", "s2"): (1, None, 4.0, 2),
                   ("floor", "高"): (2, 1.0, 4.0, 1)}


def test_round_changes(spark):
    d = dt.date(2026, 3, 2)
    rows = [("u1", d, 100.0), ("u1", d + dt.timedelta(7), 90.0), ("u1", d + dt.timedelta(14), 0.0),
            ("u2", d, 50.0)]
    df = spark.createDataFrame(rows, "url string, crawl_date date, total_price double")
    got = sorted(tuple(r) for r in an.round_changes(df, "url", "crawl_date", "total_price").collect())
    assert got == [("u1", d, 100.0, None, None, None, 3), ("u1", d + dt.timedelta(7), 90.0, d, 100.0, -10.0, 3),
                   ("u1", d + dt.timedelta(14), 0.0, d + dt.timedelta(7), 90.0, None, 3)]


def test_sale_rent_join(spark):
    sale = spark.createDataFrame([("a", 1.0), (None, 2.0), ("b", 3.0)], "station string, mean double")
    rent = spark.createDataFrame([("a", 10.0), (None, 20.0), ("c", 30.0)], "station string, mean double")
    strict = an.sale_rent_join(sale, rent, "station", "station")
    assert strict.columns == ["station_x", "mean_x", "station_y", "mean_y"]
    assert strict.count() == 5
    assert an.sale_rent_join(sale, rent, "station", "station", null_safe=True).count() == 4


def test_classify_and_resolve_links(spark):
    df = spark.createDataFrame([("腾讯视频",), ("芒果TV 腾讯",), ("咪咕",)], "t string")
    assert [r.p for r in df.select(tt.classify_provider("t").alias("p")).collect()] == ["Tencent", "Tencent", "Other"]
    t0 = dt.datetime(2026, 3, 2)
    redirects = spark.createDataFrame(
        [(1, "r1", "f1", t0), (2, "r1", None, t0 + dt.timedelta(1)), (3, "r2", None, t0)],
        "redirect_id long, url string, final_url string, resolved_at timestamp",
    )
    links = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "href string")
    got = {r.href: r.link for r in tt.resolve_redirects(links, redirects).collect()}
    assert got == {"r1": "f1", "r2": "r2", "r3": "r3"}


def test_match_link_rules_fires_every_rule(spark):
    results = spark.createDataFrame(
        [(1, 0, "https://zh.wiki.example.org/wiki/A"), (1, 1, "https://zh.wiki.example.org/wiki/B"),
         (1, 2, "https://video.example.com/watch?v=x"), (2, 0, "https://other.example.com/")],
        "title_id long, pos int, href string",
    )
    rules = spark.createDataFrame([("Wiki", "wiki.example.org/"), ("Any", "example"), ("Video", "watch?v=")],
                                  "site string, needle string")
    got = {(r.title_id, r.site): (r.href, r.pos) for r in tt.match_link_rules(results, rules).collect()}
    assert got == {(1, "Wiki"): ("https://zh.wiki.example.org/wiki/B", 1),
                   (1, "Any"): ("https://video.example.com/watch?v=x", 2),
                   (1, "Video"): ("https://video.example.com/watch?v=x", 2),
                   (2, "Any"): ("https://other.example.com/", 0)}


def test_match_link_rules_with_short_and_missing_texts(spark):
    hrefs = ["abab", "ab", "b", "", None]
    needles = ["", "a", "ba", "bab", "abab", "ababa", None]
    results = spark.createDataFrame([(i, 0, h) for i, h in enumerate(hrefs)], "title_id long, pos int, href string")
    rules = spark.createDataFrame([(str(n), n) for n in needles], "site string, needle string")
    got = {(r.title_id, r.site) for r in tt.match_link_rules(results, rules).collect()}
    assert got == {(i, n) for i, h in enumerate(hrefs) for n in needles if h is not None and n is not None and n in h}


def test_truncate_summary_matches_python(spark):
    rnd = random.Random(2)
    words = ["river", "stone", "light", "old"]

    def text():
        return " ".join(rnd.choice(words) + ("." if rnd.random() < 0.2 else "") for _ in range(rnd.randint(1, 130)))

    summaries = [text() for _ in range(30)] + [None, "", "no full stop at all"]

    def brute(s, limit=60):
        if s is None or len(s.split(" ")) <= limit:
            return s
        sentences = s.split(".")
        total = 0
        for i, sen in enumerate(sentences):
            total += len(sen.split(" ")) - (1 if i else 0)
            if total > limit:
                kept = ".".join(sentences[: i + 1])
                return kept + ("." if i + 1 < len(sentences) else "")
        return s

    df = spark.createDataFrame([(i, s) for i, s in enumerate(summaries)], "i int, summary string")
    got = {r.i: r.short_summary for r in tt.truncate_summary(df).collect()}
    assert got == {i: brute(s) for i, s in enumerate(summaries)}


def test_list_rank(spark):
    df = spark.createDataFrame([("A_top", "u2", 1.0), ("A_top", "u1", 1.0), ("A_top", "u3", 0.5)],
                               "list_name string, title_url string, sort_key double")
    assert [(r.title_url, r.rank) for r in pb.list_rank(df).orderBy("rank").collect()] == [("u3", 1), ("u1", 2), ("u2", 3)]


def test_extract_fields_links_and_custom(spark):
    # Made-up pages for the test.
    pages = spark.createDataFrame(
        [("https://h.example.com/s/1/", '<h1><span>名 </span></h1><b class="n">１２个</b><a href="x/">X <i>y</i></a>'),
         ("https://h.example.com/s/2/", "<p>nothing")],
        "url string, html string",
    )
    spec = {
        "name": ("h1 span", [("strip",)], None),
        "count": ("b.n", [("int",)], -1),
        "tags": custom_extractor(lambda d, base: str(len(d.select("a"))), T.StringType(), "?"),
    }
    got = {r.url: (r["name"], r["count"], r["tags"]) for r in extract_fields(pages, spec, ["url"]).collect()}
    assert got == {"https://h.example.com/s/1/": ("名", 12, "1"), "https://h.example.com/s/2/": (None, -1, "0")}
    links = [(r.pos, r.text, r.href) for r in extract_links(pages).collect()]
    assert links == [(0, "X y", "https://h.example.com/s/1/x/")]


def test_report_sink_round_trips(spark, scratch):
    detail = spark.createDataFrame([("zq", "u1", 10.0), ("zq", "u2", None), ("bj", "u3", 2.5)],
                                   "city string, url string, price double")
    stats = spark.createDataFrame([("zq", "station", "s1", 2, 10.0), ("bj", "station", "s2", 1, 2.5)],
                                  "city string, dimension string, value string, listings long, mean double")
    paths = report_sink(detail, stats, os.path.join(scratch, "pq"), ["city"], order_by="mean")
    assert spark.read.parquet(paths["detail"]).count() == 3
    assert sorted(n for n in os.listdir(paths["stats"]) if n.startswith("city=")) == ["city=bj", "city=zq"]


def test_translate_columns_with_a_translator(spark):
    df = spark.createDataFrame([("t1", "剧情", "主演甲"), ("t2", "喜剧", None), ("t3", "剧情", "失败")],
                               "url string, genre string, actors string")
    memory = spark.createDataFrame([(1, "剧情", "Drama", "zh", "en", dt.datetime(2026, 3, 2))],
                                   "entry_id long, source_text string, translated string, source_lang string, "
                                   "target_lang string, updated_at timestamp")

    def translator(texts):
        # A made-up translator for the test: fails on one text.
        return [None if t == "失败" else f"EN({t})" for t in texts]

    out = {r.url: (r.genre_tr, r.actors_tr) for r in
           tt.translate_columns(df, ["genre", "actors"], memory, translator=translator).collect()}
    assert out == {"t1": ("Drama", "EN(主演甲)"), "t2": ("EN(喜剧)", None), "t3": ("Drama", None)}


def test_name_buckets_operator(spark):
    df = spark.createDataFrame([("u1", "琅琊榜", "Nirvana"), ("u2", "庆余年: 第二季", None)],
                               "url string, cn_name string, en_name string")
    got = {r.url: (r.bucket, r.folder) for r in tt.name_buckets(df, root="/out").collect()}
    assert got == {"u1": ("en", "/out/en/琅琊榜"), "u2": ("no en", "/out/no en/庆余年第二季")}


def test_image_manifest_skips_done(spark):
    files = spark.createDataFrame(
        [(1, "/assets/raw/甲乙/a.jpg", "甲乙", "a.jpg", 200, 103), (2, "/assets/raw/甲乙/b.png", "甲乙", "b.png", 103, 103),
         (3, "/assets/raw/甲乙/c.txt", "甲乙", "c.txt", None, None)],
        "file_id long, path string, folder string, file_name string, width int, height int")
    readings = spark.createDataFrame([("甲", "jia3"), ("乙", "yi3")], "token string, latin string")
    plan = {r.file_id: (r.destination, r.target_height) for r in md.image_manifest(files, readings).collect()}
    assert plan == {1: ("jia-yi_0.webp", 515), 2: ("jia-yi_1.webp", 1000)}
    done = spark.createDataFrame([("jia-yi_0.webp",)], "destination string")
    assert [r.file_id for r in md.image_manifest(files, readings, done=done).collect()] == [2]


def test_title_name_cut(spark):
    # A made-up title page for the test.
    pages = spark.createDataFrame(
        [("https://shows.example.com/subject/7/", dt.date(2026, 3, 2), '<h1><span>庆余年 第二季</span></h1>')],
        "url string, crawl_date date, html string")
    assert tt.parse_titles(pages).first().cn_name == "庆余年 第二季"
    assert tt.parse_titles(pages, cut_name=True).first().cn_name == "庆余年"


def test_html_documents_are_files_in_order(spark, scratch):
    names = ["A_list", "other: 50% / é"]
    rows = spark.range(1, 3001).select(
        F.element_at(F.array(*map(F.lit, names)), (F.col("id") % 2 + 1).cast("int")).alias("doc"), F.col("id").cast("int").alias("rank"),
        F.format_string("<p>%d é</p>", "id").alias("fragment"))
    written = html_sink(pb.document(rows.repartition(7), "doc", "rank"), scratch).collect()
    assert sorted((r.doc, r.entries) for r in written) == [(n, 1500) for n in names]
    assert sorted(os.path.join(scratch, f) for f in os.listdir(scratch) if not f.endswith(".crc")) == sorted(r.path for r in written)
    for r in written:
        lines = [f"<p>{i} é</p>" for i in range(1 + (r.doc == names[0]), 3001, 2)]
        assert open(r.path, encoding="utf-8").read().splitlines() == ["<html><body>", *lines, "</body></html>"]
    with pytest.raises(FileExistsError):
        html_sink(pb.document(rows, "doc", "rank"), scratch)


def folder_rows(path: str) -> list:
    """Rows of a folder's files in the order of their names."""
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return [r for f in files for r in pq.read_table(os.path.join(path, f), partitioning=None).to_pylist()]


def test_written_reports_are_ordered(spark, scratch):
    stats = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.lit("zq")).alias("city"), F.when(F.col("id") % 7 > 0, F.lit("station")).otherwise(F.lit("area")).alias("dimension"),
        F.col("id").cast("string").alias("value"), F.when(F.col("id") % 5 > 0, F.xxhash64("id") / 7).alias("mean"))
    paths = report_sink(stats.limit(3), stats.repartition(6), scratch, ["city"], order_by="mean")
    total = 0
    for city in ("zq", "__HIVE_DEFAULT_PARTITION__"):
        for dimension in ("station", "area"):
            found = folder_rows(os.path.join(paths["stats"], f"city={city}", f"dimension={dimension}"))
            assert found == sorted(found, key=lambda r: (r["mean"] is None, r["mean"] or 0, r["value"]))
            total += len(found)
    assert total == 30_000 and spark.read.parquet(paths["stats"]).filter("city is null").count() == 10_000
