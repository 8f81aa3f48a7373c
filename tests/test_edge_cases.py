"""Hand-worked edge cases of the cleaning, ratio, join and planning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators import analytics as an
from pagemill.operators import housing as hs
from pagemill.operators import media as md
from pagemill.operators import rental as rt
from pagemill.operators import titles as tt


def one(spark, value, fn, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(fn(F.col("v")).alias("o")).first().o


def test_numbers_from_text(spark):
    cases = {"4500 元/月": 4500.0, "(2021)": 2021.0, "3室1厅": 31.0, "-5": 5.0, "1.2.3": 0.0, "": 0.0, "89m²": 89.0}
    for text, want in cases.items():
        assert one(spark, text, tx.extract_number) == want, text
    assert one(spark, "12.5", lambda c: tx.extract_number(c, "bigint")) == 0


def test_text_steps(spark):
    assert one(spark, "主演: 甲 / 乙", lambda c: tx.replace_many(c, [("主演:", ""), (" / ", ", ")])) == " 甲, 乙"
    assert one(spark, "a:b:c", lambda c: tx.cut_at(c, ":", "after")) == "b"
    assert one(spark, "2021-06-01(中国)", lambda c: tx.slice_text(c, None, 10)) == "2021-06-01"
    assert one(spark, "2005年建/板楼", tx.build_year) == 2005
    assert one(spark, "未知年建", tx.build_year) == 0
    floor = one(spark, "高楼层 (共18层)", tx.split_floor)
    assert (floor.total_floors, floor.floor_band) == (18.0, "高楼层 ")
    assert one(spark, "别名 / Big Show 2", tx.latin_name) == "Big Show"


def test_days_listed_and_followers(spark):
    as_of = dt.date(2026, 3, 16)
    df = spark.createDataFrame([("2026-3-16", 8), ("not a date", 8)], "listed string, followers long")
    days = tx.days_listed(tx.parse_date("listed"), F.lit(as_of))
    got = [(r.d, r.f) for r in df.select(days.alias("d"), tx.followers_per_day("followers", days).alias("f")).collect()]
    assert got == [(0.0, 0.0), (1.0, 8.0)]


def test_season_numbers(spark):
    df = spark.createDataFrame([("山水 第十二季", 3), ("山水第二季", 3)], "n string, s long")
    assert [r.x for r in df.select(tx.season_number("n", "s").alias("x")).collect()] == [12, None]


def test_video_embed_and_display(spark):
    df = spark.createDataFrame([("https://v.example.com/watch?v=abc&list=1",), ("https://v.example.com/watch?v=abc",)], "u string")
    assert [r.e for r in df.select(tx.video_id("u").alias("e")).collect()] == ["abc", "abc"]
    assert one(spark, 8.0, tx.number_text, "double") == "8"
    assert one(spark, 10.05, tx.number_text, "double") == "10.05"


def test_room_area_sum(spark):
    df = spark.createDataFrame([(["卧室1", "12.5㎡", "南"],)], "cells array<string>")
    assert df.select(hs.sum_extracted(F.col("cells")).alias("a")).first().a == 13.5


def test_ratios(spark):
    df = spark.createDataFrame([(300.0, 100.0, 0.0)], "total_price double, built_area double, usable_area double")
    r = hs.sale_ratios(df).first()
    assert (r.usable_ratio, r.built_unit_price, r.usable_unit_price) == (0.0, 3.0, None)
    rent = spark.createDataFrame([(4500, 0.0)], "price long, size double")
    assert rent.select(rt.rent_per_area("price", "size").alias("x")).first().x is None


def test_provider_priority(spark):
    assert one(spark, "优酷 腾讯", tt.classify_provider) == "Tencent"


def test_peer_mean_with_a_missing_price(spark):
    df = spark.createDataFrame([("c", "s", "u1", 2.0), ("c", "s", "u2", 4.0), ("c", "s", "u3", None)],
                               "city string, station string, url string, p double")
    got = {r.url: (r.peer_mean, r.peer_ratio) for r in an.peer_relative_price(df, ["city", "station"], "p", ["city"], "url").collect()}
    assert got["u1"][0] == 3.0 and abs(got["u1"][1] - 2 / 3) < 1e-12 and abs(got["u2"][1] - 4 / 3) < 1e-12
    assert got["u3"] == (3.0, None)


def test_last_result_page_is_kept(spark):
    # Made-up result pages for the test: three pages, the last without a next link.
    base = "https://zq.homes.example.com/resale/area1/pg{}l2bp0ep400/"
    page = '<a class="noresultRecommend img" href="https://zq.homes.example.com/resale/{}.html"></a>{}'
    rows = [(base.format(n), page.format(100 + n, '<a href="x">下一页</a>' if n < 3 else "")) for n in (1, 2, 3)]
    df = spark.createDataFrame(rows, "url string, html string")
    got = sorted((r.url, r.first_page) for r in hs.listing_index(df).collect())
    assert got == [(f"https://zq.homes.example.com/resale/{100 + n}.html", n) for n in (1, 2, 3)]


def test_image_heights(spark):
    files = spark.createDataFrame(
        [(1, "/assets/raw/甲乙/a.jpg", "甲乙", "a.jpg", 2000, 1001), (2, "/assets/raw/甲乙/b.jpg", "甲乙", "b.jpg", 103, 103)],
        "file_id long, path string, folder string, file_name string, width int, height int")
    readings = spark.createDataFrame([("甲", "jia3")], "token string, latin string")
    got = {r.file_id: r.target_height for r in md.image_manifest(files, readings).collect()}
    assert got == {1: 500, 2: 1000}


def test_article_leaves_out_missing_values(spark):
    from pagemill.operators import publish as pb

    # A made-up list entry for the test: no summary, no video link, rating 0.
    entries = spark.createDataFrame(
        [("A_top", 1, "海洋", None, None, None, "https://moviedb.example.com/t/1", "Ocean 3.0", 0.0, 2, 40)],
        "list_name string, rank int, cn_name string, en_name string, summary string, youtube string, "
        "imdb string, alt_name_display string, rating double, season long, ep long")
    html = pb.article_fragments(entries).first().fragment
    for absent in ("nan", "None", "Youtube Playlist", "Douban Rating", "<div></div>"):
        assert absent not in html
    for present in ("<h2>1. 海洋 (海洋)</h2>", "IMDB Article", "<li>Alt Name: Ocean 3.0</li>",
                    "<li>Season: 2</li>", "<li>EP: 40</li>"):
        assert present in html


def test_sale_defaults_can_be_missing(spark):
    # A made-up sale page for the test with no price, year, counts, date or station.
    pages = spark.createDataFrame([("https://zq.homes.example.com/resale/1.html", dt.date(2026, 3, 2), "<p>empty")],
                                  "url string, crawl_date date, html string")
    fields = hs.sale_page_fields(pages)
    kept = hs.sale_records(fields).first()
    assert (kept.total_price, kept.build_year, kept.followers, kept.days_listed, kept.station_distance_m) == (
        0.0, 0, 0, 1.0, 99999.0)
    none = {k: None for k in hs.SALE_DEFAULTS}
    cleared = hs.sale_records(fields, defaults=none).first()
    assert (cleared.total_price, cleared.build_year, cleared.followers, cleared.viewings, cleared.days_listed,
            cleared.station_distance_m) == (None, None, None, None, None, None)
    assert hs.sale_records(fields, missing_distance=-1.0).first().station_distance_m == -1.0


def test_texts_that_are_no_numbers_are_not_cast(spark):
    """A failed cast takes far longer than a good one, and most cells of a page are no numbers."""
    cells = F.col("cells")
    df = spark.createDataFrame([(["客厅", None, "１２.5㎡", "1.2.3", "."],), ([],), (None,)], "cells array<string>")
    assert [r.a for r in df.select(hs.sum_extracted(cells).alias("a")).collect()] == [12.5, 0.0, None]
    assert "filter" in str(hs.sum_extracted(cells))
    for text, want in {"暂无数据": None, "": None, "88.5㎡": 88.5, "-3㎡": -3.0, "1e2㎡": 100.0, "x": None}.items():
        assert one(spark, text, lambda c: tx.parse_with_unit(c, "㎡")) == want, text
    assert "CASE WHEN" in str(tx.parse_with_unit("v", "㎡"))
