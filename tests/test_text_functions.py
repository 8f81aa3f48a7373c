"""Cleaning expressions: each is a native Column expression with no Python UDF."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import text as tx


def run(spark, values, fn, type_=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", type_)]))
    out = df.select(fn(F.col("v")).alias("o"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    return [r.o for r in out.collect()]


def test_extract_number_joins_all_digits_and_dots(spark):
    got = run(spark, ["3室1厅", "-12.5万", "１２３", "1.2.3", "", None, "abc"], lambda c: tx.extract_number(c))
    assert got == [31.0, 12.5, 123.0, 0.0, 0.0, 0.0, 0.0]


def test_extract_number_integer_and_strict(spark):
    assert run(spark, ["12.5", "42㎡", "x"], lambda c: tx.extract_number(c, "bigint")) == [0, 42, 0]
    assert run(spark, ["12.5", "x", None], lambda c: tx.extract_number(c, "double", None)) == [12.5, None, None]


def test_replace_many_applies_in_order(spark):
    got = run(spark, ["主演: A / B / C", None], lambda c: tx.replace_many(c, [("主演:", ""), (" / ", ", ")]))
    assert got == [" A, B, C", None]


def test_cut_at(spark):
    assert run(spark, ["a-b / 40㎡ / 南", "no delimiter"], lambda c: tx.cut_at(c, "/", "after")) == [" 40㎡ ", None]
    assert run(spark, ["2020-05-01(中国大陆)", "plain"], lambda c: tx.cut_at(c, "(", "before")) == ["2020-05-01", "plain"]


def test_strip_text_handles_unicode_space(spark):
    got = run(spark, ["　 text\t\n", "  Mixed Case ", None], tx.strip_text)
    assert got == ["text", "Mixed Case", None]


@pytest.mark.parametrize("start,stop", [(None, 10), (2, None), (-2, None), (None, -4), (1, -1), (5, 2), (-100, 100)])
def test_slice_text_matches_python(spark, start, stop):
    values = ["", "a", "abcdef", "2020-05-01(中国大陆)", "中文文本很长的一段"]
    got = run(spark, values, lambda c: tx.slice_text(c, start, stop))
    assert got == [v[start:stop] for v in values]


def test_fill_template(spark):
    got = run(spark, ["tt123"], lambda c: tx.fill_template(c, "https://www.imdb.com/title/{string}/"))
    assert got == ["https://www.imdb.com/title/tt123/"]


def test_clean_chain_composes_steps(spark):
    chain = [("replace", [("IMDb:", "")]), ("strip",), ("template", "<{string}>")]
    assert run(spark, [" IMDb: tt9 "], lambda c: tx.clean_chain(c, chain)) == ["<tt9>"]
    assert run(spark, ["x"], lambda c: tx.clean_chain(c, [])) == ["x"]


def test_build_year(spark):
    got = run(spark, ["2005年建/板楼", "未知年建", "２０１０年建", None], tx.build_year)
    assert got == [2005, 0, 2010, 0]


def test_split_floor(spark):
    got = run(spark, ["高楼层 (共18层)", "地下室", None], tx.split_floor)
    assert [(r.total_floors, r.floor_band) if r else None for r in got] == [
        (18.0, "高楼层 "), (None, "地下室"), (None, None)]


def test_parse_date_and_days_listed(spark):
    df = spark.createDataFrame(
        [("2026-3-5",), ("2026-03-05",), ("暂无数据",), (None,), ("2026-03-20",)], "t string"
    )
    out = df.select(tx.days_listed(tx.parse_date("t"), F.lit(dt.date(2026, 3, 16))).alias("d")).collect()
    assert [r.d for r in out] == [11.0, 11.0, 1.0, 1.0, -4.0]


def test_followers_per_day(spark):
    df = spark.createDataFrame([(10, 4.0), (3, 0.0), (5, -5.0)], "f long, d double")
    assert [r.x for r in df.select(tx.followers_per_day("f", "d").alias("x")).collect()] == [2.5, 0.0, -1.0]


def test_url_slug_and_host_label(spark):
    urls = ["https://zq.homes.example.com/resale/abc/", "https://x.example.com/a/b/c", "nourl"]
    assert run(spark, urls, tx.url_slug) == ["abc", "b", None]
    assert run(spark, urls, tx.host_label) == ["zq", "x", None]


def test_latin_name(spark):
    got = run(spark, ["Nirvana in Fire 2", "  琅琊榜 The Gate ", "纯中文", None], tx.latin_name)
    assert got == ["Nirvana in Fire", "The Gate", None, None]


def test_safe_name_removes_listed_characters(spark):
    got = run(spark, ['a: b?c>d<e"f*g/h！i·j—k|l m'], tx.safe_name)
    assert got == ["abcdefghijklm"]


def test_season_number(spark):
    df = spark.createDataFrame(
        [("庆余年 第二季", 1), ("庆余年 第十二季", None), ("某剧 第廿季", 3), ("无季数", 4), (None, 5)],
        "name string, season long",
    )
    got = [r.s for r in df.select(tx.season_number("name", "season").alias("s")).collect()]
    assert got == [2, 12, None, 4, 5]


def test_title_case_runs(spark):
    got = run(spark, ["sci-fi", "ACTION/drama", "剧情 comedy", None, ""], tx.title_case_runs)
    assert got == ["Sci-Fi", "Action/Drama", "剧情 Comedy", None, ""]


def test_number_text_only_strips_trailing_zero(spark):
    got = run(spark, [8.0, 10.05, 7.5, None], tx.number_text, T.DoubleType())
    assert got == ["8", "10.05", "7.5", None]


def test_split_location(spark):
    got = run(spark, ["北京中国大陆", "ab"], tx.split_location)
    assert [(r.country, r.location) for r in got] == [("大陆", "北京"), ("ab", "")]


def test_video_embed_prefers_primary_then_fallback(spark):
    df = spark.createDataFrame(
        [("https://v.example.com/watch?v=abc&list=1", None),
         ("https://v.example.com/watch?v=xyz", None),
         ("https://v.example.com/watch?v=&x=1", "https://v.example.com/watch?v=fb"),
         (None, None)],
        "p string, f string",
    )
    got = [r.e for r in df.select(tx.video_embed("p", "f", "E/").alias("e")).collect()]
    assert got == ["E/abc", "E/xyz", "E/fb", None]


def test_title_links_encode_the_name(spark):
    df = spark.createDataFrame([("琅琊榜 第二季",)], "n string")
    links = tx.title_links(F.col("n"), {"web": "https://search.example.com/?q={q}&x=1"})
    got = df.select(links["web"].alias("u")).first().u
    assert got == "https://search.example.com/?q=%E7%90%85%E7%90%8A%E6%A6%9C+%E7%AC%AC%E4%BA%8C%E5%AD%A3&x=1"
