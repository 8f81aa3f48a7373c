"""The lenient page reader and the extraction pass over Arrow batches."""

from __future__ import annotations

import time

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.functions import html, html_columns
from pagemill.functions.html import parse, select_all
from pagemill.functions.html_columns import select_texts
from pagemill.operators.extract import Attrs, Count, Custom, Texts, extract, in_parts

BROKEN = (
    '<html><head><script>var s = "</p><li>";</script><style>p{}</style></head><body>'
    '<div class="a b" id="top"><p>one<p>two <span class="x">３</span></div>'
    '<ul data-role="f"><li>first<li>second &amp; third</ul>'
    "<a href='/rel/path/'>rel</a><a>no href</a><a href=\"http://other.example.com/x\">abs</a>"
    "<div class=base><span>L</span><ul><li><span>L</span>V</li></ul></div>"
)


def test_unclosed_and_script_content():
    doc = parse(BROKEN)
    assert [p.text for p in doc.select("p")] == ["one", "two ３"]
    assert doc.select_first("#top").text == "onetwo ３"
    assert [li.text for li in doc.select("ul[data-role=f] > li")] == ["first", "second & third"]
    assert "var s" not in doc.text and "</p>" not in doc.text


def test_selectors():
    doc = parse(BROKEN)
    assert [e.text for e in doc.select("div.a.b span.x")] == ["３"]
    assert [e.text for e in doc.select(".base > span")] == ["L"]
    assert [e.text for e in doc.select(".base span")] == ["L", "L"]
    assert [e.attrs.get("href") for e in doc.select("a")] == ["/rel/path/", None, "http://other.example.com/x"]
    assert len(doc.select("[data-role]")) == 1
    assert doc.select("table td") == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(list("<>/=\"' abcp!-&;xyz第季") + ["<p>", "</div>", "<script>", "<a href="]),
                max_size=80).map("".join))
def test_parse_never_fails(markup):
    doc = parse(markup)
    doc.select("a")
    doc.select("div p > a")
    assert isinstance(doc.text, str)


def test_extract_round_trip(spark):
    # Made-up pages for the test: one normal, one broken, one missing.
    rows = [
        ("https://h.example.com/p/1/", '<div class="t">A</div><div class="t">B</div><a href="../q/">q</a>'),
        ("https://h.example.com/p/2/", '<div class="t">C<p>unclosed<a href="/z">z'),
        ("https://h.example.com/p/3/", None),
    ]
    df = spark.createDataFrame(rows, "url string, html string")
    out = extract(
        df,
        {
            "t": Texts("div.t"),
            "links": Attrs("a", "href", resolve=True),
            "n": Count("p"),
            "first": Custom(lambda d, base: d.select("div.t")[0].text, spark_type=Texts("x").spark_type.elementType,
                            default="none"),
        },
        ["url"],
    ).orderBy("url").collect()
    assert out[0].t == ["A", "B"] and out[0].links == ["https://h.example.com/p/q/"] and out[0].n == 0
    assert out[1].t == ["Cunclosedz"] and out[1].links == ["https://h.example.com/z"] and out[1].n == 1
    assert out[0].first == "A"
    assert out[2].t is None and out[2].links is None


ONE_PASS_SELECTORS = ["a", "p", "div p > a", ".a", "span.a", "#q", "[href]", "div span", "li", "ul > li",
                      "title", "img", "div.a > div.a", "div .a a", "* > p", "ul li li", "p a"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(list("<>/=\"' abp&;xy") + [
    "<p>", "</p>", "<li>", "</li>", "<ul>", "</ul>", "<div class='a'>", "</div>", "<script>", "</script>",
    "<a href=x>", "</a>", "<br/>", "<td>", "<!--", "-->", "&amp;", "<span class=a>", "</span>", "<title>",
    "</title>", "<img src=y>", "<table>", "<b id=q>"]), max_size=60).map("".join))
def test_one_pass_selection_equals_tree(markup):
    doc = parse(markup)
    want = [[(e.attrs, e.text) for e in doc.select(s)] for s in ONE_PASS_SELECTORS]
    assert select_all(markup, ONE_PASS_SELECTORS) == want


MARKUP = st.lists(st.sampled_from([
    "<p>", "</p>", "<li>", "</li>", "<ul>", "</ul>", "<div class='a'>", "</div>", "<script>", "</script>", "</script >",
    "<a href=x>", "</a>", "<br/>", "<td>", "<!-- x -->", "<!-->", "<!doctype x>", "&amp;", "&am", "p;", "<span class=a>",
    "</span>", "<title>", "</title>", "</title x>", "<img src=y class=a>", "<table>", "<b id=q>", "é", "x", " ", ">", "<", "'"]), max_size=40).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | MARKUP, max_size=6))
def test_pages_read_together_equal_pages_read_alone(pages):
    read = [None if page is None else [[text for _, text in found] for found in select_all(page, ONE_PASS_SELECTORS)] for page in pages]
    column = pa.array(["<p>before", *pages, "after"], pa.string()).slice(1, len(pages))
    found = select_texts(column, ONE_PASS_SELECTORS)
    assert [texts.to_pylist() for texts in found] == [[page and page[k] for page in read] for k in range(len(ONE_PASS_SELECTORS))]


def test_plain_pages_are_not_read_one_by_one(monkeypatch):
    monkeypatch.setattr(html_columns, "select_all", None)  # calling it fails
    pages = [f"<script>'<p>'</script><ul><li class=a><b>{n}</b> &lt;<li><b>x</b></ul><!-- {n} --><i>y" for n in range(9)]
    assert select_texts(pa.array(pages), ["li", "i"])[0].to_pylist() == [[f"{n} <", "x"] for n in range(9)]


def test_one_pass_on_broken_page():
    doc = parse(BROKEN)
    sels = ["p", "div.a.b span.x", ".base span", "a", "ul[data-role=f] > li", "[data-role]"]
    assert select_all(BROKEN, sels) == [[(e.attrs, e.text) for e in doc.select(s)] for s in sels]


def test_tags_without_an_end_take_linear_time():
    cases = ["<a " + "x" * 100_000, "<a " * 20_000, "<a '" * 20_001 + '"', "<a b='" * 20_000 + ">" + "<a \"" * 20_001, "<!" * 50_000, "<!-- " * 50_000, "<p " * 20_000 + "'>"]
    for markup in cases:
        began = time.perf_counter()
        parse("<b>1</b>" + markup)
        assert [text for _, text in select_all("<b>1</b>" + markup, ["b"])[0]] == ["1"]
        assert time.perf_counter() - began < 2


def test_tags_around_one_without_an_end_are_read():
    markup = "<i>1</i><a href='x><i>2</i>\"<i>3</i>"
    assert [e.text for e in parse(markup).select("i")] == ["1", "2", "3"]
    assert [text for _, text in select_all(markup, ["i"])[0]] == ["1", "2", "3"]
    assert parse("<i>1</i> a < b <i").text == "1 a < b <i"


def test_equal_tags_are_worked_out_once():
    selection = html._Selection(["li b"])
    page = "<ul><li class=a><b>1</b><li class=a><b>2</b></ul>"
    assert [text for _, text in selection.read(html._pieces(page))[0]] == ["1", "2"]
    selection.tag = None  # calling it fails
    assert [text for _, text in selection.read(html._pieces(page * 2))[0]] == ["1", "2"] * 2


def test_tags_in_known_places_take_one_lookup():
    selection = html._Selection(["li b"])
    page = "<ul><li class=a><b>1</b><li class=a><b>2</b></ul>"
    assert [text for _, text in selection.read_known(html._pieces(page))[0]] == ["1", "2"]
    selection.move = None  # calling it fails
    assert [text for _, text in selection.read_known(html._pieces(page * 2))[0]] == ["1", "2"] * 2


def test_deeply_nested_pages_keep_no_places():
    markup = "<b>" * 300 + "x" + "</b>" * 300 + "<i>y</i>"
    assert html._Selection(["i"]).read_known(html._pieces(markup)) is None
    assert [[text for _, text in found] for found in select_all(markup, ["i", "b"])] == [["y"], ["x"] * 300]


def test_pages_are_held_in_small_parts():
    """A large batch, as tasks with many pages get it, must not be held as texts and trees all at once."""
    batch = pa.RecordBatch.from_pydict({"n": list(range(1201))})
    parts = list(in_parts([batch]))
    assert [p.num_rows for p in parts] == [500, 500, 201]
    assert [n for p in parts for n in p["n"].to_pylist()] == list(range(1201))
