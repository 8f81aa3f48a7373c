"""Page-reading jobs against brute-force Python versions over the stored pages.

The brute-force versions read the current snapshots with DuckDB and pull
fields out of the markup with regular expressions written for these pages,
following each job's rules directly.  They share no code with the jobs.
"""

from __future__ import annotations

import html as htmllib
import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import duckdb
import pytest

from pagemill.plans import housing, rental, titles

WHICH = ["sf0.001", "odd"]


def snapshots(root: str, kind: str, latest: bool = True):
    part = "PARTITION BY url" if latest else "PARTITION BY url, crawl_date"
    return duckdb.sql(f"""
        SELECT url, crawl_date, fetched_at, fetch_id, html FROM (
            SELECT *, row_number() OVER ({part} ORDER BY crawl_date DESC, attempt, fetch_id) AS rn
            FROM read_parquet('{os.path.join(root, "fetch_log.parquet")}')
            WHERE page_kind = '{kind}' AND ok AND html IS NOT NULL AND attempt BETWEEN 1 AND 10)
        WHERE rn = 1""").fetchall()


def host_label(url: str) -> str:
    return re.match(r"^[a-z]+://([^/.]+)", url).group(1)


def slug(href: str):
    parts = href.split("/")
    return parts[-2] if len(parts) >= 2 else None


def diff(got: dict, want: dict):
    return [(k, got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)][:5]


@pytest.fixture(params=WHICH)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_listing_index(spark, root):
    pages = {}
    for url, *_, html in snapshots(root, "results"):
        m = re.search(r"/resale/([^/]+)/pg(\d+)", url)
        if not m:
            continue
        key = (host_label(url), m.group(1))
        links = [urljoin(url, h) for h in re.findall(r'<a class="[^"]*\bnoresultRecommend\b[^"]*" href="([^"]*)"', html)]
        has_next = re.search(r"<a[^>]*>下一页</a>", html) is not None
        pages.setdefault(key, []).append((int(m.group(2)), has_next, links))
    want = {}
    for (city, area), ps in pages.items():
        ends = [p for p, nxt, _ in ps if not nxt]
        last = min(ends) if ends else None
        for p, _, links in ps:
            if last is None or p <= last:
                for u in links:
                    k = (u, city, area)
                    want[k] = min(want.get(k, p), p)
    got = {(r.url, r.city, r.area): r.first_page for r in housing.listing_index(spark, root).collect()}
    assert diff(got, want) == []


def test_area_hierarchy(spark, root):
    city_order = {}
    for url, *_, html in snapshots(root, "city"):
        m = re.search(r"<div data-role=[^>]*>(.*)", html, re.S)
        for i, h in enumerate(re.findall(r'<a href="([^"]*)"', m.group(1)) if m else []):
            city_order[(host_label(url), slug(h))] = i
    cand = {}
    for url, *_, html in snapshots(root, "district"):
        m = re.search(r"<div data-role=[^>]*><div>.*?</div><div>(.*?)</div>", html, re.S)
        for h in re.findall(r'<a href="([^"]*)"', m.group(1)) if m else []:
            a = slug(h)
            if a is not None and a != "client":
                cand.setdefault((host_label(url), a), set()).add(slug(url))
    want = {k: (max(ds, key=lambda d: (city_order.get((k[0], d), -1), d)), len(ds)) for k, ds in cand.items()}
    got = {(r.city, r.area): (r.district, r.districts_listing) for r in housing.area_hierarchy(spark, root).collect()}
    assert diff(got, want) == []


def test_station_index_and_rental_cards(spark, root):
    best = {}
    for url, cd, fa, fid, html in snapshots(root, "line"):
        names = re.findall(r'<li class="strong"><a[^>]*>([^<]*)</a>', html)
        lists = re.findall(r'<ul data-target="station">(.*?)</ul>', html, re.S)
        if len(lists) < 2:
            continue
        for href, text in re.findall(r'<a href="([^"]*)">([^<]*)</a>', lists[1]):
            u = urljoin(url, href)
            if text != "不限" and (u not in best or (cd, fa, fid) > best[u][0]):
                best[u] = ((cd, fa, fid), (text, names[2] if len(names) > 2 else None))
    got = {r.url: (r.station, r.line) for r in rental.station_index(spark, root).collect()}
    assert diff(got, {u: v[1] for u, v in best.items()}) == []

    want = {}
    for url, cd, _, _, html in snapshots(root, "station", latest=False):
        links = re.findall(r'<a class="content__list--item--aside" href="([^"]*)"', html)
        prices = [re.sub(r"<[^>]*>", "", p) for p in re.findall(r'<span class="content__list--item-price">(.*?)</span>', html)]
        des = [re.sub(r"<[^>]*>", "", d) for d in re.findall(r'<p class="content__list--item--des">(.*?)</p>', html)]
        for pos, (link, price, text) in enumerate(zip(links, prices, des)):
            digits = re.sub(r"[^0-9]", "", price)
            parts = text.split("/")
            size = re.sub(r"[^0-9.]", "", parts[1].replace("㎡", "")) if len(parts) > 1 else ""
            try:
                size_v = float(size) if size else None
            except ValueError:
                size_v = None
            want[(url, cd, pos)] = (urljoin(url, link), int(digits) if digits else None, size_v)
    got = {(r.page_url, r.crawl_date, r.pos): (r.url, r.price, r.size) for r in rental.rental_cards(spark, root).collect()}
    assert diff(got, want) == []


def test_search_matches_and_provider_links(spark, root):
    rules = duckdb.sql(f"SELECT site, needle FROM read_parquet('{os.path.join(root, 'link_rules.parquet')}')").fetchall()
    want = {}
    for url, *_, html in snapshots(root, "search"):
        m = re.search(r"[?&]t=(\d+)(?:&|$)", url)
        tid = int(m.group(1)) if m else None
        for pos, href in enumerate(re.findall(r'<a href="([^"]*)"><h3>', html)):
            for site, needle in rules:
                if needle in href:
                    want[(tid, site)] = (href, pos)
    got = {(r.title_id, r.site): (r.href, r.pos) for r in titles.search_link_matches(spark, root).collect()}
    assert diff(got, want) == []

    redirects = {}
    for u, f, ra, rid in duckdb.sql(f"SELECT url, final_url, resolved_at, redirect_id FROM read_parquet("
                                    f"'{os.path.join(root, 'redirect_log.parquet')}') WHERE final_url IS NOT NULL").fetchall():
        if u not in redirects or (ra, rid) > redirects[u][0]:
            redirects[u] = ((ra, rid), f)
    keywords = [("腾讯", "Tencent"), ("爱奇艺", "iQiyi"), ("芒果", "MangoTV"), ("优酷", "Youku"), ("哔哩哔哩", "Bilibili")]
    want = {}
    for url, *_, html in snapshots(root, "title"):
        seen = {}
        for text, href in re.findall(r'<a class="playBtn"[^>]*>([^<]*)</a><div id="tv-play-source"><a href="([^"]*)">', html):
            prov = next((p for k, p in keywords if k in htmllib.unescape(text)), "Other")
            seen[prov] = seen.get(prov, 0) + 1
            want[(url, prov)] = (redirects[href][1] if href in redirects else href, seen[prov])
    got = {(r.url, r.provider): (r.link, r.buttons) for r in titles.provider_links(spark, root).collect()}
    assert diff(got, want) == []


def test_sale_and_title_fields(spark, root):
    full = str.maketrans("０１２３４５６７８９．", "0123456789.")

    def num(text, kind=float, default=None):
        try:
            return kind(text.translate(full).strip())
        except (ValueError, AttributeError):
            return default

    want = {}
    for url, cd, _, _, html in snapshots(root, "sale", latest=False):
        def one(pattern):
            m = re.search(pattern, html, re.S)
            return m.group(1) if m else None

        cells = re.findall(r'<div class="col">([^<]*)<', html)
        usable = sum(num(re.sub(r"[^0-9.]", "", c.translate(full)), float, 0.0) or 0.0 for c in cells)
        built = one(r'<span class="label">建筑面积</span>([^<]*)<')
        want[(url, cd)] = (
            num(one(r'<span class="total">([^<]*)</span>'), float, 0.0),
            one(r'<div class="communityName">.*?<a [^>]*>([^<]*)</a>'),
            num(one(r'<span id="favCount">([^<]*)<'), int, 0),
            num(built.replace("㎡", "")) if built is not None else None,
            one(r'<span class="itemTitle">([^<]*)<'),
            round(usable, 6),
        )
    got = {(r.url, r.crawl_date): (r.total_price, r.community, r.followers, r.built_area, r.station, round(r.usable_area, 6))
           for r in housing.sale_details(spark, root).collect()}
    assert diff(got, want) == []

    want = {}
    for url, *_, html in snapshots(root, "title"):
        def one(pattern):
            m = re.search(pattern, html)
            return m.group(1) if m else None

        def digits(text):
            d = re.sub(r"[^0-9]", "", text) if text is not None else ""
            return int(d) if d else None

        rating = re.sub(r"[^0-9.]", "", one(r'<strong class="ll rating_num">([^<]*)<') or "")
        want[url] = (one(r"<h1><span[^>]*>([^<]*)</span>"), one(r'<span property="v:genre">([^<]*)<'),
                     digits(one(r'<span class="year">([^<]*)<')), digits(one(r'<span property="v:votes">([^<]*)<')),
                     float(rating) if rating else 0.0)
    got = {r.url: (r.cn_name, r.genre, r.year, r.votings, r.rating) for r in titles.title_details(spark, root).collect()}
    assert diff(got, want) == []


class _Tree(HTMLParser):
    """A second, independent page tree from the standard library parser."""

    VOID = {"br", "img", "hr", "meta", "link", "input"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": "#", "parent": None, "children": []}
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = {"tag": tag, "parent": self.cur, "children": []}
        self.cur["children"].append(node)
        if tag not in self.VOID:
            self.cur = node

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node["tag"] != tag:
            node = node["parent"]
        if node is not None and node["parent"] is not None:
            self.cur = node["parent"]

    def handle_data(self, data):
        self.cur["children"].append(data)


def _text(node):
    return "".join(c if isinstance(c, str) else ("" if c["tag"] in ("script", "style") else _text(c))
                   for c in node["children"])


def _spans(node):
    for c in node["children"]:
        if not isinstance(c, str):
            if c["tag"] == "span":
                yield c
            yield from _spans(c)


def test_text_after_label(spark, root):
    labels = ["又名:", "季数:", "集数:", "IMDb:"]
    want = {}
    for url, *_, html in snapshots(root, "title"):
        tree = _Tree()
        tree.feed(html)
        tree.close()
        for label in labels:
            for span in _spans(tree.root):
                if _text(span) != label:
                    continue
                rest = _text(span["parent"]).split(label, 1)[1]
                cut = rest.find(label) if label in rest else len(rest)
                siblings = span["parent"]["children"]
                after = siblings[siblings.index(span) + 1:]
                nxt = next((c for c in after if not isinstance(c, str) and c["tag"] == "span"), None)
                if nxt is not None and _text(nxt) and 0 <= rest.find(_text(nxt)) < cut:
                    cut = rest.find(_text(nxt))
                want[(url, label)] = rest[:cut]
                break
    got = {(r.url, r.label): r.value for r in titles.text_after_label(spark, root).collect()}
    assert diff(got, want) == []
