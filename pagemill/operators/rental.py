"""Rental pages: metro stations per line and rental cards per station.

Line pages list the line name among highlighted links and the stations in a
second station list; station pages list rental cards (link, price,
description).  Cards pair by position, up to the shortest list, and a card
with a bad description keeps its price with a missing size instead of
dropping the rest of the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import text as tx
from pagemill.operators.extract import Custom, Texts, extract, safe_urljoin
from pagemill.operators.tables import last_row_wins

ANY_STATION = "不限"  # the "any station" filter entry
LINK_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())]))


def _station_links(doc, base):
    lists = doc.select("ul[data-target=station]")
    if len(lists) < 2:
        return []
    out = []
    for a in lists[1].select("a"):
        href = a.attrs.get("href")
        out.append((a.text, safe_urljoin(base, href) if href is not None and base else href))
    return out


def station_index(line_pages: DataFrame) -> DataFrame:
    """Stations per line, keyed by station page URL.

    ``line_pages``: current snapshots of line pages with ``fetched_at`` and
    ``chosen_fetch_id``.  The line name is the third link of the highlighted
    list items; stations are the second station list without ``不限``.  A
    station listed by several line pages takes the latest page.
    Columns: url, station, line, city, line_page.
    """
    pages = extract(
        line_pages,
        {"line_links": Texts("li.strong a"), "stations": Custom(_station_links, LINK_TYPE, [])},
        ["url", "crawl_date", "fetched_at", "chosen_fetch_id"],
    )
    rows = pages.select(
        F.col("url").alias("line_page"),
        "crawl_date", "fetched_at", "chosen_fetch_id",
        F.get("line_links", 2).alias("line"),
        F.explode("stations").alias("s"),
    ).select(
        F.col("s.href").alias("url"), F.col("s.text").alias("station"), "line",
        tx.host_label("line_page").alias("city"), "line_page", "crawl_date", "fetched_at", "chosen_fetch_id",
    ).filter(F.col("url").isNotNull() & (F.col("station") != ANY_STATION))
    return last_row_wins(rows, "url", ["crawl_date", "fetched_at", "chosen_fetch_id"]).select(
        "url", "station", "line", "city", "line_page"
    )


def _cards(doc, base):
    lists = doc.select(".content__list")
    if not lists:
        return []
    root = lists[0]
    links = [a.attrs.get("href") for a in root.select(".content__list--item--aside")]
    prices = [e.text for e in root.select("span.content__list--item-price")]
    descs = [e.text for e in root.select("p.content__list--item--des")]
    out = []
    for href, price, desc in zip(links, prices, descs):
        if href is not None and base:
            href = safe_urljoin(base, href)
        out.append((href, price, desc))
    return out


CARD_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("desc_text", T.StringType()),
    ])
)


def rental_cards(station_pages: DataFrame) -> DataFrame:
    """One row per card of each station page snapshot, in page order.

    ``station_pages`` carries url, crawl_date, fetched_at, chosen_fetch_id and
    html.  price: all digits of the price text; size: the second ``/``
    segment of the description without ``㎡``, digits and dots joined, NULL
    when absent or unparsable.  Columns: page_url, crawl_date, fetched_at,
    chosen_fetch_id, pos, url, price, size.
    """
    pages = extract(
        station_pages,
        {"cards": Custom(_cards, CARD_TYPE, [])},
        ["url", "crawl_date", "fetched_at", "chosen_fetch_id"],
    )
    seg = tx.second_segment(F.col("c.desc_text"), "/")
    size = tx.digits_and_dots(F.replace(seg, F.lit("㎡"), F.lit(""))).try_cast("double")
    return pages.select(
        F.col("url").alias("page_url"), "crawl_date", "fetched_at", "chosen_fetch_id",
        F.posexplode("cards").alias("pos", "c"),
    ).select(
        "page_url", "crawl_date", "fetched_at", "chosen_fetch_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.href").alias("url"),
        tx.only_digits(F.col("c.price_text")).try_cast("bigint").alias("price"),
        size.alias("size"),
    )


def rent_per_area(price, size):
    """Rent divided by size; NULL when size is missing or 0."""
    p = F.col(price) if isinstance(price, str) else price
    s = F.col(size) if isinstance(size, str) else size
    return F.when(s != 0, F.try_divide(p.cast("double"), s))
