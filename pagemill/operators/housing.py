"""Housing sale pages: area hierarchy, listing index and typed sale records.

The crawl visits a city page (the district list), district pages (the area
list), result pages per area (listing links, ``下一页`` for more) and one detail
page per listing.  These operators read the stored snapshots of those pages
and build the tables a pricing analyst works with.  Page parsing happens once
per job in ``extract``; the rest are native expressions, joins and
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import text as tx
from pagemill.operators.extract import Attrs, Count, Custom, Texts, extract

NEXT_PAGE = "下一页"  # the "next page" link text on result pages
NAV_ENTRIES = ("client",)  # navigation entries mixed into the area filter links


# ---------------------------------------------------------------- hierarchy


def _second_block_links(doc, base):
    """Hrefs of the links in the second child block of the first ``[data-role]`` element."""
    roles = doc.select("[data-role]")
    if not roles:
        return []
    blocks = roles[0].elements()
    if len(blocks) < 2:
        return []
    return [a.attrs.get("href") for a in blocks[1].select("a")]


def _first_role_links(doc, base):
    roles = doc.select("[data-role]")
    if not roles:
        return []
    return [a.attrs.get("href") for a in roles[0].select("a")]


def area_hierarchy(city_pages: DataFrame, district_pages: DataFrame) -> DataFrame:
    """City, area and district from the area filter links of district pages.

    ``city_pages`` and ``district_pages`` are current snapshots
    (``latest_snapshots``).  An area listed under several districts of a city
    goes to the district listed latest on the city page; when the city page
    does not list any of them, to the greatest district slug.
    Columns: city, area, district, districts_listing.
    """
    links = extract(
        district_pages, {"hrefs": Custom(_second_block_links, T.ArrayType(T.StringType()), [])}, ["url"]
    )
    areas = (
        links.select(
            tx.host_label("url").alias("city"),
            tx.url_slug("url").alias("district"),
            F.explode("hrefs").alias("href"),
        )
        .filter(F.col("href").isNotNull())
        .withColumn("area", tx.url_slug("href"))
        .filter(F.col("area").isNotNull() & ~F.col("area").isin(*NAV_ENTRIES))
        .select("city", "area", "district")
        .distinct()
    )
    order = (
        extract(city_pages, {"hrefs": Custom(_first_role_links, T.ArrayType(T.StringType()), [])}, ["url"])
        .select(tx.host_label("url").alias("city"), F.posexplode("hrefs").alias("pos", "href"))
        .select("city", tx.url_slug("href").alias("district"), "pos")
        .filter(F.col("district").isNotNull())
        .groupBy("city", "district")
        .agg(F.max("pos").alias("city_pos"))
    )
    winner = F.max_by(
        F.col("district"),
        F.struct(F.coalesce(F.col("city_pos"), F.lit(-1)), F.col("district")),
    )
    return (
        areas.join(order, ["city", "district"], "left")
        .groupBy("city", "area")
        .agg(winner.alias("district"), F.count_distinct("district").cast("int").alias("districts_listing"))
    )


# ---------------------------------------------------------------- listing index

_RESULTS_URL = r"/resale/([^/]+)/pg(\d+)"


def results_page_key(url: Column | str) -> dict[str, Column]:
    """City, area and page number of a result-page URL ``…/resale/{area}/pg{n}…/``."""
    u = F.col(url) if isinstance(url, str) else url
    return {
        "city": tx.host_label(u),
        "area": F.nullif(F.regexp_extract(u, _RESULTS_URL, 1), F.lit("")),
        "page_no": F.regexp_extract(u, _RESULTS_URL, 2).try_cast("int"),
    }


def is_results_url(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return u.rlike(_RESULTS_URL)


def listing_id(url: Column | str) -> Column:
    """Numeric id in the last path segment of a listing URL."""
    u = F.col(url) if isinstance(url, str) else url
    last = F.regexp_extract(tx.url_path(u), r"([^/]*)/?$", 1)
    return F.regexp_replace(last, r"[^0-9]+", "").try_cast("bigint")


def listing_index(results_pages: DataFrame, hierarchy: DataFrame | None = None) -> DataFrame:
    """Listing URLs on each area's result pages, up to the area's last page.

    Pages 1..m are kept, m being the lowest page number without a ``下一页``
    link (all pages when every page has one).  A listing shown on several
    pages counts once, at its lowest page.  Columns: url, city, district,
    area, first_page, listing_id.
    """
    key = results_page_key("url")
    pages = extract(
        results_pages.filter(is_results_url("url")),
        {
            "links": Attrs("a.noresultRecommend", "href", resolve=True),
            "anchors": Texts("a"),
        },
        ["url"],
    ).select(
        key["city"].alias("city"),
        key["area"].alias("area"),
        key["page_no"].alias("page_no"),
        F.array_contains("anchors", NEXT_PAGE).alias("has_next"),
        "links",
    )
    w = Window.partitionBy("city", "area")
    last_page = F.min(F.when(~F.col("has_next"), F.col("page_no"))).over(w)
    kept = pages.withColumn("last_page", last_page).filter(
        F.col("last_page").isNull() | (F.col("page_no") <= F.col("last_page"))
    )
    listings = (
        kept.select("city", "area", "page_no", F.explode("links").alias("url"))
        .filter(F.col("url").isNotNull())
        .groupBy("url", "city", "area")
        .agg(F.min("page_no").alias("first_page"))
    )
    if hierarchy is not None:
        listings = listings.join(hierarchy.select("city", "area", "district"), ["city", "area"], "left")
    else:
        listings = listings.withColumn("district", F.lit(None).cast("string"))
    return listings.select(
        "url", "city", "district", "area", "first_page", listing_id("url").alias("listing_id")
    )


def page_frontier(hierarchy: DataFrame, fetched_urls: DataFrame | None = None, max_page: int = 100,
                  token: str = "l2bp0ep400", host_template: str = "https://{city}.homes.example.com") -> DataFrame:
    """Result-page URLs 1..max_page for every area, for an outside fetcher.

    ``fetched_urls`` (column ``url``) marks pages already captured.
    Columns: city, area, page_no, url, already_fetched.
    """
    head, _, tail = host_template.partition("{city}")
    frontier = hierarchy.select(
        "city", "area", F.explode(F.sequence(F.lit(1), F.lit(max_page))).alias("page_no")
    ).withColumn(
        "url",
        F.concat(F.lit(head), F.col("city"), F.lit(tail), F.lit("/resale/"), F.col("area"),
                 F.lit("/pg"), F.col("page_no").cast("string"), F.lit(token + "/")),
    )
    if fetched_urls is None:
        return frontier.withColumn("already_fetched", F.lit(False))
    done = fetched_urls.select("url").distinct().withColumn("already_fetched", F.lit(True))
    return frontier.join(done, "url", "left").select(
        "city", "area", F.col("page_no").cast("int"), "url", F.coalesce("already_fetched", F.lit(False)).alias("already_fetched")
    )


# ---------------------------------------------------------------- sale pages

SALE_FIELDS = {
    "total_text": Texts("span.total"),
    "community_text": Texts("div.communityName a"),
    "subinfo_text": Texts(".subInfo.noHidden"),
    "fav_text": Texts("span#favCount"),
    "cart_text": Texts("span#cartCount"),
    "base_spans": Texts("div.introContent .base span"),
    "base_items": Texts("div.introContent .base li"),
    "tx_spans": Texts("div.introContent .transaction span"),
    "room_cells": Texts("#infoList div.col"),
    "nearby_stations": Count("#mapListContainer li"),
    "station_names": Texts(".itemTitle"),
    "station_distances": Texts(".itemdistance"),
}

# Page labels read into named columns.
ATTRIBUTE_COLUMNS = {
    "layout": "户型结构",
    "decoration": "装修情况",
    "elevator": "配备电梯",
    "usage": "房屋用途",
    "tenure": "房屋年限",
    "ownership": "产权所属",
}
LABEL_BUILT_AREA = "建筑面积"
LABEL_INNER_AREA = "套内面积"
LABEL_FLOOR = "所在楼层"
LABEL_LISTED = "挂牌时间"


def sale_page_fields(sale_snapshots: DataFrame, keep=("url", "crawl_date")) -> DataFrame:
    """Parse sale detail pages once; arrays of raw texts per field."""
    return extract(sale_snapshots, SALE_FIELDS, list(keep))


def _pairs(keys: Column, values: Column) -> Column:
    """Zip two arrays up to the shorter one into an array of (k, v) structs."""
    n = F.least(F.size(keys), F.size(values))
    return F.slice(
        F.arrays_zip(keys.alias("k"), values.alias("v")), F.lit(1), n
    )


def label_value_pairs(labels: Column, items: Column) -> Column:
    """Labels paired with list items by position, up to the shorter list.

    The value is the item's text with the label's text removed.  Returns an
    array of struct(k, v).
    """
    return F.transform(
        _pairs(labels, items),
        lambda p: F.struct(p["k"].alias("k"), F.replace(p["v"], p["k"], F.lit("")).alias("v")),
    )


def alternating_pairs(spans: Column) -> Column:
    """Even elements are labels and odd elements their values; an unpaired last label is dropped.

    Returns an array of struct(k, v).
    """
    labels = F.filter(spans, lambda x, i: i % 2 == 0)
    values = F.filter(spans, lambda x, i: i % 2 == 1)
    return F.transform(_pairs(labels, values), lambda p: F.struct(p["k"].alias("k"), p["v"].alias("v")))


def attributes_to_columns(df: DataFrame, attrs: str, keys: dict[str, str] | list[str]) -> DataFrame:
    """Turn the chosen entries of a label → value map into columns; absent labels are NULL.

    ``keys`` maps column names to labels (or lists labels used as names).
    Other labels stay in the map.
    """
    pairs = keys.items() if isinstance(keys, dict) else [(k, k) for k in keys]
    return df.withColumns({name: F.try_element_at(F.col(attrs), F.lit(label)) for name, label in pairs})


def sale_ratios(df: DataFrame, price: str = "total_price", built: str = "built_area",
                usable: str = "usable_area") -> DataFrame:
    """usable ÷ built area, price ÷ built area and price ÷ usable area.

    All three are NULL when the built area is missing or 0; the last is also
    NULL when the usable area is 0.
    """
    valid_built = F.col(built).isNotNull() & (F.col(built) != 0)
    return df.withColumns({
        "usable_ratio": F.when(valid_built, F.try_divide(F.col(usable), F.col(built))),
        "built_unit_price": F.when(valid_built, F.try_divide(F.col(price), F.col(built))),
        "usable_unit_price": F.when(valid_built & (F.col(usable) != 0), F.try_divide(F.col(price), F.col(usable))),
    })


def attribute_entries(base_spans, base_items, tx_spans) -> Column:
    """Label/value pairs in page order: the base list, then the transaction spans.

    Base labels pair with list items by position (the value is the item text
    without the label); transaction spans alternate label, value, dropping an
    unpaired last label.
    """
    base = label_value_pairs(base_spans, base_items)
    trans = alternating_pairs(tx_spans)
    return F.filter(F.concat(base, trans), lambda e: e["k"].isNotNull())


def last_key_map(entries: Column) -> Column:
    """Map of (k, v) entries in which a later entry wins over an earlier one with the same key.

    Pass a plain column reference: the array is read several times.  Keys are only looked for among the others if
    some of them are equal, which is rare.
    """
    rev = F.reverse(entries)
    keys = entries["k"]
    last = F.filter(rev, lambda x, i: F.array_position(F.reverse(keys), x["k"]) == i + 1)
    return F.map_from_entries(F.when(F.size(F.array_distinct(keys)) == F.size(keys), rev).otherwise(last))


def with_attribute_map(df: DataFrame, name: str = "attrs") -> DataFrame:
    """Add the label → value map of a parsed sale page.

    Transaction pairs override base pairs with the same label; within a list
    the later pair wins.  The pairs are materialised in their own projection
    so the map expression reads them once.
    """
    staged = df.withColumn(
        "_entries", attribute_entries(F.col("base_spans"), F.col("base_items"), F.col("tx_spans"))
    )
    return staged.withColumn(name, last_key_map(F.col("_entries"))).drop("_entries")


def sum_extracted(cells: Column) -> Column:
    """Sum of the numbers in all cells (digits and dots joined); bad cells add 0.

    Most cells have no digits.  They are left out first, as a failed cast takes far longer than a good one.
    """
    nums = F.filter(F.transform(cells, tx.digits_and_dots), lambda c: c != "")
    return F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.try_cast("double"), F.lit(0.0)))


def _first(arr: str) -> Column:
    return F.get(F.col(arr), 0)


def _count_text(c: Column, default=0) -> Column:
    v = tx.strip_text(tx.ascii_digits(c)).try_cast("bigint")
    return v if default is None else F.coalesce(v, F.lit(default).cast("bigint"))


# Values a sale record takes when the page does not give one, as the listing
# spreadsheet kept them; any of them can be set to None (a missing value).
SALE_DEFAULTS = {
    "total_price": 0.0,
    "build_year": 0,
    "followers": 0,
    "viewings": 0,
    "days_listed": 1.0,
    "station_distance_m": 99999.0,
}


def total_price(missing: float | None = SALE_DEFAULTS["total_price"]) -> Column:
    """The price on a sale page (``total_text``), or ``missing`` where it is no number."""
    price = tx.strip_text(tx.ascii_digits(_first("total_text"))).try_cast("double")
    return price if missing is None else F.coalesce(price, F.lit(float(missing)))


def nearest_station_cols(missing: float | None = 99999.0) -> dict[str, Column]:
    """The first listed nearby station and its distance in metres (not the minimum).

    ``missing`` is the distance when there is no station or it does not
    parse (None: a missing value).
    """
    dist = tx.parse_with_unit(_first("station_distances"), "米")
    return {
        "nearby_stations": F.col("nearby_stations").cast("bigint"),
        "station": _first("station_names"),
        "station_distance_m": dist if missing is None else F.coalesce(dist, F.lit(float(missing))),
    }


def sale_records(fields: DataFrame, missing_distance: float | None = None,
                 defaults: dict | None = None) -> DataFrame:
    """Typed sale record per parsed page (see ``sale_page_fields``).

    ``as_of`` is the crawl date.  Defaults follow the listing spreadsheet
    (``SALE_DEFAULTS``: price 0, build year 0, counts 0, days listed 1,
    station distance 99999; usable area is 0 when no room cell parses);
    ``defaults`` overrides any of them, and None makes it a missing value.
    ``missing_distance`` is a shorthand for the distance default.  The
    base values are computed in one projection and the ratios in the next,
    so a value used by several columns (areas, price, days) is computed once
    per row.
    """
    d = dict(SALE_DEFAULTS, **(defaults or {}))
    if missing_distance is not None:
        d["station_distance_m"] = missing_distance
    with_attrs = with_attribute_map(fields)
    a = F.col("attrs")
    floor = F.try_element_at(a, F.lit(LABEL_FLOOR))
    st = nearest_station_cols(d["station_distance_m"])
    base = {
        "listing_id": listing_id("url"),
        "total_price": total_price(d["total_price"]),
        "usable_area": sum_extracted(F.col("room_cells")),
        "built_area": tx.parse_with_unit(tx.ascii_digits(F.try_element_at(a, F.lit(LABEL_BUILT_AREA))), "㎡"),
        "inner_area": tx.parse_with_unit(tx.ascii_digits(F.try_element_at(a, F.lit(LABEL_INNER_AREA))), "㎡"),
        "community": _first("community_text"),
        "build_year": tx.build_year(tx.strip_text(_first("subinfo_text")), d["build_year"]),
        "followers": _count_text(_first("fav_text"), d["followers"]),
        "viewings": _count_text(_first("cart_text"), d["viewings"]),
        "listed_on": tx.parse_date(F.try_element_at(a, F.lit(LABEL_LISTED))),
        **st,
        "total_floors": F.when(floor.isNotNull(), tx.extract_number(floor, "double", None)),
        "floor_band": F.substring(floor, 1, 4),
    }
    for name, label in ATTRIBUTE_COLUMNS.items():
        base[name] = F.try_element_at(a, F.lit(label))
    keep = [c for c in fields.columns if c not in SALE_FIELDS]
    staged = with_attrs.select(*keep, "attrs", *[v.alias(k) for k, v in base.items()])
    days = tx.days_listed(F.col("listed_on"), F.col("crawl_date"), d["days_listed"])
    staged = staged.withColumn("days_listed", days)
    staged = staged.withColumn("followers_per_day", tx.followers_per_day(F.col("followers"), F.col("days_listed")))
    order = ["listing_id", "total_price", "usable_area", "built_area", "inner_area", "community", "build_year",
             "followers", "viewings", "listed_on", "days_listed", "followers_per_day", *st,
             "total_floors", "floor_band", "usable_ratio", "built_unit_price", "usable_unit_price",
             *ATTRIBUTE_COLUMNS]
    return sale_ratios(staged).select(*keep, "attrs", *order)


SALE_DETAIL_COLUMNS = [
    "url", "crawl_date", "listing_id", "total_price", "usable_area", "built_area", "inner_area",
    "community", "build_year", "followers", "viewings", "listed_on", "days_listed",
    "followers_per_day", "nearby_stations", "station", "station_distance_m", "total_floors",
    "floor_band", "usable_ratio", "built_unit_price", "usable_unit_price",
]
SALE_ATTRIBUTE_COLUMNS = ["url", "crawl_date", "attrs", *ATTRIBUTE_COLUMNS]


# ---------------------------------------------------------------- harvest


def sale_harvest(
    index: DataFrame,
    results_rounds: DataFrame,
    detail_rounds: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """One row per (crawl_date, listing url) with the round's detail columns.

    ``index``: listing_index; ``results_rounds``: (city, area, crawl_date)
    where the area's result pages were crawled; ``detail_rounds``: (url,
    crawl_date) where the detail page was fetched; ``records``: sale records
    of the rounds with a snapshot.  A listing gets a row for every round in
    which its area was crawled or its page fetched; ``progress`` is 1 with a
    snapshot, else NULL (pending) with empty detail columns.
    """
    idx = index.groupBy("url").agg(
        F.min_by(F.struct("city", "district", "area"), F.struct("city", "area")).alias("i")
    ).select("url", "i.district", "i.area", F.col("i.city").alias("index_city"))
    by_area = index.select("url", "city", "area").join(results_rounds, ["city", "area"]).select("url", "crawl_date")
    rounds = by_area.unionByName(detail_rounds.select("url", "crawl_date")).distinct()
    rec = records.withColumn("progress", F.lit(1))
    return (
        rounds.join(idx, "url", "left")
        .join(rec, ["url", "crawl_date"], "left")
        .select(
            "crawl_date", "url", F.coalesce("listing_id", listing_id("url")).alias("listing_id"),
            tx.host_label("url").alias("city"), "district", "area", "progress",
            "total_price", "community", "built_area", "usable_area", "build_year", "followers",
            "days_listed", "station", "station_distance_m", "built_unit_price", "usable_unit_price",
            *[c for c in rec.columns if c in ("layout", "decoration", "elevator", "usage", "tenure",
                                               "ownership", "floor_band", "total_floors")],
        )
    )


SALE_HARVEST_COLUMNS = [
    "crawl_date", "url", "listing_id", "city", "district", "area", "progress", "total_price",
    "community", "built_area", "usable_area", "build_year", "followers", "days_listed", "station",
    "station_distance_m", "built_unit_price", "usable_unit_price",
]


def harvest_counts(harvest: DataFrame) -> DataFrame:
    """Per round: listings, detailed (progress 1) and pending rows."""
    return harvest.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("indexed"),
        F.count("progress").alias("detailed"),
        F.count(F.when(F.col("progress").isNull(), 1)).alias("pending"),
    )
