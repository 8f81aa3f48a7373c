"""Housing sale jobs over a folder of stored tables.

Each job takes ``(spark, root)`` where ``root`` holds ``fetch_log`` and the
other tables, and returns a lazy DataFrame.  Jobs only filter the fetch log
by page kind before parsing, so the Parquet scan skips everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators import analytics as an
from pagemill.operators import housing as hs
from pagemill.operators import tables as tb
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.archive import fetch_lines
from pagemill.sources.snapshots import FETCH, latest_snapshots, read_snapshots, usable
from pagemill.sources.tables import fetch_log

SALE_DIMENSIONS = [
    "station", "floor_band", "layout", "decoration", "elevator", "usage", "tenure",
    "ownership", "community", "build_year", "total_floors",
]
PRICE_COLUMNS = [*SALE_DIMENSIONS, "built_unit_price", "usable_unit_price"]


def _latest(spark, root, kind):
    return latest_snapshots(fetch_log(spark, root, [kind]))


def area_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """City, district and area from the district pages' area filter links."""
    return hs.area_hierarchy(_latest(spark, root, "city"), _latest(spark, root, "district")).select(
        "city", "area", "district", "districts_listing"
    )


def listing_index(spark: SparkSession, root: str) -> DataFrame:
    """Listing URLs per area, up to each area's last result page."""
    return hs.listing_index(_latest(spark, root, "results"), area_hierarchy(spark, root))


def sale_records(log: DataFrame, columns: list[str] | None = None, latest: bool = False, max_attempts: int = 10) -> DataFrame:
    """Typed sale record of every snapshot in ``log``, or of each url's latest one.

    ``columns`` are those besides ``url`` and ``crawl_date``, by default all with the attribute map.  Name the ones
    needed: the others aren't worked out then.
    """
    def read(pages: DataFrame) -> DataFrame:
        records = hs.sale_records(hs.sale_page_fields(pages, FETCH))
        return records if columns is None else records.select(*FETCH, *(c for c in columns if c not in FETCH))

    return read_snapshots(log, read, latest, max_attempts)


def sale_records_all_rounds(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Typed sale record of every (url, crawl_date) snapshot; see ``sale_records`` for ``columns``."""
    return sale_records(fetch_log(spark, root, ["sale"]), columns)


def sale_fields(spark: SparkSession, root: str, names: tuple[str, ...]) -> DataFrame:
    """Some raw fields of every sale snapshot; nothing else is read from the pages."""
    fields = {k: hs.SALE_FIELDS[k] for k in names}
    return read_snapshots(fetch_log(spark, root, ["sale"]), lambda pages: hs.extract(pages, fields, FETCH))


def sale_details(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale record of every sale snapshot (url, crawl_date)."""
    return sale_records_all_rounds(spark, root, hs.SALE_DETAIL_COLUMNS).select(*hs.SALE_DETAIL_COLUMNS)


def total_prices(spark: SparkSession, root: str) -> DataFrame:
    """``url``, ``crawl_date`` and ``total_price`` of every sale snapshot; nothing else is read from the pages."""
    fields = sale_fields(spark, root, ("total_text",))
    return fields.select("url", "crawl_date", hs.total_price().alias("total_price"))


def sale_attributes(spark: SparkSession, root: str) -> DataFrame:
    """All label/value attributes of each sale snapshot as one map, plus named columns."""
    fields = sale_fields(spark, root, ("base_spans", "base_items", "tx_spans"))
    out = hs.with_attribute_map(fields).select("url", "crawl_date", "attrs")
    return out.select(
        "url", "crawl_date", "attrs",
        *[F.try_element_at("attrs", F.lit(label)).alias(name) for name, label in hs.ATTRIBUTE_COLUMNS.items()],
    )


NO_DATA = "暂无数据"  # "no data yet", shown in place of a value


def sale_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl round, how many sale pages fill each field, to notice a changed page layout.

    Fields are all labels found on pages and six typed ones, whose defaults count as not filled.
    """
    ensure_checkpoint_dir(spark)
    typed = {"total_price": "total_price != 0", "usable_area": "usable_area != 0", "build_year": "build_year != 0",
             "community": "community is not null", "listed_on": "listed_on is not null", "station": "station is not null"}
    value = lambda v: F.coalesce(tx.strip_text(v), F.lit(""))
    labels = F.transform(F.map_entries("attrs"), lambda e: F.struct(
        e["key"].alias("field"), ((value(e["value"]) != "") & (value(e["value"]) != NO_DATA)).alias("filled")))
    fields = F.array(*(F.struct(F.lit(name).alias("field"), F.coalesce(F.expr(test), F.lit(False)).alias("filled")) for name, test in typed.items()))
    pages = sale_records_all_rounds(spark, root, ["attrs", *typed]).select("crawl_date", F.concat(labels, fields).alias("fields")).checkpoint()
    return an.fill_rates(pages, F.col("fields"), "crawl_date")


def nearest_station(spark: SparkSession, root: str, missing: float = 99999.0) -> DataFrame:
    """Nearby station count and the first listed station with its distance."""
    fields = sale_fields(spark, root, ("nearby_stations", "station_names", "station_distances"))
    cols = hs.nearest_station_cols(missing)
    return fields.select("url", "crawl_date", *[v.alias(k) for k, v in cols.items()])


def sale_harvest_full(spark: SparkSession, root: str, more: tuple[str, ...] = ("total_floors", "floor_band", *hs.ATTRIBUTE_COLUMNS)) -> DataFrame:
    """Sale harvest with the columns ``more``, by default the attributes needed by the price reports."""
    ensure_checkpoint_dir(spark)
    places = ("crawl_date", "url", "city", "district", "area", "progress")  # not from the sale pages
    columns = [c for c in (*hs.SALE_HARVEST_COLUMNS, *more) if c not in places]
    log = fetch_log(spark, root, ["results", "sale"])
    results = log.filter(F.col("page_kind") == "results").filter(hs.is_results_url("url"))
    key = hs.results_page_key("url")
    results_rounds = results.select(key["city"].alias("city"), key["area"].alias("area"), "crawl_date").distinct()
    detail_rounds = log.filter(F.col("page_kind") == "sale").select("url", "crawl_date").distinct()
    # A listing's place and its rounds both come from the index; the result pages are read once.
    return hs.sale_harvest(listing_index(spark, root).checkpoint(), results_rounds, detail_rounds,
                           sale_records_all_rounds(spark, root, columns))


def sale_harvest(spark: SparkSession, root: str) -> DataFrame:
    """One typed sale row per listing and crawl round, pending rows kept."""
    return sale_harvest_full(spark, root, ()).select(*hs.SALE_HARVEST_COLUMNS)


def area_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings indexed, detailed and priced per round, city, district and area."""
    h = sale_harvest(spark, root)
    priced = F.col("total_price") > 0
    return h.groupBy("crawl_date", "city", "district", "area").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("progress") == 1, 1)).alias("detailed"),
        F.count(F.when(priced, 1)).alias("priced"),
        F.avg(F.when(priced, F.col("total_price"))).alias("mean_total_price"),
    )


def latest_round_sale_records(spark: SparkSession, root: str, max_attempts: int = 10) -> DataFrame:
    """Typed sale records of each city's latest crawl round, with a ``city`` column.

    These are the sale-harvest rows with progress 1 of the latest round: the
    latest round of a city is the greatest crawl date with a usable sale
    fetch.  The round is chosen from the log's small columns first and the
    log is cut to it before snapshots are chosen, so only that round's pages
    cross the shuffle and get parsed.  The per-city table is tiny, and AQE
    turns the semi join into a broadcast when its measured size allows.
    """
    lines = fetch_lines(spark, root, ["sale"]).withColumn("city", tx.host_label("url"))
    latest = (
        lines.filter(usable(max_attempts, F.col("has_html")))
        .groupBy("city")
        .agg(F.max("crawl_date").alias("crawl_date"))
    )
    log = fetch_log(spark, root, ["sale"]).withColumn("city", tx.host_label("url"))
    rec = sale_records(log.join(latest, ["city", "crawl_date"], "left_semi"), max_attempts=max_attempts)
    return rec.withColumn("city", tx.host_label("url"))


def peer_relative_price(spark: SparkSession, root: str) -> DataFrame:
    """Usable unit price against the station mean, lowest ratio ranked first per city."""
    ensure_checkpoint_dir(spark)
    # The means and the ranking both read these rows; the pages are parsed once.
    rows = latest_round_sale_records(spark, root).select("city", "url", "station", "usable_unit_price").checkpoint()
    return an.peer_relative_price(rows, ["city", "station"], "usable_unit_price", ["city"], "url").select(
        "city", "url", "station", "usable_unit_price", "peer_mean", "peer_ratio", "rank"
    )


def sale_peer_report(spark: SparkSession, root: str) -> DataFrame:
    """Every round's detailed homes with their station's mean usable unit price, ranked within round and city.

    Peers are the homes of one round, city and station.  The lowest ratio to their mean ranks first.
    """
    ensure_checkpoint_dir(spark)
    columns = ["crawl_date", "url", "city", "district", "area", "community", "station", "total_price", "usable_area", "usable_unit_price"]
    rows = sale_harvest(spark, root).filter(F.col("progress") == 1).select(*columns).checkpoint()
    report = an.peer_relative_price(rows, ["crawl_date", "city", "station"], "usable_unit_price", ["crawl_date", "city"], "url")
    return report.select(*columns, "peer_listings", "peer_mean", "peer_ratio", F.col("rank").cast("bigint").alias("rank"))


def mean_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Mean unit prices per value of each listing dimension, all rounds."""
    rec = sale_records_all_rounds(spark, root, PRICE_COLUMNS)
    return an.mean_by_dimensions(
        rec, SALE_DIMENSIONS, {"mean_built_unit_price": "built_unit_price",
                               "mean_usable_unit_price": "usable_unit_price"},
        rank_by="mean_built_unit_price",
    ).select("dimension", "value", "rows", "mean_built_unit_price", "mean_usable_unit_price", "rank")


def price_means(detailed: DataFrame) -> DataFrame:
    """Per round and city, mean unit prices by each listing dimension (rows with progress 1)."""
    out = an.mean_by_dimensions(
        detailed, SALE_DIMENSIONS, {"mean_built_unit_price": "built_unit_price",
                                    "mean_usable_unit_price": "usable_unit_price"},
        by=["crawl_date", "city"], count_name="listings", empty_is_null=True,
    )
    return out.select("crawl_date", "city", "dimension", "value", "listings",
                      "mean_built_unit_price", "mean_usable_unit_price")


def sale_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Per round and city, mean unit prices by the eleven listing dimensions."""
    return price_means(sale_records_all_rounds(spark, root, PRICE_COLUMNS).withColumn("city", tx.host_label("url")))


def station_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate usable unit price quartiles per city and station, latest round."""
    rows = latest_round_sale_records(spark, root).filter(
        F.col("station").isNotNull() & F.col("usable_unit_price").isNotNull()
    )
    q = F.percentile_approx("usable_unit_price", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("city", "station").agg(F.count(F.lit(1)).alias("listings"), q.alias("q")).select(
        "city", "station", "listings", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def area_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per city, area and crawl round: detailed listings, mean unit prices and the change since the area's previous round.

    Rows are sale-harvest rows with progress 1 and a known area.  An area
    has one row per round, so the window over an area's rounds stays small
    however many listings it holds.
    """
    h = sale_harvest(spark, root).filter((F.col("progress") == 1) & F.col("area").isNotNull())
    per = h.groupBy("city", "area", "crawl_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("built_unit_price").alias("mean_built_unit_price"),
        F.avg("usable_unit_price").alias("mean_usable_unit_price"),
    )
    w = Window.partitionBy("city", "area").orderBy("crawl_date")
    prev = F.lag("mean_usable_unit_price").over(w)
    return per.select(
        "city", "area", "crawl_date", "listings", "mean_built_unit_price", "mean_usable_unit_price",
        F.lag("crawl_date").over(w).alias("prev_crawl_date"),
        (F.col("mean_usable_unit_price") - prev).alias("usable_unit_price_change"),
    )


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: first and last round with a usable detail page, rounds seen, last price, still listed.

    ``still_listed`` is true when the listing's last detailed round is its
    city's latest round with any detailed listing, so listings that dropped
    out (sold or withdrawn) stand out.  One aggregate per listing and one
    small per-city aggregate joined back.
    """
    ensure_checkpoint_dir(spark)
    rec = total_prices(spark, root).withColumn("city", tx.host_label("url"))
    per = rec.groupBy("url", "city").agg(
        F.min("crawl_date").alias("first_crawl_date"),
        F.max("crawl_date").alias("last_crawl_date"),
        F.count_distinct("crawl_date").cast("int").alias("rounds_seen"),
        F.max_by("total_price", "crawl_date").alias("last_total_price"),
    )
    # Both the listings and their city's latest round come from these rows; the pages are read once.
    per = per.checkpoint()
    latest = per.groupBy("city").agg(F.max("last_crawl_date").alias("_latest"))
    return per.join(latest, "city", "left").select(
        "url", "city", "first_crawl_date", "last_crawl_date", "rounds_seen", "last_total_price",
        (F.col("last_crawl_date") == F.col("_latest")).alias("still_listed"),
    )


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Total price per round and its change since the listing's previous round."""
    return an.round_changes(total_prices(spark, root), "url", "crawl_date", "total_price")


def skip_completed_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas of the hierarchy with no usable result page captured yet."""
    log = fetch_lines(spark, root, ["results"]).filter("ok and has_html")
    key = hs.results_page_key("url")
    done = log.filter(hs.is_results_url("url")).select(key["city"].alias("city"), key["area"].alias("area"))
    return tb.skip_completed(area_hierarchy(spark, root), done, ["city", "area"]).select("city", "area", "district")


def page_frontier(spark: SparkSession, root: str, max_page: int = 100, token: str = "l2bp0ep400") -> DataFrame:
    """Result-page URLs to fetch for every area, marked when already captured."""
    fetched = fetch_lines(spark, root, ["results"]).filter("ok and has_html").select("url")
    return hs.page_frontier(area_hierarchy(spark, root), fetched, max_page, token)


def pending_listings(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """Index listings with no sale snapshot in any round, resuming after ``offset`` rows."""
    idx = listing_index(spark, root)
    seq = tb.global_position(idx, ["city", "area"], ["first_page", "url"], "seq")
    detailed = fetch_lines(spark, root, ["sale"]).filter(usable(page=F.col("has_html"))).select("url")
    return (
        seq.filter(F.col("seq") >= offset)
        .join(detailed, "url", "left_anti")
        .select("url", "city", "area", "seq")
    )


def listing_upsert(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """The listing table with the latest round's details merged in (progress 1).

    ``base`` is the listing table as it was, by default the listing index alone.  Its details and progress stay
    where there is no newer page.
    """
    if base is None:
        base = listing_index(spark, root).select("url", "city", "district", "area")
    details = ["total_price", "usable_area", "built_area", "community", "usable_unit_price"]
    updates = sale_records(fetch_log(spark, root, ["sale"]), details, latest=True).select("url", *details)
    merged = tb.keyed_upsert(base, updates, "url")
    return merged.select("url", "city", "district", "area", "progress", "total_price", "usable_area",
                         "built_area", "community", "usable_unit_price")
