"""Rental jobs: station index, rental cards, the rental table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators import analytics as an
from pagemill.operators import rental as rt
from pagemill.operators import tables as tb
from pagemill.plans.housing import latest_round_sale_records
from pagemill.sources.snapshots import chosen_fetches, latest_snapshots
from pagemill.sources.tables import fetch_log


def station_index(spark: SparkSession, root: str) -> DataFrame:
    """Metro stations per line from the current line pages."""
    return rt.station_index(latest_snapshots(fetch_log(spark, root, ["line"])))


def rental_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every rental card of every station page snapshot, with station and line."""
    cards = rt.rental_cards(chosen_fetches(fetch_log(spark, root, ["station"])))
    st = station_index(spark, root).select(F.col("url").alias("page_url"), "station", "line")
    return cards.join(st, "page_url", "left").select(
        "page_url", "crawl_date", "pos", "url", "price", "size", "station", "line"
    )


def rental_last_write(spark: SparkSession, root: str) -> DataFrame:
    """One row per rental URL; each cell its last non-null write."""
    cards = rt.rental_cards(chosen_fetches(fetch_log(spark, root, ["station"])))
    st = station_index(spark, root).select(F.col("url").alias("page_url"), "station", "line")
    writes = cards.join(st, "page_url", "left")
    return tb.last_write_wins(
        writes, "url", ["crawl_date", "fetched_at", "chosen_fetch_id", "pos"],
        ["price", "size", "station", "line"], count_name="writes",
    ).select("url", "price", "size", "station", "line", "writes")


def rental_harvest(spark: SparkSession, root: str) -> DataFrame:
    """The rental table: one row per rental URL from current station pages, last card wins."""
    cards = rt.rental_cards(latest_snapshots(fetch_log(spark, root, ["station"])))
    st = station_index(spark, root).select(F.col("url").alias("page_url"), "station", "line", "city")
    rows = cards.filter(F.col("url").isNotNull()).join(st, "page_url", "left")
    last = tb.last_row_wins(
        rows.select("url", "price", "size", "station", "line", "city", "page_url",
                    "crawl_date", "fetched_at", "chosen_fetch_id", "pos"),
        "url", ["crawl_date", "fetched_at", "chosen_fetch_id", "pos"],
    )
    return last.select(
        "url", "price", "size", "station", "line",
        F.coalesce("city", tx.host_label("page_url")).alias("city"),
        rt.rent_per_area("price", "size").alias("rent_per_area"),
    )


def rental_price_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean rent, size and rent per area for every station, line and city."""
    h = rental_harvest(spark, root)
    return an.mean_by_dimensions(
        h, ["station", "line", "city"],
        {"mean_price": "price", "mean_size": "size", "mean_rent_per_area": "rent_per_area"},
        rank_by="mean_rent_per_area", count_name="listings",
    ).select("dimension", "value", "listings", "mean_price", "mean_size", "mean_rent_per_area", "rank")


def rent_auto_profile(spark: SparkSession, root: str) -> DataFrame:
    """Means of price, size and rent per area by every text column of the rental table."""
    lw = rental_last_write(spark, root)
    # A station name can stand on several lines, so its city is looked up by both.
    cities = station_index(spark, root).groupBy("station", "line").agg(F.min("city").alias("city"))
    table = lw.join(cities, ["station", "line"], "left").select(
        "url", "station", "line", "city",
        "price", "size", rt.rent_per_area("price", "size").alias("rent_per_area"),
    )
    return an.auto_profile(table, key="url", measures=["price", "size", "rent_per_area"])


def sale_rent_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Station-by-station sale unit price against rent per area (full outer join)."""
    h = latest_round_sale_records(spark, root).filter(F.col("station").isNotNull())
    sale = (
        h.groupBy("city", "station")
        .agg(F.count(F.lit(1)).alias("sale_listings"), F.avg("usable_unit_price").alias("sale_mean_unit_price"))
    )
    rent = (
        rental_harvest(spark, root).filter(F.col("station").isNotNull())
        .groupBy("city", "station")
        .agg(F.count(F.lit(1)).alias("rent_listings"), F.avg("rent_per_area").alias("rent_mean_per_area"))
    )
    s = sale.select(F.col("city").alias("s_city"), F.col("station").alias("sale_station"), "sale_listings", "sale_mean_unit_price")
    r = rent.select(F.col("city").alias("r_city"), F.col("station").alias("rent_station"), "rent_listings", "rent_mean_per_area")
    j = s.join(r, (F.col("s_city") == F.col("r_city")) & (F.col("sale_station") == F.col("rent_station")), "full")
    return j.select(
        F.coalesce("s_city", "r_city").alias("city"), "sale_station", "rent_station",
        "sale_listings", "sale_mean_unit_price", "rent_listings", "rent_mean_per_area",
        an.ratio(F.col("sale_mean_unit_price"), F.col("rent_mean_per_area")).alias("price_to_rent"),
    )


def station_rent_yield(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Gross yearly rental yield per station: median rent per area over median sale unit price.

    Sale side: latest-round listings with a station and a usable unit price
    (in 10k yuan per square metre); rent side: the rental table (yuan per
    square metre per month).  Medians are approximate (``percentile_approx``
    keeps a bounded sketch per group, so a hot station needs no whole group
    in memory).  gross_yield = 12 * median rent / (median unit price * 10000).
    """
    sale = (
        latest_round_sale_records(spark, root)
        .filter(F.col("station").isNotNull() & F.col("usable_unit_price").isNotNull())
        .groupBy("city", "station")
        .agg(F.count(F.lit(1)).alias("sale_listings"),
             F.percentile_approx("usable_unit_price", 0.5, accuracy).alias("median_unit_price"))
    )
    rent = (
        rental_harvest(spark, root)
        .filter(F.col("station").isNotNull() & F.col("rent_per_area").isNotNull())
        .groupBy("city", "station")
        .agg(F.count(F.lit(1)).alias("rent_listings"),
             F.percentile_approx("rent_per_area", 0.5, accuracy).alias("median_rent_per_area"))
    )
    yearly = F.lit(12.0) * F.col("median_rent_per_area")
    price = F.col("median_unit_price") * F.lit(10000.0)
    return sale.join(rent, ["city", "station"], "inner").select(
        "city", "station", "sale_listings", "median_unit_price", "rent_listings", "median_rent_per_area",
        an.ratio(yearly, price).alias("gross_yield"),
    )
