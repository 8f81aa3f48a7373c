"""Listing lifecycle and station rent yield against pandas versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.plans import housing, rental


def test_listing_lifecycle_matches_pandas(spark, small_dir):
    got = housing.listing_lifecycle(spark, small_dir).toPandas().set_index("url")
    d = housing.sale_details(spark, small_dir).select(
        "url", "crawl_date", "total_price", tx.host_label("url").alias("city")).toPandas()
    latest = d.groupby("city")["crawl_date"].max()
    for url, rows in d.groupby("url"):
        rows = rows.sort_values("crawl_date")
        r = got.loc[url]
        assert r.first_crawl_date == rows.crawl_date.iloc[0]
        assert r.last_crawl_date == rows.crawl_date.iloc[-1]
        assert r.rounds_seen == rows.crawl_date.nunique()
        assert r.last_total_price == rows.total_price.iloc[-1]
        assert bool(r.still_listed) == (rows.crawl_date.iloc[-1] == latest[rows.city.iloc[0]])
    assert len(got) == d.url.nunique()


def test_station_rent_yield_medians(spark, small_dir):
    got = {(r.city, r.station): r for r in rental.station_rent_yield(spark, small_dir).collect()}
    sale = housing.peer_relative_price(spark, small_dir).filter(
        F.col("station").isNotNull() & F.col("usable_unit_price").isNotNull()).toPandas()
    rent = rental.rental_harvest(spark, small_dir).filter(
        F.col("station").isNotNull() & F.col("rent_per_area").isNotNull()).toPandas()
    both = set(map(tuple, sale[["city", "station"]].values)) & set(map(tuple, rent[["city", "station"]].values))
    assert set(got) == both
    for key, r in got.items():
        s = sorted(sale[(sale.city == key[0]) & (sale.station == key[1])].usable_unit_price)
        t = sorted(rent[(rent.city == key[0]) & (rent.station == key[1])].rent_per_area)
        assert r.sale_listings == len(s) and r.rent_listings == len(t)
        assert r.median_unit_price == s[(len(s) + 1) // 2 - 1]
        assert r.median_rent_per_area == t[(len(t) + 1) // 2 - 1]
        if r.median_unit_price == 0:
            assert r.gross_yield is None
        else:
            assert abs(r.gross_yield - 12 * r.median_rent_per_area / (r.median_unit_price * 10000)) < 1e-12
