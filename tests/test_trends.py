"""Area price trend against a pandas version of the same computation."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pagemill.plans import housing


def test_area_price_trend_matches_pandas(spark, small_dir):
    got = housing.area_price_trend(spark, small_dir).toPandas()
    h = housing.sale_harvest(spark, small_dir).filter((F.col("progress") == 1) & F.col("area").isNotNull()).toPandas()
    per = (h.groupby(["city", "area", "crawl_date"], dropna=False)
           .agg(listings=("url", "size"), mean_usable=("usable_unit_price", "mean"))
           .reset_index().sort_values(["city", "area", "crawl_date"]))
    per["prev"] = per.groupby(["city", "area"])["mean_usable"].shift(1)
    per["prev_date"] = per.groupby(["city", "area"])["crawl_date"].shift(1)
    want = {(r.city, r.area, r.crawl_date): (r.listings, r.prev_date, r.mean_usable - r.prev)
            for r in per.itertuples()}
    assert len(got) == len(want)
    for r in got.itertuples():
        listings, prev_date, change = want[(r.city, r.area, r.crawl_date)]
        assert r.listings == listings
        assert (prev_date is None or prev_date != prev_date) == (r.prev_crawl_date is None or r.prev_crawl_date != r.prev_crawl_date)
        a, b = r.usable_unit_price_change, change
        assert (a is None or math.isnan(a)) == (b is None or math.isnan(b))
        if not (b is None or math.isnan(b)):
            assert abs(a - b) < 1e-9
