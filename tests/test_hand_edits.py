"""Listing copies: what people set or deleted stays, also on a second run."""

from __future__ import annotations

from datetime import date

from pagemill.plans import hand_edits as he
from pagemill.sources.sinks import publish_version, read_current


def cells(df):
    return {(r.crawl_date.day, r.url): (r.area, r.progress, r.total_price, r.copy_used) for r in df.collect()}


def test_edits_survive_further_runs(spark, scratch):
    schema = "crawl_date date, city string, url string, district string, area string, progress int, total_price double, usable_area double, station string"
    rows = [(date(2026, 3, d), "c", f"u{n}", "d", "a", None if n == 3 else 1, None if n == 3 else 100.0 * n, 50.0, "s") for d in (2, 9) for n in (1, 2, 3)]
    harvest = spark.createDataFrame(rows, schema)
    first = he.fill_listing_copies(spark, harvest.filter("crawl_date < '2026-03-09'"), scratch)
    assert cells(first) == {(2, "u1"): ("a", 1, 100.0, "raw"), (2, "u2"): ("a", 1, 200.0, "raw"), (2, "u3"): ("a", None, None, "raw")}

    # Made-up hand work: one listing deleted, one price set.
    edit = read_current(spark, f"{scratch}/edit").filter("url is null or url != 'u1'").replace(200.0, 7.0, ["total_price"])
    publish_version(edit, f"{scratch}/edit")
    later = spark.createDataFrame([(*r[:5], 1, 5.0, *r[7:]) for r in rows], schema)  # every page found, at other prices
    second = cells(he.fill_listing_copies(spark, later, scratch))
    assert second == {
        (2, "u2"): ("a", 1, 7.0, "edit"), (2, "u3"): ("a", 1, 5.0, "edit"), **{(9, f"u{n}"): ("a", 1, 5.0, "raw") for n in (1, 2, 3)},
    }
    third = cells(he.fill_listing_copies(spark, later, scratch))
    assert third == {k: (*v[:3], "edit") for k, v in second.items()}

    publish_version(read_current(spark, f"{scratch}/edit").filter("url is null or crawl_date > '2026-03-02'"), f"{scratch}/edit")
    assert {k[0] for k in cells(he.fill_listing_copies(spark, later, scratch))} == {9}  # an emptied copy stays empty
