"""Stage writers: partitioned tables, reruns, atomic versions and stage tables."""

from __future__ import annotations

import os

import pytest
from pagemill.plans import housing as ph
from pagemill.plans import stages
from pagemill.plans import titles as pt
from pagemill.sources.sinks import read_current

from test_operators import folder_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sale_harvest_rerun_replaces_partitions(spark, small_dir, scratch):
    out = os.path.join(scratch, "harvest")
    first = rows(stages.write_sale_harvest(spark, small_dir, out))
    second = rows(stages.write_sale_harvest(spark, small_dir, out))
    assert first == second
    table = spark.read.parquet(out)
    assert table.count() == ph.sale_harvest(spark, small_dir).count()
    for r in stages.write_sale_harvest(spark, small_dir, out).collect():
        assert r.indexed == r.detailed + r.pending


def test_price_report_parts_are_ordered(spark, small_dir, scratch):
    paths = stages.write_sale_price_report(spark, small_dir, scratch)
    means = spark.read.parquet(paths["means"])
    want = ph.sale_price_report(spark, small_dir)
    cols = ["crawl_date", "city", "dimension", "value", "listings"]
    assert rows(means.select(*cols)) == rows(want.select(*cols))
    folders = [os.path.join(d, "") for d, _, files in os.walk(paths["means"]) if d.endswith("dimension=station") and files]
    for folder in folders:
        found = [(r["mean_built_unit_price"] is None, r["mean_built_unit_price"] or 0, r["value"]) for r in folder_rows(folder)]
        assert found and found == sorted(found)


def test_peer_reports_are_written_by_round_and_city(spark, small_dir, scratch):
    out = stages.write_sale_peer_report(spark, small_dir, os.path.join(scratch, "peers"))
    report = spark.read.parquet(out)
    assert report.count() == ph.sale_harvest(spark, small_dir).filter("progress = 1").count()
    groups = report.select("crawl_date", "city").distinct().collect()
    assert len(groups) > 1
    for g in groups:
        found = folder_rows(os.path.join(out, f"crawl_date={g.crawl_date}", f"city={g.city}"))
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        ratios = [r["peer_ratio"] for r in found if r["peer_ratio"] is not None]
        assert ratios == sorted(ratios) and all(r["peer_ratio"] is None for r in found[len(ratios):])
        for r in found:
            peers = [p["usable_unit_price"] for p in found if p["station"] == r["station"] and p["usable_unit_price"] is not None and r["station"]]
            assert (r["peer_listings"] or 0) == len(peers) and r["peer_mean"] == (pytest.approx(sum(peers) / len(peers)) if peers else None)


def test_known_listings_get_new_places(spark):
    schema = "url string, city string, district string, area string, progress int, total_price double"
    known = spark.createDataFrame([("seen first", None, None, None, 1, 5.0), ("moved", "c", "d", "a", 1, 7.0), ("gone", "c", "old", "z", None, None), ("never", None, None, None, 1, 2.0)], schema)
    index = spark.createDataFrame([("seen first", "c", "d", "a"), ("moved", "c", "d2", "a"), ("moved", "c", None, "b"), ("gone", "c", None, "z"), ("new", "c", "d", "a")], "url string, city string, district string, area string")
    found = stages.with_places(known, index)
    assert found.columns == known.columns
    assert rows(found) == sorted([
        ("seen first", "c", "d", "a", 1, 5.0), ("moved", "c", "d2", "a", 1, 7.0), ("moved", "c", None, "b", 1, 7.0),
        ("gone", "c", "old", "z", None, None), ("new", "c", "d", "a", None, None), ("never", None, None, None, 1, 2.0)], key=repr)


def test_listing_upsert_versions(spark, small_dir, scratch):
    table = os.path.join(scratch, "listings")
    v1 = stages.publish_listing_upsert(spark, small_dir, table)
    v2 = stages.publish_listing_upsert(spark, small_dir, table)
    assert v1 != v2
    assert rows(spark.read.parquet(v1)) == rows(spark.read.parquet(v2))


def test_catalogue_from_stages(spark, small_dir, scratch):
    stages.write_title_stages(spark, small_dir, scratch)
    first = rows(stages.catalogue_from_stages(spark, scratch))
    assert first == rows(pt.title_catalogue(spark, small_dir))
    again = stages.write_title_stages(spark, small_dir, scratch, stages=("translations",))
    assert list(again) == ["translations"]
    assert rows(stages.catalogue_from_stages(spark, scratch)) == first


def test_rental_outputs(spark, small_dir, scratch):
    paths = stages.write_rental_harvest(spark, small_dir, os.path.join(scratch, "rent"))
    assert spark.read.parquet(paths["rentals"]).count() > 0
    assert read_current(spark, os.path.join(scratch, "rent", "stations")).count() > 0
    report = stages.write_rental_price_report(spark, small_dir, os.path.join(scratch, "report"))
    assert {n for n in os.listdir(report) if n.startswith("dimension=")} == {
        "dimension=station", "dimension=line", "dimension=city"}


def test_newest_version_wins_within_a_second(spark, scratch):
    from pagemill.sources.sinks import publish_version

    table = os.path.join(scratch, "versions")
    for i in range(4):
        publish_version(spark.range(i, i + 1), table)
    assert read_current(spark, table).first().id == 3
