"""List changes, link checks, field coverage and title profiles on hand-made cases and against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from pagemill.operators import analytics as an
from pagemill.operators import publish as pb
from pagemill.plans import housing, publish, titles
from pagemill.sources.tables import read_table


def day(n: int) -> datetime:
    return datetime(2026, 5, n)


def test_list_changes_between_two_times(spark):
    edits = [
        # added, then taken off and put back; moved; removed; only shifted; saved unchanged
        ("A_x", "added", 1.0, day(5)), ("A_x", "back", 2.0, day(1)), ("A_x", "back", None, day(4)), ("A_x", "back", 2.0, day(6)),
        ("A_x", "moved", 3.0, day(1)), ("A_x", "moved", 0.5, day(9)), ("A_x", "removed", 4.0, day(1)), ("A_x", "removed", None, day(8)),
        ("A_x", "shifted", 5.0, day(1)), ("A_x", "same", 5.0, day(1)), ("A_x", "same", 5.0, day(7)),
        # at one time the higher edit_id counts; an edit at the very end counts, one after it doesn't
        ("A_x", "tie", 7.0, day(6)), ("A_x", "tie", 8.0, day(6)), ("A_x", "end", 9.0, day(10)), ("A_x", "late", 9.0, day(11)),
        ("A_x", "never", None, day(5)), ("a_x", "other list", 1.0, day(5)),
    ]
    frame = spark.createDataFrame([(i, *e) for i, e in enumerate(edits)], "edit_id long, list_name string, title_url string, sort_key double, edited_at timestamp")
    found = {r.title_url: tuple(r)[2:] for r in pb.list_changes(frame, "2026-05-03 00:00:00", "2026-05-10 00:00:00").collect()}
    assert found == {
        "added": ("added", None, 1.0, None, 2, day(5)), "moved": ("moved", 3.0, 0.5, 2, 1, day(9)), "removed": ("removed", 4.0, None, 3, None, day(8)),
        "tie": ("added", None, 8.0, None, 6, day(6)), "end": ("added", None, 9.0, None, 7, day(10)),
    }
    assert pb.list_changes(frame, "2026-05-10 00:00:00", "2026-05-10 00:00:00").count() == 0


def test_published_links_belong_to_listed_titles(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        listed = defaultdict(int)
        for r in publish.ranked_lists(spark, root).collect():
            listed[r.title_url] += 1
        found = publish.published_link_check(spark, root).collect()
        assert len({(r.title_url, r.href) for r in found}) == len(found) > 0
        assert all(r.lists == listed[r.title_url] for r in found)


def test_a_vanished_label_shows_as_zero(spark):
    rows = [(date(2026, 3, 2), {"a": True, "b": True}), (date(2026, 3, 2), {"a": False}), (date(2026, 3, 9), {"a": True}), (date(2026, 3, 16), {})]
    pages = spark.createDataFrame(rows, "day date, m map<string,boolean>")
    fields = F.transform(F.map_entries("m"), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("filled")))
    found = {(r.day.day, r.field): tuple(r)[2:] for r in an.fill_rates(pages, fields, "day").collect()}
    assert found == {
        (2, "a"): (2, 1, 0.5, None), (9, "a"): (1, 1, 1.0, 0.5), (16, "a"): (1, 0, 0.0, -1.0),
        (2, "b"): (2, 1, 0.5, None), (9, "b"): (1, 0, 0.0, -0.5), (16, "b"): (1, 0, 0.0, 0.0),
    }
    assert an.fill_rates(pages.limit(0), fields, "day").count() == 0


def test_field_coverage_equals_plain_counts(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        attrs = {(r.url, r.crawl_date): r.attrs for r in housing.sale_attributes(spark, root).collect()}
        details = housing.sale_details(spark, root).collect()
        rounds = sorted({r.crawl_date for r in details})
        filled = {(d, f): 0 for d in rounds for f in {k for a in attrs.values() for k in a}}
        for r in details:
            for label, value in attrs[r.url, r.crawl_date].items():
                filled[r.crawl_date, label] += (value or "").strip() not in ("", housing.NO_DATA)
            for name in ("total_price", "usable_area", "build_year", "community", "listed_on", "station"):
                filled[r.crawl_date, name] = filled.get((r.crawl_date, name), 0) + (r[name] not in (None, 0))
        found = housing.sale_field_coverage(spark, root).collect()
        assert {(r.crawl_date, r.field): r.filled for r in found} == filled
        assert all(r.pages == sum(d.crawl_date == r.crawl_date for d in details) for r in found)


def test_title_profile_equals_plain_means(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        providers = defaultdict(list)
        for r in titles.provider_links(spark, root).collect():
            providers[r.url].append(r.provider)
        members = defaultdict(list)
        for t in titles.title_details(spark, root).collect():
            values = {("genre", t.genre), ("year", t.year and str(t.year)), *(("actor", a) for a in (t.actors or "").split(",")), *(("provider", p) for p in providers[t.url])}
            for key in {(d, v.strip()) for d, v in values if v and v.strip()}:
                members[key].append(t)
        found = {(r.dimension, r.value): r for r in titles.title_profile(spark, root).collect()}
        assert set(found) == set(members)
        average = lambda rows: pytest.approx(mean(rows)) if rows else None
        for key, rows in members.items():
            r = found[key]
            assert (r.titles, r.rated_titles) == (len(rows), sum(t.rating > 0 for t in rows))
            assert r.mean_rating == average([t.rating for t in rows if t.rating > 0])
            assert r.mean_votings == average([t.votings for t in rows if t.votings is not None])
            assert r.mean_comments == average([t.comments for t in rows if t.comments is not None])


def test_repeated_and_blank_values_count_once(spark):
    rows = spark.createDataFrame([(" Ann,Bob,　Ann ,, ", 1.0), ("ann", None), (None, 5.0)], "names string, x double")
    found = an.mean_by_values(rows, {"name": F.split("names", ",")}, {"mean": F.col("x")}, {"n": F.lit(1), "known": F.col("x")})
    assert sorted(map(tuple, found.collect())) == [("name", "Ann", 1, 1, 1.0), ("name", "Bob", 1, 1, 1.0), ("name", "ann", 1, 0, None)]
