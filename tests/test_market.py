"""Best offers, price index, unsound records and related titles against brute-force versions."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from pagemill.operators import market as mk
from pagemill.operators.related import most_shared
from pagemill.plans import market as pm
from pagemill.plans import titles as pt


@pytest.mark.parametrize("block", [20_000, 60])
def test_best_homes_equal_all_pairs(spark, block):
    rnd = random.Random(6)
    homes = [
        (date(2026, 3, rnd.choice([2, 9])), rnd.choice("aab"), f"u{i}", float(rnd.randrange(100, 140)), rnd.choice([50.0, 50.001, 50.01, 60.0, 70.5]),
         rnd.choice([200.0, 900.0, 99999.0]), rnd.randrange(1990, 1996)) for i in range(700)
    ]
    homes += [(date(2026, 3, 2), "lone", "x", 1.0, 1.0, 1.0, 1), (date(2026, 3, 2), "lone", "twin", 1.0, 1.0, 1.0, 1), (date(2026, 3, 2), "a", "no year", 1.0, 999.0, 1.0, None)]
    schema = "crawl_date date, city string, url string, total_price double, usable_area double, station_distance_m double, build_year long"
    found = {r.url: r.beats for r in mk.best_value_homes(spark.createDataFrame(homes, schema), block=block).collect()}
    merits = {h[2]: (h[3], -round(h[4] * 100), h[5], -h[6]) for h in homes if h[6]}
    group = {h[2]: h[:2] for h in homes}
    beats = lambda a, b: group[a] == group[b] and merits[a] != merits[b] and all(x <= y for x, y in zip(merits[a], merits[b]))
    best = {a: sum(beats(a, b) for b in merits) for a in merits if not any(beats(b, a) for b in merits)}
    assert found == best
    assert found["x"] == found["twin"] == 0


def test_price_index_equals_a_fit_with_home_constants(spark):
    rnd = np.random.default_rng(7)
    days = [date(2026, 3, 2) + timedelta(weeks=k) for k in range(8)]
    rows = []
    for city in "ab":
        for i in range(60):
            base = float(rnd.integers(50, 900))
            rounds = rnd.choice(5, rnd.integers(1, 5), replace=False)
            rows += [(city, f"{city}{i}", days[k], float(base * (1 + 0.02 * k) * np.exp(rnd.normal() * 0.05))) for k in rounds]
        rows += [(city, f"{city}late", days[k], 100.0 + k) for k in (6, 7)]  # linked to each other only
    rows += [("a", "a0 unpriced", days[0], 0.0), ("a", "a0 unpriced", days[5], 5.0), ("c", "once", days[0], 7.0)]
    found = mk.home_price_index(spark.createDataFrame(rows, "city string, url string, crawl_date date, total_price double")).collect()
    found = {(r.city, r.crawl_date): (r.homes, r.price_index) for r in found}
    expected = {}
    for city in "ab":
        own = [r for r in rows if r[0] == city and r[3] > 0]
        own = [r for r in own if sum(q[1] == r[1] for q in own) > 1]
        urls, linked = sorted({r[1] for r in own}), sorted({r[2] for r in own if r[2] < days[5]})
        x = np.array([[float(r[1] == u) for u in urls] + [float(r[2] == d) for d in linked[1:]] for r in own if r[2] < days[5]])
        fit = np.linalg.lstsq(x, np.log([r[3] for r in own if r[2] < days[5]]), rcond=None)[0][len(urls):]
        levels = dict(zip(linked, 100 * np.exp([0, *fit])))
        for d in {r[2] for r in own}:
            expected[city, d] = (sum(r[2] == d for r in own), pytest.approx(levels[d]) if d in levels else None)
    assert found == expected
    assert found["a", days[6]][1] is None


def test_each_fault_is_named_once_and_in_order(spark):
    rows = [("sound", 10.0, 60.0, 50.0), ("equal", 1.0, 60.001, 60.004), ("above", 1.0, 60.0, 60.01), ("all", 0.0, None, 0.0), ("zero", None, 0.0, 5.0)]
    found = mk.with_faults(spark.createDataFrame(rows, "url string, total_price double, built_area double, usable_area double"))
    assert {r.url: r.faults for r in found.collect()} == {
        "sound": [], "equal": [], "above": ["usable_above_built"], "all": ["no_price", "no_built_area", "no_usable_area"], "zero": ["no_price", "no_built_area"]}


def test_clean_and_quarantined_records_are_apart_and_whole(spark, odd_dir, scratch):
    paths = pm.write_sale_quarantine(spark, odd_dir, scratch)
    clean, faulty = ({(r.url, r.crawl_date) for r in spark.read.parquet(paths[k]).collect()} for k in ("clean", "quarantine"))
    rows = pm.sale_quarantine(spark, odd_dir).collect()
    assert clean and faulty and not clean & faulty
    assert {(r.url, r.crawl_date) for r in rows if not r.faults} == clean and len(rows) == len(clean) + len(faulty)


@pytest.mark.parametrize("busy, wide", [(1000, 8), (20, 8), (20, 2), (0, 8)])
def test_related_rows_equal_all_pairs(spark, busy, wide):
    rnd = random.Random(8)
    names = [f"n{i}" for i in range(60)]
    rows = [(f"u{i}", sorted({*rnd.sample(names, rnd.randrange(4)), *(n for n in ("star", "lead", "Lead") if rnd.random() < 0.4)}), rnd.choice([0.0, 7.5, 8.0, None])) for i in range(150)]
    rows += [("none", None, 9.0), ("empty", [], 9.0), ("alone", ["nobody else"], 9.0)]
    found = most_shared(spark.createDataFrame(rows, "url string, names array<string>, rating double"), 10, busy, wide)
    expected = set()
    for url, own, _ in rows:
        shared = [(-len({*(own or [])} & {*(other or [])}), -(rating or 0), u) for u, other, rating in rows if u != url]
        expected |= {(url, k, u, -n) for k, (n, _, u) in enumerate(sorted(s for s in shared if s[0]), 1) if k <= 10}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("job, key", [(pm.best_value_homes, ["crawl_date", "url"]), (pm.home_price_index, ["city", "crawl_date"]), (pt.related_titles, ["url", "rank"])])
def test_jobs_keep_their_keys(spark, small_dir, odd_dir, job, key):
    for root in (small_dir, odd_dir):
        rows = job(spark, root).select(*key).collect()
        assert len(rows) == len(set(rows))
