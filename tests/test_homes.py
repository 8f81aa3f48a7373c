"""Repeated adverts, rent estimates and fair prices against brute-force versions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import numpy as np
import pytest

from pagemill.operators import homes as hm
from pagemill.plans import homes as ph


def cents(x: float | None) -> int | None:
    return None if x is None else int(Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)


def plain_adverts(rows: list[dict]) -> dict[str, tuple]:
    """Homes from all pairs of listings."""
    home = {r["url"]: r["url"] for r in rows}
    for a in rows:
        for b in rows:
            keys = [(r["city"], r["community"], r["floor_band"], r["total_floors"], r["rooms"]) for r in (a, b)]
            if keys[0] == keys[1] and None not in keys[0] and None not in (a["built_area"], b["built_area"]):
                if abs(cents(a["built_area"]) - cents(b["built_area"])) <= 50 and home[a["url"]] != home[b["url"]]:
                    old, new = sorted((home[a["url"]], home[b["url"]]), reverse=True)
                    home = {u: new if h == old else h for u, h in home.items()}
    out = {}
    for u, h in home.items():
        prices = [r["total_price"] for r in rows if home[r["url"]] == h and r["total_price"] > 0]
        out[u] = (h, sum(x == h for x in home.values()), min(prices, default=None), max(prices, default=None))
    return out


def test_repeated_adverts_equal_all_pairs(spark):
    rnd = random.Random(3)
    rows = [
        {"url": f"u{i}", "city": rnd.choice("ab"), "community": rnd.choice(["x", "x", "x", None]), "floor_band": "low ", "total_floors": rnd.choice([6.0, 6.0, None]),
         "rooms": rnd.choice(["2", "2", "3"]), "built_area": rnd.choice([None, *(round(50 + rnd.random() * 30, rnd.choice([1, 2, 2])) for _ in range(9))]),
         "total_price": rnd.choice([0.0, 100.0, 250.5])} for i in range(400)
    ]
    same = {"city": "c", "community": "y", "floor_band": "f", "total_floors": 1.0, "rooms": "1", "total_price": 0.0}
    for i, area in enumerate([60.0, 60.5, 61.0, 61.51, 62.005, 62.01, 70.0, 70.49999999999999, 71.0]):  # gaps of exactly 0.50 and just over
        rows.append({"url": f"v{i}", "built_area": area, **same})
    schema = "url string, city string, community string, floor_band string, total_floors double, rooms string, built_area double, total_price double"
    found = hm.repeated_adverts(spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema))
    assert {r.url: tuple(r)[1:] for r in found.collect()} == plain_adverts(rows)


def test_a_much_advertised_home_is_no_hot_key(spark):
    rows = spark.range(0, 20_000).selectExpr("concat('u', id) url", "'c' city", "'x' community", "'low' floor_band", "6D total_floors", "'2' rooms", "60 + id % 9000 / 100D built_area", "1D total_price")
    found = hm.repeated_adverts(rows)
    assert {(r.home_id, r.adverts) for r in found.distinct().collect()} == {("u0", 20_000)}
    bins = rows.select((hm.hundredths("built_area") / 51).cast("int")).distinct().count()
    assert bins < 200  # all that a window sees of the key


def test_rent_estimates_equal_all_pairs(spark):
    rnd = random.Random(4)
    homes = [(f"h{i}", rnd.choice("ab"), rnd.choice(["s", "s", "t", None]), rnd.choice([0.0, 300.0]), rnd.choice([0.0, 50.0, 62.5, round(rnd.random() * 90, 2), 22.400000000000002])) for i in range(200)]
    rentals = [(rnd.choice("ab"), rnd.choice(["s", "t", None]), rnd.choice([0, 3000, rnd.randrange(900, 9000), None]), rnd.choice([None, 0.0, 40.0, 60.0, 39.99, 60.01, 75.0, round(rnd.random() * 99, 1)])) for _ in range(500)]
    rentals = [(*r, r[2] / r[3] if r[2] is not None and r[3] else None) for r in rentals]
    found = hm.home_rent_estimate(
        spark.createDataFrame(homes, "url string, city string, station string, total_price double, usable_area double"),
        spark.createDataFrame(rentals, "city string, station string, price long, size double, rent_per_area double"),
    )
    rows = {r.url: r for r in found.collect()}
    assert len(rows) == len(homes)
    for url, city, station, price, area in homes:
        near = [r[4] for r in rentals if station and r[:2] == (city, station) and r[2] and r[3] and area and 80 * cents(area) <= 100 * cents(r[3]) <= 120 * cents(area)]
        r = rows[url]
        assert r.comparables == len(near)
        assert r.expected_rent == (pytest.approx(median(near) * area) if near else None)
        assert r.gross_yield == (pytest.approx(12 * median(near) * area / (price * 10000)) if near and price else None)


def test_fair_prices_equal_a_fit_with_station_constants(spark):
    rnd = np.random.default_rng(5)
    homes = []
    for city in ("a", "b", "same age", "tied", "few"):
        for i in range(3 if city == "few" else 150):
            station, area, year, floors = f"s{rnd.integers(12)}", float(rnd.integers(30, 200)), int(rnd.integers(1980, 2020)), float(rnd.integers(2, 40))
            year = 2001 if city == "same age" else year
            floors = float(year - 1970) if city == "tied" else floors
            homes.append((f"{city}{i}", city, station, float(np.exp(4 + rnd.normal() * 0.2 + 0.9 * np.log(area) + 0.01 * (year - 2000))), area, year, floors))
    homes.append(("only", "a", "lone", 77.0, 50.0, 1999, 5.0))
    odd = [("no station", "a", None, 1.0, 1.0, 1, 1.0), ("no price", "a", "s1", 0.0, 1.0, 1, 1.0), ("no floors", "a", "s1", 1.0, 1.0, 1, None), ("no year", "b", "s1", 1.0, 1.0, 0, 3.0)]
    schema = "url string, city string, station string, total_price double, built_area double, build_year long, total_floors double"
    found = {r.url: r for r in hm.fair_price_estimate(spark.createDataFrame(homes + odd, schema)).collect()}
    assert set(found) == {h[0] for h in homes}
    for city in {h[1] for h in homes}:
        own = [h for h in homes if h[1] == city]
        stations = sorted({h[2] for h in own})
        x = np.array([[float(h[2] == s) for s in stations] + [np.log(h[4]) - 4.5, (h[5] - 2000) / 10, h[6] / 10] for h in own])
        y = np.log([h[3] for h in own])
        fitted = x @ np.linalg.lstsq(x, y, rcond=1e-10)[0]
        assert np.allclose([np.log(found[h[0]].expected_price) for h in own], fitted, atol=1e-6)
    assert found["only"].price_ratio == pytest.approx(1)


@pytest.mark.parametrize("job", [ph.repeated_adverts, ph.home_rent_estimate, ph.fair_price_estimate])
def test_jobs_give_one_row_a_listing(spark, small_dir, odd_dir, job):
    for root in (small_dir, odd_dir):
        urls = [r.url for r in job(spark, root).collect()]
        assert urls and len(urls) == len(set(urls))
