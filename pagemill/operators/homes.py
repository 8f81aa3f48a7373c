"""Comparing homes: repeated adverts, what a home could earn in rent, and what it should cost.

Each operator first reduces its rows to something whose number doesn't grow with the busiest station or the most
advertised community: bins of areas, different areas, or a few sums a city.  Only these meet in windows and joins.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir, ship_package


def hundredths(value: str) -> Column:
    """A number in whole hundredths, rounded half up, so that areas compare exactly; NULL for what isn't finite."""
    return (F.col(value).try_cast("decimal(18,2)") * 100).cast("bigint")


# ---------------------------------------------------------------- repeated adverts

SAME_HOME = ["city", "community", "floor_band", "total_floors", "rooms"]


def repeated_adverts(listings: DataFrame, same: list[str] = SAME_HOME, apart: int = 50) -> DataFrame:
    """Listings (``url``) that advertise one home: ``url, home_id, adverts, lowest_price, highest_price``.

    Two listings are alike if all columns of ``same`` are equal and their ``built_area`` differs by at most
    ``apart`` hundredths.  Alike listings are one home, and so are chains of them.  A listing with any of these
    values missing is a home of its own.  ``home_id`` is the home's smallest url.  Prices of 0 don't count.

    Areas are put into bins so narrow that all areas of a bin are alike.  Chains are then found among the bins of a
    key, of which there are few however many listings it has.
    """
    area = hundredths("built_area")
    priced = F.when(F.col("total_price") > 0, F.col("total_price"))
    rows = listings.select("url", *same, area.alias("_area"), priced.alias("_price"))
    rows = rows.withColumn("_bin", F.floor(F.col("_area") / (apart + 1)))
    known = F.col("_bin").isNotNull()
    for c in same:
        known = known & F.col(c).isNotNull()
    bins = rows.filter(known).groupBy(*same, "_bin").agg(
        F.min("_area").alias("least"), F.max("_area").alias("most"), F.min("url").alias("first"),
        F.count(F.lit(1)).alias("n"), F.min("_price").alias("low"), F.max("_price").alias("high"),
    )
    in_order = Window.partitionBy(*same).orderBy("_bin")
    gap = F.col("least") - F.lag("most").over(in_order) > apart
    chained = bins.withColumn("gap", gap.cast("int")).withColumn("chain", F.coalesce(F.sum("gap").over(in_order), F.lit(0)))
    home = Window.partitionBy(*same, "chain")
    homes = chained.select(
        *same, "_bin", F.min("first").over(home).alias("home_id"), F.sum("n").over(home).alias("adverts"),
        F.min("low").over(home).alias("lowest_price"), F.max("high").over(home).alias("highest_price"),
    )
    return rows.join(homes, [*same, "_bin"], "left").select(
        "url", F.coalesce("home_id", "url").alias("home_id"), F.coalesce("adverts", F.lit(1)).cast("bigint").alias("adverts"),
        F.when(F.col("home_id").isNull(), F.col("_price")).otherwise(F.col("lowest_price")).alias("lowest_price"),
        F.when(F.col("home_id").isNull(), F.col("_price")).otherwise(F.col("highest_price")).alias("highest_price"),
    )


# ---------------------------------------------------------------- rent estimates

#: Sizes in one bin differ by this factor at most.  A busy station's rentals are spread over dozens of bins.
BIN_RATIO = 1.05


def home_rent_estimate(homes: DataFrame, rentals: DataFrame, least: int = 80, most: int = 120) -> DataFrame:
    """Add ``comparables``, ``expected_rent`` (a month) and ``gross_yield`` (a year) to homes.

    ``homes`` has ``city, station, usable_area`` and ``total_price`` in units of 10,000; ``rentals`` has ``city,
    station, price, size`` and ``rent_per_area``.  Rentals near the same station with ``least`` to ``most`` per cent of
    the home's area are comparable, both ends included.  The expected rent is their exact median per area times the
    home's area, NULL without comparables.

    Homes of one station and area have the same comparables, which are looked up once.
    """
    near = ["city", "station"]
    homes = homes.withColumn("_area", hundredths("usable_area"))
    bin_of = lambda x: F.floor(F.log(F.greatest(x, F.lit(1)).cast("double")) / math.log(BIN_RATIO))
    low, high = F.floor(F.col("_area") * least / 100), F.ceil(F.col("_area") * most / 100)
    areas = homes.filter("_area > 0").select(*near, "_area").distinct()
    areas = areas.withColumn("_bin", F.explode(F.sequence(bin_of(low), bin_of(high))))
    offers = rentals.filter("price > 0").select(*near, hundredths("size").alias("_size"), "rent_per_area")
    offers = offers.filter("_size > 0").groupBy(*near, "_size", "rent_per_area").agg(F.count(F.lit(1)).alias("n"))
    fits = (F.col("_size") * 100 >= F.col("_area") * least) & (F.col("_size") * 100 <= F.col("_area") * most)
    found = areas.join(offers.withColumn("_bin", bin_of(F.col("_size"))), [*near, "_bin"]).filter(fits)
    found = found.groupBy(*near, "_area").agg(F.sum("n").alias("comparables"), F.percentile("rent_per_area", 0.5, F.col("n")).alias("_median"))
    priced = F.when(F.col("total_price") != 0, F.try_divide(12 * F.col("expected_rent"), F.col("total_price") * 10000))
    return (
        homes.join(found, [*near, "_area"], "left")
        .withColumn("comparables", F.coalesce("comparables", F.lit(0)).cast("bigint"))
        .withColumn("expected_rent", F.col("_median") * F.col("usable_area"))
        .withColumn("gross_yield", priced)
        .drop("_area", "_median")
    )


# ---------------------------------------------------------------- fair prices

#: What a home's price depends on besides its station.
PRICE_FEATURES = {"size": F.ln, "year": lambda c: c.cast("double"), "floors": lambda c: c.cast("double")}
FEATURE_COLUMNS = {"size": "built_area", "year": "build_year", "floors": "total_floors"}


def slopes(products: np.ndarray, with_target: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Least-squares slopes from sums over centred features; the smallest ones where several fit equally well.

    ``products`` has the features' sums with each other, ``with_target`` with the target, and ``squares`` those of
    the features before they were centred: what centring leaves of a constant feature is a rounding error of these.
    """
    own = np.diag(products)
    scale = np.where(own > 1e-20 * squares, np.sqrt(np.maximum(own, 1e-300)), np.inf)
    return np.linalg.pinv(products / np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (with_target / scale) / scale


def fair_price_estimate(homes: DataFrame) -> DataFrame:
    """Add ``expected_price`` and ``price_ratio`` (price over expected price) to homes.

    ``homes`` has ``city, station, total_price, built_area, build_year`` and ``total_floors``; only rows where all are
    known and above 0 stay.  In each city the logarithm of the price is fitted by least squares: a constant for each
    station, and slopes that the whole city shares.  Centring within stations takes the constants out of the fit, and
    then a few sums a city decide the slopes, so no task sees a whole city.
    """
    ensure_checkpoint_dir(homes.sparkSession)
    ship_package(homes.sparkSession)
    names = list(PRICE_FEATURES)
    columns = homes.columns
    positive = F.col("station").isNotNull() & (F.col("total_price") > 0)
    for c in FEATURE_COLUMNS.values():
        positive = positive & (F.col(c) > 0)
    values = {f"_{k}": f(F.col(FEATURE_COLUMNS[k])) for k, f in PRICE_FEATURES.items()} | {"_price": F.ln("total_price")}
    rows = homes.filter(positive).withColumns(values).checkpoint()
    means = rows.groupBy("city", "station").agg(*(F.avg(c).alias(f"{c}_mean") for c in values))
    rows = rows.join(means, ["city", "station"]).withColumns({f"{c}_off": F.col(c) - F.col(f"{c}_mean") for c in values}).checkpoint()

    total = lambda a, b: F.sum(F.col(a) * F.col(b))
    sums = rows.groupBy("city").agg(
        F.array(*(total(f"_{a}_off", f"_{b}_off") for a in names for b in names)).alias("products"),
        F.array(*(total(f"_{a}_off", "_price_off") for a in names)).alias("with_target"),
        F.array(*(total(f"_{a}", f"_{a}") for a in names)).alias("squares"),
    )

    def solve(batches):
        for batch in batches:
            found = [
                slopes(np.array(r["products"]).reshape(len(names), -1), np.array(r["with_target"]), np.array(r["squares"])).tolist()
                for r in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("city"), pa.array(found, pa.list_(pa.float64()))], names=["city", "slopes"])

    fitted = F.col("_price_mean")
    for k, name in enumerate(names):
        fitted = fitted + F.col("slopes")[k] * F.col(f"_{name}_off")
    rows = rows.join(sums.mapInArrow(solve, "city string, slopes array<double>"), "city").withColumn("expected_price", F.exp(fitted))
    return rows.select(*columns, "expected_price", (F.col("total_price") / F.col("expected_price")).alias("price_ratio"))
