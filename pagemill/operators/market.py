"""The housing market as a whole: best offers, price indices and records that would distort both.

Rows of one city can be most of the table, so no step hands a city to one task: offers are compared in blocks, and an
index is solved from a few sums per pair of crawl rounds.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, eq, ge, le

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.operators.homes import hundredths
from pagemill.session import ensure_checkpoint_dir, ship_package

# ---------------------------------------------------------------- best offers

#: Different offers that one task compares with the candidates.
BLOCK_OFFERS = 20_000
#: Offers of each block, and of all blocks together, that are tried first against all others.
BLOCK_LEADERS, LEADERS = 50, 1000


def buyer_merits() -> dict[str, Column]:
    """What buyers weigh, each so that less is better."""
    return {
        "_price": F.col("total_price"),
        "_smallness": -hundredths("usable_area"),
        "_distance": F.col("station_distance_m"),
        "_age": -F.col("build_year"),
    }


def best_value_homes(homes: DataFrame, by: list[str] = ["crawl_date", "city"], block: int = BLOCK_OFFERS) -> DataFrame:
    """Homes that no other home of their group ``by`` beats, with ``beats``: how many homes each of them beats.

    A home beats another if it is at least as good in price, usable area (in hundredths), station distance and build
    year, and better in one of them.  Rows with one of these or a group column missing take no part.  Equal homes
    don't beat each other.

    Equal homes are compared once.  The offers with the best sum of merits first remove nearly all others; what they
    leave is compared with every offer.  Both comparisons run side by side on blocks of a group's offers.
    """
    ensure_checkpoint_dir(homes.sparkSession)
    values = buyer_merits()
    merits = list(values)
    rows = homes.withColumns(values).dropna(subset=[*by, *merits])
    offers = rows.groupBy(*by, *merits).agg(F.count(F.lit(1)).alias("homes")).checkpoint()
    # A better offer has a lower sum.  Rounding can break this, which costs time but changes no result.
    scale = [F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("spread")).alias(f"{m}_scale") for m in merits]
    groups = offers.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), *scale)
    score = sum(F.coalesce(F.try_divide(F.col(m) - F.col(f"{m}_scale.mean"), F.col(f"{m}_scale.spread")), F.lit(0.0)) for m in merits)
    offers = offers.join(groups, by).withColumns({"score": score, "block": F.pmod(F.xxhash64(*merits), "blocks").cast("int")})
    offers = offers.select(*by, "block", "blocks", *merits, "homes", "score").checkpoint()

    def first(df: DataFrame, keys: list[str], n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("score", *merits))
        return df.withColumn("place", place).filter(F.col("place") <= n).drop("place")

    def for_all_blocks(df: DataFrame) -> DataFrame:
        """One copy of each offer for every block of its group, with its columns renamed."""
        copies = df.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return copies.select(*(F.col(c).alias(f"{c}_c") for c in [*by, "block", *merits]))

    def every(columns: list[str], test) -> Column:
        return reduce(and_, (test(F.col(c), F.col(f"{c}_c")) for c in columns))

    leaders = for_all_blocks(first(first(offers, [*by, "block"], BLOCK_LEADERS), by, LEADERS))
    same_block, equal = every([*by, "block"], eq), every(merits, eq)
    candidates = offers.join(leaders, same_block & every(merits, ge) & ~equal, "left_anti").checkpoint()

    beaten, beats = every(merits, le), every(merits, ge)
    met = offers.join(for_all_blocks(candidates), same_block & (beaten | beats))  # each candidate meets itself
    best = met.groupBy(*by, *(F.col(f"{m}_c").alias(m) for m in merits)).agg(
        F.max(beaten & ~equal).alias("beaten"), F.sum(F.when(beats & ~equal, F.col("homes")).otherwise(0)).alias("beats")
    )
    return rows.join(best.filter("not beaten").drop("beaten"), [*by, *merits]).select(*homes.columns, "beats")


# ---------------------------------------------------------------- price index


def round_levels(shared: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Least-squares level of each round against the first; NaN for rounds that no chain of homes links to it.

    ``shared[t, s]`` sums, over homes priced in both rounds, 1 / (number of the home's rounds); ``moves[t]`` sums what
    homes in round t differ from their own mean.
    """
    linked, border = np.zeros(len(moves), bool), np.zeros(len(moves), bool)
    border[0] = True
    while border.any():
        linked |= border
        border = (shared[border] > 0).any(axis=0) & ~linked
    levels = np.where(linked, 0.0, np.nan)
    free = np.flatnonzero(linked)[1:]
    if len(free):
        between = shared - np.diag(np.diag(shared))
        system = np.diag(between.sum(axis=1)) - between
        levels[free] = np.linalg.solve(system[np.ix_(free, free)], moves[free])
    return levels


def home_price_index(prices: DataFrame) -> DataFrame:
    """``city, crawl_date, homes, price_index``: asking prices of each round, 100 in a city's earliest.

    ``prices`` has ``city, url, crawl_date`` and ``total_price``, one row per url and round.  Only prices above 0 of
    homes with at least two of them count.  The logarithm of the price is fitted by least squares with a constant for
    each home and one for each round, so every home is compared with itself only.  The index is NULL for rounds that no
    chain of homes links to the earliest.

    Homes priced in the same rounds are added up first.  One task then solves a city's rounds, of which there are as
    many as weeks in the log.
    """
    ship_package(prices.sparkSession)
    priced = prices.filter("total_price > 0 and url is not null and crawl_date is not null")
    offer = F.struct("crawl_date", F.ln("total_price").alias("log_price"))
    homes = priced.groupBy("city", "url").agg(F.array_sort(F.collect_list(offer)).alias("offers")).filter("size(offers) > 1")
    mean = F.aggregate("offers.log_price", F.lit(0.0), lambda a, x: a + x) / F.size("offers")
    rows = homes.select("city", F.col("offers.crawl_date").alias("rounds"), mean.alias("mean"), F.explode("offers").alias("offer"))
    alike = rows.groupBy("city", "rounds", "offer.crawl_date").agg(
        F.count(F.lit(1)).alias("homes"), F.sum(F.col("offer.log_price") - F.col("mean")).alias("move"))
    pairs = alike.select("*", F.explode("rounds").alias("other"))
    own = F.col("other") == F.col("crawl_date")
    sums = pairs.groupBy("city", "crawl_date", "other").agg(
        F.sum(F.when(own, F.col("homes")).otherwise(0)).alias("homes"),
        F.sum(F.when(own, F.col("move")).otherwise(0.0)).alias("move"),
        F.sum(F.col("homes") / F.size("rounds")).alias("shared"),
    )

    def solve(city: pd.DataFrame) -> pd.DataFrame:
        table = city.pivot(index="crawl_date", columns="other", values="shared").sort_index(axis=0).sort_index(axis=1)
        own = city[city["crawl_date"] == city["other"]].sort_values("crawl_date")
        levels = round_levels(table.fillna(0.0).to_numpy(), own["move"].to_numpy())
        index = pd.Series(100 * np.exp(levels), dtype=object)
        return pd.DataFrame({
            "city": own["city"].to_numpy(), "crawl_date": own["crawl_date"].to_numpy(), "homes": own["homes"].to_numpy(),
            "price_index": index.where(~np.isnan(levels), None).to_numpy(),
        })

    return sums.groupBy("city").applyInPandas(solve, "city string, crawl_date date, homes bigint, price_index double")


# ---------------------------------------------------------------- unsound records


def with_faults(records: DataFrame) -> DataFrame:
    """Add ``faults``: what makes a sale record's price or areas unusable, an empty list for a sound one.

    A missing value counts as 0.  Areas are compared in hundredths of a square metre.
    """
    none = lambda c: F.coalesce(F.col(c), F.lit(0)) == 0
    above = (F.col("built_area") > 0) & (hundredths("usable_area") > hundredths("built_area"))
    tests = {"no_price": none("total_price"), "no_built_area": none("built_area"), "no_usable_area": none("usable_area"), "usable_above_built": above}
    return records.withColumn("faults", F.array_compact(F.array(*(F.when(test, name) for name, test in tests.items()))))
