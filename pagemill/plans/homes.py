"""Jobs that compare homes: repeated adverts, expected rents and fair prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators import homes as hm
from pagemill.plans.housing import sale_records
from pagemill.plans.rental import rental_harvest
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.tables import fetch_log

LABEL_ROOMS = "房屋户型"  # "rooms": bedrooms, living rooms and so on


def latest_homes(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """``url`` and these columns of every listing's latest typed record, which also has its ``city`` and ``rooms``."""
    read = ["attrs" if c == "rooms" else c for c in columns if c != "city"]
    records = sale_records(fetch_log(spark, root, ["sale"]), read, latest=True).withColumn("city", tx.host_label("url"))
    if "rooms" in columns:
        records = records.withColumn("rooms", F.try_element_at("attrs", F.lit(LABEL_ROOMS)))
    return records.select("url", *columns)


def repeated_adverts(spark: SparkSession, root: str) -> DataFrame:
    """Listings grouped into homes, so that a home advertised several times doesn't weigh several times in statistics."""
    ensure_checkpoint_dir(spark)
    # The groups are joined back to the listings; the pages are parsed once.
    return hm.repeated_adverts(latest_homes(spark, root, [*hm.SAME_HOME, "built_area", "total_price"]).checkpoint())


def home_rent_estimate(spark: SparkSession, root: str) -> DataFrame:
    """What each home for sale could earn in rent, by similar rentals near its station."""
    ensure_checkpoint_dir(spark)
    homes = latest_homes(spark, root, ["city", "station", "total_price", "usable_area"]).checkpoint()
    return hm.home_rent_estimate(homes, rental_harvest(spark, root)).select(
        "url", "city", "station", "total_price", "usable_area", "comparables", "expected_rent", "gross_yield"
    )


def fair_price_estimate(spark: SparkSession, root: str) -> DataFrame:
    """What each home should cost given its station, size, age and building height."""
    homes = latest_homes(spark, root, ["city", "station", "total_price", *hm.FEATURE_COLUMNS.values()])
    return hm.fair_price_estimate(homes).select("url", "city", "station", "total_price", "expected_price", "price_ratio")
