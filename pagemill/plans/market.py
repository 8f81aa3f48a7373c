"""Jobs on the housing market: a shortlist for buyers, a price index, and unsound records set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators import market as mk
from pagemill.plans import housing as ph
from pagemill.session import ensure_checkpoint_dir, scratch_path
from pagemill.sources.sinks import stage_sink


def best_value_homes(spark: SparkSession, root: str) -> DataFrame:
    """Homes of each round and city that no other beats on price, size, station distance and age together."""
    ensure_checkpoint_dir(spark)
    columns = ["crawl_date", "city", "url", "total_price", "usable_area", "station", "station_distance_m", "build_year"]
    homes = ph.sale_records_all_rounds(spark, root, [c for c in columns if c != "city"]).withColumn("city", tx.host_label("url")).select(*columns)
    # The result is joined back to the homes; the pages are parsed once.
    return mk.best_value_homes(homes.filter("total_price > 0 and usable_area > 0 and build_year > 0").checkpoint())


def home_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How asking prices moved in each city, each home compared only with itself."""
    return mk.home_price_index(ph.total_prices(spark, root).withColumn("city", tx.host_label("url")))


def write_sale_quarantine(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write sound sale records to ``out/clean`` and the others, with their faults, to ``out/quarantine``, by round.

    Price statistics read the clean table; the other one shows what to crawl again or correct.
    """
    ensure_checkpoint_dir(spark)
    records = mk.with_faults(ph.sale_details(spark, root)).checkpoint()  # both tables read it; pages are parsed once
    paths = {"clean": f"{out.rstrip('/')}/clean", "quarantine": f"{out.rstrip('/')}/quarantine"}
    stage_sink(records.filter(F.size("faults") == 0).drop("faults"), paths["clean"], ["crawl_date"])
    stage_sink(records.filter(F.size("faults") > 0), paths["quarantine"], ["crawl_date"])
    return paths


def sale_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every sale record with its faults, read back from a clean and a quarantine table written to the scratch folder."""
    paths = write_sale_quarantine(spark, root, scratch_path(spark, "sale-quarantine"))
    columns = ["url", "crawl_date", "total_price", "built_area", "usable_area", "faults"]
    clean = spark.read.parquet(paths["clean"]).withColumn("faults", F.array().cast("array<string>"))
    return clean.select(*columns).unionByName(spark.read.parquet(paths["quarantine"]).select(*columns))
