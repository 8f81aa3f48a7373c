"""Jobs that write stage tables and reports.

The query jobs in this package return lazy DataFrames.  The jobs here
persist them the way a crawl pipeline runs day to day:

* tables are written partitioned (by crawl round, city, dimension) with
  dynamic partition overwrite, so a rerun for one round replaces only the
  partitions it recomputes;
* small per-round summaries are computed from the written table, so the
  expensive plan (page parsing) never runs twice;
* tables that are not split by round (the merged listing table, the rental
  tables, the title stage tables) are published as new versions and
  switched by a pointer file, so a job never overwrites the path it reads
  and never deletes an earlier version;
* the title catalogue is split into stage tables (fields, links,
  translations) that later stages read back, so each stage can rerun alone.

Every job takes the input root and an output folder and returns what it
wrote (paths and small counts).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators import housing as hs
from pagemill.operators import titles as tt
from pagemill.plans import crawl as pc
from pagemill.plans import housing as ph
from pagemill.plans import rental as pr
from pagemill.plans import titles as pt
from pagemill.sources.sinks import publish_version, read_current, stage_sink
from pagemill.sources.tables import read_table


def write_page_snapshots(spark: SparkSession, root: str, out: str) -> str:
    """Page snapshots partitioned by crawl round."""
    stage_sink(pc.page_snapshots(spark, root), out, ["crawl_date"])
    return out


def write_sale_harvest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The sale-listing table partitioned by round and city; returns per-round counts.

    Listings without a usable detail page stay in the table as pending rows
    (progress NULL).  The counts (indexed, detailed, pending per round) are
    read back from the written table.
    """
    stage_sink(ph.sale_harvest(spark, root), out, ["crawl_date", "city"])
    return hs.harvest_counts(spark.read.parquet(out))


def write_sale_price_report(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Detail rows and per-dimension means for every round and city.

    ``detail`` is partitioned by round and city; ``means`` by round, city and
    dimension, each part ordered by mean built unit price, missing last.
    """
    detail_path, means_path = os.path.join(out, "detail"), os.path.join(out, "means")
    detail = ph.sale_harvest_full(spark, root).filter(F.col("progress") == 1)
    cols = hs.SALE_HARVEST_COLUMNS + [d for d in ph.SALE_DIMENSIONS if d not in hs.SALE_HARVEST_COLUMNS]
    stage_sink(detail.select(*cols), detail_path, ["crawl_date", "city"])
    means = ph.price_means(spark.read.parquet(detail_path))
    stage_sink(means, means_path, ["crawl_date", "city", "dimension"],
               order_by=[F.col("mean_built_unit_price").asc_nulls_last(), F.col("value")])
    return {"detail": detail_path, "means": means_path}


def write_sale_peer_report(spark: SparkSession, root: str, out: str) -> str:
    """One report per round and city: detailed homes, cheapest against their station's mean first."""
    stage_sink(ph.sale_peer_report(spark, root), out, ["crawl_date", "city"], order_by=[F.col("rank")])
    return out


def write_title_profile(spark: SparkSession, root: str, out: str) -> str:
    """The title profile with one part per dimension, ordered by value."""
    stage_sink(pt.title_profile(spark, root), out, ["dimension"], order_by=[F.col("value")])
    return out


def write_rental_harvest(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """The station table and the rental table (cards with a missing size are kept).

    Each is published as a new version under ``out/stations`` and
    ``out/rentals`` (read the newest with ``read_current``); earlier
    versions are left in place.
    """
    return {
        "stations": publish_version(pr.station_index(spark, root), os.path.join(out, "stations")),
        "rentals": publish_version(pr.rental_harvest(spark, root), os.path.join(out, "rentals")),
    }


def write_rental_price_report(spark: SparkSession, root: str, out: str) -> str:
    """The rental report with one part per dimension, each ordered by rank."""
    report = pr.rental_price_report(spark, root)
    stage_sink(report, out, ["dimension"], order_by=[F.col("rank")])
    return out


def with_places(known: DataFrame, index: DataFrame) -> DataFrame:
    """Listings (``known``) with the places of ``index`` and those they had: one row per url, city and area.

    All rows of a url share its details.  A listing without any place keeps a row without one.
    """
    place = ["url", "city", "area"]
    # A place whose district the index doesn't know keeps the one it had.
    had = known.filter("area is not null").select(*place, F.col("district").alias("had"))
    places = index.select(*place, "district").join(had, place, "full").groupBy(*place).agg(F.coalesce(F.max("district"), F.max("had")).alias("district"))
    details = known.drop("city", "district", "area").dropDuplicates(["url"])
    return places.join(details, "url", "full").select("url", "city", "district", "area", *[c for c in details.columns if c != "url"])


def publish_listing_upsert(spark: SparkSession, root: str, table: str) -> str:
    """Merge the latest details into the listing table and publish it as a new version.

    The base is the newest published version with the places (city, district
    and area) that the index has now: new listings come in, known ones get
    places they lacked, and details stay when their pages leave the log.  The merge is written to a new
    version folder and a pointer file is switched afterwards, so readers see
    the old table or the new one, never a mix, and the path being read is
    never overwritten.
    """
    index = ph.listing_index(spark, root).select("url", "city", "district", "area")
    try:
        base = with_places(read_current(spark, table), index)
    except FileNotFoundError:
        base = index
    merged = ph.listing_upsert(spark, root, base)
    return publish_version(merged, table)


TITLE_STAGES = ("fields", "provider_links", "search_links", "translations")


def write_title_stages(spark: SparkSession, root: str, out: str,
                       stages: tuple[str, ...] = TITLE_STAGES) -> dict[str, str]:
    """Stage tables of the title catalogue: fields, links and translations.

    ``fields`` holds the parsed title pages (with the raw provider buttons);
    ``provider_links`` and ``search_links`` the resolved links; and
    ``translations`` the stored translations of genre and actors.  Each
    stage is published as a new version under ``out/{stage}``, so any stage
    can be rerun alone (pass ``stages``) while the others keep their newest
    version; the catalogue is built from the newest versions by
    ``catalogue_from_stages``.
    """
    paths = {}
    if "fields" in stages:
        paths["fields"] = publish_version(pt.parsed_titles(spark, root), os.path.join(out, "fields"))
    fields = read_current(spark, os.path.join(out, "fields"))
    if "provider_links" in stages:
        paths["provider_links"] = publish_version(
            tt.provider_links(fields.select("url", "buttons"), pt.redirect_resolution(spark, root)),
            os.path.join(out, "provider_links"))
    if "search_links" in stages:
        paths["search_links"] = publish_version(pt.search_link_matches(spark, root), os.path.join(out, "search_links"))
    if "translations" in stages:
        paths["translations"] = publish_version(
            tt.translate_columns(fields.select("url", "genre", "actors"), ["genre", "actors"],
                                 read_table(spark, root, "translation_memory")),
            os.path.join(out, "translations"))
    return paths


def catalogue_from_stages(spark: SparkSession, out: str) -> DataFrame:
    """The title catalogue assembled from the newest stage tables under ``out``."""
    return pt.assemble_catalogue(*[read_current(spark, os.path.join(out, name)) for name in TITLE_STAGES])
