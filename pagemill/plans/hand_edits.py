"""Listing tables that people edit by hand, kept up to date without losing their edits.

Each crawl round and city has a raw copy of its listing table and an editable one.  Both are versioned tables
(``sources.sinks.publish_version``): an editor publishes a changed version, and so does each run here, so that nobody
overwrites what another one reads.

A copy counts as a whole.  It begins with a row without a url, so that one whose listings were all deleted is still
there.  Copies are only created for a round and city that has neither, so deleted listings don't come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.sinks import publish_version, read_current

COPY = ["crawl_date", "city"]
DETAILS = ["progress", "total_price", "usable_area", "station"]
COLUMNS = [*COPY, "url", "district", "area", *DETAILS]


def raw_copies(harvest: DataFrame) -> DataFrame:
    """The listings of each round and city (``sale_harvest``) with their places, details still to be filled in."""
    empty = {c: F.lit(None).cast(harvest.schema[c].dataType) for c in DETAILS}
    return with_first_rows(harvest.select(*COPY, "url", "district", "area").withColumns(empty), harvest)


def with_first_rows(listings: DataFrame, copies: DataFrame) -> DataFrame:
    """Add the first row of every copy, the rounds and cities of ``copies``, to their listings."""
    return listings.select(*COLUMNS).unionByName(copies.select(*COPY).distinct(), allowMissingColumns=True)


def _current(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return read_current(spark, path).select(*COLUMNS)
    except FileNotFoundError:
        return like.limit(0)


def fill_listing_copies(spark: SparkSession, harvest: DataFrame, out: str) -> DataFrame:
    """Fill in the details that are missing in the listing copies below ``out``, and return all their listings.

    The editable copy of a round and city (``out/edit``) is taken if there is one, even if it has no listing left, and
    else the raw one (``out/raw``).  Rows without ``progress`` take their details from ``harvest``; rows with it keep every cell.
    The result becomes the new editable version.  ``copy_used`` tells ``edit`` or ``raw``.
    """
    ensure_checkpoint_dir(spark)
    fresh = raw_copies(harvest)
    edited, raw = (_current(spark, f"{out.rstrip('/')}/{name}", fresh) for name in ("edit", "raw"))
    missing = fresh.join(edited.select(*COPY).union(raw.select(*COPY)).distinct(), COPY, "left_anti").checkpoint()
    if missing.limit(1).count():
        raw = raw.unionByName(missing)
        publish_version(raw, f"{out.rstrip('/')}/raw")
    unedited = raw.join(edited.select(*COPY).distinct(), COPY, "left_anti")
    taken = edited.withColumn("copy_used", F.lit("edit")).unionByName(unedited.withColumn("copy_used", F.lit("raw")))

    found = harvest.select("crawl_date", "url", F.lit(True).alias("_found"), *(F.col(c).alias(f"_{c}") for c in DETAILS))
    fill = F.col("progress").isNull() & F.col("_found").isNotNull()
    filled = taken.join(found, ["crawl_date", "url"], "left").select(
        *(F.when(fill, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in DETAILS else c for c in COLUMNS), "copy_used"
    ).checkpoint()
    publish_version(filled.drop("copy_used"), f"{out.rstrip('/')}/edit")
    return filled.filter("url is not null")
