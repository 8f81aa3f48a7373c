"""Image jobs: file listing, numbering, slugs, conversion plans, matching and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.functions import text as tx
from pagemill.operators import media as md
from pagemill.plans.titles import title_details
from pagemill.sources.tables import read_table

DEFAULT_BASE_URL = "https://images.example.com/files/"


def asset_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw image files with their folder, extension and image flag."""
    return md.asset_scan(read_table(spark, root, "image_files"))


def asset_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Files numbered from 0 within each folder, in file-name order."""
    files = read_table(spark, root, "image_files").select("file_id", "folder", "file_name")
    return md.asset_sequence(files).select("file_id", "folder", "file_name", "seq")


def romanized_slug(spark: SparkSession, root: str) -> DataFrame:
    """Romanised slug of each title's sanitised Chinese name."""
    t = title_details(spark, root).select("url", tx.safe_name("cn_name").alias("safe_name"))
    return md.romanize(t, read_table(spark, root, "readings"), "safe_name").select("url", "safe_name", "slug")


def image_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Conversion plan of every readable image."""
    m = md.image_manifest(read_table(spark, root, "image_files"), read_table(spark, root, "readings"))
    return m.select("file_id", "path", "destination", "target_width", "target_height")


def asset_matching(spark: SparkSession, root: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each title's images with their public URLs, by exact slug match."""
    slugs = romanized_slug(spark, root).select("url", "slug")
    m = md.image_manifest(read_table(spark, root, "image_files"), read_table(spark, root, "readings"))
    return md.asset_matching(slugs, m.select("slug", "file_id", "destination"), base_url)


# Reference SQL (DuckDB dialect) stating the same results as the jobs above.
ASSET_SCAN_SQL = """
SELECT file_id,
       string_split(path, '/')[-2] AS folder_from_path,
       file_name,
       CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END AS extension,
       coalesce(CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END
                IN ('jpg', 'jpeg', 'png', 'webp'), false)
         AND width IS NOT NULL AND height IS NOT NULL AS is_image,
       length
FROM image_files
"""

ASSET_SEQUENCE_SQL = """
SELECT file_id, folder, file_name,
       (row_number() OVER (PARTITION BY folder ORDER BY file_name::BLOB, file_id) - 1)::INTEGER AS seq
FROM image_files
"""
