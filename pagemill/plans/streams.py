"""Streaming jobs run to completion over the stored fetch log.

Each job starts its stream with an ``availableNow`` trigger, so it processes
everything present and stops; run again later it resumes from its
checkpoint and reads only new files.  Output and checkpoint folders are new
folders under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagemill.session import scratch_path
from pagemill.sources.archive import lines_folder
from pagemill.streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_page_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Page snapshots maintained from the fetch log read as a stream."""
    out, ckpt = _paths(spark, "page-snapshots")
    jobs.start_page_snapshots(spark, root, out, ckpt).awaitTermination()
    return jobs.read_page_snapshots(spark, out).select("url", "crawl_date", "chosen_fetch_id", "attempt", "pending")


def stream_crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Running per-round crawl counts from the fetch log read as a stream."""
    out, ckpt = _paths(spark, "crawl-health")
    archive = lines_folder(spark, root)
    source = (archive, "lines") if archive else (root, "fetch_log")
    jobs.start_crawl_health(spark, source[0], out, ckpt, table=source[1]).awaitTermination()
    return jobs.read_crawl_health(spark, out).select("crawl_date", "page_kind", "attempts", "usable", "blocked")


def incremental_sale_enrich(spark: SparkSession, root: str) -> DataFrame:
    """The sale-detail table kept current from new detail pages in the fetch log stream."""
    out, ckpt = _paths(spark, "sale-enrich")
    jobs.start_sale_enrich(spark, root, out, ckpt).awaitTermination()
    return jobs.read_sale_enrich(spark, out)


# Reference SQL (DuckDB dialect): the final results the streams must reach.
STREAM_CRAWL_HEALTH_SQL = """
SELECT crawl_date, page_kind,
       count(DISTINCT fetch_id) AS attempts,
       count(DISTINCT fetch_id) FILTER (WHERE ok AND html IS NOT NULL) AS usable,
       count(DISTINCT fetch_id) FILTER (WHERE http_status IN (403, 503)) AS blocked
FROM fetch_log GROUP BY crawl_date, page_kind
"""

STREAM_PAGE_SNAPSHOTS_SQL = """
WITH keys AS (SELECT DISTINCT url, crawl_date FROM fetch_log),
chosen AS (
    SELECT url, crawl_date, fetch_id, attempt,
           row_number() OVER (PARTITION BY url, crawl_date ORDER BY attempt, fetch_id) AS rn
    FROM fetch_log WHERE ok AND html IS NOT NULL AND attempt BETWEEN 1 AND 10
)
SELECT k.url, k.crawl_date, c.fetch_id AS chosen_fetch_id, c.attempt, c.fetch_id IS NULL AS pending
FROM keys k LEFT JOIN chosen c ON k.url = c.url AND k.crawl_date = c.crawl_date AND c.rn = 1
"""
