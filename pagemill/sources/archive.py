"""The fetch log without its page texts.

Most reports about a crawl need a few small columns of the log, but page texts are nearly all of its size.  The
archive keeps them apart:

* ``lines``: one row per ``fetch_id`` with the log's small columns, ``has_html`` and ``text_id``, the SHA-256 of the page;
* ``texts``: each different page text once, with its ``text_id``;
* ``sources``: the log files that were read.

A run reads only log files that are new and adds only new lines and texts.  ``sources`` is written last, so a run
that broke off is made up for by the next one.  Jobs that don't parse pages use the lines where the archive lies
beside the log and has all its files (``fetch_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.sources.tables import exists, fetch_log, is_folder, table_path

ARCHIVE = "fetch_archive"
SMALL_COLUMNS = ["fetch_id", "url", "page_kind", "crawl_date", "attempt", "fetched_at", "logged_at", "ok", "http_status"]


def _read_files(spark: SparkSession, path: str) -> set[str]:
    """The log files that an archive has; a few names, not their rows."""
    return {r.file for r in spark.read.parquet(f"{path}/sources").collect()} if exists(spark, f"{path}/sources") else set()


def write_page_archive(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Bring the archive of the log below ``root`` up to date and return its folder, by default beside the log."""
    out = out or f"{root.rstrip('/')}/{ARCHIVE}"
    log_path = table_path(spark, root, "fetch_log")
    files = sorted(set(fetch_log(spark, root).inputFiles()) - _read_files(spark, out))
    if not files:
        return out
    reader = spark.read.option("basePath", log_path) if is_folder(spark, log_path) else spark.read
    log = reader.parquet(*files).withColumns({"has_html": F.col("html").isNotNull(), "text_id": F.sha2("html", 256)})
    new = {
        "texts": ("text_id", log.filter("has_html").select("text_id", "html").dropDuplicates(["text_id"])),
        "lines": ("fetch_id", log.select(*SMALL_COLUMNS, "has_html", "text_id").dropDuplicates(["fetch_id"])),
    }
    for table, (key, rows) in new.items():
        if exists(spark, f"{out}/{table}"):
            rows = rows.join(spark.read.parquet(f"{out}/{table}").select(key), key, "left_anti")
        rows.write.mode("append").parquet(f"{out}/{table}")
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.mode("append").parquet(f"{out}/sources")
    return out


def lines_folder(spark: SparkSession, root: str) -> str | None:
    """The archive beside the log, if it is there and has all files of the log."""
    path = f"{root.rstrip('/')}/{ARCHIVE}"
    return path if exists(spark, f"{path}/sources") and set(fetch_log(spark, root).inputFiles()) <= _read_files(spark, path) else None


def fetch_lines(spark: SparkSession, root: str, kinds: list[str] | None = None) -> DataFrame:
    """The log's small columns and ``has_html``, optionally for some page kinds.

    They come from the archive if that is current, so that no page text is read, and else from the log.
    """
    if archive := lines_folder(spark, root):
        lines = spark.read.parquet(f"{archive}/lines").select(*SMALL_COLUMNS, "has_html")
    else:
        lines = fetch_log(spark, root).select(*SMALL_COLUMNS, F.col("html").isNotNull().alias("has_html"))
    return lines.filter(F.col("page_kind").isin(list(kinds))) if kinds else lines
