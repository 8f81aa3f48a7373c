"""Incremental versions of the crawl jobs, on Structured Streaming.

The fetch log is read as a file stream.  Every job writes each micro-batch's
output into its own ``batch_id=N`` partition with dynamic partition
overwrite, so a replayed batch (after a restart from the checkpoint)
replaces its own output instead of adding to it.  Readers then reduce the
batch outputs to the current answer:

* page snapshots: each batch's best usable fetch per (url, crawl_date); the best
  of all batches is current, so the stream keeps no state;
* crawl counts: a narrow row per line, which readers reduce to one per ``fetch_id``, so
  that lines count once however late and however often they come;
* sale details: each new usable sale fetch is parsed once, in the batch where
  it arrives; readers keep the latest snapshot per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.operators import housing as hs
from pagemill.sources.snapshots import TASKS_PER_CORE, has_page, usable
from pagemill.sources.tables import is_folder, table_path

BATCH = "batch_id"


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A table under ``root`` read as a file stream (a ``name.parquet`` file or a folder)."""
    path = table_path(spark, root, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not is_folder(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _batch_writer(out_path: str, partition_by: tuple[str, ...] = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *partition_by)
            .parquet(out_path)
        )

    return write


def _run(query_df: DataFrame, fn, checkpoint: str, output_mode: str = "update", available_now: bool = True):
    w = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- page snapshots


def snapshot_updates(log: DataFrame, max_attempts: int = 10) -> DataFrame:
    """The best usable fetch per (url, crawl_date) among some log lines."""
    best = F.min_by(
        F.struct(F.col("fetch_id").alias("chosen_fetch_id"), F.col("attempt")),
        F.when(usable(max_attempts), F.struct("attempt", "fetch_id")),
    )
    return log.groupBy("url", "crawl_date").agg(best.alias("s")).select(
        "url", "crawl_date", "s.chosen_fetch_id", "s.attempt", F.col("s.chosen_fetch_id").isNull().alias("pending")
    )


def start_page_snapshots(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the snapshot stream; returns the StreamingQuery."""
    log = stream_table(spark, root, "fetch_log", max_files=max_files).select(
        "url", "crawl_date", "fetch_id", "attempt", "ok", "html"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(out_path)(snapshot_updates(batch), batch_id)

    return _run(log, write, checkpoint, "append", available_now)


def read_page_snapshots(spark: SparkSession, out_path: str) -> DataFrame:
    """Current snapshots: for every key, the best fetch of all batches; pending while there is none."""
    out = spark.read.parquet(out_path)
    best = F.min_by(F.struct("chosen_fetch_id", "attempt"), F.when(~F.col("pending"), F.struct("attempt", "chosen_fetch_id")))
    return out.groupBy("url", "crawl_date").agg(best.alias("s")).select(
        "url", "crawl_date", "s.chosen_fetch_id", "s.attempt", F.col("s.chosen_fetch_id").isNull().alias("pending")
    )


# ---------------------------------------------------------------- crawl counts


def start_crawl_health(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None, table: str = "fetch_log"):
    """Start (or resume) the running crawl counts.

    ``table`` below ``root`` is the log or the lines of its archive.  However late a line comes, it counts.
    """
    log = stream_table(spark, root, table, max_files=max_files)
    lines = log.select("fetch_id", "crawl_date", "page_kind", (F.col("ok") & has_page(log)).alias("usable"),
                       F.coalesce(F.col("http_status").isin(403, 503), F.lit(False)).alias("blocked"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(out_path)(batch.dropDuplicates(["fetch_id"]), batch_id)

    return _run(lines, write, checkpoint, "append", available_now)


def read_crawl_health(spark: SparkSession, out_path: str) -> DataFrame:
    """Running totals over the narrow rows of all batches; repeated lines count once."""
    return spark.read.parquet(out_path).dropDuplicates(["fetch_id"]).groupBy("crawl_date", "page_kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked"),
    )


# ---------------------------------------------------------------- sale details

ENRICH_COLUMNS = ["url", "crawl_date", "listing_id", "total_price", "community", "usable_area", "built_area",
                  "followers", "days_listed", "station", "usable_unit_price"]


def incremental_enrich(pages_stream: DataFrame, target: str, checkpoint: str,
                       enrich, key: tuple[str, ...] = ("url", "crawl_date"),
                       order: tuple[str, ...] = ("attempt", "fetch_id"), available_now: bool = True):
    """Extract details only from pages that are new, saving each micro-batch as it goes.

    ``pages_stream`` is a streaming DataFrame of usable pages (``key``,
    ``order`` columns and ``html``).  In every micro-batch ``enrich(pages)``
    turns each page into a detail row that keeps the ``key`` and ``order``
    columns.  The first row per key by ``order`` is written to ``target`` under
    the batch's own partition.  Pages are read before that choice, which sorts
    its rows: details are small and pages are large.  The
    checkpoint records which input files were read, so a restart neither
    repeats nor loses input, and a replayed batch replaces its own output.
    Returns the StreamingQuery.
    """
    key, order = list(key), list(order)

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = TASKS_PER_CORE * batch.sparkSession.sparkContext.defaultParallelism
        rows = enrich(batch.repartition(parts, *order))
        found = [c for c in rows.columns if c not in key]
        best = rows.groupBy(*key).agg(F.min_by(F.struct(*found), F.struct(*order)).alias("_b"))
        _batch_writer(target)(best.select(*(c if c in key else F.col(f"_b.{c}").alias(c) for c in rows.columns)), batch_id)

    return _run(pages_stream, write, checkpoint, "append", available_now)


def start_sale_enrich(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None, max_attempts: int = 10):
    """Start (or resume) incremental extraction of new sale detail pages."""
    log = stream_table(spark, root, "fetch_log", max_files=max_files)
    sale = log.filter((F.col("page_kind") == "sale") & usable(max_attempts)).select(
        "url", "crawl_date", "fetch_id", "attempt", "html"
    )

    def enrich(pages: DataFrame) -> DataFrame:
        rec = hs.sale_records(hs.sale_page_fields(pages, keep=("url", "crawl_date", "fetch_id", "attempt")))
        return rec.select(*ENRICH_COLUMNS, "fetch_id", "attempt")

    return incremental_enrich(sale, out_path, checkpoint, enrich, available_now=available_now)


def read_sale_enrich(spark: SparkSession, out_path: str) -> DataFrame:
    """The sale-detail table: per listing, its latest snapshot (round, then lowest attempt, then fetch_id)."""
    out = spark.read.parquet(out_path)
    rest = [c for c in ENRICH_COLUMNS if c != "url"]
    best = F.max_by(F.struct(*rest), F.struct("crawl_date", -F.col("attempt"), -F.col("fetch_id")))
    return out.groupBy("url").agg(best.alias("s")).select("url", *[F.col(f"s.{c}").alias(c) for c in rest])
