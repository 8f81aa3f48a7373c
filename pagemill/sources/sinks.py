"""Sinks: partitioned stage tables, atomic table versions and HTML documents.

* ``stage_sink`` writes a Parquet table partitioned by round and city and,
  with dynamic partition overwrite, replaces only the partitions present in
  the new data.
* ``publish_version`` writes a complete new version of a table next to the
  old ones and then switches a small pointer file, so a job never overwrites
  the path it is reading and readers never see half a table.
* ``html_sink`` writes each HTML document, of any length, as one file.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_CURRENT"  # pointer files are named _CURRENT.{version}


def stage_sink(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite", order_by: list[Column] | None = None) -> None:
    """Write a stage table partitioned by ``partition_by``, replacing only recomputed partitions.

    Rows are rebalanced by these columns first, so a folder gets few files and a large one still several writers.
    With ``order_by`` the rows of each folder are in that order, from one file to the next by name.
    """
    if order_by is None:
        out = df.hint("rebalance", *map(F.col, partition_by))
    else:
        # The writer sorts again by folder columns that may be empty, so a missing text is stored by the same folder
        # name in a column that can't be.
        texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        df = df.withColumns({c: F.coalesce(c, F.lit("")) for c in partition_by if c in texts})
        keys = [*map(F.col, partition_by), *order_by]
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def publish_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``path`` and point readers at it.

    Returns the version folder.  Earlier versions and pointers stay in place
    (readers of them are unaffected); removing them is the owner's decision.
    """
    spark = df.sparkSession
    # Microsecond time first, so versions sort by publication time; the random
    # suffix keeps two writers in the same microsecond apart.
    version = datetime.now(timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    target = f"{path.rstrip('/')}/{version}"
    if partition_by:
        w = df.hint("rebalance", *map(F.col, partition_by)).write.mode("errorifexists").partitionBy(*partition_by)
    else:
        w = df.write.mode("errorifexists")
    w.parquet(target)
    _write_pointer(spark, path, version)
    return target


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest published version of a table (the greatest pointer file)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        raise FileNotFoundError(f"no published version under {path}")
    names = [st.getPath().getName() for st in fs.listStatus(base)]
    pointers = sorted(n for n in names if n.startswith(POINTER + "."))
    if not pointers:
        raise FileNotFoundError(f"no published version under {path}")
    version = pointers[-1][len(POINTER) + 1:]
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")


def _write_pointer(spark: SparkSession, path: str, version: str) -> None:
    """Create ``_CURRENT.{version}`` under a hidden name, then rename it into place.

    Versions sort by time, so the greatest pointer names the newest table;
    no existing file is changed or removed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{POINTER}.{version}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/.{POINTER}.{uuid.uuid4().hex}")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    fs.rename(tmp, final)


def html_sink(fragments: DataFrame, path: str) -> DataFrame:
    """Write each document as one UTF-8 file ``NAME.html`` below ``path``; returns ``doc``, ``path`` and ``entries``.

    ``fragments``: doc, section, entry, html, in the order of section and entry, a line each.  One task writes a
    document as its sorted fragments stream by, so documents may be of any length, and different ones are written side
    by side.  Spark commits the files; then they are renamed, which works on any file system that Spark writes.
    Characters of a name that file systems don't take are written as ``%`` and their code.  An existing document is
    an error.
    """
    spark = fragments.sparkSession
    order = ["doc", "section", "entry"]
    parts = fragments.withColumn("doc", F.coalesce("doc", F.lit(""))).repartition("doc").sortWithinPartitions(*order)
    made = f"{path.rstrip('/')}/.parts-{uuid.uuid4().hex}"
    writer = parts.select("doc", "html").write.partitionBy("doc").option("lineSep", "\n").option("maxRecordsPerFile", 0)
    writer.text(made)

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(made).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for folder in fs.listStatus(hadoop.Path(made)):
        name = folder.getPath().getName()
        if name.startswith("doc="):
            (part,) = (f.getPath() for f in fs.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-"))
            target = hadoop.Path(f"{path.rstrip('/')}/{name[4:]}.html")
            if fs.exists(target) or not fs.rename(part, target):
                raise FileExistsError(str(target))
            names.append((unquote(name[4:]), f"{path.rstrip('/')}/{name[4:]}.html"))
    fs.delete(hadoop.Path(made), True)  # made above
    files = spark.createDataFrame(names, "doc string, path string")  # a name a document
    counts = fragments.filter("section = 1").groupBy("doc").agg(F.count(F.lit(1)).alias("entries"))
    return files.join(counts, "doc", "left").select("doc", "path", F.coalesce("entries", F.lit(0)).alias("entries"))


def report_sink(detail: DataFrame, stats: DataFrame, path: str, by: list[str], order_by: str | None = None) -> dict[str, str]:
    """Write a detail table and its per-dimension statistics, one report per group of ``by``.

    ``path/detail`` is partitioned by ``by`` and ``path/stats`` by ``by`` and dimension, each part ordered by
    ``order_by`` with missing values last, then by value.
    """
    detail_path, stats_path = f"{path.rstrip('/')}/detail", f"{path.rstrip('/')}/stats"
    stage_sink(detail, detail_path, by)
    order = [F.col(order_by).asc_nulls_last()] if order_by else []
    stage_sink(stats, stats_path, [*by, "dimension"], order_by=[*order, F.col("value")])
    return {"detail": detail_path, "stats": stats_path}
