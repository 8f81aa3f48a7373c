"""Scans of the stored tables.

All tables are Parquet, one folder or file per table under a root.  Readers
return lazy DataFrames so that Catalyst can push filters and column pruning
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``root/name.parquet`` if it is there, else the folder ``root/name``, on any file system that Spark reads."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return path if exists(spark, path) else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def fetch_log(spark: SparkSession, root: str, kinds: list[str] | None = None) -> DataFrame:
    """The crawler's fetch log, optionally limited to some page kinds.

    The page-kind filter is pushed into the Parquet scan.
    """
    df = read_table(spark, root, "fetch_log")
    if kinds:
        df = df.filter(F.col("page_kind").isin(list(kinds)))
    return df


def stage_scan(
    spark: SparkSession, root: str, stage: str, date: str | None = None, city: str | None = None
) -> DataFrame:
    """Load a stage table written by ``stage_sink``, optionally for one round and city.

    Empty text is read as NULL, the way spreadsheet stages treated blank cells.
    """
    df = spark.read.parquet(os.path.join(root, stage))
    if date is not None:
        df = df.filter(F.col("crawl_date") == F.lit(date).cast("date"))
    if city is not None:
        df = df.filter(F.col("city") == city)
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def preferred_scan(spark: SparkSession, paths: list[str], fallback=None) -> DataFrame:
    """Read the first existing table among ``paths`` (an edited copy before the raw one).

    When none exists, ``fallback()`` rebuilds it.  The choice is per table, not per row.
    """
    for p in paths:
        if exists(spark, p):
            return spark.read.parquet(p)
    if fallback is None:
        raise FileNotFoundError(f"none of {paths} exists")
    return fallback()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())
