"""Streaming jobs: a run in two parts with a stop between equals the batch result."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pagemill.streaming import jobs


def split_log(small_dir: str, scratch: str) -> tuple[str, str]:
    """Write the fetch log in two files: log order up to 60%, then the rest plus repeated lines."""
    root = os.path.join(scratch, "input")
    folder = os.path.join(root, "fetch_log")
    os.makedirs(folder)
    src = os.path.join(small_dir, "fetch_log.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW log AS SELECT *, row_number() OVER (ORDER BY logged_at, fetch_id) AS rn, "
                f"count(*) OVER () AS n FROM read_parquet('{src}')")
    cols = ", ".join(c for c in con.sql("SELECT * FROM log").columns if c not in ("rn", "n"))
    con.execute(f"COPY (SELECT {cols} FROM log WHERE rn <= 0.6 * n) TO '{folder}/part-1.parquet' (FORMAT parquet)")
    second = os.path.join(scratch, "later.parquet")
    con.execute(f"COPY (SELECT {cols} FROM log WHERE rn > 0.6 * n UNION ALL "
                f"SELECT {cols} FROM log WHERE rn % 7 = 0) TO '{second}' (FORMAT parquet)")
    return root, second


def run_twice(spark, small_dir, scratch, start, read):
    root, later = split_log(small_dir, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    start(spark, root, out, ckpt).awaitTermination()
    first = read(spark, out).count()
    os.rename(later, os.path.join(root, "fetch_log", "part-2.parquet"))
    start(spark, root, out, ckpt).awaitTermination()
    start(spark, root, out, ckpt).awaitTermination()  # nothing new: changes nothing
    return first, read(spark, out)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_new_pages_are_read_before_the_choice(spark, tmp_path):
    """Choosing sorts its rows, so page texts must not be among them."""
    rows = [("a", 2, 1, "late"), ("a", 1, 2, "first"), ("a", 1, 2, "first"), ("b", 1, 3, None)]
    spark.createDataFrame(rows, "url string, attempt int, fetch_id bigint, html string").write.parquet(f"{tmp_path}/pages")
    plans = []

    def enrich(pages):
        plans.append(pages._jdf.queryExecution().optimizedPlan().toString())
        return pages.select("fetch_id", "url", "attempt", F.length("html").alias("size"))

    stream = jobs.stream_table(spark, str(tmp_path), "pages")
    jobs.incremental_enrich(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", enrich, key=("url",)).awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/out").select("url", "fetch_id", "attempt", "size").collect()
    assert sorted(map(tuple, found)) == [("a", 2, 1, 5), ("b", 3, 1, None)]
    assert plans and "Aggregate" not in plans[0]
