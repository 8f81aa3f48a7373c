"""Plan checks: pushdown, pruning, no cartesian products and no row-at-a-time Python."""

from __future__ import annotations

import re

import pytest

from pagemill.plans import housing, titles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_page_kind_filter_and_columns_reach_the_scan(spark, small_dir):
    text = formatted(spark, housing.sale_details(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    assert pushed and all("EqualTo(page_kind,sale)" in p for p in pushed)
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", text)
    assert schemas and all("logged_at" not in r and "http_status" not in r for r in schemas)


def test_mean_by_dimensions_reads_the_log_once(spark, small_dir):
    from pagemill.plans.housing import price_means, sale_records_all_rounds

    rec = sale_records_all_rounds(spark, small_dir)
    from pyspark.sql import functions as F

    text = plan_text(price_means(rec.withColumn("city", F.lit("c")).withColumn("progress", F.lit(1))))
    assert len(re.findall(r"FileScan parquet", text)) == 1
    assert text.count("MapInArrow") == 1
