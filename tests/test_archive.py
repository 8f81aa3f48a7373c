"""The log's archive: incremental runs, the way back to the log, and jobs that then read no page text."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from pagemill.plans import housing, streams
from pagemill.sources.archive import ARCHIVE, fetch_lines, lines_folder, write_page_archive
from pagemill.sources.tables import read_table

from test_plans import formatted


@pytest.fixture(scope="module")
def archived(spark, small_dir, tmp_path_factory):
    """A log in two files with an archive beside it, and the same tables without one."""
    root = str(tmp_path_factory.mktemp("archived"))
    log = read_table(spark, small_dir, "fetch_log")
    late = F.col("crawl_date") > "2026-05-01"
    log.filter(~late).coalesce(1).write.parquet(f"{root}/fetch_log")
    write_page_archive(spark, root)
    first = read_table(spark, f"{root}/{ARCHIVE}", "lines").count()
    log.filter(late).union(log.limit(50)).coalesce(1).write.mode("append").parquet(f"{root}/fetch_log")
    assert lines_folder(spark, root) is None  # not current
    assert first < fetch_lines(spark, root).count()
    for _ in range(2):
        write_page_archive(spark, root)
    for table in ("seed_urls",):
        read_table(spark, small_dir, table).write.parquet(f"{root}/{table}")
    return root


def test_lines_and_texts_give_back_the_log(spark, archived, small_dir):
    log = read_table(spark, small_dir, "fetch_log")
    lines, texts = (read_table(spark, f"{archived}/{ARCHIVE}", t) for t in ("lines", "texts"))
    assert texts.count() == log.select("html").filter("html is not null").distinct().count()
    back = lines.join(texts, "text_id", "left").select(*log.columns)
    assert back.count() == log.distinct().count() and back.exceptAll(log.distinct()).count() == 0


def test_latest_round_is_chosen_without_page_texts(spark, archived, small_dir):
    found = housing.latest_round_sale_records(spark, archived)
    assert len(re.findall(r"ReadSchema: [^\n]*html:string", formatted(spark, found))) == 1
    assert found.count() == housing.latest_round_sale_records(spark, small_dir).count()


def test_crawl_counts_from_lines(spark, archived, small_dir):
    assert os.path.basename(lines_folder(spark, archived)) == ARCHIVE
    assert sorted(streams.stream_crawl_health(spark, archived).collect()) == sorted(streams.stream_crawl_health(spark, small_dir).collect())
