"""Page snapshots and crawl bookkeeping against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pagemill.sources.snapshots import chosen_fetches, latest_snapshots, page_snapshots, read_snapshots

SCHEMA = ("fetch_id long, url string, page_kind string, crawl_date date, attempt int, "
          "fetched_at timestamp, logged_at timestamp, ok boolean, http_status int, html string")


def made_up_log(seed: int = 7, n: int = 400):
    """Random fetch attempts over a few URLs and rounds, with repeated lines, blocks and timeouts."""
    rnd = random.Random(seed)
    urls = ["https://a.example.com/x/", "https://a.example.com/y/", "https://A.example.com/x/",
            "https://a.example.com/landing/"]
    rows = []
    for fid in range(1, n + 1):
        url = rnd.choice(urls + [urls[-1]] * 4)  # the landing page is polled most
        day = dt.date(2026, 3, 2) + dt.timedelta(days=7 * rnd.randint(0, 2))
        attempt = rnd.randint(1, 13)
        kind = rnd.choice(["ok", "blocked", "timeout", "nullhtml"])
        ok = kind in ("ok", "nullhtml")
        status = {"ok": 200, "blocked": rnd.choice([403, 503]), "timeout": None, "nullhtml": 200}[kind]
        html = {"ok": f"<p>{fid}</p>", "blocked": "<p>blocked</p>", "timeout": None, "nullhtml": None}[kind]
        t = dt.datetime(2026, 3, 2, 8) + dt.timedelta(minutes=fid)
        row = (fid, url, "results", day, attempt, t, t + dt.timedelta(minutes=1), ok, status, html)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # the same log line delivered twice
    return rows


def usable(r, max_attempts=10):
    return r[7] and r[9] is not None and 1 <= r[4] <= max_attempts


def expected_snapshots(rows):
    keys = {}
    for r in rows:
        keys.setdefault((r[1], r[3]), []).append(r)
    out = {}
    for k, rs in keys.items():
        good = sorted((r for r in rs if usable(r)), key=lambda r: (r[4], r[0]))
        best = good[0] if good else None
        out[k] = (best[0] if best else None, best[4] if best else None, len({r[0] for r in rs}),
                  best is None, best[9] if best else None)
    return out


def test_page_snapshots_match_brute_force(spark):
    rows = made_up_log()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.url, r.crawl_date): (r.chosen_fetch_id, r.attempt, r.tries, r.pending, r.html)
           for r in page_snapshots(df).collect()}
    assert got == expected_snapshots(rows)


def test_snapshots_ignore_partitioning(spark):
    rows = made_up_log(seed=11)
    a = page_snapshots(spark.createDataFrame(rows, SCHEMA).repartition(1)).collect()
    b = page_snapshots(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_latest_snapshot_per_url(spark):
    rows = made_up_log(seed=3)
    got = {r.url: (r.crawl_date, r.chosen_fetch_id) for r in latest_snapshots(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {}
    for (url, day), v in expected_snapshots(rows).items():
        if v[0] is not None and (url not in want or day > want[url][0]):
            want[url] = (day, v[0])
    assert got == want
    chosen = chosen_fetches(spark.createDataFrame(rows, SCHEMA)).count()
    assert chosen == sum(1 for v in expected_snapshots(rows).values() if v[0] is not None)


def test_pages_are_read_before_snapshots_are_chosen(spark):
    """Choosing sorts its rows, so page texts must not be among them; the choice is that of the whole fetches."""
    columns = "fetch_id bigint, url string, crawl_date date, attempt int, ok boolean, html string"
    days = [dt.date(2026, 1, d) for d in (1, 2)]
    rows = [(1, "a", days[0], 2, True, "late"), (2, "a", days[0], 1, True, "first"), (2, "a", days[0], 1, True, "first"),
            (3, "a", days[1], 1, True, "new"), (4, "b", days[0], 1, True, None), (5, "b", days[0], 11, True, "over"), (6, "c", days[0], 3, True, "c")]
    log = spark.createDataFrame(rows, columns)
    read = lambda pages: pages.withColumn("size", F.length("html")).drop("html")
    every, latest = read_snapshots(log, read), read_snapshots(log, read, latest=True)
    assert sorted(map(tuple, every.collect())) == [("a", days[0], 5), ("a", days[1], 3), ("c", days[0], 1)]
    assert sorted(map(tuple, latest.collect())) == [("a", days[1], 3), ("c", days[0], 1)]


def test_pages_are_read_by_many_small_tasks(spark):
    """Every task sorts what it read from its pages, so a task must not get too many of them."""
    log = spark.createDataFrame([(1, "a", dt.date(2026, 1, 1), 1, True, "x")], "fetch_id bigint, url string, crawl_date date, attempt int, ok boolean, html string")
    tasks = []

    def read(pages):
        tasks.append(pages.rdd.getNumPartitions())
        return pages.withColumnRenamed("html", "text")

    assert [r.text for r in read_snapshots(log, read).collect()] == ["x"]
    assert tasks[0] >= 8 * spark.sparkContext.defaultParallelism


def test_sale_details_do_not_sort_page_texts(spark, small_dir):
    from pagemill.plans.housing import sale_details

    plan = sale_details(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "html" in line]
