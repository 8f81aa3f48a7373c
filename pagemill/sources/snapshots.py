"""Page snapshots: one stored page per URL and crawl round.

The fetch log holds every attempt, including repeated log lines, blocked
pages and timeouts.  A fetch is *usable* when ``ok`` is true and ``html`` is
not null; the snapshot of a URL in a round is its usable fetch with the
lowest attempt number among attempts ``1..max_attempts`` (ties: lowest
``fetch_id``).  A round with no such fetch stays *pending*.

Plan shape: the try counts and the choice of page are two aggregations over
the same scan.  The counts read only small columns (the distinct count is
planned as a two-phase aggregate keyed by ``fetch_id`` first, which also
spreads the heavily polled landing page).  The page choice filters to usable
fetches and uses ``min_by`` with map-side partial aggregation, so only one
``html`` per URL, round and input task crosses the shuffle.  Repeated log
lines cannot change either result, so no separate de-duplication shuffle
is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["url", "crawl_date"]
#: What tells the fetches of a page apart.
FETCH = [*KEY, "attempt", "fetch_id"]
#: Tasks that read pages, for each core.
TASKS_PER_CORE = 8


def has_page(log: DataFrame) -> Column:
    """Whether a fetch has a page text, for the log itself and for its lines without texts (``has_html``)."""
    return F.col("has_html") if "has_html" in log.columns else F.col("html").isNotNull()


def usable(max_attempts: int = 10, page: Column | None = None) -> Column:
    """True for a fetch that can serve as a snapshot; ``page`` tells whether it has a page text."""
    page = F.col("html").isNotNull() if page is None else page
    return F.col("ok") & page & F.col("attempt").between(1, max_attempts)


def chosen_fetches(fetch_log: DataFrame, max_attempts: int = 10) -> DataFrame:
    """The snapshot fetch of every (url, crawl_date) that has one.

    Columns: url, crawl_date, page_kind, chosen_fetch_id, attempt, fetched_at, html.
    """
    best = F.min_by(
        F.struct(
            F.col("fetch_id").alias("chosen_fetch_id"),
            F.col("attempt"),
            F.col("fetched_at"),
            F.col("page_kind"),
            F.col("html"),
        ),
        F.struct(F.col("attempt"), F.col("fetch_id")),
    )
    return (
        fetch_log.filter(usable(max_attempts))
        .groupBy(*KEY)
        .agg(best.alias("s"))
        .select(*KEY, "s.page_kind", "s.chosen_fetch_id", "s.attempt", "s.fetched_at", "s.html")
    )


def page_snapshots(fetch_log: DataFrame, max_attempts: int = 10) -> DataFrame:
    """One row per (url, crawl_date) present in the log.

    Columns: url, crawl_date, page_kind, chosen_fetch_id, attempt, tries,
    pending, html, fetched_at.
    """
    tries = fetch_log.groupBy(*KEY).agg(
        F.max("page_kind").alias("page_kind"),
        F.count_distinct("fetch_id").alias("tries"),
    )
    chosen = chosen_fetches(fetch_log, max_attempts).drop("page_kind")
    return tries.join(chosen, KEY, "left").select(
        "url",
        "crawl_date",
        "page_kind",
        "chosen_fetch_id",
        "attempt",
        "tries",
        F.col("chosen_fetch_id").isNull().alias("pending"),
        "html",
        "fetched_at",
    )


def latest_snapshots(fetch_log: DataFrame, max_attempts: int = 10) -> DataFrame:
    """The current snapshot of every URL: its latest round with a usable fetch.

    Columns as ``chosen_fetches``.  One aggregation: the latest round wins,
    and within it the lowest attempt, then the lowest fetch_id.
    """
    latest = F.max_by(
        F.struct(
            F.col("crawl_date"),
            F.col("page_kind"),
            F.col("fetch_id").alias("chosen_fetch_id"),
            F.col("attempt"),
            F.col("fetched_at"),
            F.col("html"),
        ),
        F.struct(F.col("crawl_date"), -F.col("attempt"), -F.col("fetch_id")),
    )
    return (
        fetch_log.filter(usable(max_attempts))
        .groupBy("url")
        .agg(latest.alias("s"))
        .select("url", "s.crawl_date", "s.page_kind", "s.chosen_fetch_id", "s.attempt", "s.fetched_at", "s.html")
    )


def read_snapshots(fetch_log: DataFrame, read: Callable[[DataFrame], DataFrame], latest: bool = False,
                   max_attempts: int = 10) -> DataFrame:
    """What ``read`` makes of the snapshot of every (url, crawl_date), or with ``latest`` of every url.

    ``read`` gets fetches with the columns ``FETCH`` and ``html`` and returns one row for each, with the columns
    ``FETCH`` and whatever it found.  The result has ``url``, ``crawl_date`` and the found columns.

    Choosing among rows sorts them, and pages are large.  So pages are read first, spread evenly over the tasks, and
    the choice is made among what was read.  With ``latest``, older rounds are left out before that.  Each task sorts
    what it read for the choice, so there are enough tasks for that to fit in memory.
    """
    parts = TASKS_PER_CORE * fetch_log.sparkSession.sparkContext.defaultParallelism
    usable_fetches = fetch_log.filter(usable(max_attempts))
    pages = usable_fetches.select(*FETCH, "html").repartition(parts, "fetch_id")
    key, order = KEY, F.struct(-F.col("attempt"), -F.col("fetch_id"))
    if latest:
        key, order = ["url"], F.struct(F.col("crawl_date"), -F.col("attempt"), -F.col("fetch_id"))
        newest = usable_fetches.groupBy("url").agg(F.max_by("fetch_id", order).alias("fetch_id")).select("fetch_id")
        # Dealt out as the pages are, so that these aren't shuffled once more.
        newest = newest.repartition(parts, "fetch_id").distinct()
        pages = pages.join(newest.hint("shuffle_hash"), "fetch_id").select(*FETCH, "html")
    rows = read(pages)
    found = [c for c in rows.columns if c not in FETCH]
    best = F.max_by(F.struct("crawl_date", *found), order).alias("s")
    return rows.groupBy(*key).agg(best).select("url", "s.crawl_date", *(F.col(f"s.{c}").alias(c) for c in found))
