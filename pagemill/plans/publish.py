"""Publishing jobs: ranked lists, the title digest, list articles and HTML export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators import publish as pb
from pagemill.operators import titles as tt
from pagemill.operators.extract import Attrs, extract
from pagemill.plans import media as pm
from pagemill.plans import titles as pt
from pagemill.session import ensure_checkpoint_dir, scratch_path
from pagemill.sources.sinks import html_sink
from pagemill.sources.snapshots import latest_snapshots
from pagemill.sources.tables import fetch_log, read_table


def ranked_lists(spark: SparkSession, root: str, marker: str = "A_") -> DataFrame:
    """Members of every curated list with their rank."""
    return pb.ranked_lists(read_table(spark, root, "curated_lists"), marker).select(
        "list_name", "title_url", "sort_key", "rank"
    )


def title_list_changes(spark: SparkSession, root: str, from_time: str = "2026-05-01 00:00:00",
                       to_time: str = "2026-06-29 00:00:00", marker: str = "A_") -> DataFrame:
    """Members added, removed or moved on curated lists between two times, for reviewing hand-made rankings."""
    return pb.list_changes(read_table(spark, root, "list_edits"), from_time, to_time, marker)


def published_link_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each provider link of the titles on curated lists is alive, dead, moved or was never checked."""
    ensure_checkpoint_dir(spark)
    listed = ranked_lists(spark, root).groupBy("title_url").agg(F.count(F.lit(1)).alias("lists")).checkpoint()
    log = fetch_log(spark, root, ["title"]).join(listed.select(F.col("title_url").alias("url")), "url", "left_semi")
    pages = extract(latest_snapshots(log), {"hrefs": Attrs("#tv-play-source a")}, ["url"])
    links = pages.select(F.col("url").alias("title_url"), F.explode(F.array_distinct("hrefs")).alias("href")).filter("href is not null")
    return pb.link_check(links.join(listed, "title_url"), read_table(spark, root, "redirect_log")).select(
        "title_url", "href", "lists", "status", "checked_at", "last_url"
    )


def _title_table(spark: SparkSession, root: str) -> DataFrame:
    """Everything an article or digest shows about a title, one row per title URL."""
    t = pt.parsed_titles(spark, root)
    memory = read_table(spark, root, "translation_memory")
    tr = tt.translate_columns(t.select("url", "genre", "actors", "summary"), ["genre", "actors", "summary"], memory)
    prov = tt.provider_links(t.select("url", "buttons"), pt.redirect_resolution(spark, root))
    prov_wide = prov.groupBy("url").agg(
        *[F.max(F.when(F.col("provider") == p, F.col("link"))).alias(c) for p, c in pt.PROVIDER_COLUMNS.items()]
    )
    sites = {"Youtube Scrap": "youtube", "Weibo": "weibo", "CN Wikipedia": "cn_wikipedia", "Baidu": "baidu",
             "Ole": "ole", "IMDB": "imdb_link"}
    links = pt.search_link_matches(spark, root).groupBy("title_id").agg(
        *[F.max(F.when(F.col("site") == s, F.col("href"))).alias(c) for s, c in sites.items()]
    )
    short = tt.summary_truncate(F.coalesce(F.col("summary_tr"), F.col("summary")))
    return (
        t.select("url", "title_id", "cn_name", "alt_name", "first_ep", "ep", "rating", "imdb", "actors",
                 tx.latin_name("alt_name").alias("en_name"), tx.season_number("cn_name", "season").alias("season"))
        .join(tr.select("url", "genre", "genre_tr", "summary", "summary_tr", "actors_tr"), "url", "left")
        .join(prov_wide, "url", "left")
        .join(links, "title_id", "left")
        .select(
            "*",
            F.coalesce("genre_tr", "genre").alias("genre_out"),
            short["short_summary"].alias("short_summary"),
            tx.video_embed(F.col("youtube")).alias("embed"),
            F.col("url").alias("douban"),
        )
    )


def render_digest(spark: SparkSession, root: str) -> DataFrame:
    """The flat HTML digest of all titles, as ordered fragments."""
    t = _title_table(spark, root).select(
        "url", "cn_name", "en_name", F.coalesce("summary_tr", "summary").alias("summary"),
        "youtube", "mangotv", "tencent", "iqiyi", "other", "imdb",
        tx.title_case_runs("genre_out").alias("genre"), "ep", "first_ep", "rating", "season",
    )
    return pb.document(pb.digest_fragments(t).withColumn("doc", F.lit("digest")), "doc", "sort_key")


def render_articles(spark: SparkSession, root: str, base_url: str = pm.DEFAULT_BASE_URL,
                    marker: str = "A_") -> DataFrame:
    """One HTML article per curated list, as ordered fragments."""
    members = ranked_lists(spark, root, marker)
    titles = _title_table(spark, root)
    images = pm.asset_matching(spark, root, base_url).groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("destination", "public_url"))).alias("imgs")
    ).select("url", F.transform("imgs", lambda x: x["public_url"]).alias("images"))
    entries = members.join(titles, members.title_url == titles.url, "left").drop("url").withColumnRenamed(
        "title_url", "url"
    ).join(images, "url", "left").select(
        "list_name", "rank", "url", "cn_name", "en_name", F.col("short_summary").alias("summary"),
        "youtube", "mangotv", "iqiyi", "tencent", "youku", "bilibili", "ole", "other",
        F.col("imdb_link").alias("imdb"), "douban", "weibo", "cn_wikipedia", "baidu",
        tx.title_case_runs("alt_name").alias("alt_name_display"), "rating",
        tx.title_case_runs("genre_out").alias("genre_display"), "first_ep", "season", "ep",
        "actors", F.col("actors_tr").alias("actors_en"), "embed", "images",
    )
    return pb.document(pb.article_fragments(entries), "list_name", "rank")


def html_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every list article and the digest as an HTML file below ``out``; one row per document.

    Without ``out`` they go to a new folder below the session's checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    docs = render_articles(spark, root).unionByName(render_digest(spark, root)).checkpoint()
    return html_sink(docs, out or scratch_path(spark, "html"))


# Reference SQL (DuckDB dialect) stating the same result as ``ranked_lists``.
RANKED_LISTS_SQL = """
WITH latest AS (
    SELECT list_name, title_url, sort_key,
           row_number() OVER (PARTITION BY list_name, title_url ORDER BY edited_at DESC, entry_id DESC) AS rn
    FROM curated_lists WHERE contains(list_name, 'A_')
)
SELECT list_name, title_url, sort_key,
       (row_number() OVER (PARTITION BY list_name ORDER BY sort_key, title_url))::INTEGER AS rank
FROM latest WHERE rn = 1 AND sort_key IS NOT NULL
"""

# Reference SQL stating the same result as ``title_list_changes`` with its default times.
TITLE_LIST_CHANGES_SQL = """
WITH times(state, t) AS (VALUES ('old', TIMESTAMP '2026-05-01 00:00:00'), ('new', TIMESTAMP '2026-06-29 00:00:00')),
last AS (
    SELECT state, list_name, title_url, sort_key, edited_at,
           row_number() OVER (PARTITION BY state, list_name, title_url ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM list_edits JOIN times ON edited_at <= t WHERE contains(list_name, 'A_')
), members AS (
    SELECT *, row_number() OVER (PARTITION BY state, list_name ORDER BY sort_key, title_url) AS rank
    FROM last WHERE rn = 1 AND sort_key IS NOT NULL
), o AS (SELECT * FROM members WHERE state = 'old'), n AS (SELECT * FROM members WHERE state = 'new')
SELECT list_name, title_url,
       CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'removed' ELSE 'moved' END AS change,
       o.sort_key AS old_sort_key, n.sort_key AS new_sort_key,
       o.rank::INTEGER AS old_rank, n.rank::INTEGER AS new_rank, l.edited_at AS last_edited_at
FROM o FULL JOIN n USING (list_name, title_url)
LEFT JOIN (SELECT * FROM last WHERE state = 'new' AND rn = 1) l USING (list_name, title_url)
WHERE o.sort_key IS DISTINCT FROM n.sort_key
"""

# Reference SQL for the status of recorded links: every url of ``redirect_log`` with its last checks.
LINK_CHECK_SQL = """
WITH last AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY resolved_at DESC, redirect_id DESC) AS rn FROM redirect_log
), found AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY resolved_at DESC, redirect_id DESC) AS rn
    FROM redirect_log WHERE final_url IS NOT NULL
)
SELECT l.url AS href,
       CASE WHEN l.final_url IS NULL THEN 'dead' WHEN a.final_url <> b.final_url THEN 'moved' ELSE 'alive' END AS status,
       l.resolved_at AS checked_at, a.final_url AS last_url
FROM last l LEFT JOIN found a ON l.url = a.url AND a.rn = 1 LEFT JOIN found b ON l.url = b.url AND b.rn = 2
WHERE l.rn = 1
"""
