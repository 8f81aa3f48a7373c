"""TV-title catalogue jobs: fields, providers, search links, translations, display forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import text as tx
from pagemill.operators import analytics as an
from pagemill.operators import titles as tt
from pagemill.operators.extract import Custom, extract
from pagemill.operators.related import most_shared
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.snapshots import chosen_fetches, latest_snapshots
from pagemill.sources.tables import fetch_log, read_table

TRANSLATED_FIELDS = ["genre", "actors", "summary"]
PROVIDER_COLUMNS = {"Tencent": "tencent", "iQiyi": "iqiyi", "MangoTV": "mangotv", "Youku": "youku",
                    "Bilibili": "bilibili", "Other": "other"}


def parsed_titles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned fields of each title's latest snapshot, with raw buttons and labels."""
    return tt.parse_titles(latest_snapshots(fetch_log(spark, root, ["title"])))


def title_details(spark: SparkSession, root: str, with_release: bool = False) -> DataFrame:
    """Thirteen cleaned fields per title page (latest snapshot)."""
    cols = tt.TITLE_DETAIL_COLUMNS + (["release_text"] if with_release else [])
    return parsed_titles(spark, root).select(*cols)


def text_after_label(spark: SparkSession, root: str, labels=tt.DEFAULT_LABELS) -> DataFrame:
    """The text after each label span on title pages, one row per (url, label) found."""
    pages = extract(latest_snapshots(fetch_log(spark, root, ["title"])), {"labels": tt.label_values(labels)}, ["url"])
    return pages.select("url", F.explode("labels").alias("label", "value"))


def season_number(spark: SparkSession, root: str) -> DataFrame:
    """Season read from a Chinese numeral in the name, overriding the scraped one."""
    t = title_details(spark, root)
    return t.select("url", "cn_name", F.col("season").alias("scraped_season"),
                    tx.season_number("cn_name", "season").alias("season"))


def latin_name(spark: SparkSession, root: str) -> DataFrame:
    """English name kept from the alternative name."""
    t = title_details(spark, root)
    return t.select("url", "alt_name", tx.latin_name("alt_name").alias("en_name"))


def name_buckets(spark: SparkSession, root: str) -> DataFrame:
    """'en' or 'no en' by whether an English name exists."""
    t = title_details(spark, root).select("url", "cn_name", tx.latin_name("alt_name").alias("en_name"))
    return tt.name_buckets(t).select("url", "bucket")


def title_search_urls(spark: SparkSession, root: str, templates: dict[str, str] | None = None) -> DataFrame:
    """Sanitised name, raw folder path and optional search URLs per title."""
    t = title_details(spark, root)
    safe = tx.safe_name("cn_name")
    extra = tx.title_links(F.col("cn_name"), templates or {})
    return t.select("url", safe.alias("safe_name"), F.concat(F.lit("/assets/raw/"), safe).alias("raw_folder"),
                    *[v.alias(k) for k, v in extra.items()])


def redirect_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Final URL per recorded indirect link."""
    return tt.redirect_resolution(read_table(spark, root, "redirect_log"))


def provider_links(spark: SparkSession, root: str) -> DataFrame:
    """One resolved link per title and provider from the play buttons."""
    t = parsed_titles(spark, root).select("url", "buttons")
    return tt.provider_links(t, redirect_resolution(spark, root)).select("url", "provider", "link", "buttons")


def search_results(spark: SparkSession, root: str) -> DataFrame:
    """Result links of each search page's latest snapshot: title_id, pos, href."""
    pages = extract(
        latest_snapshots(fetch_log(spark, root, ["search"])),
        {"links": Custom(tt.result_links, T.ArrayType(T.StringType()), [])},
        ["url"],
    )
    return pages.select(
        tx.query_param("url", "t").try_cast("bigint").alias("title_id"),
        F.posexplode("links").alias("pos", "href"),
    )


def search_link_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per title and site, the latest-positioned search result matching the site's rule."""
    return tt.search_link_matches(search_results(spark, root), read_table(spark, root, "link_rules"))


def video_embed(spark: SparkSession, root: str, prefix: str = "https://video.example.com/embed/",
                fallback_site: str | None = None) -> DataFrame:
    """Embed URL from the video id of each title's video search result."""
    m = search_link_matches(spark, root)
    prim = m.filter(F.col("site") == "Youtube Scrap").select("title_id", F.col("href").alias("primary"))
    if fallback_site:
        fb = m.filter(F.col("site") == fallback_site).select("title_id", F.col("href").alias("fallback"))
        prim = prim.join(fb, "title_id", "left")
        vid = F.coalesce(tx.video_id("primary"), tx.video_id("fallback"))
    else:
        vid = tx.video_id("primary")
    return prim.select("title_id", vid.alias("video_id"), F.concat(F.lit(prefix), vid).alias("embed"))


def title_translation(spark: SparkSession, root: str) -> DataFrame:
    """Stored English translations of genre, actors and summary."""
    t = title_details(spark, root).select("url", *TRANSLATED_FIELDS)
    tr = tt.translate_columns(t, TRANSLATED_FIELDS, read_table(spark, root, "translation_memory"))
    return tr.select(
        "url",
        F.coalesce("genre_tr", "genre").alias("genre_out"),
        F.coalesce("summary_tr", "summary").alias("summary_out"),
        F.col("actors_tr").alias("actors_en"),
    )


def translation_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct title texts without a stored translation."""
    t = title_details(spark, root).select("url", *TRANSLATED_FIELDS)
    return tt.translation_backlog(t, TRANSLATED_FIELDS, read_table(spark, root, "translation_memory"))


def redirect_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Provider links on title pages (all rounds) with no resolved redirect yet."""
    pages = extract(chosen_fetches(fetch_log(spark, root, ["title"])),
                    {"buttons": Custom(tt.play_buttons, tt.BUTTON_TYPE, [])}, ["url"])
    hrefs = pages.select("url", F.explode("buttons").alias("b")).select("url", F.col("b.href").alias("href")).filter(
        F.col("href").isNotNull()
    )
    resolved = read_table(spark, root, "redirect_log").filter(F.col("final_url").isNotNull()).select(
        F.col("url").alias("href")
    )
    return hrefs.join(resolved, "href", "left_anti").groupBy("href").agg(F.count_distinct("url").alias("titles"))


def summary_truncate(spark: SparkSession, root: str, max_words: int = 60) -> DataFrame:
    """Long summaries shortened to whole sentences once sixty words are passed."""
    t = title_details(spark, root)
    s = tt.summary_truncate("summary", max_words)
    return t.select("url", s["words"].alias("words"), s["short_summary"].alias("short_summary"))


def display_text(spark: SparkSession, root: str) -> DataFrame:
    """Display forms of genre and rating."""
    d = title_details(spark, root).select("url", "rating")
    tr = title_translation(spark, root).select("url", "genre_out")
    return d.join(tr, "url", "left").select(
        "url", tx.title_case_runs("genre_out").alias("genre_display"), tx.number_text("rating").alias("rating_display")
    )


def assemble_catalogue(fields: DataFrame, providers: DataFrame, links: DataFrame,
                       translations: DataFrame) -> DataFrame:
    """Join the catalogue's parts: parsed fields, provider links, search links, translations."""
    base = fields.select(
        "url", "title_id", "cn_name", tx.latin_name("alt_name").alias("en_name"), "genre", "year",
        tx.season_number("cn_name", "season").alias("season"), "ep", "rating", "actors",
    )
    prov_wide = providers.groupBy("url").agg(
        *[F.max(F.when(F.col("provider") == p, F.col("link"))).alias(c) for p, c in PROVIDER_COLUMNS.items()]
    )
    links_wide = links.groupBy("title_id").agg(
        F.max(F.when(F.col("site") == "CN Wikipedia", F.col("href"))).alias("cn_wikipedia"),
        F.max(F.when(F.col("site") == "IMDB", F.col("href"))).alias("imdb_link"),
    )
    tr = translations.select("url", F.col("genre_tr").alias("genre_en"), F.col("actors_tr").alias("actors_en"))
    out = base.join(prov_wide, "url", "left").join(links_wide, "title_id", "left").join(tr, "url", "left")
    return out.select(
        "url", "title_id", "cn_name", "en_name", "genre", "genre_en", "year", "season", "ep", "rating",
        "actors", "actors_en", *PROVIDER_COLUMNS.values(), "cn_wikipedia", "imdb_link",
    )


def title_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The enriched title table: fields, season, English name, providers, search links, translations."""
    t = parsed_titles(spark, root)
    prov = tt.provider_links(t.select("url", "buttons"), redirect_resolution(spark, root))
    tr = tt.translate_columns(t.select("url", "genre", "actors"), ["genre", "actors"],
                              read_table(spark, root, "translation_memory"))
    return assemble_catalogue(t, prov, search_link_matches(spark, root), tr)


def title_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating, votes and comments of titles by genre, actor, provider and year; a rating of 0 means unrated."""
    titles = parsed_titles(spark, root)
    rated = F.when(F.col("rating") > 0, F.col("rating"))
    return an.mean_by_values(
        titles,
        {"genre": F.array("genre"), "actor": F.split("actors", ","), "provider": F.transform("buttons", lambda b: tt.classify_provider(b["text"])),
         "year": F.array(F.col("year").cast("string"))},
        {"mean_rating": rated, "mean_votings": F.col("votings"), "mean_comments": F.col("comments")},
        {"titles": F.lit(1), "rated_titles": rated},
    )


def related_titles(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """For each title, the titles that share most actors with it, as further reading below its entry."""
    ensure_checkpoint_dir(spark)
    names = F.array_distinct(F.filter(F.transform(F.split("actors", ","), tx.strip_text), lambda n: n != ""))
    titles = title_details(spark, root).select("url", "cn_name", "rating", names.alias("names")).checkpoint()
    related = titles.select(F.col("url").alias("related_url"), F.col("cn_name").alias("related_name"))
    return most_shared(titles, limit).join(related, "related_url").select(
        "url", "rank", "related_url", "related_name", F.col("shared").alias("shared_actors"))


def title_crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per title, which stages have data: search page, matched sites, providers, images, lists."""
    from pagemill.operators import media as md
    from pagemill.operators import publish as pb

    t = parsed_titles(spark, root)
    ids = t.select("url", "title_id")
    search = latest_snapshots(fetch_log(spark, root, ["search"])).select(
        tx.query_param("url", "t").try_cast("bigint").alias("title_id")).distinct().withColumn("has_search", F.lit(True))
    sites = search_link_matches(spark, root).groupBy("title_id").agg(F.count(F.lit(1)).alias("matched_sites"))
    prov = tt.provider_links(t.select("url", "buttons"), redirect_resolution(spark, root)).join(
        read_table(spark, root, "redirect_log").filter(F.col("final_url").isNotNull())
        .select(F.col("url").alias("href")).distinct().withColumn("_resolved", F.lit(1)), "href", "left",
    ).groupBy("url").agg(F.count(F.lit(1)).alias("providers"), F.count("_resolved").alias("resolved"))
    readings = read_table(spark, root, "readings")
    slugs = md.romanize(t.select("url", tx.safe_name("cn_name").alias("safe_name")), readings, "safe_name")
    manifest = md.image_manifest(read_table(spark, root, "image_files"), readings)
    images = md.asset_matching(slugs.select("url", "slug"), manifest.select("slug", "file_id", "destination"), "") \
        .groupBy("url").agg(F.count(F.lit(1)).alias("images"))
    lists = pb.ranked_lists(read_table(spark, root, "curated_lists")).groupBy(F.col("title_url").alias("url")).agg(
        F.count(F.lit(1)).alias("lists"))
    out = (ids.join(search, "title_id", "left").join(sites, "title_id", "left").join(prov, "url", "left")
           .join(images, "url", "left").join(lists, "url", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "url", F.coalesce("has_search", F.lit(False)).alias("has_search"),
        F.coalesce("matched_sites", zero).alias("matched_sites"), F.coalesce("providers", zero).alias("providers"),
        F.coalesce("resolved", zero).alias("resolved"), F.coalesce("images", zero).alias("images"),
        F.coalesce("lists", zero).alias("lists"),
    )


# Reference SQL (DuckDB dialect) stating the same result as ``redirect_resolution``.
REDIRECT_RESOLUTION_SQL = """
WITH ranked AS (
    SELECT url, final_url,
           row_number() OVER (PARTITION BY url ORDER BY resolved_at DESC, redirect_id DESC) AS rn
    FROM redirect_log WHERE final_url IS NOT NULL
), counts AS (
    SELECT url, count(*) AS records FROM redirect_log GROUP BY url
)
SELECT c.url, r.final_url, c.records
FROM counts c LEFT JOIN ranked r ON c.url = r.url AND r.rn = 1
"""
