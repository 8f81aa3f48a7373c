"""Publishing: ranked lists, their changes, the links they publish, and rendered HTML documents.

Each title's HTML fragment is one native string expression (escaped
``concat_ws`` of the parts that exist), computed in parallel for all titles.
Documents stay rows of ordered fragments, so no task ever holds a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import text as tx
from pagemill.operators.ranking import number_rows
from pagemill.session import ensure_checkpoint_dir


def ranked_lists(curated: DataFrame, marker: str = "A_") -> DataFrame:
    """Members of every list whose name contains ``marker``, ranked by sort key.

    The latest edit of each (list, title) counts (ties: highest entry_id);
    members are those whose counted sort key is not NULL; rank is 1..n by
    sort key, ties by title URL.  Columns: list_name, title_url, sort_key, rank.
    """
    lists = curated.filter(F.contains(F.col("list_name"), F.lit(marker)))
    last = lists.groupBy("list_name", "title_url").agg(
        F.max_by("sort_key", F.struct("edited_at", "entry_id")).alias("sort_key")
    )
    return list_rank(last.filter(F.col("sort_key").isNotNull()))


def list_rank(members: DataFrame, list_col: str = "list_name", key: str = "sort_key",
              tiebreak: str = "title_url") -> DataFrame:
    """Number each list's members 1..n by sort key, ties by ``tiebreak``.

    Uses ``number_rows``, so one list holding most entries is still ranked
    by many tasks.
    """
    order = [F.col(key).asc(), F.col(tiebreak).asc()]
    return number_rows(members, order, [list_col], "rank", type="int")


def list_changes(edits: DataFrame, from_time: str, to_time: str, marker: str = "A_") -> DataFrame:
    """Members that were added to, removed from or moved within a list between two times.

    ``edits``: edit_id, list_name, title_url, sort_key, edited_at.  At either time the last edit of a (list, title) up
    to then counts (ties: highest edit_id), and the title is a member if its sort key is not NULL.  Ranks are as in
    ``ranked_lists``.  A member that only other edits shifted didn't change.  Columns: list_name, title_url, change,
    old_sort_key, new_sort_key, old_rank, new_rank, last_edited_at.
    """
    ensure_checkpoint_dir(edits.sparkSession)
    order, state = F.struct("edited_at", "edit_id"), F.struct("sort_key", "edited_at")
    last = lambda time: F.max_by(state, F.when(F.col("edited_at") <= F.lit(time).cast(edits.schema["edited_at"].dataType), order))
    states = edits.filter(F.contains(F.col("list_name"), F.lit(marker))).groupBy("list_name", "title_url").agg(
        last(from_time).alias("old"), last(to_time).alias("new")
    ).checkpoint()
    # Both states' lists are numbered at once.
    both = F.explode(F.array(F.struct(F.lit("old").alias("at"), "old.sort_key"), F.struct(F.lit("new").alias("at"), "new.sort_key"))).alias("s")
    members = states.select("list_name", "title_url", both).select("list_name", "title_url", "s.at", "s.sort_key").filter("sort_key is not null")
    ranked = number_rows(members, [F.col("sort_key").asc(), F.col("title_url").asc()], ["list_name", "at"], "rank", type="int")
    ranks = ranked.groupBy("list_name", "title_url").agg(
        *(F.max(F.when(F.col("at") == at, F.col("rank"))).alias(f"{at}_rank") for at in ("old", "new"))
    )
    old, new = F.col("old.sort_key"), F.col("new.sort_key")
    change = F.when(old.isNull(), F.when(new.isNotNull(), F.lit("added"))).when(new.isNull(), F.lit("removed")).when(old != new, F.lit("moved"))
    return states.withColumn("change", change).filter("change is not null").join(ranks, ["list_name", "title_url"]).select(
        "list_name", "title_url", "change", old.alias("old_sort_key"), new.alias("new_sort_key"), "old_rank", "new_rank",
        F.col("new.edited_at").cast("timestamp").alias("last_edited_at"),
    )


def link_check(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add ``status``, ``checked_at`` and ``last_url`` to links with an ``href``.

    ``redirects`` is the log of link checks: redirect_id, url, final_url (NULL for a dead link), resolved_at.  The last
    check decides: ``dead`` without a final URL, ``moved`` if it differs from that of the last earlier check that has
    one, else ``alive``; a link without a check is ``unchecked``.  ``last_url`` is the last final URL of any check.
    """
    order = [F.desc("resolved_at"), F.desc("redirect_id")]
    # The last two checks with a final URL and the last one without tell all; Spark drops the others before the shuffle.
    kind = F.col("final_url").isNull()
    nth = F.row_number().over(Window.partitionBy("url", kind).orderBy(*order))
    recent = redirects.withColumn("nth", nth).filter("nth <= 2")
    url_of = lambda n: F.max(F.when(F.col("final_url").isNotNull() & (F.col("nth") == n), F.col("final_url")))
    checks = recent.groupBy(F.col("url").alias("href")).agg(
        F.max_by(F.struct("final_url", "resolved_at"), F.struct("resolved_at", "redirect_id")).alias("last"),
        url_of(1).alias("last_url"), url_of(2).alias("earlier_url"),
    )
    status = (
        F.when(F.col("last").isNull(), "unchecked").when(F.col("last.final_url").isNull(), "dead")
        .when(F.col("last_url") != F.col("earlier_url"), "moved").otherwise("alive")
    )
    return links.join(checks, "href", "left").select(
        *links.columns, status.alias("status"), F.col("last.resolved_at").cast("timestamp").alias("checked_at"), "last_url"
    )


def _esc(c) -> Column:
    return tx.html_escape(F.col(c) if isinstance(c, str) else c)


def _div(text: Column) -> Column:
    return F.concat(F.lit("<div>"), text, F.lit("</div>"))


def _link(href: Column, label: str, bold_new_tab: bool = False) -> Column:
    if bold_new_tab:
        return F.concat(F.lit('<b><a href="'), _esc(href), F.lit(f'" target="_blank">{label}</a></b>'))
    return F.concat(F.lit('<a href="'), _esc(href), F.lit(f'">{label}</a>'))


def _when(cond_col: str, html: Column) -> Column:
    return F.when(F.col(cond_col).isNotNull(), html)


def _fact(df: DataFrame, col: str) -> Column:
    """A fact as escaped text: numbers lose only a trailing ``.0``; text is shown as it is."""
    if isinstance(df.schema[col].dataType, T.NumericType):
        return _esc(tx.number_text(col))
    return _esc(F.col(col).cast("string"))


# Digest layout: links and facts in display order (label, column).
DIGEST_LINKS = [("Youtube", "youtube"), ("MangoTV", "mangotv"), ("Tencent", "tencent"),
                ("iQiyi", "iqiyi"), ("Other", "other"), ("IMDB", "imdb")]
DIGEST_FACTS = [("Genre", "genre"), ("EP", "ep"), ("First EP", "first_ep"), ("Rating", "rating"),
                ("Season", "season")]


def digest_fragments(titles: DataFrame, order: str = "url") -> DataFrame:
    """One HTML fragment per title for the flat digest.

    ``<h2>EN (CN)</h2>`` (the Chinese name when there is no English one), the
    summary with a break, one ``<div>`` per present link and fact, then three
    breaks.  Columns: url, fragment, sort_key.
    """
    cn = _esc("cn_name")
    heading = F.concat(F.lit("<h2>"), F.coalesce(_esc("en_name"), cn), F.lit(" ("), F.coalesce(cn, F.lit("")), F.lit(")</h2>"))
    parts = [heading, _when("summary", F.concat(_div(_esc("summary")), F.lit("<br/>")))]
    for label, col in DIGEST_LINKS:
        if col in titles.columns:
            parts.append(_when(col, _div(_link(F.col(col), f"{label} Link"))))
    for label, col in DIGEST_FACTS:
        if col in titles.columns:
            parts.append(_when(col, _div(F.concat(F.lit(f"{label}: "), _fact(titles, col)))))
    parts.append(F.lit("<br/><br/><br/>"))
    return titles.select("url", F.concat_ws("", *parts).alias("fragment"), F.col(order).alias("sort_key"))


# Article layout (label, column).
VIDEO_LINKS = [("Youtube Playlist", "youtube"), ("MangoTV Video", "mangotv"), ("iQiyi Video", "iqiyi"),
               ("Tencent Video", "tencent"), ("Youku Video", "youku"), ("Bilibili Video", "bilibili"),
               ("Ole Video", "ole"), ("Other Video", "other")]
ARTICLE_LINKS = [("IMDB Article", "imdb"), ("Douban Article", "douban"), ("Weibo Article", "weibo"),
                 ("CN Wikipedia Article", "cn_wikipedia"), ("Baidu Article", "baidu")]
ARTICLE_FACTS = [("Alt Name", "alt_name_display"), ("Douban Rating", "rating_shown"), ("Genre", "genre_display"),
                 ("First EP", "first_ep"), ("Season", "season"), ("EP", "ep")]


def article_fragments(entries: DataFrame) -> DataFrame:
    """One HTML fragment per ranked list entry.

    ``entries`` carries list_name, rank, cn_name, en_name, summary and any of
    the link and fact columns, plus ``embed`` (video embed URL) and ``images``
    (array of public URLs).  Rating 0 and missing values are left out.
    Columns: list_name, rank, fragment.
    """
    df = entries
    if "rating" in df.columns:
        df = df.withColumn("rating_shown", F.when(F.col("rating") != 0, tx.number_text("rating")))
    cn = _esc("cn_name")
    heading = F.concat(
        F.lit("<h2>"), F.col("rank").cast("string"), F.lit(". "), F.coalesce(_esc("en_name"), cn),
        F.lit(" ("), F.coalesce(cn, F.lit("")), F.lit(")</h2>"),
    )
    items = []
    for label, col in VIDEO_LINKS + ARTICLE_LINKS:
        if col in df.columns:
            items.append(_when(col, F.concat(F.lit("<li>"), _link(F.col(col), label, True), F.lit("</li>"))))
    for label, col in ARTICLE_FACTS:
        if col in df.columns:
            items.append(_when(col, F.concat(F.lit(f"<li>{label}: "), _fact(df, col), F.lit("</li>"))))
    if "actors_en" in df.columns:
        items.append(_when("actors", F.concat(
            F.lit("<li>Actors: "), F.coalesce(_esc("actors_en"), _esc("actors")),
            F.when(F.col("actors_en").isNotNull(), F.concat(F.lit(" ("), _esc("actors"), F.lit(")"))).otherwise(F.lit("")),
            F.lit("</li>"))))
    parts = [heading, _when("summary", _div(_esc("summary"))), F.lit("<ul>"), *items, F.lit("</ul><br/>")]
    if "embed" in df.columns:
        parts.append(_when("embed", F.concat(
            F.lit('<iframe width="100%" height="315" src="'), _esc("embed"), F.lit('" title="'),
            F.coalesce(_esc("en_name"), cn, F.lit("")),
            F.lit('" allowfullscreen=""></iframe>'))))
    if "images" in df.columns:
        parts.append(F.array_join(F.transform(
            F.coalesce(F.col("images"), F.array().cast("array<string>")),
            lambda u: F.concat(F.lit('<img src="'), tx.html_escape(u), F.lit('"/>'))), ""))
    parts.append(F.lit("<br/><br/><br/>"))
    return df.select("list_name", "rank", F.concat_ws("", *parts).alias("fragment"))


def document(fragments: DataFrame, doc: str, order: str) -> DataFrame:
    """Fragments of HTML documents with their opening and closing tags: doc, section, entry, html.

    In the order of ``section`` (0: opening, 1: entries, 2: closing) and ``entry`` they give each document.
    Fragments stay rows of their own, so a document may be of any length.
    """
    order_text = F.lpad(F.col(order).cast("string"), 12, "0") if isinstance(fragments.schema[order].dataType, T.NumericType) else F.col(order)
    body = fragments.select(F.col(doc).alias("doc"), F.lit(1).alias("section"), order_text.alias("entry"), F.col("fragment").alias("html"))
    tags = [(0, "<html><body>"), (2, "</body></html>")]
    frame = F.inline(F.array(*(
        F.struct(F.lit(n).alias("section"), F.lit("").alias("entry"), F.lit(tag).alias("html")) for n, tag in tags
    )))
    return body.union(body.select("doc").distinct().select("doc", frame))
