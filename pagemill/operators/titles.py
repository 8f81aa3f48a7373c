"""TV-title pages: cleaned fields, provider buttons, search-result links, translations.

A title page gives names, genre, dates, counts and a summary; its play
buttons point at providers through indirect links whose final addresses are
recorded separately.  Search-result pages give candidate links, classified
by URL-substring rules.  Stored translations are attached by exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions import text as tx
from pagemill.operators.extract import Custom, Texts, extract, safe_urljoin

# Labels whose following text holds a field: alternative name, season, episodes, IMDb id.
DEFAULT_LABELS = ("又名:", "季数:", "集数:", "IMDb:")
LABEL_ALT_NAME, LABEL_SEASON, LABEL_EPISODES, LABEL_IMDB = DEFAULT_LABELS
ACTOR_PREFIX = "主演:"  # "starring:" before the actor list
IMDB_TEMPLATE = "https://www.imdb.com/title/{string}/"

# Provider keywords on play buttons, first match wins; anything else is Other.
PROVIDER_KEYWORDS = [
    ("腾讯", "Tencent"),
    ("爱奇艺", "iQiyi"),
    ("芒果", "MangoTV"),
    ("优酷", "Youku"),
    ("哔哩哔哩", "Bilibili"),
]
OTHER_PROVIDER = "Other"


def text_after_label(doc, label: str, sibling: str = "span"):
    """Text following a label span inside its parent.

    The first span whose whole text equals ``label``; its parent's text after
    the first occurrence of the label, up to the next occurrence of the label
    or the start of the next ``sibling`` element's text (whichever is first);
    to the end when neither exists.  Not trimmed.  None when the label is
    absent.
    """
    for span in doc.select("span"):
        if span.text != label:
            continue
        parent = span.parent
        whole = parent.text if parent is not None else span.text
        at = whole.find(label)
        if at < 0:
            return None
        rest = whole[at + len(label):]
        cut = len(rest)
        nxt = rest.find(label)
        if nxt >= 0:
            cut = nxt
        sib = span.next_sibling(sibling)
        if sib is not None and sib.text:
            s = rest.find(sib.text)
            if 0 <= s < cut:
                cut = s
        return rest[:cut]
    return None


def label_values(labels=DEFAULT_LABELS, sibling: str = "span"):
    """An extractor giving ``{label: text after label}`` for the labels present."""
    labels = tuple(labels)

    def fn(doc, base):
        out = {}
        for label in labels:
            v = text_after_label(doc, label, sibling)
            if v is not None:
                out[label] = v
        return out

    return Custom(fn, T.MapType(T.StringType(), T.StringType()), {})


BUTTON_TYPE = T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())]))


def play_buttons(doc, base):
    """Each ``.playBtn`` with the link of the ``#tv-play-source`` element that follows it."""
    out = []
    for btn in doc.select(".playBtn"):
        sib = btn.next_sibling()
        href = None
        if sib is not None and sib.attrs.get("id") == "tv-play-source":
            a = sib.select_first("a")
            if a is not None:
                href = a.attrs.get("href")
                if href is not None and base:
                    href = safe_urljoin(base, href)
        out.append((btn.text, href))
    return out


def result_links(doc, base):
    """Hrefs of anchors that directly contain an ``h3``, skipping anchors without href."""
    out = []
    for a in doc.select("a"):
        href = a.attrs.get("href")
        if href is None:
            continue
        if any(c.tag == "h3" for c in a.elements()):
            out.append(safe_urljoin(base, href) if base else href)
    return out


TITLE_FIELDS = {
    "cn_text": Texts("h1 span"),
    "year_text": Texts("h1 .year"),
    "genre_text": Texts("span[property=v:genre]"),
    "release_text": Texts("span[property=v:initialReleaseDate]"),
    "actor_text": Texts("#info .actor"),
    "votes_text": Texts("span[property=v:votes]"),
    "rating_text": Texts(".ll.rating_num"),
    "comments_text": Texts("#comments-section h2 a"),
    "summary_text": Texts("span[property=v:summary]"),
    "labels": label_values(),
    "buttons": Custom(play_buttons, BUTTON_TYPE, []),
}


def title_id(url) -> F.Column:
    """Digits of the URL path (``…/subject/30000000/`` → 30000000)."""
    return tx.only_digits(tx.url_path(url)).try_cast("bigint")


def _int_or_null(c):
    return tx.only_digits(c).try_cast("bigint")


def title_records(pages: DataFrame, cut_name: bool = False) -> DataFrame:
    """Thirteen cleaned fields per parsed title page (plus raw release and buttons).

    ``cut_name=True`` keeps the Chinese name only up to its first space, the
    short form older catalogue pages used.
    """
    def first(a):
        return F.get(F.col(a), 0)

    def lab(k):
        return F.try_element_at(F.col("labels"), F.lit(k))

    rating = F.when(first("rating_text").isNull(), F.lit(0.0)).otherwise(
        tx.extract_number(first("rating_text"), "double", 0.0)
    )
    actors = tx.replace_many(first("actor_text"), [(ACTOR_PREFIX, ""), (" / ", ", ")])
    imdb = lab(LABEL_IMDB)
    return pages.select(
        "url",
        title_id(F.col("url")).alias("title_id"),
        (tx.before_first(first("cn_text"), " ") if cut_name else first("cn_text")).alias("cn_name"),
        lab(LABEL_ALT_NAME).alias("alt_name"),
        first("genre_text").alias("genre"),
        _int_or_null(first("year_text")).alias("year"),
        tx.slice_text(first("release_text"), None, 10).alias("first_ep"),
        _int_or_null(lab(LABEL_SEASON)).alias("season"),
        _int_or_null(lab(LABEL_EPISODES)).alias("ep"),
        F.when(imdb.isNotNull(), tx.fill_template(tx.strip_text(imdb), IMDB_TEMPLATE)).alias("imdb"),
        actors.alias("actors"),
        _int_or_null(first("votes_text")).alias("votings"),
        rating.alias("rating"),
        _int_or_null(first("comments_text")).alias("comments"),
        first("summary_text").alias("summary"),
        first("release_text").alias("release_text"),
        "labels",
        "buttons",
        *[c for c in ("crawl_date",) if c in pages.columns],
    )


TITLE_DETAIL_COLUMNS = [
    "url", "title_id", "cn_name", "alt_name", "genre", "year", "first_ep", "season", "ep", "imdb",
    "actors", "votings", "rating", "comments", "summary",
]


def parse_titles(snapshots: DataFrame, cut_name: bool = False) -> DataFrame:
    """Parse title page snapshots (url, crawl_date, html) into title records."""
    return title_records(extract(snapshots, TITLE_FIELDS, ["url", "crawl_date"]), cut_name)


def provider_of(text) -> F.Column:
    """Provider name by the first keyword found in a button text."""
    return classify_provider(text)


def redirect_resolution(redirects: DataFrame) -> DataFrame:
    """Final URL per recorded link: the latest record with a final URL wins.

    Columns: url, final_url, records.
    """
    order = F.struct("resolved_at", "redirect_id")
    return redirects.groupBy("url").agg(
        F.max_by("final_url", F.when(F.col("final_url").isNotNull(), order)).alias("final_url"),
        F.count(F.lit(1)).alias("records"),
    )


def provider_links(titles: DataFrame, resolved: DataFrame) -> DataFrame:
    """One link per (title, provider); the last button of a provider wins.

    ``titles`` has url and ``buttons`` (array of text, href); ``resolved``
    has url, final_url.  Columns: url, provider, link, buttons, href.
    """
    b = titles.select("url", F.posexplode("buttons").alias("pos", "b")).select(
        "url", "pos", provider_of(F.col("b.text")).alias("provider"), F.col("b.href").alias("href")
    )
    per = b.groupBy("url", "provider").agg(
        F.max_by("href", "pos").alias("href"), F.count(F.lit(1)).cast("int").alias("buttons")
    )
    r = resolved.select(F.col("url").alias("href"), "final_url")
    return per.join(r, "href", "left").select(
        "url", "provider", F.coalesce("final_url", "href").alias("link"), "buttons", "href"
    )


PIECE_LENGTH = 3  # characters of a needle that rules and results are joined on


def match_link_rules(results: DataFrame, rules: DataFrame, key: str = "title_id", pos: str = "pos",
                     href: str = "href") -> DataFrame:
    """Per (key, site): the latest-positioned result whose href contains the rule's needle.

    ``rules`` has site and needle.  A substring test has no equi-key, so both
    sides are joined on the needle's first characters, which a matching href
    holds somewhere, and the whole needle is tested after that.  The rule
    table may have any size: Spark broadcasts or shuffles it as it sees fit.
    Every matching rule fires, so one result can fill several sites.
    Columns: key, site, href, pos.
    """
    r = rules.select("site", "needle", F.substring("needle", 1, PIECE_LENGTH).alias("piece"))
    # Needles shorter than a piece, down to the empty one, are joined on their whole text.
    starts = F.sequence(F.lit(1), F.greatest(F.length(href), F.lit(1)))
    lengths = F.sequence(F.lit(0), F.lit(PIECE_LENGTH))
    pieces = F.flatten(F.transform(lengths, lambda n: F.transform(starts, lambda i: F.substring(F.col(href), i, n))))
    cut = results.select(key, F.col(pos).alias("_pos"), F.col(href).alias("_href"), F.explode(F.array_distinct(pieces)).alias("piece"))
    j = cut.join(r, "piece").filter(F.contains("_href", "needle"))
    return j.groupBy(key, "site").agg(
        F.max_by(F.struct(F.col("_href").alias("href"), F.col("_pos").alias("pos")), F.col("_pos")).alias("m")
    ).select(key, "site", "m.href", F.col("m.pos").cast("int").alias("pos"))


def search_link_matches(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (title_id, site): the latest-positioned search result matching the site's rule.

    ``results``: title_id, pos, href.  ``rules``: site, needle.
    """
    return match_link_rules(results, rules, "title_id", "pos", "href")


def classify_provider(text, rules: list[tuple[str, str]] | None = None, default: str = OTHER_PROVIDER):
    """Provider by the first keyword found in a button text; ``default`` when none is found.

    ``rules`` lists (keyword, provider) in priority order.
    """
    t = F.col(text) if isinstance(text, str) else text
    out = F.lit(default)
    for kw, name in reversed(rules if rules is not None else PROVIDER_KEYWORDS):
        out = F.when(F.contains(t, F.lit(kw)), F.lit(name)).otherwise(out)
    return out


def resolve_redirects(links: DataFrame, redirects: DataFrame, link_col: str = "href",
                      out_col: str = "link") -> DataFrame:
    """Replace each link by its recorded final URL (latest record with one); keep it when none.

    ``redirects`` is the raw redirect log (url, final_url, resolved_at,
    redirect_id); it is first reduced to one row per URL.
    """
    resolved = redirect_resolution(redirects).select(F.col("url").alias("_from"), F.col("final_url").alias("_to"))
    joined = links.join(resolved, links[link_col] == resolved["_from"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_to"), F.col(link_col))).drop("_from", "_to")


def truncate_summary(df: DataFrame, col: str = "summary", max_words: int = 60,
                     out_col: str = "short_summary") -> DataFrame:
    """Add ``out_col``: the summary cut to whole sentences once ``max_words`` words are passed."""
    return df.withColumn(out_col, summary_truncate(col, max_words)["short_summary"])


def translation_lookup(memory: DataFrame) -> DataFrame:
    """Latest non-null translation per exact source text (ties: highest entry_id)."""
    return (
        memory.filter(F.col("translated").isNotNull())
        .groupBy("source_text")
        .agg(F.max_by("translated", F.struct("updated_at", "entry_id")).alias("translated"))
    )


def translate_columns(df: DataFrame, columns: list[str], memory: DataFrame, key: str = "url",
                      translator=None) -> DataFrame:
    """Attach the stored translation of each column's exact text.

    One join for all columns: values are unpivoted to (key, field, text),
    joined once to the translation table and pivoted back.  Adds
    ``{column}_tr`` (NULL when no translation).  ``translator``, when given,
    is a function from a list of texts to a list of translations (None for a
    failure); it is called inside Arrow batches on the distinct texts that
    have no stored translation, each text once.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in columns])
    long = df.select(key, F.explode(pairs).alias("p")).select(key, "p.field", "p.text").filter(F.col("text").isNotNull())
    lookup = translation_lookup(memory).withColumnRenamed("source_text", "text")
    if translator is not None:
        lookup = lookup.unionByName(translate_missing(long.select("text"), lookup, translator))
    tr = long.join(lookup, "text", "inner").groupBy(key).agg(
        *[F.max(F.when(F.col("field") == c, F.col("translated"))).alias(f"{c}_tr") for c in columns]
    )
    return df.join(tr, key, "left")


def translate_missing(texts: DataFrame, lookup: DataFrame, translator) -> DataFrame:
    """Translations of the distinct texts that ``lookup`` (text, translated) lacks.

    Each distinct text is sent once; failures (None) are dropped so the
    original text stays.  Columns: text, translated.
    """
    import pyarrow as pa

    from pagemill.session import ship_package

    todo = texts.filter(F.col("text").isNotNull()).distinct().join(lookup.select("text"), "text", "left_anti")
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("translated", T.StringType())])

    def run(batches):
        for b in batches:
            src = b.column("text").to_pylist()
            out = list(translator(src)) if src else []
            yield pa.RecordBatch.from_pydict(
                {"text": pa.array(src, pa.string()), "translated": pa.array(out, pa.string())})

    ship_package(texts.sparkSession)
    return todo.mapInArrow(run, schema).filter(F.col("translated").isNotNull())


def name_buckets(df: DataFrame, en_col: str = "en_name", name_col: str = "cn_name",
                 root: str = "") -> DataFrame:
    """Put titles in the ``en`` or ``no en`` bucket by whether an English name exists.

    Adds ``bucket`` and ``folder`` (``root/bucket/safe name``); write with
    ``partitionBy('bucket')`` to get one folder per bucket.
    """
    bucket = F.when(F.col(en_col).isNotNull(), F.lit("en")).otherwise(F.lit("no en"))
    return df.withColumn("bucket", bucket).withColumn(
        "folder", F.concat_ws("/", F.lit(root.rstrip("/")) if root else F.lit(""), F.col("bucket"),
                              tx.safe_name(name_col)))


def translation_backlog(df: DataFrame, columns: list[str], memory: DataFrame, key: str = "url") -> DataFrame:
    """Distinct (field, text) values with no stored translation, and how many rows carry them."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in columns])
    long = df.select(key, F.explode(pairs).alias("p")).select(key, "p.field", "p.text").filter(F.col("text").isNotNull())
    have = translation_lookup(memory).select(F.col("source_text").alias("text"))
    return (
        long.join(have, "text", "left_anti")
        .groupBy("field", "text")
        .agg(F.count_distinct(key).alias("titles"))
    )


def summary_truncate(summary, max_words: int = 60):
    """Cut a long summary after the sentence where the running word count passes ``max_words``.

    Words are pieces of ``split(' ')``; sentences are pieces of
    ``split('.')``; kept sentences keep their full stops.  Returns
    struct(words, short_summary).
    """
    s = F.col(summary) if isinstance(summary, str) else summary
    words = F.size(F.split(s, " ", -1))
    sentences = F.split(s, r"\.", -1)
    spaces = F.transform(sentences, lambda x: F.size(F.split(x, " ", -1)) - 1)
    # Running count of words in the text up to and including each sentence.
    init = F.struct(F.lit(1).alias("n"), F.lit(-1).alias("k"), F.lit(0).alias("i"))
    found = F.aggregate(
        spaces, init,
        lambda acc, x: F.struct(
            (acc["n"] + x).alias("n"),
            F.when((acc["k"] < 0) & (acc["n"] + x > max_words), acc["i"]).otherwise(acc["k"]).alias("k"),
            (acc["i"] + 1).alias("i"),
        ),
    )["k"]
    kept = F.array_join(F.slice(sentences, 1, found + 1), ".")
    cut = F.concat(kept, F.when(found + 1 < F.size(sentences), F.lit(".")).otherwise(F.lit("")))
    short = F.when(s.isNull(), F.lit(None)).when(words <= max_words, s).when(found < 0, s).otherwise(cut)
    return F.struct(F.when(s.isNotNull(), words).cast("int").alias("words"), short.alias("short_summary"))
