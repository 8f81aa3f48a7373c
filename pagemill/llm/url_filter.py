"""URL rules: a blocked Bloom filter before an exact join.

A rule lists a canonical address, ``host/path``, and blocks or allows every URL of that host and its
subdomains whose path starts with the rule's.  The longest fitting rule wins.  A URL is therefore looked
up under each of its parent domains combined with each beginning of its path.  Nearly all these addresses
are in no list, so a Bloom filter drops them before the join:

* the filter has a fixed number of 64-bit blocks whatever the list's length, so the one row that is sent
  to every task has a proven size; a longer list only lets more false hits through;
* an address picks one block and a few bits in it, so a lookup reads one word;
* what passes is joined to the list by the full address, which removes every false hit.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.sources.tables import read_table

#: 64-bit blocks of the filter (512 KB) and bits that an address sets in its block.
FILTER_BLOCKS, BITS = 1 << 16, 5

#: host, path and what to do: the addresses that the site list keeps out or lets in.
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(address: Column) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(FILTER_BLOCKS)).cast("int")


def _mask(address: Column) -> Column:
    """The address's bits: six bits of a second hash choose each."""
    bits = F.xxhash64(address, F.lit(1))
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftright(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(addresses: DataFrame, column: str = "address") -> DataFrame:
    """One row with the filter's blocks, ``words``: an array of FILTER_BLOCKS longs."""
    spark = addresses.sparkSession
    set_ = addresses.groupBy(_block(F.col(column)).alias("id")).agg(F.bit_or(_mask(F.col(column))).alias("word"))
    every = spark.range(FILTER_BLOCKS).select(F.col("id").cast("int").alias("id")).join(set_, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return every.agg(F.transform(ordered, lambda x: x["word"]).alias("words"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``; of two rules for one address ``block`` wins.  ``rule``
    is the address of the rule that decided, such as ``net/``.  A URL
    without a rule, and a null one, gets ``default``.  Columns of ``urls`` with these names are replaced.
    """
    rules = rules.groupBy(F.concat("host", "path").alias("address")).agg(
        F.max(F.struct("verdict", F.length("host").alias("host_length"))).alias("rule_")
    )
    listed = rules.select("address", F.col("rule_.verdict").alias("rule_verdict"))
    words = bloom_filter(listed).scalar()
    # Paths of rules are few different lengths; a URL is looked up under its path's beginnings of these lengths.
    path_lengths = rules.select((F.length("address") - F.col("rule_.host_length")).alias("n")).distinct().collect()
    lengths = F.array(*(F.lit(r.n) for r in path_lengths)).cast("array<int>")

    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    # Equal URLs are judged once; a hot host then costs no more than its different addresses.
    parts = urls.select(F.col(url_col).alias("url_")).distinct().select("url_", url_host(F.col("url_")).alias("host"), url_path(F.col("url_")).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    addresses = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    possible = parts.select("url_", F.explode(F.array_distinct(addresses)).alias("address")).filter(
        F.element_at(words, _block(F.col("address")) + 1).bitwiseAND(_mask(F.col("address"))) == _mask(F.col("address"))
    )
    hits = possible.join(listed, "address")
    best = hits.groupBy("url_").agg(F.max(F.struct(F.length("address"), "address", "rule_verdict")).alias("best"))
    judged = urls.join(best, urls[url_col] == best["url_"], "left")
    return judged.select(
        *(urls[c] for c in kept),
        url_host(urls[url_col]).alias("host"),
        url_path(urls[url_col]).alias("path"),
        F.col("best.address").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    rows = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), r, strict=True))) for r in SITE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).drop("url")
