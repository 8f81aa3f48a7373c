"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir

#: Links that a task reads at least: a few links don't need a task for each of the partitions that they come in.
TASK_LINKS = 200_000


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``group``, the smallest node that is linked to it over any number of links.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest one,
    then its smaller neighbours are.  Both reduce a node's neighbours to their minimum before they meet.  All links
    of one node still pass one task of a join, a pair of numbers each.  Takes a number of rounds logarithmic in the longest chain.
    Links to itself and links with a null are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = links.filter(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group")).union(edges.select("v", "v")).distinct()
        before = state
        edges = edges.coalesce(1 + state[0] // TASK_LINKS)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(least).distinct().checkpoint()
