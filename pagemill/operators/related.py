"""Rows that have most names in common, such as titles with the same actors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir


def most_shared(rows: DataFrame, limit: int = 10, busy: int = 1000, wide: int = 8) -> DataFrame:
    """For each row the ``limit`` others that share most names: ``url, rank, related_url, shared``.

    ``rows`` has a unique ``url``, ``names`` (array without repeats) and ``rating``.  Ties go to the higher rating, then
    to the smaller url.  Rows that share no name with another are left out.

    Pairs are only made over names of up to ``busy`` rows.  Rows that share nothing but busier names are found without
    pairs: for every combination of busy names on some row, the best rated ``limit`` + 1 rows that have all of them are
    kept.  Whoever belongs in a row's list is among these for exactly the names that the two share, since all others
    there share as many.  Rows with more than ``wide`` busy names have too many combinations and are paired over all
    their names.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.filter("url is not null").select("url", F.coalesce("names", F.array().cast("array<string>")).alias("names"), F.coalesce("rating", F.lit(0.0)).alias("rating"))
    each = rows.select("url", F.explode("names").alias("name"))
    frequent = each.groupBy("name").count().filter(F.col("count") > busy).select("name", F.lit(True).alias("frequent"))
    each = each.join(frequent, "name", "left").checkpoint()
    hot = each.filter("frequent").groupBy("url").agg(F.array_sort(F.collect_list("name")).alias("hot"))

    # Pairs over rare names, and over all names of wide rows, in both directions.
    many = hot.filter(F.size("hot") > wide).select("url", F.lit(True).alias("many"))
    direct = each.join(many, "url", "left").filter("frequent is null or many")
    pairs = direct.select("name", F.col("url").alias("a")).join(each.select("name", F.col("url").alias("b")), "name").filter("a != b")
    pairs = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")

    # Combinations of busy names, one for each number whose bits choose among them.
    chosen = lambda n: F.filter("hot", lambda _, i: F.getbit(n, i) == 1)
    numbers = F.sequence(F.lit(1).cast("bigint"), (F.pow(F.lit(2), F.size("hot")) - 1).cast("bigint"))
    sets = hot.filter(F.size("hot") <= wide).select("url", F.explode(F.transform(numbers, chosen)).alias("set"))
    best = Window.partitionBy("set").orderBy(F.desc("rating"), "url")
    top = sets.join(rows.select("url", "rating"), "url").withColumn("place", F.row_number().over(best)).filter(F.col("place") <= limit + 1)
    top = top.groupBy("set").agg(F.collect_list("url").alias("top"))
    over_busy = sets.join(top, "set").select(F.col("url").alias("a"), F.explode("top").alias("b")).filter("a != b")

    found = pairs.union(over_busy).distinct()
    own = rows.select(F.col("url").alias("a"), F.col("names").alias("own"))
    other = rows.select(F.col("url").alias("b"), "names", "rating")
    shared = found.join(own, "a").join(other, "b").withColumn("shared", F.size(F.array_intersect("own", "names")).cast("bigint"))
    order = Window.partitionBy("a").orderBy(F.desc("shared"), F.desc("rating"), "b")
    ranked = shared.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select(F.col("a").alias("url"), "rank", F.col("b").alias("related_url"), "shared")
