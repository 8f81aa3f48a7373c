"""Mixing the sources of a corpus to target weights, without sorting any documents.

Each source gets a budget of words.  Documents are taken by a hash: a source's documents whose hash lies below a
threshold.  The thresholds come from histograms:

1. words are summed by source and hash bucket, which leaves a few thousand numbers a source;
2. running sums show the bucket in which the budget runs out.  Everything below it is taken whole;
3. only that boundary bucket is looked at again, in finer buckets, until it holds next to nothing;
4. one filter by source and threshold then takes the documents.

Thresholds are nested: a larger budget takes the same documents and more.  A source whose budget is larger than the
source itself is taken whole as often as it fits, and the threshold decides who comes once more.  Hashes depend on
the documents alone, so reruns agree.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.operators.ranking import number_rows
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.tables import read_table

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: How often a document may come at most.
MOST_REPEATS = 3
#: Each look at the histogram decides so many bits of the thresholds.
BUCKET_BITS, LOOKS = 13, 3
#: A source's rows are dealt into so many parts where they meet its threshold, as one source may hold most rows.
PARTS = 64


def word_count(text: Column) -> Column:
    """Runs of characters that are no white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to sources with their ``source_size``: their shares of all words by weight.

    Sources take the weights in turn, in the order of their names by code point and null last.  No target is above
    ``most`` times its source's size; what is over goes to the other sources by weight.
    """
    numbered = number_rows(sizes, [F.col("source").asc_nulls_last()], (), "nth", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    limit = F.lit(float(most)) * F.col("source_size")
    weighted = numbered.withColumn("weight", weight.cast("double")).drop("nth").checkpoint()
    # Words for one unit of weight.  Every source that this fills up leaves more for the others.
    unit = 0.0
    while True:
        full = limit <= F.lit(unit) * F.col("weight")
        rest = weighted.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        new = (rest["all"] - (rest.taken or 0)) / rest.open if rest.open else unit
        if new <= unit:
            return weighted.withColumn("target", F.least(limit, F.lit(unit) * F.col("weight"))).drop("weight")
        unit = new


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, repeats``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; all its rows are returned.  ``size`` is the number of words.
    Rows without an id are told apart by their texts; rows that are equal in both are taken alike.  Documents
    without words are never in the way of the budget.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bits = BUCKET_BITS * LOOKS
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - bits)
    # A name that also stands for a missing source, so that joins match it.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), place.alias("place"), key.alias("key"))
    rows = rows.withColumn("part", F.col("place") % PARTS).checkpoint()

    sizes = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # Documents below ``start`` come once more; ``left`` is what the budget has left for those from there on.
    state = targets.withColumn("whole", F.least(whole, F.lit(most)).cast("int")).select(
        "*", F.lit(0).cast("long").alias("start"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("left")
    )
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")
    for look in range(1, LOOKS + 1):
        width = bits - BUCKET_BITS * look  # bits that a bucket leaves open
        bucket = F.shiftright("place", width)
        inside = rows.join(state.select("key", "start", parts), ["key", "part"])
        inside = inside.filter(F.shiftright("place", width + BUCKET_BITS) == F.shiftright("start", width + BUCKET_BITS))
        sums = inside.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))  # at most 2^BUCKET_BITS rows a source
        sums = sums.join(state.select("key", "left"), "key").withColumn("upto", upto)
        # The last bucket, a single document as a rule, is taken if that comes nearer to the budget.
        fits = F.col("upto") <= F.col("left") + (F.col("words") / 2 if width == 0 else F.lit(0))
        below = sums.groupBy("key").agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("spent"),
            F.min(F.when(~fits, F.shiftleft("bucket", width))).alias("boundary"), F.max(F.shiftleft(F.col("bucket") + 1, width)).alias("end"),
        )
        state = state.join(below, "key", "left").select(
            *targets.columns, "whole", F.coalesce("boundary", "end", "start").alias("start"), (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left")
        ).checkpoint()
    state = state.select("key", "source_size", "target", "whole", "start", parts)
    repeats = F.col("whole") + (F.col("place") < F.col("start")).cast("int")
    return rows.join(state, ["key", "part"]).select("doc_id", "source", "size", "source_size", "target", F.least(repeats, F.lit(most)).alias("repeats"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of all ``documents`` the mix takes, repeats counted."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
