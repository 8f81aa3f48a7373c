"""Order-independent document fingerprints that can be updated in place.

A document is a multiset of paragraphs: its lines, cut further at sentence ends so that an edit touches
little.  Each paragraph is hashed to a wide vector of bits, and the fingerprint is the sum of these vectors,
each element modulo 2^15, with the number of paragraphs beside it.  So

* paragraphs can come in any order or be summed in parts on different machines;
* adding or taking away a paragraph is one addition or subtraction (``combine``, ``without``), without the
  rest of the text;
* two fingerprints tell how alike the texts are: with the bits read as +1 and -1, the mean square of the
  difference of two sums estimates how many paragraphs they don't share.

Four elements lie in one 64-bit integer and are added at once.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.sources.tables import read_table

LANES, LANE_BITS, HASHES = 4, 15, 2
WORDS = LANE_BITS * HASHES  # integers of a fingerprint after the count: 120 elements
_ONES = sum(1 << (LANE_BITS * k) for k in range(LANES))
_TOP = _ONES << (LANE_BITS - 1)
_LOW = _ONES * ((1 << (LANE_BITS - 1)) - 1)
#: Line breaks, and white space after a full stop, question or exclamation mark.
PARAGRAPH_END = r"\s*\n\s*|(?<=[.!?])\s+"


def _long(n: int) -> Column:
    return F.lit(n).cast("long")


def _plus(a: Column, b: Column) -> Column:
    """Element-wise sum of packed integers: the top bits are added without a carry, so no element spills over."""
    return (a.bitwiseAND(_long(_LOW)) + b.bitwiseAND(_long(_LOW))).bitwiseXOR(a.bitwiseXOR(b).bitwiseAND(_long(_TOP)))


def _minus(a: Column, b: Column) -> Column:
    same_top = a.bitwiseXOR(b).bitwiseXOR(_long(_TOP)).bitwiseAND(_long(_TOP))
    return (a.bitwiseOR(_long(_TOP)) - b.bitwiseAND(_long(_LOW))).bitwiseXOR(same_top)


def multiset_hash(text: Column) -> Column:
    """The fingerprint of a text as ``array<long>``: the number of paragraphs, then the packed sums.

    White space around paragraphs doesn't count.  A null text and one of white space alone have no
    paragraphs and give zeros.
    """
    paragraphs = F.filter(F.split(F.trim(F.coalesce(text, F.lit(""))), PARAGRAPH_END), lambda p: p != "")

    def bit_sums(seed: int) -> Column:
        return F.aggregate(
            F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit(seed))),
            F.array_repeat(_long(0), LANE_BITS),
            lambda total, h: F.transform(
                total, lambda t, k: _plus(t, F.call_function("shiftright", h, k).bitwiseAND(_long(_ONES)))
            ),
        )

    return F.concat(F.array(F.size(paragraphs).cast("long")), *map(bit_sums, range(HASHES)))


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: _plus(x, y))


def without(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` after the paragraphs of ``b`` were taken away."""
    return F.zip_with(a, b, lambda x, y: _minus(x, y))


def _energy(hash_: Column, count: Column) -> Column:
    """Sum over the elements of (2 x - count)^2, elements and count as signed numbers modulo 2^15."""
    half, mod = 1 << (LANE_BITS - 1), 1 << LANE_BITS

    def signed(x: Column) -> Column:
        return F.pmod(x + F.lit(half), F.lit(mod)) - F.lit(half)

    def squares(word: Column) -> Column:
        lanes = [
            signed(F.lit(2) * F.shiftright(word, LANE_BITS * k).bitwiseAND(_long(mod - 1)) - count).cast("double")
            for k in range(LANES)
        ]
        return sum((x * x for x in lanes[1:]), lanes[0] * lanes[0])

    return F.aggregate(F.slice(hash_, 2, WORDS), F.lit(0.0), lambda total, w: total + squares(w))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs among all paragraphs of two texts, 0 to 1; equal fingerprints give 1."""
    apart = _energy(without(a, b), a[0] - b[0])
    share = apart / (_energy(a, a[0]) + _energy(b, b[0]))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.coalesce((1 - share) / (1 + share), F.lit(0.0))))


def as_text(hash_: Column) -> Column:
    """The fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(hash_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>``: the value in the next row by ``id_col``; after the last row comes the first.

    Rows are dealt into ranges of ids, each sorted in its own task.  The first row of a range is also sent to
    the range before it, to stand after that range's last row.  The ranges' edges are ids, a few for each
    shuffle partition.  Rows with equal ids are ordered by the columns; rows without an id come first.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min(id_col), F.percentile_approx(id_col, [k / n for k in range(1, n)], 100 * n)).first()
    edges = sorted({x for x in (found[0], *(found[1] or [])) if x is not None})
    starts = F.array(*map(F.lit, edges)).cast("array<long>")
    own = F.greatest(F.lit(0), F.coalesce(F.size(F.filter(starts, lambda s: s <= F.col(id_col))), F.lit(0)) - 1)
    before = F.pmod(own - 1, F.lit(max(1, len(edges))))
    here = F.struct(own.alias("range"), F.lit(0).alias("after"))
    there = F.struct(before.alias("range"), F.lit(1).alias("after"))
    first = F.coalesce(F.array_contains(starts, F.col(id_col)), F.lit(False))
    dealt = docs.withColumn("_to", F.explode(F.when(first, F.array(here, there)).otherwise(F.array(here))))
    order = Window.partitionBy("_to.range").orderBy("_to.after", id_col, *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).filter("_to.after = 0").drop("_to")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edit of each: its last quarter replaced by the next one's start."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next(docs.withColumn("hash", multiset_hash(F.col("text"))), ["text", "hash"])
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - int(floor(length(text) / 4)))"), F.substring("next_text", F.lit(1), quarter))
    edits = near.select("doc_id", F.length("text").cast("long").alias("n_chars"), "hash", "next_hash", edited.alias("edited"))
    edits = edits.withColumns({"edited_hash": multiset_hash(F.col("edited")), "edited_sha256": F.sha2("edited", 256)})
    return edits.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("hash")).alias("fingerprint"),
        as_text(F.col("edited_hash")).alias("edited_fingerprint"),
        likeness(F.col("hash"), F.col("edited_hash")).alias("near_edited"),
        likeness(F.col("hash"), F.col("next_hash")).alias("near_next"),
    )
