"""Collocations: phrases whose words occur together more often than apart, mined shard by shard.

A phrase counts if it occurs often enough in its language.  Phrases are far too many to count them all, so they
are mined by partitioning, after the words themselves were counted:

1. **Shards.**  A shard is a few million words that one task holds as numbers.  It is mined completely, but at a
   support that is lowered in proportion to its share of the language's words.  A phrase that is frequent overall
   reaches that support in one shard at least.
2. **Union.**  What is frequent in some shard is a candidate.  Candidates become bits of a map of a fixed size, so
   neither what a shard sends nor what tasks are sent grows with their number.  Two phrases on one bit only cost a
   needless count.
3. **Counts.**  All shards count the candidates in full, and their sums are exact.

Phrases of two words come first.  Longer ones are mined only where all their pairs are frequent, which keeps their
number low when shards are so many that the lowered support is a single occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import slices, texts
from pagemill.session import ensure_checkpoint_dir, ship_package
from pagemill.sources.tables import read_table

#: Occurrences that make a phrase a candidate, words of the longest phrase, and phrases reported for a language.
SUPPORT, LONGEST, REPORTED = 100, 5, 2000
#: Words of a shard, bits of the map of candidates (8 MB), and 64-bit words of the pages that it travels in.
SHARD_WORDS, MAP_BITS, PAGE_WORDS = 8_000_000, 1 << 26, 1024
UNKNOWN = "und"

# A-Z become lower case by bytes.lower.  What ends a piece becomes a full stop, which no word can hold.
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


class _Numbers(dict):
    """word -> its number, in the order of first use.  0 stands between pieces."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class Words:
    """The words of one language in a shard, as numbers.  0 stands between pieces, which no phrase crosses."""

    def __init__(self, language: str):
        self.language = language
        self.number = _Numbers({b".": 0})
        self.parts: list[np.ndarray] = []
        self.count = 0

    def add(self, found: list[str]) -> None:
        tokens = "\n".join([*found, ""]).encode().lower().translate(_ENDS).replace(b".", b" . ").split()
        part = np.fromiter(map(self.number.__getitem__, tokens), np.int32, len(tokens))
        self.parts.append(part)
        self.count += int(np.count_nonzero(part))

    def hashes(self) -> np.ndarray:
        seed = xxhash.xxh3_64_intdigest(self.language)
        return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in self.number], np.uint64)


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the map has the bits of these hashes."""
    place = hashes & np.uint64(MAP_BITS - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


_PAGES = "page int, bits binary"


def pages(hashes: np.ndarray) -> pa.RecordBatch:
    """The parts of a map that have bits of these hashes."""
    place = np.unique(hashes & np.uint64(MAP_BITS - 1))
    word = (place >> np.uint64(6)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    marks = np.zeros(MAP_BITS // 64, np.uint64)
    if len(place):
        marks[word[starts]] = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), starts)
    rows = marks.reshape(-1, PAGE_WORDS)
    used = np.flatnonzero(rows.any(axis=1))
    return pa.RecordBatch.from_pydict({"page": pa.array(used, pa.int32()), "bits": pa.array([rows[k].tobytes() for k in used], pa.binary())})


def _joined(pages_: DataFrame) -> np.ndarray:
    """The map with the bits of all pages.  Only whole pages, each once, reach the driver."""

    def join(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, bits in zip(*(batch.column(c).to_pylist() for c in ("page", "bits")), strict=True):
                found = np.frombuffer(bits, np.uint64)
                held[page] = held[page] | found if page in held else found
        yield pa.RecordBatch.from_pydict({"page": pa.array(list(held), pa.int32()), "bits": pa.array([x.tobytes() for x in held.values()], pa.binary())})

    marks = np.zeros((MAP_BITS // 64 // PAGE_WORDS, PAGE_WORDS), np.uint64)
    for row in pages_.repartition("page").mapInArrow(join, _PAGES).collect():
        marks[row.page] = np.frombuffer(row.bits, np.uint64)
    return marks.ravel()


def _map_of(phrases: DataFrame) -> np.ndarray:
    """The map of phrases with a ``hash``."""

    def run(batches):
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            held.append(batch.column("hash").to_numpy().view(np.uint64))
            if sum(map(len, held)) > SHARD_WORDS:
                yield pages(np.concatenate(held))
                held = held[:1]
        yield pages(np.concatenate(held))

    return _joined(phrases.select("hash").mapInArrow(run, _PAGES))


def mine(words: Words, maps: dict[int, np.ndarray], least: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of 2 to ``longest`` words that occur ``least`` times in a shard, shorter ones first.

    ``maps`` has for some numbers of words the map that phrases of so many must be in.  Yields the number of words,
    and of each phrase the place of its first words in the yield before, its last word, its count and its hash.
    """
    codes = np.concatenate(words.parts)
    of_word = words.hashes()
    size = len(of_word)
    good = marked(maps[1], of_word) if 1 in maps else np.ones(size, bool)
    good[0] = False
    live, ids, before = good[codes], codes.astype(np.int64), of_word
    for n in range(2, longest + 1):
        # A phrase can only be frequent where it is so without its last word and without its first.
        at = np.flatnonzero(live[:-1] & live[1:])
        keys = ids[at] * size + codes[at + n - 1]
        ordered = np.sort(keys)
        edges = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
        found, counts = ordered[edges], np.diff(np.append(edges, len(ordered)))
        hashes = _mix(before[found // size] * _ODD + of_word[found % size])
        kept = counts >= least
        if n in maps:
            kept &= marked(maps[n], hashes)
        found, counts, before = found[kept], counts[kept], hashes[kept]
        yield n, found // size, found % size, counts, before
        if n == longest or not len(found):
            return
        place = np.minimum(np.searchsorted(found, keys), len(found) - 1)
        hit = found[place] == keys
        live, ids = np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
        live[at[hit]], ids[at[hit]] = True, place[hit]


def _over_shards(docs: DataFrame, judge, schema: str, shard_words: int) -> DataFrame:
    """``judge(shard)`` over each shard of ``docs`` (``lang``, ``text``): its ``Words`` by language.  It yields record batches."""

    def run(batches):
        held: dict[str, Words] = {}

        for batch in batches:
            for part in slices(batch, "text"):
                by_language: dict[str, list[str]] = {}
                for language, text in zip(part.column("lang").to_pylist(), texts(part), strict=True):
                    by_language.setdefault(language, []).append(text)
                for language, found in by_language.items():
                    held.setdefault(language, Words(language)).add(found)
                if sum(w.count for w in held.values()) >= shard_words:
                    yield from judge(list(held.values()))
                    held.clear()
        yield from judge(list(held.values()))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, schema)


_COUNTS = "lang string, phrase string, hash long, count long"


def _counts(words: Words, phrases: list[bytes], hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(phrases), 50_000):
        part = [p.decode() for p in phrases[k : k + 50_000]]
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([words.language] * len(part)), "phrase": pa.array(part),
            "hash": pa.array(hashes[k : k + 50_000].view(np.int64)), "count": pa.array(counts[k : k + 50_000].astype(np.int64)),
        })


def _count_words(shard: list[Words]) -> Iterator[pa.RecordBatch]:
    for words in shard:
        counts = sum(np.bincount(p, minlength=len(words.number)) for p in words.parts)
        yield from _counts(words, list(words.number)[1:], words.hashes()[1:], counts[1:])


def frequent_phrases(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shard_words: int = SHARD_WORDS
) -> tuple[DataFrame, dict[str, int]]:
    """Exact counts of all frequent words and phrases, and the number of words of each language.

    The first has ``lang``, ``phrase``, ``words`` (how many) and ``count``, the occurrences within pieces of text
    that punctuation and line ends leave.  A null text is empty, and a null language ``und``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    summed = lambda found: found.groupBy("lang", "phrase", "hash").agg(F.sum("count").alias("count"))
    all_words = summed(_over_shards(docs, _count_words, _COUNTS, shard_words)).checkpoint()
    totals = {r.lang: r.n for r in all_words.groupBy("lang").agg(F.sum("count").alias("n")).collect()}  # one row a language
    # Small partitions are read together, so that a shard has as many words as a task can hold.
    docs = docs.coalesce(1 + sum(totals.values()) // shard_words)
    frequent = [all_words.filter(F.col("count") >= support).withColumn("words", F.lit(1))]
    maps = {1: _map_of(frequent[0])}
    for shortest, last in ((2, 2), (3, longest)):
        if last > longest:
            continue

        def candidates(shard: list[Words], maps=dict(maps), shortest=shortest, last=last):
            found = [np.zeros(0, np.uint64)]
            for words in shard:
                least = max(1, -(-support * words.count // totals[words.language])) if words.count else 1
                found += [hashes for n, _, _, _, hashes in mine(words, maps, least, last) if n >= shortest]
            yield pages(np.concatenate(found))

        maps |= dict.fromkeys(range(shortest, last + 1), _joined(_over_shards(docs, candidates, _PAGES, shard_words)))

        def occurrences(shard: list[Words], maps=dict(maps), shortest=shortest, last=last):
            for words in shard:
                phrases = names = list(words.number)
                for n, first, word, counts, hashes in mine(words, maps, 1, last):
                    phrases = [phrases[a] + b" " + names[b] for a, b in zip(first.tolist(), word.tolist(), strict=True)]
                    if n >= shortest:
                        yield from _counts(words, phrases, hashes, counts)

        found = summed(_over_shards(docs, occurrences, _COUNTS, shard_words)).filter(F.col("count") >= support)
        frequent.append(found.withColumn("words", F.size(F.split("phrase", " "))).checkpoint())
        if shortest == 2:
            maps[2] = _map_of(frequent[-1])
    out = frequent[0]
    for more in frequent[1:]:
        out = out.union(more)
    return out.select("lang", "phrase", "words", "count"), totals


def _words(first: Column | int, n: Column | int) -> Column:
    """``n`` words of the phrase from the ``first`` (from 1) on."""
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.array_join(F.slice(F.split("phrase", " "), as_column(first), as_column(n)), " ")


def strength(a: Column, l: Column, r: Column, n: Column) -> Column:
    """1000 a n / (l r) without its fraction.  Products pass 64 bits; decimals of 38 digits hold them."""
    wide = lambda x: x.cast("decimal(18)")
    return F.call_function("div", wide(F.lit(1000) * a) * wide(n), wide(l) * wide(r))


def collocations(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, reported: int = REPORTED, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The ``reported`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``n`` all words of the language.  A phrase is cut in two where that makes it look
    weakest: ``l`` and ``r`` count the parts, and ``score`` is 1000 a n / (l r) without its fraction, a thousand
    times how much more often the parts meet than by chance.  A phrase that only occurs inside a longer
    frequent one is left out.  ``docs`` has ``lang`` and ``text``; a table without words gives no rows.
    """
    counts, totals = frequent_phrases(docs, support, longest, shard_words)
    if not totals:
        return counts.select("lang", F.lit(1).alias("rank"), "phrase", *(F.lit(0).cast("long").alias(c) for c in ("a", "l", "r", "n", "score"))).limit(0)
    phrases = counts.filter("words > 1").withColumnRenamed("count", "a")
    # A phrase lies inside a longer one as often as it occurs, if it does so in one that is longer by a word.
    inner = F.explode(F.array(_words(1, F.col("words") - 1), _words(2, F.col("words") - 1))).alias("phrase")
    around = phrases.filter("words > 2").select("lang", "a", inner).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    phrases = phrases.join(around, ["lang", "phrase"], "left").filter("around is null or around < a")

    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])), ["lang", side])
    n = F.element_at(F.create_map(*(F.lit(x) for pair in totals.items() for x in pair)), F.col("lang"))
    cuts = cuts.withColumn("n", n.cast("long")).withColumn("score", strength(*map(F.col, "alrn")))
    weakest = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "k")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in all ``documents``."""
    return collocations(read_table(spark, root, "documents"))
