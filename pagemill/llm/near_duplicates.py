"""Groups of near-duplicate documents: DartMinHash signatures, banded joining and an exact check.

A document is a weighted set: its runs of five words, each as heavy as it is frequent.  Likeness is the
weighted Jaccard similarity, common weight over all weight.

* **Darts.**  An element owns a region as wide as its weight, over a rank axis.  Hashes of the element throw
  darts into the region at unit density, always the same ones.  Each dart falls on one of the signature's
  coordinates, and the dart of the lowest rank there is kept.  Two documents keep the same dart with a
  probability equal to their similarity.  Only ranks up to a limit are thrown, chosen so that about
  k (ln k + 4) darts are expected whatever the document's length; where a coordinate stays empty the limit is
  doubled.  Weights are counts, so a region is cut into strips one wide.
* **Bands.**  Documents that agree on all coordinates of a band are candidates.  With 26 bands of 5, a pair at
  similarity 0.8 is missed once in 30,000 times.
* **Centres.**  In each band's bucket every document is compared with one other, the bucket's centre, by exact
  similarity.  This joins most copies at a cost that grows with the bucket, not with its pairs.
* **Loners.**  Buckets whose members are not in one group after that are open.  A document that shares less than
  80 % of its elements with all other open documents together can't be similar enough to any one of them.
* **Rare elements.**  All other open documents are searched without a miss.  Of two sets at similarity 0.8, each
  has at most a fifth of its elements for itself, so the rarest fifth of its elements and one more hold one that
  both share.  Documents are laid in blocks, and two blocks meet with those documents that share such an element
  with the other block.  There all are compared with all at once.

Equal texts are joined first by a hash of the text and take part as one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import held, map_texts, text_key, texts
from pagemill.llm.groups import connected_groups
from pagemill.operators.ranking import number_rows
from pagemill.session import ensure_checkpoint_dir
from pagemill.sources.tables import read_table

SHINGLE_WORDS, LEAST_SIMILARITY = 5, 0.8
BANDS, BAND_ROWS = 26, 5
COORDINATES = BANDS * BAND_ROWS
#: A block has at most this many documents, and about this many elements unless one document has more.
BLOCK_DOCUMENTS, BLOCK_ELEMENTS = 512, 1 << 18

#: Words that a worker remembers.  Frequent ones are soon met again, and most others never are.
KNOWN_WORDS = 50_000

_WORD = re.compile(r"\w+")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class _Words(dict):
    """word -> 64-bit hash, remembered by a worker."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def elements(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(owner, element) of all texts, ordered by both.

    The n-th occurrence of a run of words is an element of its own, so that sets of elements stand for
    weighted sets.  Case and punctuation don't count.  A text of one to four words is one run.
    """
    words = [_WORD.findall(t.lower()) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    hashes_of = held(_Words)
    flat = np.array([hashes_of[w] for row in words for w in row] + [0] * SHINGLE_WORDS, np.uint64)
    runs = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
    owner = np.repeat(np.arange(len(texts)), runs)
    ends = np.cumsum(counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(ends - counts, runs)
    hashes = np.zeros(len(owner), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes += np.where(first + k < ends[owner], flat[first + k] * _ODD[k], np.uint64(k))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
    nth = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
    return owner, _mix(hashes + nth.astype(np.uint64) * _ODD[0])


def signatures(owner: np.ndarray, element: np.ndarray, n: int) -> np.ndarray:
    """The kept dart of each coordinate, for ``n`` documents; documents without elements keep zeros."""
    k = COORDINATES
    sizes = np.bincount(owner, minlength=n)
    limit = np.divide(k * (np.log(k) + 4), sizes, out=np.zeros(n), where=sizes > 0)
    out = np.zeros((n, k), np.uint64)
    open_ = sizes > 0
    while open_.any():
        mine = open_[owner]
        who, dart, rank = owner[mine], element[mine], np.zeros(mine.sum())
        thrown = []
        while len(who):
            # Ranks of an element's darts are the times of a Poisson process, one exponential step after another.
            dart = _mix(dart + _ODD[1])
            rank = rank - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2**53)
            near = rank < limit[who]
            who, dart, rank = who[near], dart[near], rank[near]
            thrown.append((who * k + (_mix(dart) % np.uint64(k)).astype(np.int64), rank, dart))
        place, rank, dart = (np.concatenate(x) for x in zip(*thrown, strict=True))
        order = np.lexsort((rank, place))
        place, dart = place[order], dart[order]
        first = np.append(True, place[1:] != place[:-1])[: len(place)]
        out.ravel()[place[first]] = dart[first]
        filled = np.bincount(place[first] // k, minlength=n)
        open_ &= filled < k
        limit[open_] *= 2
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; the band's number is part of it."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=np.uint64) * _ODD[4]
    for k in range(BAND_ROWS):
        total = _mix(total + rows[:, :, k] * _ODD[k])
    return total.view(np.int64)


def similarity(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Exact weighted Jaccard similarity of pairs of texts; 0 where one has no word."""
    owner, element = elements([t for pair in pairs for t in pair])
    pair = owner // 2
    order = np.lexsort((element, pair))
    pair_, element_ = pair[order], element[order]
    common = np.bincount(pair_[1:][(element_[1:] == element_[:-1]) & (pair_[1:] == pair_[:-1])], minlength=len(pairs))
    return common / np.maximum(1, np.bincount(pair, minlength=len(pairs)) - common)


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose texts are similar enough."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        near = similarity(list(zip(texts(batch, "text_a"), texts(batch, "text_b"), strict=True))) >= LEAST_SIMILARITY
        return pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("a", "b")], names=["a", "b"])

    both = pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_texts(both.select("a", "b", "text_a", "text_b"), run, "a long, b long", "text_a")


def _sociable(docs: DataFrame) -> DataFrame:
    """``id`` of the documents that may be similar enough to another one of ``docs``.

    Similarity is at most the share of a document's elements that some other document holds too.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, element = elements(texts(batch))
        sizes = np.bincount(owner, minlength=batch.num_rows)
        return pa.RecordBatch.from_pydict({
            "id": batch.column("doc_id").take(pa.array(owner)), "text_hash": batch.column("text_hash").take(pa.array(owner)),
            "size": pa.array(sizes[owner]), "element": pa.array(element.view(np.int64)),
        })

    docs = docs.select(F.col("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    held_by = map_texts(docs, run, "id long, text_hash long, size long, element long").groupBy("element")
    holder = F.struct("id", "text_hash")
    own = held_by.agg(F.min(holder).alias("a"), F.max(holder).alias("b"), F.max("size").alias("size")).filter("a = b")
    lone = own.groupBy("a.id", "a.text_hash").agg(F.count(F.lit(1)).alias("own"), F.max("size").alias("size"))
    lone = lone.filter(F.col("own") > (1 - LEAST_SIMILARITY) * F.col("size") + 1e-6).select("id", "text_hash")
    return docs.select(F.col("doc_id").alias("id"), "text_hash").join(lone, ["id", "text_hash"], "left_anti").select("id").distinct()


def joining_pairs(owner: np.ndarray, element: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join whichever of ``n`` documents are linked by similarity, directly or over others.

    All documents are compared with all; a document comes with at most one pair.
    """
    sizes = np.bincount(owner, minlength=n)
    order = np.lexsort((owner, element))
    owner, element = owner[order], element[order]
    _, column, holders = np.unique(element, return_inverse=True, return_counts=True)
    common = np.zeros((n, n))
    # Elements with few holders are counted pair by pair, the others as a matrix product.
    few = holders[column] <= 32
    who, what = owner[few], column[few]
    for k in range(1, 32):
        same = what[k:] == what[:-k]
        if not same.any():
            break
        common += np.bincount(who[:-k][same] * n + who[k:][same], minlength=n * n).reshape(n, n)
    common += common.T
    who, what = owner[~few], np.unique(column[~few], return_inverse=True)[1]
    for k in range(0, what.max(initial=-1) + 1, 2048):
        now = (what >= k) & (what < k + 2048)
        has = np.zeros((n, 2048), np.float32)
        has[who[now], what[now] - k] = 1
        common += has @ has.T
    near = common / np.maximum(1, sizes[:, None] + sizes - common) >= LEAST_SIMILARITY
    np.fill_diagonal(near, True)
    least = np.arange(n)
    while True:
        new = np.where(near, least, n).min(axis=1)
        if (new == least).all():
            joined = np.flatnonzero(least != np.arange(n))
            return joined, least[joined]
        least = new


def _rare_element_links(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that join all groups of ``docs`` (``doc_id``, ``text``) with similar members.

    ``places`` has each document's present ``group`` and its ``home``: documents of one home are likely to be
    similar and share blocks.  Pairs within a group may be left out.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, element = elements(texts(batch))
        sizes = np.bincount(owner, minlength=batch.num_rows)
        offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        found = pa.ListArray.from_arrays(offsets, pa.array(element.view(np.int64)))
        return pa.RecordBatch.from_pydict({"id": batch.column("doc_id"), "size": pa.array(sizes), "elements": found})

    sets = map_texts(docs.select("doc_id", "text"), run, "id long, size long, elements array<long>").dropDuplicates(["id"])
    sets = sets.join(places, "id").checkpoint()
    # Similar documents differ in size by a quarter at most, so they are in one class of sizes or in neighbours.
    sized = sets.select("id", "home", F.floor(F.log2("size")).cast("int").alias("class"))
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_DOCUMENTS), F.floor(BLOCK_ELEMENTS / F.pow(F.lit(2.0), "class"))))
    blocks = number_rows(sized, [F.col("home"), F.col("id")], ["class"], "nth", start=0)
    blocks = blocks.select("id", F.struct("class", F.floor(F.col("nth") / room).alias("part")).alias("block"))

    held_by = sets.select("id", "group", "size", F.explode("elements").alias("element"))
    known = held_by.groupBy("element").agg(F.count(F.lit(1)).alias("holders"), (F.min("group") != F.max("group")).alias("mixed"))
    by_rarity = F.sort_array(F.collect_list(F.struct("holders", "element", "mixed")))
    rare = held_by.join(known, "element").groupBy("id").agg(by_rarity.alias("found"), F.max("size").alias("size"))
    most = F.col("size") - F.ceil(F.col("size") * LEAST_SIMILARITY - 1e-6) + 1
    rare = rare.select("id", F.explode(F.slice("found", 1, most.cast("int"))).alias("found")).filter("found.mixed")
    rare = rare.select("id", "found.element").join(blocks, "id").checkpoint()
    met = rare.groupBy("element").agg(F.collect_set("block").alias("others"))
    others = F.array_distinct(F.flatten(F.collect_set("others")))
    met = rare.join(met, "element").groupBy("id", "block").agg(others.alias("others")).select("id", "block", F.explode("others").alias("other"))
    met = met.filter(F.abs(F.col("block.class") - F.col("other.class")) <= 1)
    met = met.select("id", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        ids, found = table.column("id").to_numpy(), table.column("elements").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
        a, b = joining_pairs(owner, found.flatten().to_numpy(), len(ids))
        return pa.table({"a": ids[a], "b": ids[b]})

    return met.join(sets.select("id", "elements"), "id").groupBy("x", "y").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``group_id`` and ``keep`` of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = texts(batch)
        owner, element = elements(found)
        keys = bands(signatures(owner, element, len(found)))
        some = np.bincount(owner, minlength=len(found)) > 0
        offsets = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel())),
        })

    signed = map_texts(docs, sign, "doc_id long, text_key binary, bands array<long>")
    # From here on a document is a distinct text, with a number of its own.
    first = signed.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    first = first.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    buckets = first.select("id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = buckets.join(shared, "key")
    # Who meets the most others in its buckets lies in the middle of its group and makes the best centre.
    middle = members.groupBy("id").agg(F.sum("size").alias("met"), F.max(F.struct("size", "key"))["key"].alias("home"))
    members = members.select("id", "key").join(middle, "id").checkpoint()
    # Texts are shuffled once: later steps read those of the candidates alone.
    wanted = first.select("id", "first", F.col("text_key").alias("key")).join(members.select("id").distinct(), "id")
    candidates = docs.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first")))
    candidates = candidates.select(F.col("id").alias("doc_id"), "text").checkpoint()

    centres = members.groupBy("key").agg(F.min_by("id", F.struct(-F.col("met"), "id")).alias("c"))
    pairs = members.join(centres, "key").filter("id != c").select(F.greatest("id", "c").alias("a"), F.least("id", "c").alias("b"))
    near = _links(pairs.distinct(), candidates).checkpoint()
    joined = connected_groups(near)
    grouped = members.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("group", "id")).checkpoint()
    open_ = grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g != h").select("key")
    places = grouped.join(open_, "key", "left_semi").select("id", "group", "home").distinct()
    places = places.join(_sociable(candidates.join(places, F.col("doc_id") == F.col("id"), "left_semi")), "id", "left_semi").checkpoint()
    left = candidates.join(places, F.col("doc_id") == F.col("id"), "left_semi")
    # The groups found so far take the place of the links that made them.
    groups = connected_groups(joined.select(F.col("node").alias("a"), F.col("group").alias("b")).union(_rare_element_links(left, places)))

    found = first.select("id", "first", "text_key").join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("group", "id"))
    best = F.min(F.struct(F.col("first").isNull().alias("none"), "first", "text_key"))
    found = found.join(found.groupBy("group").agg(best.alias("best")), "group").select("text_key", "best")
    keep = (F.col("text_key") == F.col("best.text_key")) & F.col("doc_id").eqNullSafe(F.col("best.first"))
    return docs.select("doc_id", "text_key").join(found, "text_key").select("doc_id", "text_key", F.col("best.first").alias("group_id"), keep.alias("keep"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``group_id`` and ``keep`` of every row.

    ``group_id`` is the smallest id of the group, and that document is the one to keep.  A null text counts
    as empty; texts without a word are only grouped with equal texts.  Rows with the same id but different texts
    are documents of their own.  A group in which no row has an id has none either, and keeps one of its texts.
    """
    return _grouped(docs).select("doc_id", "group_id", "keep")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of all ``documents``."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its columns as they were."""
    kept = _grouped(docs).filter("keep").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", text_key())
    same = (F.col("_text_key") == F.col("_key")) & F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns)
