"""Packing of tokenised documents into sequences of a fixed length.

Sequences are planned on the histogram of piece lengths, which has at most ``capacity`` bars however
many documents there are:

1. all patterns of up to three lengths that fill a sequence exactly are enumerated;
2. non-negative least squares fits how often each pattern should be repeated so that together they use
   up the histogram, with long pieces weighted higher because they are the hardest to place;
3. the repeats are rounded to whole sequences that the histogram can still supply.  Their running sum is rounded,
   so that many patterns with a small part of a repeat each give as many sequences as they add up to;
4. what is left is packed best fit first, longest pieces first, still by length and count.

The plan is then applied to the pieces: the n-th piece of a length goes to the n-th planned place for
that length.  Pieces are numbered by a distributed sort, so a length that many pieces share is no hot key.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import map_texts, texts
from pagemill.llm.byte_bpe import byte_bpe, vocabulary
from pagemill.operators.ranking import number_rows
from pagemill.session import ensure_checkpoint_dir, scratch_path, ship_package
from pagemill.sources.tables import read_table

CAPACITY = 2048
FIT_STEPS = 300


@functools.lru_cache(maxsize=4)
def full_patterns(capacity: int) -> np.ndarray:
    """All (a, b, c) with a >= b >= c >= 0 and a + b + c = capacity; 0 stands for no piece."""
    b, c = np.meshgrid(np.arange(capacity + 1), np.arange(capacity // 3 + 1), indexing="ij")
    a = capacity - b - c
    keep = (a >= b) & (b >= c)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_patterns(histogram: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and their fitted repeats: min |W (A x - h)| over x >= 0 by accelerated projected gradients.

    ``A x`` counts the pieces of each length that ``x`` repeats use.  A has three entries a column, so both
    products are sums over the patterns' lengths.
    """
    patterns = full_patterns(capacity)
    patterns = patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if not len(patterns):
        return patterns, np.zeros(0)
    size = capacity + 1
    weight = np.arange(size) / capacity
    weight[0] = 0
    used = lambda x: sum(np.bincount(patterns[:, k], x, size) for k in range(3))
    back = lambda r: sum(r[patterns[:, k]] for k in range(3))
    probe = np.ones(len(patterns))
    for _ in range(20):  # the largest eigenvalue bounds the step
        probe = back(weight**2 * used(probe))
        top = np.linalg.norm(probe)
        probe /= top
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(0, ahead - back(weight**2 * (used(ahead) - histogram)) / top)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return patterns, x


def full_sequences(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that fitted patterns fill exactly; their pieces are taken from ``left``."""
    plan = []
    patterns, repeats = fit_patterns(left, capacity)
    before = 0
    # Where rounding asks for more pieces of a length than there are, the patterns still possible get another turn.
    while (total := int(left.sum())) and total != before:
        before = total
        possible = ((left[patterns] > 0) | (patterns == 0)).all(axis=1)
        patterns, repeats = patterns[possible], repeats[possible]
        used = repeats @ (patterns > 0).sum(axis=1)
        if not used:
            break
        whole = np.diff(np.floor(np.cumsum(repeats * min(1, total / used)) + 0.5), prepend=0).astype(np.int64)
        for k in np.argsort(-whole, kind="stable")[: np.count_nonzero(whole)]:
            lengths = tuple(int(n) for n in patterns[k] if n)
            n = min([int(whole[k]), *(int(left[m]) // lengths.count(m) for m in lengths)])
            if n > 0:
                plan.append((lengths, n))
                for m in lengths:
                    left[m] -= n
    return plan


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that together hold every piece of the histogram exactly once."""
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    plan += full_sequences(left, capacity)
    # Best fit decreasing over the rest: open[space] has groups of equal sequences with that much room.
    open_: list[list[list]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count = int(left[length])
        space = length
        while count:
            while space <= capacity and not open_[space]:
                space += 1
            if space > capacity:
                fit = capacity // length  # new sequences of equal pieces
                full, rest = divmod(count, fit)
                if full:
                    open_[capacity - fit * length].append([(length,) * fit, full])
                if rest:
                    open_[capacity - rest * length].append([(length,) * rest, 1])
                break
            group = open_[space][-1]
            fit = min(space // length, count)
            n = min(group[1], count // fit)
            group[1] -= n
            if not group[1]:
                open_[space].pop()
            open_[space - fit * length].append([group[0] + (length,) * fit, n])
            count -= n * fit
            space = length
    plan += [(tuple(lengths), n) for groups in open_ for lengths, n in groups]
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """The plan as runs of places, ordered by length: pieces ``first .. first + repeats`` of a length go to
    sequences ``sequence ..`` at ``offset``.  ``key`` is length and first number in one sortable integer."""
    rows = []
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for m in lengths:
            rows.append((m, sequence, offset, n))
            offset += m
        sequence += n
    a = np.array(rows, np.int64).reshape(-1, 4)
    a = a[np.argsort(a[:, 0], kind="stable")]
    before = np.cumsum(a[:, 3]) - a[:, 3]
    starts = np.searchsorted(a[:, 0], np.arange(capacity + 2))
    first = before - np.append(before, 0)[starts[a[:, 0]]]
    return {"length": a[:, 0], "first": first, "sequence": a[:, 1], "offset": a[:, 2], "at": starts, "before": np.append(before, 0)}


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``order`` names columns that tell the pieces apart; ties are numbered in any order.  Sequences have no
    gaps.  Pieces without a length, or longer than ``capacity``, are an error.
    """
    numbered = number_rows(pieces, [F.col(c) for c in order], [length_col], "_nth", start=0)
    counts = numbered.groupBy(length_col).agg(F.count(F.lit(1)).alias("n")).collect()  # one row a length
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece has {length} tokens; 1 to {capacity} fit")
        histogram[length] = n
    places = _places(plan_sequences(histogram, capacity), capacity)

    def place(batches):
        for batch in batches:
            length = batch.column(length_col).to_numpy().astype(np.int64)
            nth = batch.column("_nth").to_numpy()
            overall = places["before"][places["at"][length]] + nth
            run = np.searchsorted(places["before"][:-1], overall, side="right") - 1
            keep = [c for c in batch.schema.names if c != "_nth"]
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.array(places["sequence"][run] + nth - places["first"][run]), pa.array(places["offset"][run])]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "sequence_id", "offset"])

    ship_package(pieces.sparkSession)
    schema = pieces.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document's ids with ``end_id`` appended.

    Only longer documents are cut, so that all pieces but the first are full.  Columns: ``doc_id``,
    ``piece``, ``start`` (ids of the document before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).  A null text counts as empty and gives one piece of one id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), byte_bpe(tokenizer).encode(texts(batch)), strict=True):
            ids += end
            n = len(ids) // 4
            first = (n - 1) % capacity + 1
            edges = [0, *range(first, n + 1, capacity)]
            rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
        columns = zip(("doc_id", "piece", "start", "length", "ids"), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), zip(*rows, strict=True), strict=True)
        return pa.RecordBatch.from_pydict({n: pa.array(v, t) for n, t, v in columns})

    return map_texts(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``) with their places in sequences of 2048 tokens.

    Instead of its ids, each piece has their checksum, ``ids_crc32``.  Null texts count as empty, rows that share an id
    or have none are packed each on its own, an empty table gives no rows, and other columns don't come along.
    """
    pieces = token_pieces(docs, vocabulary("byte_bpe_50k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(pieces.checkpoint(), ["doc_id", "piece"])  # the sort in pack reads its input twice


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences of up to 2048 tokens from ``docs`` (``doc_id``, ``text``): one row a sequence.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.  ``doc_ids`` and ``lengths`` tell which
    documents they come from, in order: each document ends with id 0.  Odd rows are treated as by ``packed_pieces``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    numbered = token_pieces(docs, vocabulary("byte_bpe_50k.json")).withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(path, compression="zstd")  # half of each id's bytes are zero
    pieces = spark.read.parquet(path).select("row", "doc_id", "length", "ids")
    # The plan is made without the ids, which then join their places.
    places = pack(pieces.select("row", "length"), ["row"]).select("row", "sequence_id", "offset")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias("parts")
    sequences = pieces.join(places, "row").groupBy("sequence_id").agg(parts)  # at most 2048 pieces a sequence
    return sequences.select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda ids, more: F.concat(ids, more)).alias("ids"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    return packed_pieces(read_table(spark, root, "documents"))
