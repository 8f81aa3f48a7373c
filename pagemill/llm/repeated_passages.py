"""Removal of passages that repeat across a corpus.

A byte goes if some string of 100 bytes that covers it also starts earlier: in a document with a smaller id,
or before it in the same one.  All such strings ("windows") of all documents are judged, without comparing
documents pair by pair:

1. **Anchors.**  Every window is filed under one of the 24-byte strings in it, the one with the smallest hash.
   Equal windows have equal anchors.  Neighbouring windows mostly share theirs, so a text is cut into
   overlapping stretches, about one for 40 bytes, each with an anchor in common.  Only hashes travel.
2. **Whole stretches.**  A stretch that equals an earlier one repeats as a whole.  An anchor that occurs in one
   stretch only is done too.  What is left are the edges of repeated passages.
3. **Edges.**  The texts of these stretches are compared by building the sorted order of all their suffixes column
   by column: each round puts one more symbol in front of every stretch, re-sorts the newest suffixes by that
   symbol alone, and derives the common prefixes of neighbours from those of the round before.  Windows that
   share a prefix of 100 bytes are equal.  Only the newest column's order and prefixes are ever needed, so a
   round reads and writes two arrays in sequence, and a chunk of stretches takes a fixed amount of memory.
4. **Very common edges.**  An anchor with more stretches than a chunk takes is compared chunk by chunk.  Each
   chunk's first window of a kind then meets those of the other chunks by its hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import held, map_texts, slices, texts
from pagemill.session import ensure_checkpoint_dir, ship_package
from pagemill.sources.tables import read_table

WINDOW, ANCHOR = 100, 24
CHOICES = WINDOW - ANCHOR + 1  # anchors that a window can have, and windows that can share one
COLUMNS = WINDOW + CHOICES - 1  # bytes of the longest stretch
CHUNK = 60_000  # stretches that are compared at a time

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)

# Stretches travel by the million, so where one lies is a single integer: from the top a tag of its text (rows that
# share an id are told apart by it), its first byte, the bytes before its anchor, its windows, and whether it is
# already known to repeat.  Places of a document sort by position.
_START, _LEAD, _WINDOWS = 15, 8, 1


def _place(tag: np.ndarray, start: np.ndarray, lead: np.ndarray | int, windows: np.ndarray, known: np.ndarray | int = 0) -> np.ndarray:
    return tag << 47 | start << _START | lead << _LEAD | windows << _WINDOWS | known


def _read_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tag, first byte, bytes before the anchor, windows."""
    return place >> 47, place >> _START & 0xFFFFFFFF, place >> _LEAD & 127, place >> _WINDOWS & 127


def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    grow = lambda b: np.multiply.accumulate(np.append(np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)))
    return grow(_BASE), grow(pow(_BASE, -1, 2**64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _tag(text: bytes) -> int:
    return xxhash.xxh32_intdigest(text) & 0xFFFF


def stretches(docs: list[int], data: list[bytes]) -> dict[str, np.ndarray]:
    """The stretches of some texts.  One that equals an earlier stretch of these texts is already marked as repeated."""
    sizes = np.array([len(d) for d in data], np.int64)
    text = np.frombuffer(b"".join(data) + bytes(WINDOW), np.uint8)
    n = len(text)
    powers, inverse = held(_powers, max(21, n.bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_SYMBOLS[text] * powers[:n], dtype=np.uint64))
    anchors = _mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n + 1 - ANCHOR])
    # The smallest of CHOICES neighbouring hashes, the first of equal ones: its place is kept in the low bits.
    bits = np.uint64(n.bit_length())
    least = (anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    while 2 * width <= CHOICES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (CHOICES - width)], least[CHOICES - width :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Windows that lie in one document, in order.
    counts = np.maximum(0, sizes - WINDOW + 1)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(data)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    at = at[start]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]))[: len(at)])
    windows = np.diff(np.append(first, len(at)))
    owner, start, at = owner[first], start[first], at[first]
    lead = at - start
    whole = (sums[start + windows + WINDOW - 1] - sums[start]) * inverse[start]
    stretch = _mix(whole + _mix(lead.astype(np.uint64) << np.uint64(20) | windows.astype(np.uint64)))
    doc = np.array(docs, np.int64)[owner]
    place = _place(np.array([_tag(d) for d in data], np.int64)[owner], start - begins[owner], lead, windows)
    anchor = anchors[at]
    order = np.lexsort((place, doc, stretch, anchor))
    same = (stretch[order[1:]] == stretch[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
    known = order[1:][same]
    place[known] |= 1
    # Known ones are only passed on: their place instead of the anchor spreads them and keeps them apart.
    anchor[known] = _mix(place[known].astype(np.uint64) + doc[known].astype(np.uint64) * np.uint64(_BASE))
    return {"anchor": anchor.view(np.int64), "stretch": stretch.view(np.int64), "doc": doc, "place": place}


def repeated_windows(text: np.ndarray, begin: np.ndarray, end: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare the windows of stretches that are aligned at their anchors.

    ``text`` has a row for each column and a column for each stretch, which covers rows ``begin`` to ``end``.
    ``age`` orders the stretches by document and position.  Gives two arrays of the same shape: whether the
    window that starts there repeats an earlier one, and whether it is the first of its kind.
    """
    repeated = np.zeros((CHOICES, text.shape[1]), bool)
    first = np.zeros_like(repeated)
    order = np.zeros(0, np.int64)  # stretches by their newest suffix
    common = np.zeros(0, np.int32)  # bytes that each shares with the one before it
    entering = np.argsort(end, kind="stable")
    entered = np.searchsorted(end[entering], np.arange(COLUMNS + 2))
    for c in range(COLUMNS - 1, -1, -1):
        new = entering[entered[c + 1] : entered[c + 2]]  # their last byte is here; the empty suffix comes first
        order = np.concatenate([new, order])
        common = np.concatenate([np.zeros(len(new), np.int32), common])
        if len(new) < len(common):
            common[len(new)] = 0
        live = np.flatnonzero(begin[order] <= c)
        symbol = text[c, order[live]]
        by_symbol = np.argsort(symbol, kind="stable")
        live, symbol = live[by_symbol], symbol[by_symbol]
        if not len(live):
            order, common = order[:0], common[:0]
            continue
        # Neighbours with the same new symbol share it and the least of what lay between them before.
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        shared = np.zeros(len(live), np.int32)
        if len(same):
            spans = np.stack([live[same - 1] + 1, live[same] + 1], axis=1).ravel()
            shared[same] = np.minimum.reduceat(np.append(common, 0), spans)[::2] + 1
        order, common = order[live], shared
        if c < CHOICES:
            kinds = np.flatnonzero(common < WINDOW)
            oldest = np.repeat(np.minimum.reduceat(age[order], kinds), np.diff(np.append(kinds, len(order))))
            has = end[order] - c >= WINDOW
            repeated[c, order] = has & (age[order] > oldest)
            first[c, order] = has & (age[order] == oldest)
    return repeated, first


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, first row, rows) of each run of marks down a column."""
    edges = np.diff(np.pad(marks.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    who, a = np.nonzero(edges == 1)
    return who, a, np.nonzero(edges == -1)[1] - a


def _compare(edges: DataFrame, chunk: int) -> DataFrame:
    """Runs of windows among stretches with texts, which are sorted by anchor in each partition.

    ``window`` is null for a run that repeats.  Otherwise it is the hash of a single window, the first of its
    kind in its chunk, that other chunks may hold as well.
    """

    def judge(t: pa.Table, split: bool) -> pa.RecordBatch:
        doc, place = (t.column(c).to_numpy() for c in ("doc", "place"))
        data = t.column("text").to_pylist()
        tag, start, lead, windows = _read_place(place)
        begin = CHOICES - 1 - lead  # anchors start in row CHOICES - 1
        end = begin + windows + WINDOW - 1
        text = np.zeros((len(doc), COLUMNS), np.uint8)
        text[(np.arange(COLUMNS) >= begin[:, None]) & (np.arange(COLUMNS) < end[:, None])] = np.frombuffer(b"".join(data), np.uint8)
        age = np.empty(len(doc), np.int64)
        age[np.lexsort((start + lead, tag, doc))] = np.arange(len(doc))
        repeated, first = repeated_windows(np.ascontiguousarray(text.T), begin, end, age)
        who, at, run = _runs(repeated)
        hashes: list[bytes | None] = [None] * len(who)
        if split:
            single, row = np.nonzero(first.T)
            hashes += [xxhash.xxh3_128_digest(data[i][r - begin[i] : r - begin[i] + WINDOW]) for i, r in zip(single, row, strict=True)]
            who, at, run = np.append(who, single), np.append(at, row), np.append(run, np.ones(len(row), np.int64))
        found = _place(tag[who], start[who] + at - begin[who], 0, run)
        return pa.RecordBatch.from_pydict({"doc": pa.array(doc[who]), "place": pa.array(found), "window": pa.array(hashes, pa.binary())})

    def run(batches):
        held = None
        split = None  # the anchor whose stretches fill more than a chunk
        for batch in batches:
            t = pa.Table.from_batches([batch])
            held = t if held is None else pa.concat_tables([held, t])
            while held.num_rows > chunk:
                anchors = held.column("anchor").to_numpy()
                last = anchors[chunk]
                cut = int(np.flatnonzero(anchors == last)[0])
                if cut == 0:
                    yield judge(held.slice(0, chunk), True)
                    split, held = last, held.slice(chunk)
                else:
                    yield judge(held.slice(0, cut), split == anchors[0])
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield judge(held, split == held.column("anchor")[0].as_py())

    ship_package(edges.sparkSession)
    return edges.mapInArrow(run, "doc long, place long, window binary")


def _repeats(docs: DataFrame, chunk: int) -> DataFrame:
    """``_doc`` and ``places``: the runs of windows in a document that repeat earlier ones.

    ``docs`` has ``_doc``, the document's number, and ``text``.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(stretches(batch.column("_doc").to_pylist(), [t.encode() for t in texts(batch)]))

    ensure_checkpoint_dir(docs.sparkSession)
    cuts = map_texts(docs.select("_doc", "text"), cut, "anchor long, stretch long, doc long, place long")
    same = Window.partitionBy("anchor")
    by_age = same.orderBy("stretch", "doc", "place")
    judged = cuts.withColumns({
        "again": (F.col("place") % 2 == 1) | F.coalesce(F.lag("stretch").over(by_age) == F.col("stretch"), F.lit(False)),
        "alone": (F.row_number().over(by_age) == 1) & (F.max("stretch").over(same) == F.col("stretch")),
    })
    judged = judged.filter("again or not alone").select("again", "anchor", "doc", "place").checkpoint()
    edges = judged.filter("not again").groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("anchor", "place")).alias("_edges"))

    def fetch(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                anchors, docs_, places, found = [], [], [], []
                for doc, text, edges_ in zip(part.column("_doc").to_pylist(), texts(part), part.column("_edges"), strict=True):
                    data = text.encode()
                    anchor, place = (edges_.values.field(k).to_numpy() for k in (0, 1))
                    tag, start, _, windows = _read_place(place)
                    mine = tag == _tag(data)
                    anchors.append(anchor[mine])
                    places.append(place[mine])
                    docs_.append(np.full(mine.sum(), doc))
                    found += [data[a:b] for a, b in zip(start[mine].tolist(), (start + windows + WINDOW - 1)[mine].tolist(), strict=True)]
                columns = {"anchor": np.concatenate(anchors), "doc": np.concatenate(docs_), "place": np.concatenate(places), "text": pa.array(found, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    # All columns of docs go along here, so that Spark can use one shuffle of the texts for this join and for the
    # caller's, which brings the results back to the same rows.
    stretches_ = docs.join(edges, "_doc").mapInArrow(fetch, "anchor long, doc long, place long, text binary")
    compared = _compare(stretches_.repartition("anchor").sortWithinPartitions("anchor"), chunk)
    # A window of a very common edge comes once from each chunk; all but the oldest repeat.
    key = F.coalesce("window", F.concat(F.bin("doc"), F.lit(" "), F.bin("place")).cast("binary"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("doc", "place"))
    later = compared.withColumn("key", key).withColumn("nth", nth).filter("window is null or nth > 1")
    found = judged.filter("again").select("doc", "place").union(later.select("doc", "place"))
    return found.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("place").alias("_places"))


def remove_repeats(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to documents.

    ``kept`` is the text in UTF-8 without its repeated bytes.  A null text counts as empty.  Where rows share
    an id, equal texts are both kept, and of different ones either may count as the earlier.  Rows without an
    id come before all others.  Columns of these names are replaced.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c not in new]
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long"))
    docs = docs.select(*others).withColumn("_doc", number)
    joined = docs.join(_repeats(docs, chunk), "_doc", "left")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, found in zip(texts(batch), batch.column("_places"), strict=True):
            data = text.encode()
            if not found.is_valid:
                rows.append((data, len(data), 0, 0))
                continue
            tag, start, _, windows = _read_place(found.values.to_numpy())
            mine = tag == _tag(data)
            marks = np.zeros(len(data) + 1, np.int32)
            np.add.at(marks, start[mine], 1)
            np.add.at(marks, (start + windows + WINDOW - 1)[mine], -1)
            gone = np.cumsum(marks)[:-1] > 0
            spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(np.int8))) == 1))
            rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        arrays = [pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *arrays], names=[*others, *new])

    zero = F.lit(0).cast("long")
    schema = docs.select(*others, F.lit(b"").alias("kept"), zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans")).schema
    return map_texts(joined, cut, schema)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without passages that appeared before, as counts and a digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages taken out of their texts, and their columns as they were.

    Documents of which nothing is left go.  Where a removal cuts a character in two, its rest goes as well.
    ``n_chars``, if there is such a column, is counted anew.
    """
    cleaned = remove_repeats(docs).filter("n_removed = 0 or n_removed < n_bytes")
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(rest)
    out = cleaned.withColumn("text", text).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
