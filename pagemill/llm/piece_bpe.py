"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

The model file is read with a few lines of protobuf; the sentencepiece library is not needed.

A piece never holds the space mark after another character, so a text can be cut before every run of
space marks that follows one.  Likewise no merge can cross two characters that stand side by side in no
piece, which cuts long words, such as text without spaces, into short parts.  The parts of all words that a
worker has not met yet are encoded together: their characters lie in one flat array of symbols, and each
round finds the best-scored neighbouring pair of every part, merges all its occurrences from the left, and
closes the gaps.  Parts without a mergeable pair leave the array.  One by one, the same merges would happen in
the same order, unless a merge makes a pair that scores better still; then only the leftmost is merged.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import held, map_texts, texts
from pagemill.llm.byte_bpe import REMEMBERED, vocabulary
from pagemill.sources.tables import read_table

SPACE = "▁"
_NONE = np.iinfo(np.int64).max
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6  # kinds of pieces in the model file


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


class PieceBpe:
    """A SentencePiece model of the BPE kind with byte fallback, no text normalisation and a leading space."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            entries = [dict(_fields(v)) for k, v in _fields(f.read()) if k == 1]
        self.pieces = [e[1].decode() for e in entries]
        kinds = [e.get(3, _NORMAL) for e in entries]
        scores = [struct.unpack("<f", e[2])[0] if 2 in e else 0.0 for e in entries]
        self.byte_ids = [i for i, k in enumerate(kinds) if k == _BYTE]
        self.decoded = [
            b"" if k == _CONTROL else " ⁇ ".encode() if k == _UNKNOWN else bytes([int(p[3:5], 16)]) if k == _BYTE else p.replace(SPACE, " ").encode()
            for p, k in zip(self.pieces, kinds, strict=True)
        ]
        ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, kinds, strict=True)) if k == _NORMAL}
        # Characters that only occur inside pieces get symbols of their own, after the pieces.
        self.symbols = dict(ids)
        for piece in ids:
            for c in piece:
                self.symbols.setdefault(c, len(self.pieces) + len(self.symbols))
        ranks = {s: r for r, s in enumerate(sorted({scores[i] for i in ids.values()}, reverse=True))}
        merges = {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                a, b = self.symbols.get(piece[:k]), self.symbols.get(piece[k:])
                if a is not None and b is not None:
                    merges[a << 32 | b] = (ranks[scores[i]], i)
        keys = sorted(merges)
        code = self.symbols
        #: Characters that stand side by side in some piece.
        self.adjacent = np.array(sorted({code[a] << 32 | code[b] for piece in ids for a, b in zip(piece, piece[1:])} | {_NONE}))
        self.pair_keys = np.array([*keys, _NONE])
        self.pair_ranks = np.array([*(merges[k][0] for k in keys), _NONE >> 32])
        self.pair_ids = np.array([*(merges[k][1] for k in keys), 0])
        self.known: dict[str, bytes] = {}

    def _finish(self, symbols: list[int], chars: dict[int, str]) -> bytes:
        """Ids of a word's symbols; those that are no piece become the bytes of their character."""
        out: list[int] = []
        for s in symbols:
            if s < len(self.pieces):
                out.append(s)
            else:
                out += [self.byte_ids[b] for b in chars[s].encode()]
        return np.array(out, "<i4").tobytes()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, or a very large one if it is no piece, and its place among the pairs."""
        keys = left << 32 | right
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], _NONE >> 32), found

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, all words in common merge rounds."""
        base = len(self.pieces) + len(self.symbols) + 1
        code = self.symbols.get
        symbols = [[s if (s := code(c)) is not None else base + ord(c) for c in w] for w in words]
        chars = {s: c for c, s in self.symbols.items() if s >= len(self.pieces)} if any(s >= len(self.pieces) for w in symbols for s in w) else {}
        chars |= {s: chr(s - base) for w in symbols for s in w if s >= base}
        word = np.repeat(np.arange(len(words)), [len(w) for w in symbols])
        flat = np.array([s for w in symbols for s in w], np.int64)
        if not len(flat):
            return [b""] * len(words)
        keys = flat[:-1] << 32 | flat[1:]
        cut = (word[1:] != word[:-1]) | (self.adjacent[np.searchsorted(self.adjacent, keys)] != keys)
        owner = np.append(0, np.cumsum(cut))  # numbers the parts
        word = word[np.flatnonzero(np.append(True, cut))]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(flat):
            after = np.append(flat[1:], 0)
            ranks, found = self._ranks(flat, after)
            edge = np.append(owner[1:] != owner[:-1], True)
            ranks[edge] = _NONE >> 32
            starts = np.flatnonzero(np.append(True, edge[:-1]))
            sizes = np.diff(np.append(starts, len(flat)))
            best = np.minimum.reduceat(ranks, starts)
            live = best < _NONE >> 32
            # All occurrences of the best pair; where they overlap, every second one from the left.
            hit = np.flatnonzero(ranks == np.repeat(np.where(live, best, -1), sizes))
            fresh = np.append(True, hit[1:] != hit[:-1] + 1)[: len(hit)]
            hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))) % 2 == 0]
            merged = self.pair_ids[found[hit]]
            if len(hit) > np.count_nonzero(live):
                # What a merge makes with its neighbours must not score better than the occurrences still to come.
                close = np.append(False, hit[1:] == hit[:-1] + 2)
                left = np.where(close, np.append(0, merged[:-1]), flat[hit - 1])
                has_left, has_right = (hit > 0) & (owner[hit - 1] == owner[hit]), ~edge[hit + 1]
                right = after[hit + 1]
                better = has_left & (self._ranks(left, merged)[0] < ranks[hit]) | has_right & (self._ranks(merged, right)[0] < ranks[hit])
                first = np.append(True, owner[hit[1:]] != owner[hit[:-1]])
                alone = first | ~np.isin(owner[hit], owner[hit[better]])
                hit, merged = hit[alone], merged[alone]
            flat[hit] = merged
            active = np.repeat(live, sizes)
            done.append((owner[~active], flat[~active]))
            active[hit + 1] = False
            owner, flat = owner[active], flat[active]
        owner, flat = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, flat = word[owner[order]], flat[order]
        edges = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        odd = np.append(0, np.cumsum(flat >= len(self.pieces)))
        data = flat.astype("<i4").tobytes()
        return [self._finish(flat[a:b].tolist(), chars) if odd[b] > odd[a] else data[4 * a : 4 * b] for a, b in zip(edges, edges[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers; an empty text has none."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        cut: list[list[str]] = []
        for text in texts:
            if SPACE in text:
                text = text.replace(SPACE, " ")
            if not text:
                cut.append([])
            elif "  " in text or text[0] == " " or text[-1] == " ":
                # A leading space is added, and a run of spaces belongs to the word after it.
                cut.append([w[1:] for w in re.findall(" +[^ ]*", " " + text)])
            else:
                cut.append(text.split(" "))
        fresh = list(set().union(*cut).difference(known))
        for k in range(0, len(fresh), 50_000):
            part = fresh[k : k + 50_000]
            known.update(zip(part, self._merge([SPACE + w.replace(" ", SPACE) for w in part]), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in cut]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of each list of ids: the added leading space goes, invalid UTF-8 becomes U+FFFD."""
        table = self.decoded
        out = []
        for row in ids:
            data = b"".join(map(table.__getitem__, row))
            if row and self.pieces[row[0]].startswith(SPACE):
                data = data[1:]
            out.append(data.decode("utf-8", "replace"))
        return out


def piece_bpe(path: str) -> PieceBpe:
    """The worker's model of a file."""
    return held(PieceBpe, path)


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Add the ids of each text as ``array<int>``; a null or empty text has none.

    A column of the name ``ids_col`` is replaced.
    """
    others = [c for c in docs.columns if c != ids_col]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = piece_bpe(model).encode(texts(batch, text_col))
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), ids], names=[*others, ids_col])

    schema = docs.select(*others, F.lit(None).cast("array<int>").alias(ids_col)).schema
    return map_texts(docs.select(*others), run, schema, text_col)


def decode_pieces(docs: DataFrame, model: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each list of ids; null ids give the empty text."""
    others = [c for c in docs.columns if c != text_col]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = piece_bpe(model).decode([x or [] for x in batch.column(ids_col).to_pylist()])
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.string())], names=[*others, text_col])

    schema = docs.select(*others, F.lit("").alias(text_col)).schema
    return map_texts(docs.select(*others), run, schema, ids_col)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all ``documents``; digests of the ids and of the decoded text."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
