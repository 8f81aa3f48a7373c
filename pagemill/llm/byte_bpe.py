"""Byte-level BPE ids of whole texts, through the ``tokenizers`` library.

The vocabulary's split pattern makes tokens of letters, of digits, of other signs or of white space, the first three with
a space before them.  So no token runs over the places where ``cuts`` cuts a text, and the pieces can be encoded on their
own.  Pieces repeat, so a worker remembers the ids of those it has met and sends only new ones to the library.  The
result equals encoding the whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from pagemill.llm.arrow_text import held

#: Pieces a worker remembers before it forgets those it hasn't met lately (about 150 bytes each).
REMEMBERED = 250_000

# What a byte can be part of.  Bytes from 0x80 on are only looked at behind the first byte of their character.
_LETTER, _SIGN, _MARK, _SPACE, _BREAK = 1, 2, 4, 8, 16
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[33:48] = _KINDS[58:65] = _KINDS[91:97] = _KINDS[123:127] = _SIGN
_KINDS[48:58] = _SIGN  # digits end before a space, as signs do
_KINDS[[ord(c) for c in ".,;:!?"]] |= _MARK
_KINDS[32], _KINDS[10] = _SPACE, _BREAK
_LATIN = 0xC3  # first byte of the letters from U+00C0 to U+00FF, among them two signs


def cuts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 text, as bytes, where one token surely ends and another begins.

    These are before a space behind a letter or sign, before a mark such as a full stop behind a letter, and before a
    letter behind a single line break.  Letters are those of Western European languages; elsewhere pieces are longer.
    """
    kinds = _KINDS[data]
    latin = np.flatnonzero(data[:-1] == _LATIN)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]  # no times and division signs
    kinds[latin] = kinds[latin + 1] = _LETTER
    before, here = kinds[:-1], kinds[1:]
    cut = ((here & _SPACE) > 0) & ((before & (_LETTER | _SIGN)) > 0) | ((here & _MARK) > 0) & (before == _LETTER)
    lines = np.flatnonzero((before[1:] == _BREAK) & (here[1:] == _LETTER)) + 1
    cut[lines[(kinds[lines - 1] & (_LETTER | _SIGN)) > 0]] = True
    return np.flatnonzero(cut) + 1


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

        #: Whether an id's token starts with a space.
        size = self.tokenizer.get_vocab_size()
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before each and none inside: many go to the library as one text, cut again at the spaces."""
        out: list[bytes] = []
        for k in range(0, len(words), 500):
            ids = np.asarray(self.tokenizer.encode_batch_fast(["".join(words[k : k + 500])], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.spaced[ids]) * 4
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(data)], strict=True)]
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Make all these pieces known."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        fresh = [p for p in pieces if p not in known]
        known.update((p, earlier[p]) for p in fresh if p in earlier)
        fresh = [p for p in fresh if p not in earlier]
        words = [p for p in fresh if p[0] == " " and p[1:].isalpha()]
        known.update(zip(words, self._words(words), strict=True))
        others = [p for p in fresh if p not in known]
        known.update(zip(others, self._whole(others), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        coded = [t.encode() for t in texts]
        joined = b"".join(coded)
        ends = np.cumsum([0, *map(len, coded)])
        if not joined:
            return [b""] * len(texts)
        data = np.frombuffer(joined, np.uint8)
        inner = cuts(data)
        if any(s in joined for s in self.special):  # such texts stay whole
            whole = np.array([any(s in t for s in self.special) for t in coded])
            inner = inner[~whole[np.searchsorted(ends, inner, "right") - 1]]
        begins = np.zeros(len(data) + 1, bool)
        begins[inner] = begins[ends] = True
        edges = np.flatnonzero(begins).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(joined)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(different)
        found = [self.known[p] for p in different]
        sizes = np.array([len(x) // 4 for x in found])
        ids, starts = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
        which = pieces.indices.to_numpy()
        stops = np.append(0, np.cumsum(sizes[which]))
        out = ids[np.repeat(starts[which] - stops[:-1], sizes[which]) + np.arange(stops[-1])].tobytes()
        bounds = (stops[np.searchsorted(edges, ends)] * 4).tolist()
        return [out[a:b] for a, b in zip(bounds, bounds[1:])]


def byte_bpe(path: str) -> ByteBpe:
    """The worker's encoder for a vocabulary file."""
    return held(ByteBpe, path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
