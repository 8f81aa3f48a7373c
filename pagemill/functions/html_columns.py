"""Texts that selectors match on many stored pages at once.

Most pages of a site are built alike: plain tags, in a few hundred different places.  What a tag does in a place is
worked out once, by ``pagemill.functions.html``, and kept in a table.  All pages of a batch are then followed through
that table together, a tag of each at a time, and the matched texts are cut from the batch's own text column.  Pages
that aren't plain are read one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagemill.functions.html import _RAW, _SKIP_TEXT, _Place, _raw_end, _Selection, _unescape, select_all

#: Sizes of the table, and the most tags of a page that is read with others.
MOST_PLACES, MOST_KINDS, MOST_TAGS = 4096, 512, 5000
_ODD = 0  # as a place: the page is to be read on its own; as a kind: no whole tag


class _Table:
    """What each kind of tag does in each place where it was met: the next place, and the selectors it completes."""

    def __init__(self, selectors: tuple[str, ...]):
        self.selection = _Selection(selectors)
        self.kinds: dict = {None: _ODD, "!": 1}
        self.tags: list = [None, None]
        self.places: list = [(None, None), (self.selection.top, None)]
        self.numbers: dict = {(id(self.selection.top), None): 1}
        self.completed: dict[tuple, int] = {(): 0}
        self.next = np.full((64, MOST_KINDS), -1, np.int32)
        self.next[_ODD] = _ODD
        self.low, self.completes = np.zeros((2, 64, MOST_KINDS), np.int16)
        self.depth, self.keeps = np.zeros(MOST_PLACES, np.int16), np.zeros(MOST_PLACES, bool)

    def full(self) -> bool:
        return len(self.places) >= MOST_PLACES or len(self.tags) >= MOST_KINDS

    def kind(self, head: str) -> int:
        """The number of a tag's kind, from what stands between ``<`` and ``>``."""
        if head[:1] in ("!", "?"):
            return _ODD if head.startswith("!--") and not (len(head) >= 5 and head.endswith("--")) else 1
        tag = self.selection.tags.get(head) or self.selection.tag(head)
        if tag is None or tag[3] and tag[2] in _RAW and not _raw_end(tag[2]).fullmatch(f"<{head}>"):
            return _ODD
        if tag[0] not in self.kinds:
            if len(self.tags) >= MOST_KINDS:
                return _ODD
            self.kinds[tag[0]] = len(self.tags)
            self.tags.append(tag)
        return self.kinds[tag[0]]

    def place(self, place: _Place, raw: str | None, completes: bool) -> int:
        """The number of a place, or of the inside of an element with raw content there."""
        key = id(place), raw and (raw, completes)
        if key not in self.numbers:
            n = len(self.places)
            if n >= MOST_PLACES:
                return _ODD
            if n == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.low, self.completes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.low, self.completes))
            self.numbers[key] = n
            self.places.append((place, raw))
            self.depth[n] = place.depth + bool(raw)
            self.keeps[n] = (place.holding or completes) and raw not in _SKIP_TEXT
        return self.numbers[key]

    def learn(self, at: int, kind: int) -> None:
        """Work out what a kind of tag does in a place."""
        (place, raw), tag = self.places[at], self.tags[kind]
        after, low, complete = _ODD, self.depth[at], ()
        if raw:
            if tag and tag[0] == "/" + raw:
                after, low = self.place(place, None, False), place.depth
            elif raw in _SKIP_TEXT:
                after = at
        elif kind == 1:
            after = at
        elif tag and (done := self.selection.effect(place, tag)):
            inner, _, complete, opens, inside = done
            after = self.place(inner, inside, bool(complete) and inside is not None)
            low = inner.depth - opens
        self.next[at, kind], self.low[at, kind] = after, low
        self.completes[at, kind] = self.completed.setdefault(tuple(complete), len(self.completed))

    def follow(self, kinds: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places before and after each tag; a page has ``count`` tags from ``first`` on."""
        before, after = np.zeros((2, len(kinds)), np.int32)
        order = np.argsort(-count, kind="stable")
        first, longer = first[order], np.searchsorted(-count[order], -np.arange(count.max(initial=0)), "left")
        now = np.ones(len(first), np.int32)
        for k, n in enumerate(longer.tolist()):
            tags, now = first[:n] + k, now[:n]
            kind = kinds[tags]
            then = self.next[now, kind]
            if then.min() < 0:
                for new in set(zip(now[then < 0].tolist(), kind[then < 0].tolist())):
                    self.learn(*new)
                then = self.next[now, kind]
            before[tags], after[tags], now = now, then, then
        return before, after


_tables = lru_cache(maxsize=20)(lambda selectors: [_Table(selectors)])


def _cut(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """These stretches of ``data`` in one piece, and where each begins in it, with the end."""
    ends = np.append(0, np.cumsum(size))
    return data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])], ends


def select_texts(pages: pa.Array, selectors: list[str]) -> list[pa.Array]:
    """For each selector, a list column with the texts of its matches on every page; null where the page is null.

    Gives the same texts as ``select_all`` for each page.
    """
    held = _tables(tuple(selectors))
    if held[0].full():
        held[0] = _Table(tuple(selectors))
    table = held[0]
    pages = pages.cast(pa.string())
    n = len(pages)
    _, offsets, data = pages.buffers()
    bounds = np.frombuffer(offsets, np.int32)[pages.offset:pages.offset + n + 1].astype(np.int64) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]

    # A plain page has < and > by turns.
    marks = np.flatnonzero((data == ord("<")) | (data == ord(">")))
    of_page = np.searchsorted(marks, bounds)
    count = np.diff(of_page)
    page = np.repeat(np.arange(n), count)
    opening = data[marks] == ord("<")
    wrong = opening == (np.arange(len(marks)) - of_page[page]) % 2
    odd = (np.bincount(page[wrong], minlength=n) > 0) | (count % 2 > 0) | (count > 2 * MOST_TAGS)
    heads = np.flatnonzero(opening & ~odd[page])
    page, count = page[heads], np.where(odd, 0, count // 2)
    first = np.cumsum(count) - count

    ends = np.append(marks, len(data)).astype(np.int32)
    tags = pa.StringArray.from_buffers(len(marks), pa.py_buffer(ends), pa.py_buffer(data)).take(pa.array(heads)).dictionary_encode()
    kinds = np.array([table.kind(head[1:]) for head in tags.dictionary.to_pylist()], np.int32)[tags.indices.to_numpy()]
    before, after = table.follow(kinds, first, count)
    odd[page[after == _ODD]] = True

    # The texts inside matches, one after another: a match has a stretch of them.
    start = marks[heads + 1] + 1
    size = np.where(table.keeps[after], np.minimum(ends[np.minimum(heads + 2, len(marks))], bounds[page + 1]) - start, 0)
    entities = np.flatnonzero(data == ord("&"))
    coded = np.flatnonzero(np.searchsorted(entities, start + size) > np.searchsorted(entities, start))
    if len(coded):
        plain = [_unescape(data[a:a + k].tobytes().decode()).encode() for a, k in zip(start[coded].tolist(), size[coded].tolist())]
        size[coded] = [len(text) for text in plain]
        start[coded] = len(data) + np.cumsum(size[coded]) - size[coded]
        data = np.append(data, np.frombuffer(b"".join(plain), np.uint8))
    texts, begins = _cut(data, start, size)

    low, depth, complete = table.low[before, kinds], table.depth[after], table.completes[before, kinds]
    page_end = first + count
    alone = np.flatnonzero(odd & pages.is_valid().to_numpy(zero_copy_only=False))
    read = [select_all(pages[i].as_py(), selectors) for i in alone.tolist()]
    rows = np.arange(n)
    rows[alone] = n + np.arange(len(alone))
    rows = pa.array(rows, mask=pages.is_null().to_numpy(zero_copy_only=False))
    stop = np.zeros(len(heads), np.int64)
    matched = np.flatnonzero((complete > 0) & ~odd[page])
    stop[matched] = matched
    opened = matched[depth[matched] > low[matched]]
    for d in np.unique(depth[opened]).tolist():
        mine, closing = opened[depth[opened] == d], np.append(np.flatnonzero(low < d), len(heads))
        stop[mine] = np.minimum(closing[np.searchsorted(closing, mine, "right")], page_end[page[mine]])
    out = []
    for k in range(len(selectors)):
        has = np.array([k in found for found in table.completed])
        mine = matched[has[complete[matched]]]
        found, cuts = _cut(texts, begins[mine], begins[stop[mine]] - begins[mine])
        values = pa.StringArray.from_buffers(len(mine), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(found))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(page[mine], minlength=n))).astype(np.int32)), values)
        if len(alone) or pages.null_count:
            more = pa.array([[text for _, text in page_[k]] for page_ in read], pa.list_(pa.string()))
            lists = pc.take(pa.concat_arrays([lists, more]), rows)
        out.append(lists)
    return out
