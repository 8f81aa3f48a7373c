"""Lenient HTML reading for stored pages.

Crawled pages are rarely well-formed: paragraphs are left open, scripts hide
closing tags inside strings, digits come in full width.  Spark's XPath
functions reject such markup, so extraction parses each page once inside an
Arrow batch (see ``pagemill.operators.extract``) with the small tree builder
below.  It keeps only what the extractors need: elements with their
attributes, text nodes, and a selector matcher for tag, ``.class``, ``#id``,
``[attr]``, ``[attr=value]`` compounds joined by descendant or ``>`` child
combinators.  Script and style content is skipped.
"""

from __future__ import annotations

import html as _html
import re
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache
from itertools import repeat

# The repeats never give back what they took, so that a tag without an end is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([A-Za-z][A-Za-z0-9:_-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(>?)",
    re.S,
)
_START = re.compile(r"<(?:[!?]|/?([A-Za-z][A-Za-z0-9:_-]*+))")
_MARK = re.compile("[>\"']")
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW = frozenset(("script", "style", "textarea", "title"))
_SKIP_TEXT = frozenset(("script", "style"))
# Start tags that implicitly close an open <p> (HTML parsing rules, simplified).
_CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul li".split()
)
_P_SCOPE_STOP = frozenset(("table", "td", "th", "button", "html"))


def _unescape(s: str) -> str:
    return _html.unescape(s) if "&" in s else s


def _attributes(raw_attrs: str) -> dict:
    """What a start tag has after its name, as a dict; the first value of a repeated attribute counts."""
    attrs: dict = {}
    if raw_attrs and not raw_attrs.isspace():
        for a in _ATTR.finditer(raw_attrs):
            name, v1, v2, v3 = a.group(1, 2, 3, 4)
            val = v1 if v1 is not None else (v2 if v2 is not None else v3)
            attrs.setdefault(name.lower(), _unescape(val) if val is not None else "")
    return attrs


class Element:
    """One element of a parsed page."""

    __slots__ = ("tag", "attrs", "children", "parent", "classes", "_text")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()
        self._text = None

    @property
    def text(self) -> str:
        """Concatenated text of all descendants, as written (no trimming)."""
        if self._text is None:
            parts = []
            stack = [self]
            while stack:
                node = stack.pop()
                if isinstance(node, str):
                    parts.append(node)
                elif node.tag not in _SKIP_TEXT:
                    stack.extend(reversed(node.children))
            self._text = "".join(parts)
        return self._text

    def elements(self):
        """Child elements, without text nodes."""
        return [c for c in self.children if isinstance(c, Element)]

    def next_sibling(self, tag=None):
        """The next following sibling element, optionally of one tag."""
        if self.parent is None:
            return None
        seen = False
        for c in self.parent.children:
            if c is self:
                seen = True
            elif seen and isinstance(c, Element) and (tag is None or c.tag == tag):
                return c
        return None

    def select(self, selector: str):
        """Descendants matching a selector, in document order."""
        steps = parse_selector(selector)
        out = []
        stack = list(reversed(self.elements()))
        while stack:
            el = stack.pop()
            if _matches(el, steps, len(steps) - 1, self):
                out.append(el)
            stack.extend(reversed(el.elements()))
        return out

    def select_first(self, selector: str):
        found = self.select(selector)
        return found[0] if found else None


class Document(Element):
    """Root of a parsed page.

    Selections from the root use per-page indexes (by tag, class and id) built
    on first use, so each selector only tests the elements that can match its
    last step instead of walking the whole tree.
    """

    __slots__ = ("_order", "_by_tag", "_by_class", "_by_id", "_attr_owners")

    def __init__(self):
        super().__init__("#document", {}, None)
        self._order = None

    def _index(self):
        order, by_tag, by_class, by_id, owners = [], {}, {}, {}, {}
        stack = list(reversed(self.elements()))
        while stack:
            el = stack.pop()
            order.append(el)
            by_tag.setdefault(el.tag, []).append(el)
            for c in el.classes:
                by_class.setdefault(c, []).append(el)
            ident = el.attrs.get("id")
            if ident is not None:
                by_id.setdefault(ident, []).append(el)
            for a in el.attrs:
                owners.setdefault(a, []).append(el)
            stack.extend(reversed(el.elements()))
        self._order, self._by_tag, self._by_class, self._by_id, self._attr_owners = (
            order, by_tag, by_class, by_id, owners)

    def select(self, selector: str):
        if self._order is None:
            self._index()
        steps = parse_selector(selector)
        _, tag, ident, classes, attrs = steps[-1]
        if ident is not None:
            cands = self._by_id.get(ident, ())
        elif classes:
            cands = min((self._by_class.get(c, ()) for c in classes), key=len)
        elif tag is not None:
            cands = self._by_tag.get(tag, ())
        elif attrs:
            cands = self._attr_owners.get(attrs[0][0], ())
        else:
            cands = self._order
        last = len(steps) - 1
        return [el for el in cands if _matches(el, steps, last, self)]


def _closed_tags(markup: str) -> tuple[list[int], list[bool]]:
    """Places of all quotes and ``>``, and whether a tag that reaches each of them outside quotes has an end.

    Worked out from the back: a quote swaps what lies outside quotes with what lies inside quotes of its kind.
    """
    marks = [m.start() for m in _MARK.finditer(markup)]
    closed = [False] * (len(marks) + 1)
    plain = single = double = False
    for i in range(len(marks) - 1, -1, -1):
        mark = markup[marks[i]]
        if mark == ">":
            plain = True
        elif mark == '"':
            plain, double = double, plain
        else:
            plain, single = single, plain
        closed[i] = plain
    return marks, closed


def _tokens(markup: str):
    """A function that finds the first comment or whole tag from a position on.

    A tag without an end is text.  Reading on for the end of each such tag could take the whole page every time, so
    the first one has the ends of all tags looked up at once.
    """
    marks: list[int] | None = None
    closed: list[bool] = []

    def find(pos: int):
        nonlocal marks, closed
        if marks is None:
            m = _TOKEN.search(markup, pos)
            if m is None or m.group(4) != "":
                return m
            marks, closed = _closed_tags(markup)
        for start in _START.finditer(markup, pos):
            if start.group(1) is None or closed[bisect_left(marks, start.end())]:
                return _TOKEN.match(markup, start.start())
        return None

    return find


_RAW_END: dict = {}


def _raw_end(tag: str):
    pat = _RAW_END.get(tag)
    if pat is None:
        pat = _RAW_END[tag] = re.compile(r"</%s\s*>" % tag, re.I)
    return pat


def parse(markup: str | None) -> Document:
    """Parse markup into a tree, forgiving unclosed and stray tags.

    ``open_tags`` counts the open elements by tag name, so the searches for
    an element to close (end tags, implied ends of ``p`` and ``li``) only walk
    the stack when such an element is open.
    """
    doc = Document()
    if not markup:
        return doc
    stack = [doc]
    open_tags: dict = {}
    find = _tokens(markup)
    pos = 0
    n = len(markup)

    def close_from(i):
        for el in stack[i:]:
            open_tags[el.tag] -= 1
        del stack[i:]

    while pos < n:
        m = find(pos)
        if m is None:
            stack[-1].children.append(_unescape(markup[pos:]))
            break
        start = m.start()
        if start > pos:
            stack[-1].children.append(_unescape(markup[pos:start]))
        pos = m.end()
        is_end, tag, raw_attrs = m.group(1, 2, 3)
        if tag is None:
            continue  # comment, doctype, processing instruction
        tag = tag.lower()
        if is_end:  # end tag: close the nearest open element of that name
            if open_tags.get(tag):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == tag:
                        close_from(i)
                        break
            continue
        attrs = _attributes(raw_attrs)
        if tag in _CLOSES_P and open_tags.get("p"):
            for i in range(len(stack) - 1, 0, -1):
                t = stack[i].tag
                if t == "p":
                    close_from(i)
                    break
                if t in _P_SCOPE_STOP:
                    break
        if tag == "li" and open_tags.get("li"):
            for i in range(len(stack) - 1, 0, -1):
                t = stack[i].tag
                if t == "li":
                    close_from(i)
                    break
                if t == "ul" or t == "ol":
                    break
        parent = stack[-1]
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        if tag in _VOID or (raw_attrs and raw_attrs.rstrip().endswith("/")):
            continue
        if tag in _RAW:
            end = _raw_end(tag).search(markup, pos)
            stop = end.start() if end else n
            if stop > pos:
                el.children.append(markup[pos:stop] if tag in _SKIP_TEXT else _unescape(markup[pos:stop]))
            pos = end.end() if end else n
            continue
        stack.append(el)
        open_tags[tag] = open_tags.get(tag, 0) + 1
    return doc


# ---------------------------------------------------------------- selectors

_COMPOUND = re.compile(
    r"""([A-Za-z*][A-Za-z0-9_-]*)|\.([A-Za-z0-9_-]+)|\#([A-Za-z0-9_-]+)"""
    r"""|\[\s*([A-Za-z_:][A-Za-z0-9_:.-]*)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\]\s]+))\s*)?\]"""
)
_SELECTOR_CACHE: dict = {}


def parse_selector(selector: str):
    """Split a selector into ``[(combinator, tag, id, classes, attrs), ...]``."""
    cached = _SELECTOR_CACHE.get(selector)
    if cached is not None:
        return cached
    steps = []
    combinator = " "
    for token in re.findall(r">|[^\s>]+", selector.strip()):
        if token == ">":
            combinator = ">"
            continue
        tag = ident = None
        classes = []
        attrs = []
        pos = 0
        while pos < len(token):
            m = _COMPOUND.match(token, pos)
            if m is None:
                raise ValueError(f"unsupported selector: {selector!r}")
            pos = m.end()
            if m.group(1):
                tag = None if m.group(1) == "*" else m.group(1).lower()
            elif m.group(2):
                classes.append(m.group(2))
            elif m.group(3):
                ident = m.group(3)
            else:
                val = next((g for g in m.group(5, 6, 7) if g is not None), None)
                attrs.append((m.group(4).lower(), val))
        steps.append((combinator, tag, ident, frozenset(classes), tuple(attrs)))
        combinator = " "
    _SELECTOR_CACHE[selector] = steps
    return steps


def _compound_ok(el: Element, step) -> bool:
    _, tag, ident, classes, attrs = step
    if tag is not None and el.tag != tag:
        return False
    if ident is not None and el.attrs.get("id") != ident:
        return False
    if classes and not classes <= el.classes:
        return False
    for name, val in attrs:
        have = el.attrs.get(name)
        if have is None or (val is not None and have != val):
            return False
    return True


def _matches(el: Element, steps, i: int, root: Element) -> bool:
    if not _compound_ok(el, steps[i]):
        return False
    if i == 0:
        return True
    node = el.parent
    if steps[i][0] == ">":
        return node is not None and node is not root and _matches(node, steps, i - 1, root)
    while node is not None and node is not root:
        if _matches(node, steps, i - 1, root):
            return True
        node = node.parent
    return False


# ---------------------------------------------------------------- one-pass selection

_WHOLE_TAG = re.compile(r"(/?)([A-Za-z][A-Za-z0-9:_-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)")
#: Tags are remembered as written, up to this length and number.
_KNOWN_LENGTH, _KNOWN_TAGS = 200, 10_000
#: What tags do in their places is remembered up to this depth and number.
_KNOWN_DEPTH, _KNOWN_MOVES = 200, 20_000
_LIST = frozenset(("ul", "ol"))


def _pieces(markup: str):
    """What follows each ``<``, parted at the first ``>``: a tag and the text after it, if the page is plain."""
    pieces = markup.split("<")
    del pieces[0]  # text before the first tag is in no element
    return map(str.partition, pieces, repeat(">"))


def _whole_pieces(markup: str):
    """Like ``_pieces``, for any page: also with ``<`` or ``>`` in texts and attributes, and tags without an end."""
    find, size = _tokens(markup), len(markup)
    found = find(0)
    while found:
        is_end, tag, attrs = found.group(1, 2, 3)
        head, pos = found.group()[1:-1] if tag else "!", found.end()
        if tag and not is_end and tag.lower() in _RAW and not attrs.rstrip().endswith("/"):
            end = _raw_end(tag.lower()).search(markup, pos)
            yield head, ">", markup[pos:end.start() if end else size]
            if end is None:
                return
            head, pos = end.group()[1:-1], end.end()
        found = find(pos)
        yield head, ">", markup[pos:found.start() if found else size]


def _close(closed: str, stops, around: list, inner: tuple, open_tags: dict, at: int):
    """Close the innermost open element of the name ``closed`` and all inside it, unless one of ``stops`` is in between.

    Returns what is then the innermost open element, and how many matches were closed.
    """
    name = inner[0]
    for outer in reversed(around):
        if name == closed:
            break
        if name in stops:
            return inner, 0
        name = outer[0]
    matches = 0
    while True:
        name, _, match = inner
        open_tags[name] -= 1
        if match is not None:
            match[2] = at
            matches += 1
        inner = around.pop()
        if name == closed:
            return inner, matches


def _after_comment(head: str, end: str, text: str, pieces) -> str:
    """The text after a comment that begins with the given piece."""
    text, start = head + end + text, 3
    while (at := text.find("-->", start)) < 0:
        rest = next(pieces, None)
        if rest is None:
            return ""
        text, start = "".join(rest), 0
    return text[at + 3:]


def _raw_content(name: str, text: str, pieces) -> tuple[str, str]:
    """What an element such as ``script`` holds as written, and the text after its end tag."""
    raw = [text]
    is_raw_end = _raw_end(name).fullmatch
    for head, end, text in pieces:
        if head[:1] == "/" and is_raw_end(f"<{head}{end}"):
            return "".join(raw), text
        raw += ["<", head, end, text]
    return "".join(raw), ""


class _Place:
    """Where a page is read: the innermost open element, with all those around it.

    ``kinds`` maps the kinds of tags met here to what they do (see ``_Selection.move``), and ``moves`` the tags as
    written.  ``holding`` counts the open elements that are matches.
    """

    __slots__ = ("around", "name", "state", "names", "holding", "depth", "kinds", "moves")

    def __init__(self, around, name, state, holding):
        self.around, self.name, self.state, self.holding = around, name, state, holding
        self.depth = around.depth + 1 if around else 0
        names = around.names if around else frozenset()
        self.names = names if name in names else names | {name}
        self.kinds: dict = {}
        self.moves: dict = {None: self}


class _Selection:
    """Reads pages for some selectors, in one pass and without building a tree.

    A state stands for the selector steps that an open element and its ancestors satisfy.  It maps the steps that a
    tag could satisfy to the state inside that tag and to the selectors which the tag completes.  States, tags and
    places are worked out when they are first met, so that most tags of a page take one lookup.
    """

    def __init__(self, selectors):
        self.steps = [(k, i, step, i == len(steps) - 1) for k, steps in enumerate(map(parse_selector, selectors)) for i, step in enumerate(steps)]
        self.size = len(selectors)
        self.tags: dict = {}
        self.states: dict = {}
        self.outside = self.state(frozenset(), frozenset())
        self.top = _Place(None, "#document", self.outside, 0)
        self.moves = 0

    def state(self, own: frozenset, above: frozenset) -> dict:
        """The state of an element that satisfies the steps ``own`` below ancestors that satisfy ``above``."""
        return self.states.setdefault((own, above), {None: (own, above)})

    def step(self, state: dict, fits: tuple):
        """The state inside a tag that could satisfy the steps ``fits``, and the selectors it completes."""
        parent, above = state[None]
        above = above | parent
        own = [n for n in fits if not self.steps[n][1] or n - 1 in (parent if self.steps[n][2][0] == ">" else above)]
        state[fits] = found = self.state(frozenset(own), above), [self.steps[n][0] for n in own if self.steps[n][3]]
        return found

    def tag(self, head: str):
        """``(kind, attributes, name, is_end, fitting steps, is_empty)``; None for no whole tag.

        Tags of one ``kind`` differ in nothing but their attributes' values, and do the same in the same place.
        """
        whole = _WHOLE_TAG.fullmatch(head)
        if whole is None:
            return None
        is_end, name, raw_attrs = whole.groups()
        name = name.lower()
        if is_end:
            tag = "/" + name, None, name, True, (), False
        else:
            element = Element(name, _attributes(raw_attrs), None)
            fits = tuple(n for n, (_, _, step, _) in enumerate(self.steps) if _compound_ok(element, step))
            empty = name in _VOID or head.rstrip().endswith("/")
            tag = " ".join((name, "/" * empty, *map(str, fits))), element.attrs, name, False, fits, empty
        if len(head) <= _KNOWN_LENGTH:
            if len(self.tags) >= _KNOWN_TAGS:
                self.tags.clear()
            self.tags[head] = tag
        return tag

    @staticmethod
    def close(place: _Place, closed: str, stops=()) -> _Place:
        """The place after closing the innermost open element ``closed``, unless one of ``stops`` is in between."""
        if closed not in place.names:
            return place
        inner = place
        while inner.name != closed:
            if inner.name in stops:
                return place
            inner = inner.around
        return inner.around

    def effect(self, place: _Place, tag: tuple):
        """What a tag does in a place: ``(next place, ended matches, completed selectors, opens, raw)``.

        ``opens`` tells whether the element stays open, and ``raw`` is the name of an element with raw content.  None
        where elements nest too deep to keep places.
        """
        kind, _, name, is_end, fits, empty = tag
        done = place.kinds.get(kind)
        if done is None:
            complete, raw, after = (), None, place
            if is_end:
                after = self.close(place, name)
            else:
                if name in _CLOSES_P:
                    after = self.close(after, "p", _P_SCOPE_STOP)
                if name == "li":
                    after = self.close(after, "li", _LIST)
            ended = place.holding - after.holding
            opens = not is_end and not empty and name not in _RAW
            if not is_end:
                inside, complete = after.state.get(fits) or self.step(after.state, fits)
                if opens:
                    if after.depth >= _KNOWN_DEPTH:
                        return None
                    after = _Place(after, name, inside, after.holding + bool(complete))
                elif not empty:
                    raw = name
            done = place.kinds[kind] = after, ended, complete, opens, raw
        return done

    def move(self, place: _Place, head: str):
        """What a tag does: ``(moves of the next place, its open matches, more)``.

        ``more`` is None for a tag that neither begins nor ends a match, else ``(ended matches, completed selectors,
        whether the element stays open, the name of an element with raw content, attributes)``.  None for no whole
        tag, and where elements nest too deep to keep places.
        """
        tag = self.tags.get(head) or self.tag(head)
        done = tag and self.effect(place, tag)
        if done is None:
            return None
        after, ended, complete, opens, raw = done
        found = after.moves, after.holding, (ended, complete, opens, raw, tag[1]) if ended or complete or raw else None
        self.moves += 1
        if len(head) <= _KNOWN_LENGTH:
            place.moves[head] = found
        return found

    def read_known(self, pieces):
        """Like ``read``, with the places of earlier pages; None also if elements nest too deep for that."""
        if self.moves >= _KNOWN_MOVES:
            self.top, self.moves = _Place(None, "#document", self.outside, 0), 0
        out: list[list] = [[] for _ in range(self.size)]
        moves, holding = self.top.moves, 0
        texts: list = []  # texts inside matches; a match has those from its start to its end
        held: list = []  # open matches
        for head, end, text in pieces:
            move = moves.get(head)
            if move is None or not end:
                if head.startswith("!--"):
                    text = _after_comment(head, end, text, pieces)
                    if holding and text:
                        texts.append(_unescape(text))
                    continue
                if not end:
                    return None
                if head[:1] in ("!", "?"):
                    if holding and text:
                        texts.append(_unescape(text))
                    continue
                move = self.move(moves[None], head)
                if move is None:
                    return None
            moves, holding, more = move
            if more is not None:
                ended, complete, opens, raw, attrs = more
                while ended:
                    held.pop()[2] = len(texts)
                    ended -= 1
                new = None
                if complete:
                    at = len(texts)
                    new = [attrs, at, at]
                    for k in complete:
                        out[k].append(new)
                    if opens:
                        held.append(new)
                if raw is not None:
                    content, text = _raw_content(raw, text, pieces)
                    if raw not in _SKIP_TEXT and (holding or new):
                        texts.append(_unescape(content))
                        if new:
                            new[2] = len(texts)
            if holding and text:
                texts.append(_unescape(text) if "&" in text else text)
        for match in held:
            match[2] = len(texts)
        return [[(attrs, texts[start] if stop - start == 1 else "".join(texts[start:stop])) for attrs, start, stop in matches] for matches in out]

    def read(self, pieces):
        """Matches of each selector; None if the pieces aren't whole tags."""
        out: list[list] = [[] for _ in range(self.size)]
        around: list = []  # name, state and match of each open element's parent
        name, state, match = "#document", self.outside, None  # of the innermost open element
        open_tags: dict = defaultdict(int)
        texts: list = []  # texts inside matches; a match has those from its start to its end
        holding = 0  # open matches
        known = self.tags

        for head, end, text in pieces:
            tag = known.get(head)
            if tag is None or not end:
                if head.startswith("!--"):
                    text = _after_comment(head, end, text, pieces)
                    if holding and text:
                        texts.append(_unescape(text))
                    continue
                if not end:
                    return None
                if head[:1] in ("!", "?"):
                    if holding and text:
                        texts.append(_unescape(text))
                    continue
                tag = self.tag(head)
                if tag is None:
                    return None
            _, attrs, found, is_end, fits, empty = tag
            if is_end:
                if open_tags[found]:
                    (name, state, match), n = _close(found, (), around, (name, state, match), open_tags, len(texts))
                    holding -= n
            else:
                for closed, stops in (("p", _P_SCOPE_STOP),) * (found in _CLOSES_P) + (("li", _LIST),) * (found == "li"):
                    if open_tags[closed]:
                        (name, state, match), n = _close(closed, stops, around, (name, state, match), open_tags, len(texts))
                        holding -= n
                inside, complete = state.get(fits) or self.step(state, fits)
                new = None
                if complete:
                    new = [attrs, len(texts), len(texts)]
                    for k in complete:
                        out[k].append(new)
                if not empty and found not in _RAW:
                    around.append((name, state, match))
                    name, state, match = found, inside, new
                    open_tags[found] += 1
                    if new is not None:
                        holding += 1
                elif not empty:
                    content, text = _raw_content(found, text, pieces)
                    if found not in _SKIP_TEXT and (holding or new):
                        texts.append(_unescape(content))
                        if new:
                            new[2] = len(texts)
            if holding and text:
                texts.append(_unescape(text) if "&" in text else text)
        for _, _, match in [*around, (name, state, match)]:
            if match is not None:
                match[2] = len(texts)
        return [[(attrs, "".join(texts[start:stop])) for attrs, start, stop in matches] for matches in out]


_selection = lru_cache(maxsize=100)(_Selection)


def select_all(markup: str | None, selectors) -> list[list]:
    """For each selector, its matches in document order as ``(attrs, text)`` pairs.

    Gives the same elements and texts as ``parse(markup).select(s)`` for every selector, in one pass over the markup
    without building a tree.  Attributes are shared between equal tags and must not be changed.
    """
    selection = _selection(tuple(selectors))
    if not markup:
        return [[] for _ in selectors]
    for read, pieces in ((selection.read_known, _pieces), (selection.read, _pieces), (selection.read, _whole_pieces)):
        found = read(pieces(markup))
        if found is not None:
            break
    return found
