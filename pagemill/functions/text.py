"""Column expressions for cleaning scraped text and numbers.

Every function maps Columns to a Column built from Spark's own functions, so
cleaning runs inside whole-stage code generation with no Python UDF.  Under
ANSI mode, parsing uses ``try_cast`` / ``try_divide`` / ``try_element_at`` so
a bad value becomes NULL (or the given default) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits and dot, read as their ASCII forms.
FULL_WIDTH = "０１２３４５６７８９．"
ASCII_DIGITS = "0123456789."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c) -> Column:
    """Full-width digits (and the full-width dot) as ASCII."""
    return F.translate(_col(c), FULL_WIDTH, ASCII_DIGITS)


def digits_and_dots(c) -> Column:
    """All digits and dots of the text joined together; everything else dropped."""
    return F.regexp_replace(ascii_digits(c), r"[^0-9.]+", "")


def only_digits(c) -> Column:
    return F.regexp_replace(ascii_digits(c), r"[^0-9]+", "")


def extract_number(c, type: str = "double", default=0) -> Column:
    """Join all digits and dots of a text and cast.

    ``3室1厅`` gives 31, the sign is lost, ``1.2.3`` and empty text give the
    default, and ``12.5`` read as an integer gives the default.  With
    ``default=None`` a failed parse is NULL.
    """
    parsed = digits_and_dots(c).try_cast(type)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(type))


def to_number(c, type: str = "double") -> Column:
    """Strict cast of a text, NULL when it does not parse."""
    return _col(c).try_cast(type)


def replace_many(c, pairs) -> Column:
    """Literal replacements applied one after another, in the order given."""
    out = _col(c)
    for old, new in (pairs.items() if isinstance(pairs, dict) else pairs):
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def second_segment(c, delim: str) -> Column:
    """The text between the first and second ``delim``; NULL when there is none."""
    return F.get(F.split(_col(c), _quote(delim)), 1)


def before_first(c, delim: str) -> Column:
    """The text before the first ``delim`` (all of it when absent)."""
    return F.substring_index(_col(c), delim, 1)


def cut_at(c, delim: str, side: str = "after") -> Column:
    """``after``: the second segment only; ``before``: text before the first delimiter."""
    return second_segment(c, delim) if side == "after" else before_first(c, delim)


def strip_text(c) -> Column:
    """Strip Unicode white space (tabs, U+3000 ...) from both ends; case is untouched."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def collapse_space(c) -> Column:
    """Runs of white space as one space, then stripped."""
    return strip_text(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def slice_text(c, start: int | None = None, stop: int | None = None) -> Column:
    """Python's ``text[start:stop]`` with negative positions allowed."""
    c = _col(c)
    n = F.char_length(c)

    def pos(p):
        if p is None:
            return None
        if p >= 0:
            return F.least(F.lit(p), n)
        return F.greatest(n + F.lit(p), F.lit(0))

    lo = pos(start) if start is not None else F.lit(0)
    hi = pos(stop) if stop is not None else n
    length = F.greatest(hi - lo, F.lit(0))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.substring(c, lo + 1, length))


def fill_template(c, template: str) -> Column:
    """Put the value into a template holding ``{string}``."""
    head, _, tail = template.partition("{string}")
    return F.concat(F.lit(head), _col(c), F.lit(tail))


def clean_chain(c, steps) -> Column:
    """Apply cleaning steps in order.

    Each step is a name with arguments: ``("int",)``, ``("float",)``,
    ``("replace", pairs)``, ``("after", delim)``, ``("before", delim)``,
    ``("strip",)``, ``("slice", start, stop)``, ``("template", text)``; or any
    function of a Column.  An empty chain leaves the value as it is.
    """
    out = _col(c)
    for step in steps:
        if callable(step):
            out = step(out)
            continue
        name, *args = step
        if name == "int":
            out = extract_number(out, "bigint", *(args or [0]))
        elif name == "float":
            out = extract_number(out, "double", *(args or [0]))
        elif name == "replace":
            out = replace_many(out, args[0])
        elif name == "after":
            out = second_segment(out, args[0])
        elif name == "before":
            out = before_first(out, args[0])
        elif name == "strip":
            out = strip_text(out)
        elif name == "slice":
            out = slice_text(out, *args)
        elif name == "template":
            out = fill_template(out, args[0])
        else:
            raise ValueError(f"unknown cleaning step {name!r}")
    return out


def parse_with_unit(c, unit: str, default=None) -> Column:
    """Remove a unit such as ``㎡`` or ``米`` and cast strictly to double.

    Texts such as ``暂无数据`` aren't cast at all, as a failed cast takes far longer than a good one.
    """
    text = F.replace(_col(c), F.lit(unit), F.lit(""))
    v = F.when(text.rlike("[0-9A-Za-z]"), text.try_cast("double"))
    return v if default is None else F.coalesce(v, F.lit(float(default)))


def build_year(c, default=0) -> Column:
    """The integer before the first ``年`` (``2005年建/板楼`` → 2005)."""
    v = F.substring_index(ascii_digits(c), "年", 1).try_cast("bigint")
    return v if default is None else F.coalesce(v, F.lit(default).cast("bigint"))


def split_floor(c) -> Column:
    """``高楼层 (共18层)`` → struct(total_floors 18.0, floor_band ``高楼层 ``).

    With no number the text is left whole and total floors is NULL.
    """
    c = _col(c)
    total = digits_and_dots(c).try_cast("double")
    band = F.when(total.isNotNull(), F.substring(c, 1, 4)).otherwise(c)
    return F.struct(total.alias("total_floors"), band.alias("floor_band"))


def parse_date(c) -> Column:
    """A date written ``y-M-d`` (``2026-3-5`` or ``2026-03-05``), else NULL."""
    return F.try_to_date(strip_text(ascii_digits(c)), "y-M-d")


def days_listed(listed_on, as_of, default=1.0) -> Column:
    """Days from the listing date to ``as_of``; may be 0 or negative; default when unknown (None: NULL)."""
    d = F.datediff(_col(as_of), _col(listed_on)).cast("double")
    return d if default is None else F.coalesce(d, F.lit(float(default)))


def followers_per_day(followers, days) -> Column:
    """Followers divided by days listed; 0 when days is 0."""
    return F.coalesce(F.try_divide(_col(followers).cast("double"), _col(days)), F.lit(0.0))


def url_slug(c) -> Column:
    """Second-to-last ``/`` segment of a URL (``…/resale/abc/`` → ``abc``)."""
    return F.try_element_at(F.split(_col(c), "/"), F.lit(-2))


def url_host(c) -> Column:
    return F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)


def host_label(c) -> Column:
    """First label of the URL's host (``zq.homes.example.com`` → ``zq``)."""
    return F.nullif(F.substring_index(url_host(c), ".", 1), F.lit(""))


def url_path(c) -> Column:
    return F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def query_param(c, name: str) -> Column:
    """Value of one query parameter of a URL, NULL when absent."""
    v = F.regexp_extract(_col(c), r"[?&]" + name + r"=([^&#]*)", 1)
    return F.when(_col(c).rlike(r"[?&]" + name + r"="), v)


def latin_name(c) -> Column:
    """English name: ASCII letters and spaces kept, then stripped; NULL when empty."""
    return F.nullif(F.trim(F.regexp_replace(_col(c), r"[^A-Za-z ]+", ""), F.lit(" ")), F.lit(""))


# Characters removed from a title name before it is used as a folder or file name:
# colon, question mark, greater-than, less-than, double quote, asterisk, slash,
# full-width exclamation mark, middle dot, em dash, vertical bar and space.
UNSAFE_NAME_CHARS = ':?><"*/！·—| '


def safe_name(c) -> Column:
    """Delete the characters that are unsafe in folder and file names."""
    return F.translate(_col(c), UNSAFE_NAME_CHARS, "")


# Chinese numerals one to twenty, read as season numbers.
SEASON_NUMERALS = {
    "一": 1, "二": 2, "三": 3, "四": 4, "五": 5, "六": 6, "七": 7, "八": 8, "九": 9, "十": 10,
    "十一": 11, "十二": 12, "十三": 13, "十四": 14, "十五": 15, "十六": 16, "十七": 17,
    "十八": 18, "十九": 19, "二十": 20,
}


def season_number(name, season) -> Column:
    """Season from a ``第…季`` numeral in the name's last space-separated token.

    Names holding both ``第`` and ``季`` take the numeral's value, or NULL when
    the numeral is unknown (even if the page gave a season); other names keep
    ``season``.
    """
    name = _col(name)
    token = F.replace(F.replace(F.substring_index(name, " ", -1), F.lit("第"), F.lit("")), F.lit("季"), F.lit(""))
    mapping = F.create_map(*[x for k, v in SEASON_NUMERALS.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
    has = F.contains(name, F.lit("第")) & F.contains(name, F.lit("季"))
    return F.when(has, F.try_element_at(mapping, token)).otherwise(_col(season).cast("bigint"))


def url_encode(c) -> Column:
    """UTF-8 form encoding, space as ``+``."""
    return F.url_encode(_col(c))


def title_links(name, templates: dict[str, str]) -> dict[str, Column]:
    """Search URLs for a name: each template's ``{q}`` gets the encoded name."""
    enc = url_encode(name)
    out = {}
    for key, tpl in templates.items():
        head, _, tail = tpl.partition("{q}")
        out[key] = F.concat(F.lit(head), enc, F.lit(tail))
    return out


def video_id(c) -> Column:
    """The id after ``watch?v=`` up to the next ``&``; NULL when empty or absent."""
    return F.nullif(F.regexp_extract(_col(c), r"watch\?v=([^&]*)", 1), F.lit(""))


def video_embed(primary, fallback=None, prefix: str = "https://video.example.com/embed/") -> Column:
    """Embed URL from the primary link's video id, else the fallback's."""
    vid = video_id(primary)
    if fallback is not None:
        vid = F.coalesce(vid, video_id(fallback))
    return F.concat(F.lit(prefix), vid)


def title_case_runs(c) -> Column:
    """Every run of letters gets an upper-case first letter and lower-case rest.

    ``sci-fi`` becomes ``Sci-Fi``; plain ``initcap`` only splits on spaces.
    """
    c = _col(c)
    # Split before each letter run; a run starts where a letter follows a non-letter.
    pieces = F.split(c, r"(?<=[^\p{L}])(?=\p{L})")
    cased = F.transform(
        pieces,
        lambda p: F.concat(
            F.regexp_extract(p, r"^[^\p{L}]*", 0),
            F.upper(F.substring(F.regexp_replace(p, r"^[^\p{L}]*", ""), 1, 1)),
            F.lower(F.substring(F.regexp_replace(p, r"^[^\p{L}]*", ""), 2, 1 << 30)),
        ),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def number_text(c) -> Column:
    """A number as text with a trailing ``.0`` removed only when it ends the number."""
    s = _col(c).cast("string")
    return F.regexp_replace(s, r"\.0$", "")


def split_location(c) -> Column:
    """Country is the last two characters; location drops the last four."""
    return F.struct(slice_text(c, -2, None).alias("country"), slice_text(c, None, -4).alias("location"))


def html_escape(c) -> Column:
    """Escape text for HTML element content and attribute values."""
    return replace_many(c, [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")])


def _quote(delim: str) -> str:
    import re

    return re.escape(delim)
