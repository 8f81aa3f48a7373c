"""Field extraction from stored pages.

Every page is parsed exactly once per job, inside ``mapInArrow``: the Python
worker receives Arrow batches of ``(key columns..., html)``, reads each page
and returns, per requested field, the matched texts or attributes as Spark
arrays.  When every field is a selector's texts, attributes or count, the
page is read in one pass without building a tree (``select_all``), and
texts and counts alone are found on all pages of a batch at once
(``select_texts``); custom extractors get the parsed tree.  Everything after that (pairing, cleaning,
casting, choosing first or last) happens in native Spark expressions, so the
Python side stays a thin per-row helper and the rest of the plan keeps
whole-stage code generation.

Callers should filter rows and prune columns before calling ``extract``:
filters do not pass through ``mapInArrow``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Callable
from urllib.parse import urljoin

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pagemill.functions.html import parse, select_all
from pagemill.functions.html_columns import select_texts
from pagemill.session import ship_package


@dataclass(frozen=True)
class Texts:
    """Text of every element matching ``selector``, in document order."""

    selector: str

    spark_type = T.ArrayType(T.StringType())

    def __call__(self, doc, base):
        return [el.text for el in doc.select(self.selector)]

    def from_matches(self, matches, base):
        return [text for _, text in matches]

    def from_texts(self, texts):
        return texts


@dataclass(frozen=True)
class Attrs:
    """One attribute of every matching element; ``resolve`` makes URLs absolute."""

    selector: str
    attr: str = "href"
    resolve: bool = False

    spark_type = T.ArrayType(T.StringType())

    def __call__(self, doc, base):
        return self.from_matches([(el.attrs, None) for el in doc.select(self.selector)], base)

    def from_matches(self, matches, base):
        out = []
        for attrs, _ in matches:
            v = attrs.get(self.attr)
            if v is not None and self.resolve and base:
                v = safe_urljoin(base, v)
            out.append(v)
        return out


@dataclass(frozen=True)
class Count:
    """Number of elements matching ``selector``."""

    selector: str

    spark_type = T.LongType()

    def __call__(self, doc, base):
        return len(doc.select(self.selector))

    def from_matches(self, matches, base):
        return len(matches)

    def from_texts(self, texts):
        return pc.list_value_length(texts)


@dataclass(frozen=True)
class Custom:
    """A caller-supplied function of the parsed page and its URL.

    ``fn(doc, base_url)`` must return a value of ``spark_type``; an exception
    gives ``default`` and the row survives.
    """

    fn: Callable[[Any, str | None], Any]
    spark_type: T.DataType
    default: Any = None

    def __call__(self, doc, base):
        try:
            return self.fn(doc, base)
        except Exception:
            return self.default


def safe_urljoin(base: str, href: str) -> str:
    try:
        return urljoin(base, href.strip())
    except ValueError:
        return href


#: Pages that a task holds as texts or trees at a time.
PAGES_AT_ONCE = 500


def in_parts(batches, rows: int = PAGES_AT_ONCE):
    """The same rows in batches of at most ``rows``, so that memory doesn't depend on how many pages come at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def extract(
    pages: DataFrame,
    fields: dict[str, Any],
    keep: list[str],
    html_col: str = "html",
    base_col: str | None = "url",
) -> DataFrame:
    """Parse ``html_col`` once per row and add one column per field.

    ``keep`` columns pass through unchanged; ``base_col`` names the page URL
    used to resolve relative links.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    in_cols = list(dict.fromkeys(keep + [html_col] + ([base_col] if base_col else [])))
    src = pages.select(*in_cols)
    kept = [f for f in src.schema.fields if f.name in keep]
    out_schema = T.StructType(
        kept + [T.StructField(name, spec.spark_type, True) for name, spec in fields.items()]
    )
    arrow_schema = to_arrow_schema(out_schema)
    names = list(fields)
    specs = [fields[n] for n in names]

    # Fields that only need the matches of a selector are read in one pass
    # without building a tree; a custom extractor needs the whole tree.
    one_pass = all(hasattr(spec, "from_matches") for spec in specs)
    selectors = [spec.selector for spec in specs] if one_pass else []
    only_texts = all(hasattr(spec, "from_texts") for spec in specs)

    def run(batches):
        for batch in in_parts(batches):
            if only_texts:
                found = [spec.from_texts(texts) for spec, texts in zip(specs, select_texts(batch.column(html_col), selectors))]
                arrays = [batch.column(f.name) for f in kept] + [c.cast(arrow_schema.field(n).type) for c, n in zip(found, names)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                continue
            htmls = batch.column(html_col).to_pylist()
            bases = batch.column(base_col).to_pylist() if base_col else [None] * len(htmls)
            cols = [[] for _ in specs]
            for markup, base in zip(htmls, bases):
                if markup is None:
                    for c in cols:
                        c.append(None)
                    continue
                if one_pass:
                    for c, spec, found in zip(cols, specs, select_all(markup, selectors)):
                        c.append(spec.from_matches(found, base))
                    continue
                doc = parse(markup)
                for c, spec in zip(cols, specs):
                    c.append(spec(doc, base))
            arrays = [batch.column(f.name) for f in kept]
            for c, f in zip(cols, out_schema.fields[len(kept):]):
                arrays.append(pa.array(c, type=arrow_schema.field(f.name).type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    ship_package(src.sparkSession)
    return src.mapInArrow(run, out_schema)


def custom_extractor(fn: Callable[[Any, str | None], Any], spark_type: T.DataType = T.StringType(),
                     default: Any = None) -> Custom:
    """A field computed by any function of the parsed page and its URL.

    The function runs inside the same parsing pass as the other fields; an
    exception gives ``default`` and the row survives.
    """
    return Custom(fn, spark_type, default)


def extract_fields(pages: DataFrame, spec: dict[str, Any], keep: list[str] | None = None,
                   html_col: str = "html", base_col: str | None = "url") -> DataFrame:
    """One column per field: the first match of a selector, cleaned, or a default.

    ``spec`` maps a field name to ``(selector, steps, default)``: the text of
    the first element matching ``selector`` goes through the cleaning steps
    of ``pagemill.functions.text.clean_chain``; a missing element or a
    failed step gives ``default``.  A field may instead be a ``Custom``
    extractor (see ``custom_extractor``).  Pages are parsed once; cleaning
    runs as Spark expressions.
    """
    from pyspark.sql import functions as F

    from pagemill.functions.text import clean_chain

    keep = list(keep or [c for c in pages.columns if c != html_col])
    raw = {}
    for name, field in spec.items():
        raw[f"_raw_{name}"] = field if isinstance(field, Custom) else Texts(field[0])
    parsed = extract(pages, raw, keep, html_col, base_col)
    out = []
    for name, field in spec.items():
        col = F.col(f"_raw_{name}")
        if isinstance(field, Custom):
            out.append(col.alias(name))
            continue
        _, steps, default = (tuple(field) + (None, None))[:3]
        first = F.get(col, 0)
        value = clean_chain(first, steps or [])
        if default is not None:
            value = F.when(first.isNull(), F.lit(default)).otherwise(F.coalesce(value, F.lit(default)))
        out.append(value.alias(name))
    return parsed.select(*keep, *out)


def extract_links(pages: DataFrame, selector: str = "a", keep: list[str] | None = None,
                  html_col: str = "html", base_col: str = "url") -> DataFrame:
    """One row per element matching ``selector``: position, text and absolute ``href``.

    Text has white space collapsed and trimmed; ``href`` is NULL when absent
    and otherwise resolved against the page URL.
    """
    from pyspark.sql import functions as F

    def links(doc, base):
        out = []
        for el in doc.select(selector):
            href = el.attrs.get("href")
            if href is not None and base:
                href = safe_urljoin(base, href)
            out.append((" ".join(el.text.split()), href))
        return out

    link_type = T.ArrayType(T.StructType([T.StructField("text", T.StringType()),
                                          T.StructField("href", T.StringType())]))
    keep = list(keep or [base_col])
    parsed = extract(pages, {"_links": Custom(links, link_type, [])}, keep, html_col, base_col)
    return parsed.select(*keep, F.posexplode("_links").alias("pos", "_l")).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("_l.text").alias("text"), F.col("_l.href").alias("href"))
