"""Price analytics: per-dimension means, peer-relative prices, round-over-round changes.

All aggregates are plain Spark aggregates with map-side partial aggregation,
so a hot key (one station or one value holding a large share of rows) is
reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.functions.text import strip_text
from pagemill.operators.ranking import number_rows
from pagemill.session import ensure_checkpoint_dir


def mean_by_dimensions(
    df: DataFrame,
    dims: list[str],
    measures: dict[str, str],
    by: list[str] | None = None,
    rank_by: str | None = None,
    count_name: str = "rows",
    empty_is_null: bool = False,
) -> DataFrame:
    """Means of ``measures`` for each value of each dimension, taken one at a time.

    One scan and one shuffle for all dimensions: every row is unpivoted into
    ``(dimension, value)`` pairs and aggregated together (the same result as
    grouping sets of single columns).  Values are cast to text; NULL values
    (and empty text when ``empty_is_null``) are dropped.  Means are unweighted
    over non-null measures.  With ``rank_by`` a 1-based ``rank`` orders values
    within a dimension ascending, missing last, ties by value.
    Columns: *by, dimension, value, count_name, *measures, [rank].
    """
    by = list(by or [])
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    )
    src = list(dict.fromkeys(measures.values()))
    long = df.select(*by, *src, F.explode(pairs).alias("d")).select(*by, "d.dimension", "d.value", *src)
    keep = F.col("value").isNotNull()
    if empty_is_null:
        keep = keep & (F.col("value") != "")
    out = long.filter(keep).groupBy(*by, "dimension", "value").agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.avg(F.col(c)).alias(name) for name, c in measures.items()],
    )
    if rank_by:
        out = number_rows(out, [F.col(rank_by).asc_nulls_last(), F.col("value").asc()],
                          [*by, "dimension"], "rank", type="int")
    return out


def mean_by_values(df: DataFrame, dims: dict[str, Column], measures: dict[str, Column], counts: dict[str, Column]) -> DataFrame:
    """Means of ``measures`` for each value of dimensions of which a row can hold several.

    ``dims`` maps a dimension's name to an array of texts.  White space around values is stripped, and missing and
    empty ones are dropped; a row counts once for each of its different values.  NULL measures don't count, and
    ``counts`` give the number of rows where they aren't NULL.  One scan and one shuffle for all dimensions.
    Columns: dimension, value, *counts, *measures.
    """
    def pairs(name: str, values: Column) -> Column:
        clean = F.array_distinct(F.filter(F.transform(values, strip_text), lambda v: v.isNotNull() & (v != "")))
        return F.transform(F.coalesce(clean, F.array().cast("array<string>")), lambda v: F.struct(F.lit(name).alias("dimension"), v.alias("value")))

    long = df.select(F.explode(F.concat(*(pairs(k, v) for k, v in dims.items()))).alias("d"), *(c.alias(k) for k, c in (counts | measures).items()))
    return long.groupBy("d.dimension", "d.value").agg(*(F.count(c).alias(c) for c in counts), *(F.avg(m).alias(m) for m in measures))


def fill_rates(pages: DataFrame, filled: Column, by: str) -> DataFrame:
    """How many rows of each ``by`` fill each field, also where none does: ``by, field, pages, filled, fill_rate, rate_change``.

    ``filled`` is an array of the row's filled fields among all that it has, as structs of ``field`` and ``filled``.
    A field found anywhere has a row for every value of ``by`` (a crawl round, of which there are few), so one that
    vanished shows as 0.  ``rate_change`` is the difference from the value of ``by`` before.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    found = pages.select(by, F.explode(filled).alias("f")).groupBy(by, "f.field").agg(F.count(F.when(F.col("f.filled"), 1)).alias("filled"))
    # One narrow row per round beside each field's: rounds count once where the array is empty, too.
    totals = pages.groupBy(by).agg(F.count(F.lit(1)).alias("pages"))
    rounds = [(r[by], r.pages) for r in totals.collect()]
    if not rounds:
        return found.select(by, "field", *(F.lit(0).cast("long").alias(c) for c in ("pages", "filled")), *(F.lit(None).cast("double").alias(c) for c in ("fill_rate", "rate_change")))
    grid = F.inline(F.array(*(F.struct(F.lit(b).alias(by), F.lit(n).cast("long").alias("pages")) for b, n in rounds)))
    every = found.select("field").distinct().select("field", grid)
    rate = F.col("filled") / F.col("pages")
    rows = every.join(found, [by, "field"], "left").withColumn("filled", F.coalesce("filled", F.lit(0))).withColumn("fill_rate", rate)
    before = F.lag("fill_rate").over(Window.partitionBy("field").orderBy(by))
    return rows.select(by, "field", "pages", "filled", "fill_rate", (F.col("fill_rate") - before).alias("rate_change"))


def auto_profile(df: DataFrame, key: str = "url", measures: list[str] | None = None) -> DataFrame:
    """For every text column except the key, the mean of every numeric column by value.

    Columns are chosen from the schema.  Output is long:
    dimension, value, measure, mean.
    """
    dims = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key]
    nums = measures or [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != key
    ]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    vals = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in nums])
    return (
        df.select(F.explode(pairs).alias("d"), vals.alias("m"))
        .filter(F.col("d.value").isNotNull())
        .select("d.dimension", "d.value", F.explode("m").alias("m"))
        .groupBy("dimension", "value", F.col("m.measure").alias("measure"))
        .agg(F.avg("m.x").alias("mean"))
    )


def peer_relative_price(
    rows: DataFrame, group: list[str], value: str, rank_partition: list[str], tiebreak: str
) -> DataFrame:
    """Attach the peer-group mean of ``value`` and the ratio value ÷ mean, then rank.

    The listing counts among its own peers.  Rows with a NULL group key get no
    mean.  ``peer_listings`` counts the peers that have a value.  The ratio is NULL when either side is NULL or the mean is 0.  The
    group means are an aggregate (tiny next to the rows), joined back; AQE
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.  Ranks are numbered with
    ``number_rows``, so a city holding most listings is still ranked by many
    tasks.
    """
    keyed = F.lit(True)
    for g in group:
        keyed = keyed & F.col(g).isNotNull()
    means = (
        rows.filter(keyed)
        .groupBy(*group)
        .agg(F.avg(value).alias("peer_mean"), F.count(value).alias("peer_listings"))
    )
    joined = rows.join(means, group, "left")
    ratio = F.when(F.col("peer_mean") != 0, F.try_divide(F.col(value), F.col("peer_mean")))
    out = joined.withColumn("peer_ratio", ratio)
    order = [F.col("peer_ratio").asc_nulls_last(), F.col(tiebreak).asc()]
    return number_rows(out, order, rank_partition, "rank")


def round_changes(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Value per round with the previous round's value and the change.

    Only keys seen in at least two rounds.  The change is NULL when either
    side is NULL or 0.  Columns: key, order, value, prev_order, prev_value,
    change, rounds_seen.
    """
    w = Window.partitionBy(key).orderBy(order)
    prev_order = F.lag(order).over(w)
    prev_value = F.lag(value).over(w)
    seen = F.count(F.lit(1)).over(Window.partitionBy(key))
    out = df.select(
        key, order, value,
        prev_order.alias(f"prev_{order}"),
        prev_value.alias(f"prev_{value}"),
        seen.cast("int").alias("rounds_seen"),
    )
    both = (F.col(value).isNotNull() & (F.col(value) != 0)
            & F.col(f"prev_{value}").isNotNull() & (F.col(f"prev_{value}") != 0))
    return (
        out.filter(F.col("rounds_seen") >= 2)
        .withColumn("price_change", F.when(both, F.col(value) - F.col(f"prev_{value}")))
        .select(key, order, value, f"prev_{order}", f"prev_{value}", "price_change", "rounds_seen")
    )


def ratio(num: Column, den: Column) -> Column:
    """num ÷ den, NULL when either is NULL or den is 0."""
    return F.when(den != 0, F.try_divide(num, den))


def sale_rent_join(sale: DataFrame, rent: DataFrame, left_on: list[str] | str, right_on: list[str] | str,
                   null_safe: bool = False, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Full outer equi-join of a sale table and a rent table, keeping both keys.

    Column names present on both sides get the suffixes.  By default NULL
    keys never match (SQL equality); ``null_safe=True`` matches NULL with
    NULL.  Reduce both sides to one row per key first (for example station
    means); joining two listing tables directly is many-to-many.
    """
    left_on = [left_on] if isinstance(left_on, str) else list(left_on)
    right_on = [right_on] if isinstance(right_on, str) else list(right_on)
    shared = set(sale.columns) & set(rent.columns)
    ls = sale.select(*[F.col(c).alias(c + suffixes[0] if c in shared else c) for c in sale.columns])
    rs = rent.select(*[F.col(c).alias(c + suffixes[1] if c in shared else c) for c in rent.columns])
    cond = None
    for lc, rc in zip(left_on, right_on):
        a = F.col(lc + suffixes[0] if lc in shared else lc)
        b = F.col(rc + suffixes[1] if rc in shared else rc)
        c = a.eqNullSafe(b) if null_safe else a == b
        cond = c if cond is None else cond & c
    return ls.join(rs, cond, "full")
