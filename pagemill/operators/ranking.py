"""Row numbering that does not put a whole group into one task.

``row_number()`` over a window partitioned by a group sends every row of the
group to one task.  When one city, list or dimension holds a large share of
all rows, that task holds the job back.  ``number_rows`` numbers rows the way
a distributed sort does:

1. range-partition on (group, order): Spark samples the sort keys, so a hot
   group is cut into several partitions, and rows are sorted within each;
2. ``monotonically_increasing_id`` gives each row its partition and local
   position; the sorted rows are checkpointed (reliably, to the session's
   checkpoint folder), because the counts and the rows both read them and
   must see the same cuts between partitions;
3. a small table of per-(partition, group) counts (at most partitions x
   groups rows) yields each partition's offset within its group;
4. the rows are joined to their offsets; the number is offset + position
   within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(
    df: DataFrame,
    order: list[Column],
    group: list[str] | tuple[str, ...] = (),
    name: str = "rank",
    start: int = 1,
    type: str = "bigint",
) -> DataFrame:
    """Add ``name``: ``start, start+1, …`` within each group by ``order``.

    ``order`` holds sort expressions (``F.col('x').asc_nulls_last()``); it
    must make the order total within a group (end with a unique column) for
    the numbers to be deterministic.  NULL group keys form their own group.
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ided = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ensure_checkpoint_dir(df.sparkSession)
    ided = ided.checkpoint(eager=True).withColumns({
        "_part": F.shiftright(F.col("_row_id"), _LOCAL_BITS),
        "_local": F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    stats = ided.groupBy("_part", *group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*[F.col(g) for g in group]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    ) if group else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(group)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    cond = F.col("_part") == F.col("_o_part")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{i}"))
    number = (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast(type)
    return ided.join(offsets, cond, "inner").select(*df.columns, number.alias(name))
