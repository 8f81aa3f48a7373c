"""Small helpers for operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.session import ship_package

#: Bytes of text handled at a time inside a task; bounds a worker's memory whatever the batch size.
SLICE_BYTES = 1 << 19


_held: dict = {}


def held(make: Callable, *args):
    """``make(*args)``, kept by the worker process until another operator asks for something of its own.

    Vocabularies, tables and remembered words serve many tasks, but those of operators that follow each other in
    one worker must not add up.
    """
    key = (make, args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes in ``column``; a longer single row stays whole."""
    values = batch.column(column)
    if batch.num_rows == 0:
        return
    if values.nbytes <= most:
        yield batch
        return
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    yield batch.slice(start)


def map_texts(
    df: DataFrame, run: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str, column: str = "text"
) -> DataFrame:
    """``run`` over every slice of ``df``'s batches; ``run`` may return None for no rows."""

    def over(batches):
        for batch in batches:
            for part in slices(batch, column):
                out = run(part)
                if out is not None:
                    yield out

    ship_package(df.sparkSession)
    return df.mapInArrow(over, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, with null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_key(column: str = "text") -> Column:
    """A 128-bit hash that stands for the text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(column), F.lit(""))))
