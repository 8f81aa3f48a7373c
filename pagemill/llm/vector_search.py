"""Nearest vectors by inner product: a block join of 8-bit products with error bounds.

Vectors are packed into blocks, and each block of queries meets each block of candidates in a tile of its
own, so no task holds more than two blocks and the work spreads over all pairs of blocks.  In a tile

1. both sides are rounded to 8-bit codes, and one matrix product of the codes gives every score up to a
   bound: by Cauchy-Schwarz, |q.x - q'.x'| <= |q - q'| |x| + |q'| |x - x'|;
2. a pair survives if its highest possible score reaches the k-th best lowest possible score of its query;
3. survivors are computed again from the original vectors in double precision and merged into the query's
   k best so far.

As bounds never drop a true neighbour, the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.session import ensure_checkpoint_dir, ship_package
from pagemill.sources.tables import read_table

QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Packed blocks of up to ``rows`` vectors of one length: ``dim``, ``block``, ``ids``, ``data``."""

    def run(batches):
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), 0
        held: dict[int, list[tuple[int, list[float]]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            nonlocal made
            ids, data = zip(*held.pop(dim), strict=True)
            row = {"dim": dim, "block": part << 32 | made, "ids": np.array(ids, "<i8").tobytes(), "data": np.array(data, "<f8").tobytes()}
            made += 1
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for i, v in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                held.setdefault(len(v), []).append((i, v))
                if len(held[len(v)]) == rows:
                    yield block(len(v))
        for dim in list(held):
            yield block(dim)

    schema = pa.schema([("dim", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("data", pa.binary())])
    return vectors.mapInArrow(run, "dim int, block long, ids binary, data binary")


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each row, their scale, the rounded rows' lengths, and the lengths of what rounding took away."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(x - rounded, axis=1)


def tile_neighbours(q_ids: np.ndarray, q: np.ndarray, x_ids: np.ndarray, x: np.ndarray, k: int):
    """Yield (query id, [(score, -vec_id), ...]) with the query's ``k`` best rows of a tile, or all if fewer."""
    q_codes, q_scale, q_length, q_lost = _codes(q)
    x_codes, x_scale, _, x_lost = _codes(x)
    # Products of codes are whole numbers below 2^24 up to 1000 elements, which single precision holds exactly.
    exact = np.float32 if q.shape[1] <= 1000 else np.float64
    near = (q_codes.astype(exact) @ x_codes.astype(exact).T) * (q_scale[:, None] * x_scale)
    slack = q_lost[:, None] * np.linalg.norm(x, axis=1) + q_length[:, None] * x_lost
    slack = slack * (1 + 1e-9) + 1e-12 * np.abs(near)  # rounding of the bounds themselves
    low = near - slack
    low[q_ids[:, None] == x_ids] = -np.inf
    kth = np.partition(low, -min(k, low.shape[1]), axis=1)[:, -min(k, low.shape[1])]
    alive = (near + slack >= kth[:, None]) & (q_ids[:, None] != x_ids)
    for i in range(len(q)):
        found = np.flatnonzero(alive[i])
        scores = (x[found] * q[i]).sum(axis=1)  # row by row, so that equal vectors get equal scores
        yield int(q_ids[i]), heapq.nlargest(k, zip(scores.tolist(), (-x_ids[found]).tolist(), strict=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each query, as ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.  Ties go to the
    smaller id.  Vectors that are null or zero or hold a null or non-finite element take no part; of rows
    with one id the smallest vector counts; vectors of different lengths are never compared.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    usable = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    # Blocks are written once: both sides of the join must see the same ones.
    queries = _blocks(usable.filter(is_query), QUERY_ROWS).checkpoint().withColumnsRenamed({c: f"q_{c}" for c in ("block", "ids", "data")})
    candidates = _blocks(usable, CANDIDATE_ROWS).checkpoint()
    # Only block numbers meet here, a few bytes for thousands of vectors; the blocks then join their tiles.
    tiles = queries.select("dim", "q_block").join(candidates.select("dim", "block"), "dim")
    pairs = tiles.join(queries.drop("dim"), "q_block").join(candidates.drop("dim"), "block").repartition("q_block", "block")

    def run(batches):
        best: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                q, x = (np.frombuffer(row[c], "<f8").reshape(-1, row["dim"]) for c in ("q_data", "data"))
                q_ids, x_ids = (np.frombuffer(row[c], "<i8") for c in ("q_ids", "ids"))
                for i, found in tile_neighbours(q_ids, q, x_ids, x, k):
                    best[i] = heapq.nlargest(k, best[i] + found) if i in best else found
                if len(best) > 50_000:
                    yield rows(best)
                    best = {}
        if best:
            yield rows(best)

    def rows(best: dict[int, list[tuple[float, int]]]) -> pa.RecordBatch:
        flat = [(i, -x, score) for i, found in best.items() for score, x in found]
        ids, others, scores = zip(*flat, strict=True) if flat else ((), (), ())
        return pa.RecordBatch.from_pydict({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(others, pa.int64()), "score": pa.array(scores, pa.float64())})

    found = pairs.select("dim", "q_ids", "q_data", "ids", "data").mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth id."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
