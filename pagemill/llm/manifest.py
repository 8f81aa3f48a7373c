"""A Merkle manifest of a dataset: one hash vouches for every document, and a short proof ties a document to it.

A document's leaf is the hash of its fields.  Within a source, leaves lie in the order of their ids, and every
``FAN`` neighbours become their common hash, level by level, until one is left; the sources' hashes are joined in
the same way.

**The log.**  Nodes are written in the order in which they are completed: a node follows all nodes below it.
Builders take aligned runs of ``FAN ** HEIGHT`` leaves, so that each node lies in one builder's run and a run is one
unbroken part of the log.  What the builders complete is the next round's leaves, and few rounds are enough for any
number of documents.

**Places.**  In this order a node's place follows from the sizes of the trees before it and below it alone
(``place``).  A proof reads a leaf's siblings from their places; no links are stored.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.ranking import number_rows
from pagemill.session import ensure_checkpoint_dir, ship_package

#: Nodes that get a common hash, and levels that a builder completes: 2187 leaves a run.
FAN, HEIGHT = 3, 7
#: The fields of a document that its leaf vouches for.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = "struct<place: int, siblings: array<string>>"


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields in their order: ``-`` for a null, else the number of UTF-8 bytes, ``:`` and the value."""
    parts = []
    for value in fields.values():
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def place(level: int, k: int, leaves: int) -> int:
    """Where the ``k``-th node of a level stands in the log of a tree with so many leaves; 0 is the leaves' level."""
    start = k * FAN**level
    own = min(leaves - start, FAN**level)
    before, below, width = 0, 0, 1
    while width <= start:
        before += start // width  # nodes that end before this one's first leaf
        width *= FAN
    for n in range(level + 1):
        below += -(-own // FAN**n)
    return before + below - 1


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    n = 0
    while FAN**n < leaves:
        n += 1
    return n


@functools.lru_cache(maxsize=64)
def _places(leaves: int, levels: int) -> list[list[int]]:
    """Places of all nodes, by level."""
    return [[place(level, k, leaves) for k in range(-(-leaves // FAN**level))] for level in range(levels + 1)]


def complete(leaves: list[str], levels: int) -> list[str]:
    """The log of a tree: hashes in the order in which they are completed."""
    places = _places(len(leaves), levels)
    log: list[str] = []
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, levels + 1):
            if (i + 1) % FAN**level and i + 1 < len(leaves):
                break
            k = i // FAN**level
            below = places[level - 1][FAN * k : FAN * (k + 1)]
            log.append(hashlib.sha256("".join(log[p] for p in below).encode()).hexdigest())
    return log


def steps(log: list[str], leaves: int, levels: int, i: int) -> list[dict]:
    """From a leaf up: its place among its siblings at each level, and their hashes."""
    places = _places(leaves, levels)
    out = []
    for level in range(levels):
        k = i // FAN**level
        first = k - k % FAN
        out.append({"place": k % FAN, "siblings": [log[p] for n, p in enumerate(places[level][first : first + FAN], first) if n != k]})
    return out


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    joined = lambda x: F.array_join(x, "")
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(
        joined(F.slice(step["siblings"], F.lit(1), step["place"])), below,
        joined(F.slice(step["siblings"], step["place"] + 1, F.lit(FAN))),
    ), 256))


def _write_rounds(leaves: DataFrame, path: str, levels: int) -> DataFrame:
    """Build the trees of all branches round by round.  Returns ``branch`` and ``hash``, the last node of each.

    ``leaves`` has ``branch``, ``nth`` (from 0), ``leaves`` (how many the branch has) and ``hash``.  Each round is a
    table below ``path`` with a row for each run: ``branch``, ``run``, ``leaves``, ``levels`` and ``log``.
    """

    def build(run: pa.Table) -> pa.Table:
        hashes = [h for _, h in sorted(zip(run.column("nth").to_pylist(), run.column("hash").to_pylist(), strict=True))]
        total = run.column("leaves")[0].as_py()
        return pa.table({
            "branch": run.column("branch")[:1], "run": run.column("run")[:1], "leaves": run.column("leaves")[:1],
            "levels": pa.array([levels]), "log": pa.array([complete(hashes, min(levels, height(total)))]),
        })

    spark, size = leaves.sparkSession, FAN**levels
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    k = 0
    while True:
        runs = leaves.withColumn("run", F.floor(F.col("nth") / size)).groupBy("branch", "run")
        runs.applyInArrow(build, "branch string, run long, leaves long, levels long, log array<string>").write.parquet(f"{path}/round={k}")
        done = spark.read.parquet(f"{path}/round={k}").select(
            "branch", F.col("run").alias("nth"), F.ceil(F.col("leaves") / size).alias("leaves"), F.element_at("log", -1).alias("hash")
        )
        if most <= size:
            return done.select("branch", "hash")
        leaves, most, k = done, -(-most // size), k + 1


def _proofs(spark: SparkSession, path: str, rows: DataFrame, above: DataFrame | None) -> DataFrame:
    """Add ``proof`` to ``rows``, which have ``branch`` and ``nth``: the steps from that leaf of the tree in ``path``.

    ``above`` has the steps from each ``branch`` on.
    """
    first = spark.read.parquet(f"{path}/round=0").select("levels").first()
    size, rounds = FAN ** (first.levels if first else 0), 0
    while spark.read.parquet(f"{path}/round={rounds}").filter("run > 0").limit(1).count():
        rounds += 1
    for k in range(rounds, -1, -1):
        logs = spark.read.parquet(f"{path}/round={k}")
        if above is None:
            logs = logs.withColumn("above", F.array().cast(f"array<{_STEP}>"))
        else:
            logs = logs.join(above, ["branch", "run"] if k < rounds else ["branch"])
        wanted = rows if k == 0 else spark.read.parquet(f"{path}/round={k - 1}").select("branch", F.col("run").alias("nth"))
        keyed = wanted.withColumn("run", F.floor(F.col("nth") / size))
        schema = wanted.withColumn("proof", F.array().cast(f"array<{_STEP}>")).schema

        def prove_run(wanted: pa.Table, runs: pa.Table) -> pa.Table:
            run = runs.to_pylist()[0]
            leaves = min(size, run["leaves"] - size * run["run"])
            levels = min(run["levels"], height(run["leaves"]))
            proofs = [steps(run["log"], leaves, levels, n % size) + run["above"] for n in wanted.column("nth").to_pylist()]
            kind = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))
            return wanted.drop(["run"]).append_column("proof", pa.array(proofs, kind))

        found = keyed.groupBy("branch", "run").cogroup(logs.groupBy("branch", "run")).applyInArrow(prove_run, schema)
        above = found.select("branch", F.col("nth").alias("run"), F.col("proof").alias("above"))
    return found


def number_leaves(docs: DataFrame) -> DataFrame:
    """Add ``branch``, ``nth`` and ``leaves`` to rows with ``source``, ``doc_id`` and ``hash``: their places in the tree.

    Rows of a source lie by id, those without one first, and rows with equal ids by hash.
    """
    # A missing source is a branch of its own, before all others.
    keyed = docs.withColumn("branch", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    numbered = number_rows(keyed, [F.col("doc_id").asc_nulls_first(), F.col("hash")], ["branch"], "nth", start=0).checkpoint()
    return numbered.join(numbered.groupBy("branch").agg(F.count(F.lit(1)).alias("leaves")), "branch")


def write_manifest(leaves: DataFrame, path: str, levels: int = HEIGHT) -> None:
    """Write the log of the rows of ``number_leaves`` below ``path``, a new folder.  No rows give an empty log.

    Builders complete ``levels`` levels at a time.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    ship_package(leaves.sparkSession)
    tops = _write_rounds(leaves.select("branch", "nth", "leaves", "hash"), f"{path}/sources", levels)
    tops = number_rows(tops, [F.col("branch")], (), "nth", start=0).select("nth", "hash", F.col("branch").alias("source"))
    tops.write.parquet(f"{path}/tops")
    tops = leaves.sparkSession.read.parquet(f"{path}/tops")
    _write_rounds(tops.select(F.lit("").alias("branch"), "nth", F.lit(tops.count()).cast("long").alias("leaves"), "hash"), f"{path}/root", levels)


def manifest_root(spark: SparkSession, path: str) -> str | None:
    """The hash that vouches for the whole dataset; None if it has no documents."""
    k = 0
    while (runs := spark.read.parquet(f"{path}/root/round={k}").select("run", F.element_at("log", -1).alias("hash")).limit(2).collect())[1:]:
        k += 1
    return runs[0]["hash"] if runs else None


def prove(rows: DataFrame, path: str) -> DataFrame:
    """Add ``subroot`` and ``proof`` to rows with ``branch`` and ``nth``, from the manifest in ``path``.

    ``subroot`` is the hash of the row's source.  ``proof`` leads from the leaf to the root (see ``folded``), an
    array of steps with the siblings' hashes.  Other columns stay.
    """
    spark = rows.sparkSession
    ship_package(spark)
    tops = spark.read.parquet(f"{path}/tops").select(F.lit("").alias("branch"), "nth", F.col("source").alias("branch_"), F.col("hash").alias("subroot"))
    above = _proofs(spark, f"{path}/root", tops, None).select(F.col("branch_").alias("branch"), "subroot", F.col("proof").alias("above")).checkpoint()
    return _proofs(spark, f"{path}/sources", rows.join(above.select("branch", "subroot"), "branch"), above.select("branch", "above"))
