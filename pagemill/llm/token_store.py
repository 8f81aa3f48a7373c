"""Token ids on disk: each document compressed on its own with one shared dictionary.

Layout of a store (a folder that any Spark session can read):

* ``dictionary/``: one row with the Zstandard dictionary and its SHA-256.  It is trained on the
  serialised id arrays of a bounded sample of documents, so that even a document of a few dozen
  tokens compresses well although it is a frame of its own.
* ``shards/``: blocks of about 4 MB in ascending ``doc_id`` order.  A block holds the frames of its
  documents back to back (``payload``), an offset index (``doc_ids``, ``lengths``, ``frame_starts``),
  the hash of the dictionary that its frames need, and how many ids its shard holds before it.

A reader finds a document through the index and decompresses only that frame.  The blocks are rows of
Parquet files that Spark commits, so a lost executor leaves no half-written shard.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.llm.arrow_text import map_texts, texts
from pagemill.llm.byte_bpe import byte_bpe, vocabulary
from pagemill.session import scratch_path, ship_package
from pagemill.sources.tables import read_table

#: Documents that the dictionary is trained on, ids taken from each, and the dictionary's size.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 4096, 64 << 10
BLOCK_BYTES = 4 << 20

_SHARDS = (
    "part int, ids_before long, first_id long, last_id long, n_ids long, doc_ids array<long>, "
    "lengths array<int>, frame_starts array<int>, payload binary, dictionary_sha256 string"
)


def _train(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary; where the samples are too few to train on, their own bytes serve as one."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


@functools.lru_cache(maxsize=4)
def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data)


def write_token_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write the store to ``path``.

    ``end_id`` is appended to each document; a null text has only that id.  Rows with equal ids are all
    kept, next to each other.  An empty table gives a store without blocks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def sample_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [(x + end)[: 4 * SAMPLE_IDS] for x in byte_bpe(tokenizer).encode(texts(batch))]
        return pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.binary())})

    # Ids are drawn from the narrow column first; at most SAMPLE_DOCUMENTS short rows reach the driver.
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    sample = docs.join(F.broadcast(drawn), "doc_id", "left_semi").select(F.substring("text", 1, 4 * SAMPLE_IDS).alias("text"))
    trained = _train([r.ids for r in map_texts(sample, sample_ids, "ids binary").limit(2 * SAMPLE_DOCUMENTS).collect()])
    sha = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(sha, trained)], "sha256 string, data binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def shard(batches):
        import zstandard
        from pyspark import TaskContext

        encoder = byte_bpe(tokenizer)
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained), write_content_size=True)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        lengths: list[int] = []
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal before
            starts = np.cumsum([0, *map(len, frames)])[:-1]
            row = (part, before, doc_ids[0], doc_ids[-1], sum(lengths), doc_ids[:], lengths[:], starts.tolist(), b"".join(frames), sha)
            before += row[4]
            for x in (doc_ids, lengths, frames):
                x.clear()
            return pa.RecordBatch.from_pydict({n: pa.array([v], t) for (n, t), v in zip(types, row, strict=True)})

        types = [
            ("part", pa.int32()), ("ids_before", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
            ("frame_starts", pa.list_(pa.int32())), ("payload", pa.binary()), ("dictionary_sha256", pa.string()),
        ]
        size = 0
        for doc_id, ids in batches(encoder):
            ids += end
            doc_ids.append(doc_id)
            lengths.append(len(ids) // 4)
            frames.append(packer.compress(ids))
            size += len(frames[-1])
            if size >= BLOCK_BYTES:
                yield block()
                size = 0
        if frames:
            yield block()

    def run(batches):
        from pagemill.llm.arrow_text import slices

        def documents(encoder):
            for batch in batches:
                for part in slices(batch, "text"):
                    yield from zip(part.column("doc_id").to_pylist(), encoder.encode(texts(part)), strict=True)

        yield from shard(documents)

    ship_package(spark)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _SHARDS).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  With ``doc_ids`` only blocks that can hold them
    are read and only their frames are decompressed.
    """
    blocks = spark.read.parquet(f"{path}/shards")
    # One row per shard, which are as many as the partitions that wrote them.
    shards = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("shard_start"))
    if doc_ids is not None:
        held = F.lit(False)
        for d in doc_ids:
            held = held | ((F.col("first_id") <= d) & (F.col("last_id") >= d))
        blocks = blocks.filter(held)
    wanted = None if doc_ids is None else set(doc_ids)
    dictionaries = {r.sha256: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()}

    def run(batches):
        import zstandard

        for batch in batches:
            for row in batch.to_pylist():
                unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionaries[row["dictionary_sha256"]]))
                payload, start = memoryview(row["payload"]), row["shard_start"] + row["ids_before"]
                ends = [*row["frame_starts"][1:], len(payload)]
                out: list[tuple] = []
                held = 0
                for doc_id, n, a, b in zip(row["doc_ids"], row["lengths"], row["frame_starts"], ends, strict=True):
                    if wanted is None or doc_id in wanted:
                        out.append((doc_id, start, n, unpack.decompress(payload[a:b])))
                        held += 4 * n
                    start += n
                    if held > BLOCK_BYTES:
                        yield documents(out)
                        out, held = [], 0
                if out:
                    yield documents(out)

    def documents(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(("doc_id", "start", "n_tokens", "ids"), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), zip(*rows, strict=True), strict=True)
        return pa.RecordBatch.from_pydict({n: pa.array(v, t) for n, t, v in columns})

    ship_package(spark)
    columns = ["ids_before", "doc_ids", "lengths", "frame_starts", "payload", "dictionary_sha256", "shard_start"]
    return blocks.join(shards, "part").select(*columns).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all ``documents`` to a store and read them back, with a checksum of each document's ids."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_table(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
