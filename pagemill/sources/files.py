"""Raw asset files read straight from a folder tree.

``asset_files`` gives the same columns as the stored ``image_files`` table:
Spark's ``binaryFile`` source lists the tree recursively and reads every
file once; the parent folder names the title.  Width and height come from
the image header (PNG, GIF, JPEG, WebP) inside Arrow batches; other or
corrupt files get NULL sizes.  Spark skips names that start with ``_`` or
``.``.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagemill.session import ship_package


def image_size(data: bytes | None) -> tuple[int, int] | None:
    """(width, height) from an image header, or None when it cannot be read."""
    if not data or len(data) < 24:
        return None
    try:
        if data[:8] == b"\x89PNG\r\n\x1a\n":
            return struct.unpack(">II", data[16:24])
        if data[:6] in (b"GIF87a", b"GIF89a"):
            return struct.unpack("<HH", data[6:10])
        if data[:4] == b"RIFF" and data[8:12] == b"WEBP":
            chunk = data[12:16]
            if chunk == b"VP8X":
                w = int.from_bytes(data[24:27], "little") + 1
                h = int.from_bytes(data[27:30], "little") + 1
                return w, h
            if chunk == b"VP8L":
                b = int.from_bytes(data[21:25], "little")
                return (b & 0x3FFF) + 1, ((b >> 14) & 0x3FFF) + 1
            if chunk == b"VP8 ":
                w, h = struct.unpack("<HH", data[26:30])
                return w & 0x3FFF, h & 0x3FFF
            return None
        if data[:2] == b"\xff\xd8":
            i = 2
            while i + 9 < len(data):
                if data[i] != 0xFF:
                    return None
                marker = data[i + 1]
                length = int.from_bytes(data[i + 2:i + 4], "big")
                if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
                    h, w = struct.unpack(">HH", data[i + 5:i + 9])
                    return w, h
                i += 2 + length
    except (struct.error, ValueError):
        return None
    return None


def asset_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: file_id, path, folder, file_name, width, height, modified_at, length, content.

    ``file_id`` is a stable hash of the path.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length", "content")
    )
    schema = T.StructType(raw.schema.fields + [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
    ])

    def with_sizes(batches):
        for b in batches:
            dims = [image_size(c) for c in b.column("content").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [
                    pa.array([d[0] if d else None for d in dims], pa.int32()),
                    pa.array([d[1] if d else None for d in dims], pa.int32()),
                ],
                names=list(b.schema.names) + ["width", "height"],
            )

    ship_package(spark)
    parts = F.split(F.col("path"), "/")
    return raw.mapInArrow(with_sizes, schema).select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.try_element_at(parts, F.lit(-2)).alias("folder"),
        F.try_element_at(parts, F.lit(-1)).alias("file_name"),
        "width", "height",
        F.col("modificationTime").alias("modified_at"),
        "length", "content",
    )
