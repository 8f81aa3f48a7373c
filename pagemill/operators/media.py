"""Image assets: listing, numbering, romanised slugs and conversion plans.

Raw images sit in one folder per title, named in Chinese.  Published images
are named ``{slug}_{n}.webp`` where the slug is the romanised folder name.
Romanisation is a join against a readings table (one character or a whole
word per row), not a per-row library call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions import text as tx
from pagemill.operators.ranking import number_rows

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
TARGET_WIDTH = 1000


def asset_scan(files: DataFrame) -> DataFrame:
    """Raw files with the folder taken from the path, extension and an image flag.

    Columns: file_id, folder_from_path, file_name, extension, is_image, length.
    """
    ext = F.when(F.contains(F.col("file_name"), F.lit(".")), F.lower(F.substring_index("file_name", ".", -1)))
    return files.select(
        "file_id",
        F.try_element_at(F.split("path", "/"), F.lit(-2)).alias("folder_from_path"),
        "file_name",
        ext.alias("extension"),
        (F.coalesce(ext.isin(*IMAGE_EXTENSIONS), F.lit(False))
         & F.col("width").isNotNull() & F.col("height").isNotNull()).alias("is_image"),
        "length",
    )


def asset_sequence(files: DataFrame, folder: str = "folder") -> DataFrame:
    """Number files from 0 within each folder by file name (binary order), ties by file_id.

    Non-image files are numbered too.  Numbering uses ``number_rows``, so a
    folder holding a large share of all files is still numbered by many
    tasks.  Pass only the columns needed (not the file contents).
    """
    order = [F.col("file_name").cast("binary").asc(), F.col("file_id").asc()]
    return number_rows(files, order, [folder], "seq", start=0, type="int")


def romanize(names: DataFrame, readings: DataFrame, name_col: str, out_col: str = "slug") -> DataFrame:
    """Add a romanised slug for ``name_col``.

    A whole name found as a token uses its reading.  Otherwise every character
    with a reading becomes its syllable without tone digits, and each run of
    characters without a reading stays one token as written.  Tokens join
    with ``-``, lower case; spaces become ``-``.  Works on the distinct names
    only.  The readings table is a small dictionary; the joins to it are
    ordinary equi-joins, which AQE broadcasts when its measured size allows.
    """
    distinct = names.select(name_col).distinct().filter(F.col(name_col).isNotNull())
    r = readings.select("token", "latin")
    single = r.filter(F.char_length("token") == 1).select(F.col("token").alias("ch"), "latin")
    whole = r.select(F.col("token").alias(name_col), F.col("latin").alias("_whole"))
    chars = distinct.select(name_col, F.posexplode(F.regexp_extract_all(F.col(name_col), F.lit("(?s)."), 0)).alias("pos", "ch"))
    read = chars.join(single, "ch", "left").select(
        name_col, "pos", "ch", F.lower(F.regexp_replace("latin", "[0-9]", "")).alias("syl")
    )
    grouped = read.groupBy(name_col).agg(F.array_sort(F.collect_list(F.struct("pos", "ch", "syl"))).alias("cs"))
    init = F.struct(F.array().cast("array<string>").alias("t"), F.lit(False).alias("open"))

    def step(acc, x):
        unread = x["syl"].isNull()
        extend = unread & acc["open"]
        toks = F.when(
            extend,
            F.concat(F.slice(acc["t"], 1, F.size(acc["t"]) - 1), F.array(F.concat(F.element_at(acc["t"], -1), x["ch"]))),
        ).otherwise(F.concat(acc["t"], F.array(F.coalesce(x["syl"], x["ch"]))))
        return F.struct(toks.alias("t"), unread.alias("open"))

    tokens = F.aggregate("cs", init, step)["t"]
    slugs = grouped.select(name_col, F.array_join(tokens, "-").alias("_parts")).join(whole, name_col, "left")
    slug = F.lower(F.replace(F.coalesce(F.col("_whole"), F.col("_parts")), F.lit(" "), F.lit("-")))
    return names.join(slugs.select(name_col, slug.alias(out_col)), name_col, "left")


def image_manifest(files: DataFrame, readings: DataFrame, width: int = TARGET_WIDTH,
                   done: DataFrame | None = None) -> DataFrame:
    """Plan each image conversion: destination ``{slug}_{seq}.webp``, width, proportional height.

    Files are numbered before non-images are filtered out; images need a
    width above 0 and a height.  Height is ``floor(width_target * h / w)``;
    upscaling is allowed.  ``done`` (column ``destination``) lists images
    already converted; they are left out (an anti join), so a rerun only
    plans the rest.  Columns: file_id, path, folder, slug, seq,
    destination, target_width, target_height.
    """
    numbered = asset_sequence(files.select("file_id", "path", "folder", "file_name", "width", "height"))
    images = numbered.filter(F.col("width").isNotNull() & F.col("height").isNotNull() & (F.col("width") > 0))
    named = romanize(images.withColumn("safe_folder", tx.safe_name("folder")), readings, "safe_folder")
    planned = named.select(
        "file_id", "path", "folder", "slug", "seq",
        F.concat(F.col("slug"), F.lit("_"), F.col("seq").cast("string"), F.lit(".webp")).alias("destination"),
        F.lit(width).cast("int").alias("target_width"),
        F.floor(F.lit(width) * F.col("height").cast("double") / F.col("width")).cast("int").alias("target_height"),
    )
    if done is not None:
        finished = done.select("destination").distinct()
        planned = planned.join(finished, "destination", "left_anti").select(*planned.columns)
    return planned


def asset_matching(titles: DataFrame, manifest: DataFrame, base_url: str) -> DataFrame:
    """Attach each title's images by exact slug equality, with their public URL.

    ``titles``: url, slug.  Columns: url, file_id, destination, public_url.
    """
    return titles.filter(F.col("slug").isNotNull()).join(manifest, "slug").select(
        "url", "file_id", "destination", F.concat(F.lit(base_url), F.col("destination")).alias("public_url")
    )
