"""Asset files read from a folder tree, with sizes from image headers."""

from __future__ import annotations

import os
import struct
import zlib

from pagemill.operators import media as md
from pagemill.sources.files import asset_files, image_size


def png(w: int, h: int) -> bytes:
    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    chunk = b"IHDR" + ihdr
    return b"\x89PNG\r\n\x1a\n" + struct.pack(">I", len(ihdr)) + chunk + struct.pack(">I", zlib.crc32(chunk))


def jpeg(w: int, h: int) -> bytes:
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00" + b"\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    sof = b"\xff\xc0" + struct.pack(">HBHHB", 11, 8, h, w, 1) + b"\x01\x11\x00"
    return b"\xff\xd8" + app0 + sof + b"\xff\xd9"


def test_image_size_headers():
    assert image_size(png(640, 480)) == (640, 480)
    assert image_size(jpeg(1000, 103)) == (1000, 103)
    assert image_size(b"GIF89a" + struct.pack("<HH", 7, 9) + b"\x00" * 20) == (7, 9)
    assert image_size(b"not an image at all, just text") is None
    assert image_size(None) is None


def test_asset_files_from_a_folder_tree(spark, scratch):
    root = os.path.join(scratch, "raw")
    for folder, name, data in [("琅琊榜", "a.PNG", png(200, 100)), ("琅琊榜", "b.jpg", jpeg(50, 40)),
                               ("其他", "notes.txt", b"made-up text file for the test"),
                               ("其他", "broken.png", b"\x89PNG\r\n\x1a\n" + b"\x00" * 3)]:
        os.makedirs(os.path.join(root, folder), exist_ok=True)
        with open(os.path.join(root, folder, name), "wb") as f:
            f.write(data)
    files = asset_files(spark, root)
    got = {(r.folder, r.file_name): (r.width, r.height) for r in files.collect()}
    assert got == {("琅琊榜", "a.PNG"): (200, 100), ("琅琊榜", "b.jpg"): (50, 40),
                   ("其他", "notes.txt"): (None, None), ("其他", "broken.png"): (None, None)}
    scan = {r.file_name: r.is_image for r in md.asset_scan(files).collect()}
    assert scan == {"a.PNG": True, "b.jpg": True, "notes.txt": False, "broken.png": False}
