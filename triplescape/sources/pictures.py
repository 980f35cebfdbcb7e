"""Encode grayscale PNG files on executors and write them to any file system Spark supports."""

from __future__ import annotations

import struct
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.files import Location
from triplescape.runtime.shipping import register_pickle_by_value
from triplescape.sources.dataset_folders import DatasetNames, to_folder_keys

register_pickle_by_value(__name__)

IMAGE_FILE_NAME = "drawing.png"

# Magic bytes at the start of every PNG file.
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def write_png_images(rows: DataFrame, path: str) -> None:
    """Write (dataset, pixel_y, shades) rows to the new folder `path`, as one `dataset=<key>/drawing.png` per dataset."""
    images = rows.select("dataset", "pixel_y", "shades").groupBy("dataset")
    images = to_folder_keys(
        images.applyInArrow(_encode_png_without_trailer, "dataset string, png binary")
    )
    # Spark's text writer emits each image as a single raw "line", with the closing IEND chunk as the line separator.
    writer = images.select("dataset", F.col("png").cast("string")).write.option(
        "encoding", _BYTE_PRESERVING_CHARSET
    )
    writer.partitionBy("dataset").text(
        path,
        compression="none",
        lineSep=_build_png_chunk(b"IEND").decode(_BYTE_PRESERVING_CHARSET),
    )
    root = Location(rows.sparkSession, path)
    for folder in (root / name for name in root.names() if name.startswith("dataset=")):
        (part_file,) = (name for name in folder.names() if name.startswith("part-"))
        (folder / part_file).move_to(folder / IMAGE_FILE_NAME)
    DatasetNames(root).record_written(rows, root)


def _encode_png_without_trailer(rows: pa.Table) -> pa.Table:
    scanlines = rows.sort_by("pixel_y")["shades"].to_pylist()
    # 8-bit grayscale. The zeros select deflate compression, no interlacing and, before each scanline, no filter.
    header = struct.pack(">IIBBBBB", len(scanlines[0]), len(scanlines), 8, 0, 0, 0, 0)
    data = zlib.compress(b"".join(bytes([0, *scanline]) for scanline in scanlines))
    png = (
        _PNG_SIGNATURE
        + _build_png_chunk(b"IHDR", header)
        + _build_png_chunk(b"IDAT", data)
    )
    return pa.table({"dataset": rows["dataset"][:1], "png": [png]})


def _build_png_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
