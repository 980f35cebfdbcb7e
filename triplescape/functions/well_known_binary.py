"""Encode linestrings as well-known binary (WKB) for spatial databases and GIS tools."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column
from triplescape.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# WKB header codes for byte order and geometry type.
_LITTLE_ENDIAN = 1
_LINESTRING = 2


def binary_linestring(*coordinates: ColumnOrName) -> Column:
    """Encode x1, y1, x2, y2, ... as a WKB linestring. Uses an Arrow UDF because Spark cannot get a double's raw bytes."""
    return F.arrow_udf(_encode_wkb, "binary")(
        *(as_column(value).cast("double") for value in coordinates)
    )


def _encode_wkb(*coordinates: pa.Array) -> pa.Array:
    header = np.frombuffer(
        struct.pack("<BII", _LITTLE_ENDIAN, _LINESTRING, len(coordinates) // 2),
        np.uint8,
    )
    point_bytes = np.column_stack(coordinates).astype("<f8", order="C").view(np.uint8)
    wkb_rows = np.hstack([np.tile(header, (len(point_bytes), 1)), point_bytes])
    return pa.Array.from_buffers(
        pa.binary(wkb_rows.shape[1]), len(wkb_rows), [None, pa.py_buffer(wkb_rows)]
    ).cast(pa.binary())
