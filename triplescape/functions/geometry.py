"""Column expressions for points, segments, grids and well-known text (WKT)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column, clamp

SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_SEGMENT_WKT_PATTERN = rf"\ALINESTRING\({_NUMBER_PATTERN} {_NUMBER_PATTERN},{_NUMBER_PATTERN} {_NUMBER_PATTERN}\)\z"
_MAX_CELL_INDEX = 2**60


def distance(
    x1: ColumnOrName, y1: ColumnOrName, x2: ColumnOrName, y2: ColumnOrName
) -> Column:
    dx = as_column(x1) - as_column(x2)
    dy = as_column(y1) - as_column(y2)
    return F.sqrt(dx * dx + dy * dy)


def min_separation(size_a: ColumnOrName, size_b: ColumnOrName) -> Column:
    """Return the minimum distance at which two nodes do not overlap."""
    return 2 * (as_column(size_a) + as_column(size_b))


def linestring(*coordinates: ColumnOrName) -> Column:
    """Format coordinates as WKT `LINESTRING(x1 y1,x2 y2,...)`, with enough precision to round-trip exactly."""
    coordinate_strings = [as_column(value).cast("string") for value in coordinates]
    points = [
        F.concat_ws(" ", x, y)
        for x, y in zip(coordinate_strings[::2], coordinate_strings[1::2], strict=True)
    ]
    return F.concat(F.lit("LINESTRING("), F.concat_ws(",", *points), F.lit(")"))


def parse_segment(wkt: ColumnOrName) -> Column:
    """Parse `LINESTRING(x1 y1,x2 y2)` into an array of four doubles, or null for any other text."""
    coordinate_text = F.substring_index(F.substring_index(wkt, "(", -1), ")", 1)
    coordinates = F.split(
        F.replace(coordinate_text, F.lit(","), F.lit(" ")), " "
    ).try_cast("array<double>")
    return F.when(as_column(wkt).rlike(_SEGMENT_WKT_PATTERN), coordinates)


def tile_index(
    coordinate: ColumnOrName, tile_side: Column | float, tiles_per_axis: Column | int
) -> Column:
    """Return the index of the tile containing the coordinate, clamped to the nearest tile if it is off the canvas."""
    return clamp(
        F.floor(as_column(coordinate) / tile_side), 0, tiles_per_axis - 1
    ).cast("int")


def cell_index(coordinate: ColumnOrName, cell_side: Column | float) -> Column:
    """Return the coordinate's cell index in an unbounded grid, clamped so that adding offsets does not overflow."""
    return clamp(
        F.floor(as_column(coordinate) / cell_side), -_MAX_CELL_INDEX, _MAX_CELL_INDEX
    )


def swap_endpoints_unless(
    condition: ColumnOrName, x1: str, y1: str, x2: str, y2: str
) -> list[Column]:
    """Return the coordinates of both endpoints, swapping the endpoints in rows that do not meet the condition."""
    swaps = ((x1, x2), (y1, y2), (x2, x1), (y2, y1))
    return [
        F.when(as_column(condition), F.col(original)).otherwise(F.col(swapped))
        for original, swapped in swaps
    ]


def segment_within(left: Column, bottom: Column, right: Column, top: Column) -> Column:
    """Return whether both endpoints in `SEGMENT_COLUMNS` lie within the bounding box, boundary included."""
    return (
        (F.least("x1", "x2") >= left)
        & (F.greatest("x1", "x2") <= right)
        & (F.least("y1", "y2") >= bottom)
        & (F.greatest("y1", "y2") <= top)
    )


def segment_intersects(
    left: Column, bottom: Column, right: Column, top: Column
) -> Column:
    """Return whether the segment in `SEGMENT_COLUMNS` intersects the bounding box, boundary included.

    They intersect unless they are separated along an axis or all four corners lie on one side of the segment's line.
    """
    x1, y1, x2, y2 = map(F.col, SEGMENT_COLUMNS)
    y_cross_terms = [(x2 - x1) * (y - y1) for y in (bottom, top)]
    x_cross_terms = [(y2 - y1) * (x - x1) for x in (left, right)]
    return (
        (F.least(x1, x2) <= right)
        & (F.greatest(x1, x2) >= left)
        & (F.least(y1, y2) <= top)
        & (F.greatest(y1, y2) >= bottom)
        & (F.least(*y_cross_terms) <= F.greatest(*x_cross_terms))
        & (F.greatest(*y_cross_terms) >= F.least(*x_cross_terms))
    )
