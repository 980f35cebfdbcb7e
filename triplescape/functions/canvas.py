"""Formulas that derive canvas size, node size and layout parameters from graph statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column


def canvas_side(vertex_count: ColumnOrName) -> Column:
    """Return the canvas side length: 2000 units per 1000 vertices (rounded up), plus 2000."""
    return (F.ceil(as_column(vertex_count) / 1000) + 1) * 2000


def default_iterations(vertex_count: ColumnOrName) -> Column:
    """Return the iteration count for a full layout, floor(500 ln V), or 0 for fewer than two vertices."""
    return F.floor(500 * F.ln(F.greatest(vertex_count, F.lit(1)))).cast("int")


def ideal_distance(
    width: ColumnOrName,
    height: ColumnOrName,
    vertex_count: ColumnOrName,
    coefficient: float,
) -> Column:
    """Return the distance at which attraction and repulsion of adjacent vertices balance, or null for an empty graph."""
    area = as_column(width).cast("double") * as_column(height)
    return coefficient * F.sqrt(F.try_divide(area, vertex_count))


def node_size(rank: ColumnOrName) -> Column:
    """Return the node size, 10 ln(e + 1000 * rank). It is just over 10 for most vertices and always below 70."""
    return 10 * F.ln(math.e + 1000 * as_column(rank))


def rank_from_node_size(size: ColumnOrName) -> Column:
    """Invert `node_size`, returning null if the resulting rank is outside (0, 1]."""
    rank = (F.exp(as_column(size) / 10) - math.e) / 1000
    return F.when((rank > 0) & (rank <= 1), rank)
