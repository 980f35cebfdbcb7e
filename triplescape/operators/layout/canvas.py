"""Canvas parameters and initial vertex positions for layouts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.functions.canvas import canvas_side, ideal_distance
from triplescape.functions.columns import all_finite, uniform
from triplescape.operators.graph.structure import add_reverse_edges, build_simple_links
from triplescape.operators.graph.traversal import propagate_bfs
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

DEFAULT_COEFFICIENT = 0.3

CANVAS_COLUMNS = (
    "graph",
    "vertex_count",
    "widest",
    "usual_widest",
    "width",
    "height",
    "k",
)


def filter_placed(vertices: DataFrame) -> DataFrame:
    """Return the vertices with a finite size and position."""
    return vertices.filter(all_finite("size", "x", "y"))


def with_canvas_columns(
    vertices: DataFrame,
    width: float | None = None,
    height: float | None = None,
    coefficient: float = DEFAULT_COEFFICIENT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the `CANVAS_COLUMNS` needed to compute forces to sized vertices. Each `by` group is a separate graph.

    The columns hold the graph's minimum id and vertex count, its maximum and 99th-percentile node sizes, the canvas
    dimensions, and the ideal distance k. By default, the width is derived from the vertex count and the height
    equals the width. An optional `mass` column gives the number of vertices a row represents; it defaults to 1.
    """
    if any(
        value is not None and not value > 0 for value in (width, height, coefficient)
    ):
        raise ValueError("width, height and coefficient must be positive")
    mass = F.col("mass").cast("double") if "mass" in vertices.columns else F.lit(1.0)
    vertices = vertices.withColumns(
        {"mass": mass, "_group": F.struct(*by) if by else F.lit(0)}
    )
    canvas_params = (
        vertices.groupBy("_group")
        .agg(
            F.min("id").alias("graph"),
            F.count("*").alias("vertex_count"),
            F.max(F.abs("size")).alias("widest"),
            F.percentile_approx(F.abs("size"), 0.99, 1000).alias("usual_widest"),
        )
        .withColumn(
            "width", canvas_side("vertex_count") if width is None else F.lit(width)
        )
        .withColumn("height", F.col("width") if height is None else F.lit(height))
        .withColumn("k", ideal_distance("width", "height", "vertex_count", coefficient))
    )
    if by:
        return skew_lookup_join(
            vertices, materialize_to_parquet(canvas_params), "_group"
        ).drop("_group")
    params_row = canvas_params.first()
    literals = {
        name: F.lit(params_row and params_row[name]).cast(
            canvas_params.schema[name].dataType
        )
        for name in CANVAS_COLUMNS
    }
    return vertices.withColumns(literals).drop("_group")


def force_input_columns() -> list[Column]:
    """Return the vertex and canvas columns needed to compute forces, cast to 64-bit numeric types."""
    names = ("id", "size", "x", "y", "mass", *CANVAS_COLUMNS)
    return [
        F.col(name).cast(
            "bigint" if name in ("id", "graph", "vertex_count") else "double"
        )
        for name in names
    ]


def assign_random_positions(vertices: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex a uniformly random canvas position, determined by the seed and vertex id."""
    return vertices.withColumns(
        {
            "x": uniform(seed, "start x", "id") * F.col("width"),
            "y": uniform(seed, "start y", "id") * F.col("height"),
        }
    )


def jitter_positions(
    points: DataFrame, radius: Column, seed: int, salt: str
) -> DataFrame:
    """Move each point to a random position within `radius` of its current one."""
    distance = radius * F.sqrt(uniform(seed, f"{salt} length", "id"))
    angle = 2 * math.pi * uniform(seed, f"{salt} angle", "id")
    return points.withColumns(
        {
            "x": F.col("x") + distance * F.cos(angle),
            "y": F.col("y") + distance * F.sin(angle),
        }
    )


def place_at_neighbour_mean(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, x, y, wave), filling each non-finite position with the mean of the vertex's placed neighbours.

    Positions propagate breadth-first from the already placed vertices (wave 0). Unreachable vertices get nulls.
    """
    has_position = all_finite("x", "y")
    unplaced = vertices.filter(~has_position).selectExpr("id AS dst")
    edges_to_unplaced = materialize_to_parquet(
        skew_lookup_join(
            add_reverse_edges(edges.select("src", "dst")), unplaced, "dst", "left_semi"
        )
    )
    seeds = vertices.filter(has_position).select("id", "x", "y")
    visited = propagate_bfs(
        build_simple_links(vertices, edges_to_unplaced),
        seeds,
        [F.avg("x").alias("x"), F.avg("y").alias("y")],
    )
    return vertices.select("id").join(visited, "id", "left")
