"""Incremental layout: add new vertices to an existing drawing without moving the placed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import uniform
from triplescape.operators.graph.components import connected_components
from triplescape.operators.layout.canvas import (
    place_at_neighbour_mean,
    jitter_positions,
    with_canvas_columns,
)
from triplescape.operators.layout.force_directed import LayoutSettings, lay_out
from triplescape.runtime.scratch import materialize_to_parquet

# New vertices start near their final positions, so the initial step can be a small fraction of the canvas.
_SETTLING_RATE = 200

SETTLING_ITERATIONS = 4


def place_new_vertices(
    vertices: DataFrame,
    edges: DataFrame,
    side: float,
    iterations: int = SETTLING_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Assign a position to every sized vertex. Those with a finite position keep it and are marked `pinned`.

    A new vertex starts near its neighbours. If its connected component has no placed vertex, the whole component
    starts at a random position. The layout then runs for `iterations` steps to refine the new positions.
    """
    initial_positions = materialize_to_parquet(place_at_neighbour_mean(vertices, edges))
    unplaced_components = connected_components(
        initial_positions.filter("wave IS NULL"), edges
    )
    position_exprs = {
        axis: F.coalesce(axis, side * uniform(seed, f"island {axis}", "component"))
        for axis in "xy"
    }
    initial_positions = (
        initial_positions.join(unplaced_components, "id", "left")
        .withColumns(position_exprs)
        .selectExpr("id", "x", "y", "wave <=> 0 AS pinned")
    )
    points = with_canvas_columns(
        materialize_to_parquet(vertices.drop("x", "y").join(initial_positions, "id")),
        side,
    )
    points = jitter_positions(points, F.expr("if(pinned, 0, k)"), seed, "newcomer")
    layout = lay_out(
        points,
        edges,
        LayoutSettings(max(iterations, 1), rate=_SETTLING_RATE, seed=seed),
    )
    return layout.select(*vertices.columns, "pinned")
