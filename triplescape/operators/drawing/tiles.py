"""Map tiling and viewport filtering, so that a viewer loads only the data it displays.

At zoom z a square canvas has 2^z tiles along each axis. Points outside the canvas are assigned to the nearest tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import clamp, all_finite
from triplescape.functions.geometry import (
    SEGMENT_COLUMNS,
    segment_intersects,
    segment_within,
    tile_index,
    swap_endpoints_unless,
)
from triplescape.operators.drawing.edges import edge_length, segments
from triplescape.operators.graph.structure import join_endpoints
from triplescape.operators.layout.canvas import filter_placed
from triplescape.operators.numbering import top_n_per_group
from triplescape.runtime.skew import skew_lookup_join


def get_canvas_extents(canvases: DataFrame) -> DataFrame:
    """Return the maximum width, maximum height and number of distinct `canvases` per dataset."""
    return (
        canvases.distinct()
        .groupBy("dataset")
        .agg(
            F.max("width").alias("width"),
            F.max("height").alias("height"),
            F.count("*").alias("canvases"),
        )
    )


def _join_segments_to_canvas(drawn_edges: DataFrame, canvases: DataFrame) -> DataFrame:
    extents = get_canvas_extents(canvases).filter("width > 0 AND height > 0")
    # Intersections are computed from a segment's first endpoint and lose all precision if it is far outside the canvas.
    is_outward = F.expr("abs(x1) + abs(y1) <= abs(x2) + abs(y2)")
    oriented = segments(drawn_edges).withColumns(
        dict(
            zip(
                SEGMENT_COLUMNS,
                swap_endpoints_unless(is_outward, *SEGMENT_COLUMNS),
                strict=True,
            )
        )
    )
    return skew_lookup_join(
        oriented,
        extents.selectExpr("dataset", "double(width)", "double(height)"),
        "dataset",
    )


def filter_edges_in_viewport(
    drawn_edges: DataFrame,
    canvases: DataFrame,
    across: tuple[float, float],
    up: tuple[float, float],
) -> DataFrame:
    """Return the edges that intersect the viewport, with `inside` flagging those fully contained in it.

    `across` and `up` are the viewport's x and y ranges, as fractions of each canvas.
    """
    left, right = (fraction * F.col("width") for fraction in across)
    bottom, top = (fraction * F.col("height") for fraction in up)
    is_inside = segment_within(left, bottom, right, top).alias("inside")
    visible = _join_segments_to_canvas(drawn_edges, canvases).filter(
        segment_intersects(left, bottom, right, top)
    )
    return visible.select("dataset", "source_id", "target_id", "position", is_inside)


def assign_edges_to_tiles(
    drawn_edges: DataFrame, canvases: DataFrame, tiles: int = 16
) -> DataFrame:
    """Explode each edge into one row per tile (tile_x, tile_y) it intersects in a `tiles` by `tiles` grid.

    Only tiles along the segment are tested, column by column, so the cost is proportional to the output size.
    """
    x1, y1, x2, y2, width, height = map(
        F.col, ("x1", "y1", "x2", "y2", "width", "height")
    )
    left, right = ((F.col("tile_x") + offset) * width / tiles for offset in (0, 1))
    bottom, top = ((F.col("tile_y") + offset) * height / tiles for offset in (0, 1))

    def explode_candidate_tiles(a: Column, b: Column, extent: Column) -> Column:
        tile_size = extent / tiles
        low = F.least(a, b) - tile_size / 16
        high = F.greatest(a, b) + tile_size / 16
        return F.explode(
            F.sequence(
                tile_index(low, tile_size, tiles), tile_index(high, tile_size, tiles)
            )
        )

    def interpolate_y(x: Column, y_if_vertical: Column) -> Column:
        return F.when(x1 == x2, y_if_vertical).otherwise(
            y1 + (y2 - y1) * clamp((x - x1) / (x2 - x1), 0.0, 1.0)
        )

    return (
        _join_segments_to_canvas(drawn_edges, canvases)
        .withColumn("tile_x", explode_candidate_tiles(x1, x2, width))
        .withColumn(
            "tile_y",
            explode_candidate_tiles(
                interpolate_y(left, y1), interpolate_y(right, y2), height
            ),
        )
        .filter(segment_intersects(left, bottom, right, top))
        .select(*drawn_edges.columns, "tile_x", "tile_y")
    )


def _tile_index_at_zoom(coordinate: str, canvas_size: float, zoom: int) -> Column:
    return tile_index(coordinate, canvas_size / 2**zoom, 2**zoom)


def _explode_zoom_levels(df: DataFrame, zooms: range, *tile_columns: str) -> DataFrame:
    """Emit one row per zoom level, converting max-zoom tile indexes to those of the enclosing tile at that level."""
    enclosing_tiles = {
        name: F.expr(f"shiftright({name}, {max(zooms)} - zoom)")
        for name in tile_columns
    }
    return df.withColumn("zoom", F.explode(F.lit(list(zooms)))).withColumns(
        enclosing_tiles
    )


def _with_max_zoom_tiles(
    vertices: DataFrame, canvas_size: float, zooms: range
) -> DataFrame:
    return filter_placed(vertices).withColumns(
        {
            f"tile_{axis}": _tile_index_at_zoom(axis, canvas_size, max(zooms))
            for axis in "xy"
        }
    )


def compute_tile_density(
    vertices: DataFrame, canvas_size: float, zooms: range = range(9)
) -> DataFrame:
    """Return the node count, centroid and maximum node size per zoom level and tile."""
    max_zoom_stats = (
        _with_max_zoom_tiles(vertices, canvas_size, zooms)
        .groupBy("tile_x", "tile_y")
        .agg(
            F.count("*").alias("nodes"),
            F.sum("x").alias("x"),
            F.sum("y").alias("y"),
            F.max("size").alias("size"),
        )
    )
    return (
        _explode_zoom_levels(max_zoom_stats, zooms, "tile_x", "tile_y")
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("nodes").alias("nodes"),
            (F.sum("x") / F.sum("nodes")).alias("mean_x"),
            (F.sum("y") / F.sum("nodes")).alias("mean_y"),
            F.max("size").alias("max_size"),
        )
    )


def compute_label_zooms(
    vertices: DataFrame,
    canvas_size: float,
    zooms: range = range(11),
    max_labels: int = 10,
) -> DataFrame:
    """Return the lowest zoom at which each placed vertex is among its tile's `max_labels` largest, or null if none."""
    order_by = [F.desc("size"), "id"]
    tile_columns = ["tile_x", "tile_y"]
    # Prune early: a vertex outside the top N of its max-zoom tile cannot be in the top N of any enclosing tile.
    candidates = top_n_per_group(
        _with_max_zoom_tiles(vertices, canvas_size, zooms),
        max_labels,
        order_by,
        tile_columns,
    ).select("id", "size", *tile_columns)
    labelled = top_n_per_group(
        _explode_zoom_levels(candidates, zooms, *tile_columns),
        max_labels,
        order_by,
        ["zoom", *tile_columns],
    )
    min_zooms = labelled.groupBy("id").agg(F.min("zoom").alias("min_zoom"))
    return filter_placed(vertices).select("id", "name").join(min_zooms, "id", "left")


def compute_tile_flows(
    vertices: DataFrame,
    edges: DataFrame,
    canvas_size: float,
    zooms: range = range(1, 5),
) -> DataFrame:
    """Return the edge count and mean edge length per zoom level and ordered pair of tiles."""
    endpoint_columns = {
        "from_x": "source_x",
        "from_y": "source_y",
        "to_x": "target_x",
        "to_y": "target_y",
    }
    max_zoom_flows = (
        join_endpoints(
            edges.select("src", "dst"), filter_placed(vertices).select("id", "x", "y")
        )
        .groupBy(
            *(
                _tile_index_at_zoom(coordinate, canvas_size, max(zooms)).alias(name)
                for name, coordinate in endpoint_columns.items()
            )
        )
        .agg(F.count("*").alias("edges"), F.sum(edge_length()).alias("length"))
    )
    return (
        _explode_zoom_levels(max_zoom_flows, zooms, *endpoint_columns)
        .groupBy("zoom", *endpoint_columns)
        .agg(
            F.sum("edges").alias("edges"),
            (F.sum("length") / F.sum("edges")).alias("mean_length"),
        )
    )


def count_changes_per_tile(
    changes: DataFrame, vertices: DataFrame, canvas_size: float, zoom: int
) -> DataFrame:
    """Count the `changes` (assumed distinct) that reference a vertex in each tile, with the latest change time."""
    tile = F.struct(
        *(
            _tile_index_at_zoom(axis, canvas_size, zoom).alias(f"tile_{axis}")
            for axis in "xy"
        )
    )
    for endpoint in ("s", "o"):
        vertex_tiles = vertices.filter(all_finite("x", "y")).select(
            F.col("name").alias(endpoint), tile.alias(f"{endpoint}_tile")
        )
        changes = skew_lookup_join(changes, vertex_tiles, endpoint, "left")
    return (
        changes.selectExpr(
            "inline(array_compact(array_distinct(array(s_tile, o_tile))))", "changed_at"
        )
        .groupBy("tile_x", "tile_y")
        .agg(
            F.count("*").alias("changes"), F.max("changed_at").alias("last_changed_at")
        )
    )
