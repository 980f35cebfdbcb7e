"""Job that splits published drawings into map tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.drawing.tiles import assign_edges_to_tiles
from triplescape.sources.tables import DRAWN_EDGES, Table
from triplescape.sources.target import Replace, Target

EDGE_TILES = Table(
    "edge_tiles", f"{DRAWN_EDGES.columns}, tile_x int, tile_y int", by_dataset=True
)


def write_edge_tiles(
    drawn_edges: DataFrame,
    canvases: DataFrame,
    target: Target,
    tiles_per_axis: int = 16,
) -> None:
    """Write one row per edge and tile that it intersects.

    Rows are clustered by tile, so a filter on (dataset, tile_x, tile_y) reads little more than that tile. The
    input partition ID breaks ties, so a skewed tile around a hub can span many tasks and files.
    """
    tile_columns = ["dataset", "tile_x", "tile_y"]
    tiled_edges = assign_edges_to_tiles(
        drawn_edges.withColumn("origin", F.spark_partition_id()),
        canvases,
        tiles_per_axis,
    )
    target.commit(
        Replace(EDGE_TILES, tiled_edges.orderBy(*tile_columns, "origin", "source_id"))
    )
