"""Jobs that publish a finished drawing in serving formats: geometries, images and a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.geometry import SEGMENT_COLUMNS
from triplescape.functions.well_known_binary import binary_linestring
from triplescape.operators.drawing.edges import with_segments
from triplescape.operators.drawing.raster import DEFAULT_RESOLUTION, rasterise_edges
from triplescape.operators.drawing.search import folded, build_search_index
from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.sources.pictures import write_png_images
from triplescape.sources.tables import DRAWN_EDGES, VERTICES, Table
from triplescape.sources.target import Replace, Target

SPATIAL_EDGES = Table(
    "spatial_edges",
    "dataset string, source_id bigint, target_id bigint, source_label string, target_label string,"
    " source_size double, target_size double, edge_label string,"
    " geometry binary, min_x double, min_y double, max_x double, max_y double",
    by_dataset=True,
    split_by="source_id",
)
MALFORMED_EDGES = Table("malformed_edges", DRAWN_EDGES.columns)
SEARCH_INDEX = Table(
    "search_index", f"term string, place int, matches bigint, {VERTICES.columns}"
)


def publish_geometries(drawn_edges: DataFrame, target: Target) -> None:
    """Overwrite the spatial table with each edge's well-known binary (WKB) geometry and bounding box.

    Rows whose position is not a segment between two finite points overwrite the quarantine table in the same commit,
    so the two tables together always cover the full drawing. No shuffle is required.
    """
    parsed_edges = with_segments(drawn_edges)
    spatial_columns = {"geometry": binary_linestring(*SEGMENT_COLUMNS)}
    for axis in "xy":
        spatial_columns |= {
            f"min_{axis}": F.least(f"{axis}1", f"{axis}2"),
            f"max_{axis}": F.greatest(f"{axis}1", f"{axis}2"),
        }
    target.commit(
        Replace(
            SPATIAL_EDGES,
            parsed_edges.filter("well_formed").withColumns(spatial_columns),
        ),
        Replace(MALFORMED_EDGES, parsed_edges.filter("NOT well_formed")),
    )


def render(
    drawn_edges: DataFrame,
    canvases: DataFrame,
    path: str,
    pixels: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Write one PNG per dataset to the new directory `path` and return the pixel rows from `rasterise_edges`."""
    pixel_rows = rasterise_edges(drawn_edges, canvases, pixels)
    write_png_images(pixel_rows, path)
    return pixel_rows


@scratch_scope()
def publish_search_index(vertices: DataFrame, target: Target) -> None:
    """Overwrite the search index, sorted by term so that lookups can skip non-matching row groups."""
    target.commit(
        Replace(
            SEARCH_INDEX,
            materialize_to_parquet(build_search_index(vertices)).orderBy(
                "term", "place"
            ),
        )
    )


def get_suggestions(target: Target, query: str) -> DataFrame:
    """Return autocomplete suggestions for the last, possibly partial, word of `query`, best match first."""
    *_, term = "", *folded(query).split()
    return target.read(SEARCH_INDEX).filter(F.col("term") == term).orderBy("place")
