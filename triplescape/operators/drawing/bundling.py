"""Edge bundling: route long edges between the same two regions along a shared trunk segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.geometry import (
    SEGMENT_COLUMNS,
    cell_index,
    distance,
    linestring,
    swap_endpoints_unless,
)
from triplescape.operators.drawing.edges import with_segments
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

# Edges join and leave their bundle's trunk at this fraction of its length from either end.
_FAN_OUT_FRACTION = 0.2


def bundle_edges(
    drawn_edges: DataFrame, min_length_ratio: float = 0.25, min_lines: int = 3
) -> DataFrame:
    """Add to each published edge row its `bundle`, that bundle's number of distinct `lines`, and a `path`.

    An edge is long if it is at least `min_length_ratio` times its dataset's mean edge length. Long edges form a
    bundle if their endpoints fall into the same two grid cells, in either direction, with cells about a third of
    the edge length wide. This groups them by location, orientation and length without pairwise comparison.
    A bundled path keeps its endpoints and follows the bundle's mean segment in between. Unbundled rows use their
    `position` as their path.
    """
    length = F.when(F.col("well_formed"), distance(*SEGMENT_COLUMNS))
    parsed_edges = materialize_to_parquet(
        with_segments(drawn_edges).withColumn("length", length)
    )
    thresholds = materialize_to_parquet(
        parsed_edges.groupBy("dataset").agg(
            (min_length_ratio * F.avg("length")).alias("bar")
        )
    )
    parsed_edges = _with_corridor(skew_lookup_join(parsed_edges, thresholds, "dataset"))
    is_long = F.coalesce(
        (F.col("length") >= F.col("bar")) & (F.col("length") > 0), F.lit(False)
    )
    trunks = (
        parsed_edges.filter(is_long)
        .select(
            "dataset", "corridor", *swap_endpoints_unless("forward", *SEGMENT_COLUMNS)
        )
        .toDF("dataset", "corridor", *SEGMENT_COLUMNS)
        .distinct()
        .groupBy("dataset", "corridor")
        .agg(
            F.count("*").alias("lines"),
            *(F.avg(name).alias(f"trunk_{name}") for name in SEGMENT_COLUMNS),
        )
        .filter(F.col("lines") >= min_lines)
        .withColumns(
            {"bundle": F.xxhash64("dataset", "corridor"), "is_long": F.lit(True)}
        )
    )
    from_x, from_y, to_x, to_y = swap_endpoints_unless(
        "forward", *(f"trunk_{name}" for name in SEGMENT_COLUMNS)
    )
    waypoint_coords = [
        start + _FAN_OUT_FRACTION * (end - start)
        for start, end in (
            (from_x, to_x),
            (from_y, to_y),
            (to_x, from_x),
            (to_y, from_y),
        )
    ]
    path = F.when(F.isnull("bundle"), F.col("position")).otherwise(
        linestring("x1", "y1", *waypoint_coords, "x2", "y2")
    )
    return skew_lookup_join(
        parsed_edges.withColumn("is_long", is_long),
        trunks,
        ["dataset", "corridor", "is_long"],
        "left",
    ).select(
        *drawn_edges.columns,
        "bundle",
        F.coalesce("lines", F.lit(1)).alias("lines"),
        path.alias("path"),
    )


def _with_corridor(parsed_edges: DataFrame) -> DataFrame:
    """Add the `corridor` grouping key (grid scale and sorted endpoint cells) and the `forward` direction flag."""
    scale = F.round(F.log2(F.col("length") / 3))
    cell_size = F.pow(F.lit(2), scale)
    start_cell, end_cell = (
        F.array(cell_index(x, cell_size), cell_index(y, cell_size))
        for x, y in (SEGMENT_COLUMNS[:2], SEGMENT_COLUMNS[2:])
    )
    low = F.least(start_cell, end_cell)
    high = F.greatest(start_cell, end_cell)
    corridor = F.struct(scale.alias("scale"), low.alias("low"), high.alias("high"))
    return parsed_edges.withColumns(
        {"corridor": corridor, "forward": start_cell <= end_cell}
    )
