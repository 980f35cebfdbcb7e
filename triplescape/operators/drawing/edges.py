"""Build a drawing's edge rows from placed vertices, and parse published edge rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column, all_finite
from triplescape.functions.geometry import (
    SEGMENT_COLUMNS,
    distance,
    linestring,
    parse_segment,
)
from triplescape.operators.graph.structure import merge_parallel_edges, join_endpoints
from triplescape.operators.layout.canvas import filter_placed
from triplescape.operators.numbering import top_n_per_group
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

_ENDPOINT_COLUMNS = ("source_x", "source_y", "target_x", "target_y")


def edge_length() -> Column:
    """Return an edge's length, computed from the endpoint coordinates added by `join_endpoints`."""
    return distance(*_ENDPOINT_COLUMNS)


def build_edge_rows(
    vertices: DataFrame, edges: DataFrame, display_id: ColumnOrName = "id"
) -> DataFrame:
    """Build the rows a viewer renders: one per edge between placed `vertices` (dataset, id, name, size, x, y)."""
    endpoints = filter_placed(vertices).select(
        "id", as_column(display_id).alias("shown"), "dataset", "name", "size", "x", "y"
    )
    return join_endpoints(edges.select("src", "dst"), endpoints).select(
        F.col("target_dataset").alias("dataset"),
        F.col("source_shown").alias("source_id"),
        F.col("target_shown").alias("target_id"),
        F.col("source_name").alias("source_label"),
        F.col("target_name").alias("target_label"),
        "source_size",
        "target_size",
        F.lit("").alias("edge_label"),
        linestring(*_ENDPOINT_COLUMNS).alias("position"),
    )


def build_labelled_lines(
    vertices: DataFrame, edges: DataFrame, predicates: DataFrame
) -> DataFrame:
    """Build one line per (src, dst), weighted by edge count and labelled with its most frequent known predicate."""
    predicate_names = predicates.select(F.col("id").alias("pred"), "name")
    most_frequent_name = F.min(
        F.when(F.col("name").isNotNull(), F.struct(-F.col("count"), "name"))
    )["name"]
    weighted_edges = (
        skew_lookup_join(
            edges.groupBy("src", "dst", "pred").count(), predicate_names, "pred", "left"
        )
        .groupBy("src", "dst")
        .agg(
            F.sum("count").alias("weight"),
            F.coalesce(most_frequent_name, F.lit("")).alias("edge_label"),
        )
    )
    return join_endpoints(
        weighted_edges, filter_placed(vertices).select("id", "x", "y"), like=edges
    ).select(
        "src",
        "dst",
        "weight",
        "edge_label",
        edge_length().alias("length"),
        linestring(*_ENDPOINT_COLUMNS).alias("position"),
    )


def build_overview(
    vertices: DataFrame, edges: DataFrame, top_n: int = 200
) -> DataFrame:
    """Return the weighted edges among the `top_n` largest vertices, plus a zero-weight row for each isolated one."""
    top_vertices = materialize_to_parquet(
        vertices.filter(all_finite("size"))
        .orderBy(F.desc("size"), "id")
        .limit(top_n)
        .select("id", "name")
    )
    subgraph_edges = join_endpoints(
        edges.filter("src <> dst"), top_vertices.select("id")
    )
    weighted_edges = materialize_to_parquet(
        join_endpoints(merge_parallel_edges(subgraph_edges), top_vertices).select(
            "src", "dst", "source_name", "target_name", "weight"
        )
    )
    isolated_vertices = top_vertices.join(
        weighted_edges.select(F.explode(F.array("src", "dst")).alias("id")),
        "id",
        "left_anti",
    )
    return weighted_edges.union(
        isolated_vertices.selectExpr("id", "NULL", "name", "NULL", "0L")
    )


def with_segments(drawn_edges: DataFrame) -> DataFrame:
    """Parse each published edge row's `position` into `SEGMENT_COLUMNS` and add a `well_formed` flag."""
    # A generator stops the optimizer from inlining the parse into every expression that uses a coordinate.
    parsed_edges = drawn_edges.withColumn(
        "_numbers", F.explode(F.array(parse_segment("position")))
    )
    # Adding zero normalises -0.0 to 0.0, so that equal points have equal hashes.
    coordinates = {
        name: F.get("_numbers", index) + 0.0
        for index, name in enumerate(SEGMENT_COLUMNS)
    }
    return (
        parsed_edges.withColumns(coordinates)
        .withColumn("well_formed", all_finite(*SEGMENT_COLUMNS))
        .drop("_numbers")
    )


def segments(drawn_edges: DataFrame) -> DataFrame:
    """Return the published edge rows whose position is a line between two finite points, with `SEGMENT_COLUMNS`."""
    return with_segments(drawn_edges).filter("well_formed").drop("well_formed")


def explode_endpoints(parsed_edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each parsed edge row into two endpoint rows (dataset, id, label, size, x, y)."""
    source = "source_id, source_label, source_size, x1, y1"
    target = "target_id, target_label, target_size, x2, y2"
    return parsed_edges.selectExpr(
        "dataset",
        f"stack(2, {source}, {target}) AS (id, label, size, x, y)",
        *extra_columns,
    )


def build_node_list(drawn_edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints of published edges, each with its `degree`."""
    endpoints = explode_endpoints(segments(drawn_edges))
    return endpoints.groupBy(*endpoints.columns).agg(F.count("*").alias("degree"))


def extract_published_vertices(drawn_edges: DataFrame) -> DataFrame:
    """Extract the vertices (id, name, size, x, y) of one dataset's drawing.

    Conflicting rows from reruns are deduplicated by name and then by id, keeping the highest-degree endpoint.
    """
    nodes = build_node_list(drawn_edges).withColumnRenamed("label", "name")
    columns = ["id", "name", "size", "x", "y"]
    for dedup_key in ("name", "id"):
        nodes = top_n_per_group(
            nodes, 1, order=[F.desc("degree"), *columns], within=[dedup_key]
        )
    return nodes.select(*columns)
