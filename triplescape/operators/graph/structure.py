"""Basic edge transformations and degree counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.skew import skew_lookup_join


def among(edges: DataFrame, vertices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter to edges with both endpoints in `vertices`, using the `by` columns as additional join keys."""
    filtered_edges = edges
    for endpoint in ("src", "dst"):
        filtered_edges = skew_lookup_join(
            filtered_edges,
            vertices.select(F.col("id").alias(endpoint), *by),
            [endpoint, *by],
            "left_semi",
            like=edges,
        )
    return filtered_edges.select(*edges.columns)


def join_endpoints(
    edges: DataFrame, vertices: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inner join edges to `vertices` on both endpoints, adding the vertex columns as `source_*` and `target_*`.

    If `edges` is expensive to compute, pass a cheaper DataFrame with the same hot keys as `like` for skew detection.
    """
    joined = edges
    value_columns = [name for name in vertices.columns if name != "id"]
    for endpoint, prefix in (("src", "source"), ("dst", "target")):
        prefixed_vertices = vertices.select("id", *value_columns).toDF(
            endpoint, *(f"{prefix}_{name}" for name in value_columns)
        )
        joined = skew_lookup_join(
            joined, prefixed_vertices, endpoint, like=edges if like is None else like
        )
    return joined


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return one row per (src, dst), with the number of parallel edges as `weight`."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that src < dst."""
    return edges.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )


def build_simple_links(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Build the simple undirected graph on `vertices`: one row, with src < dst, per pair of adjacent vertices."""
    return among(to_undirected(edges), vertices).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    value_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *value_columns,
    )


def count_neighbours(simple_links: DataFrame) -> DataFrame:
    """Return (id, neighbours) with the neighbour count of each vertex in a simple graph."""
    endpoints = simple_links.select(F.explode(F.array("src", "dst")).alias("id"))
    return endpoints.groupBy("id").agg(F.count("*").alias("neighbours"))


def compute_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each vertex's out-degree, in-degree, self-loop count and distinct neighbour count."""
    endpoint_counts = (
        among(edges, vertices)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.expr("count_if(src <= dst) AS up"), F.expr("count_if(src > dst) AS down")
        )
        .selectExpr(
            "low = high AS is_loop",
            "stack(2, low, up, down, high, down, up) AS (id, sent, received)",
        )
    )
    degrees = endpoint_counts.groupBy("id").agg(
        F.sum("sent").alias("out_degree"),
        F.sum("received").alias("in_degree"),
        F.expr("sum(if(is_loop, sent, 0))").alias("loops"),
        F.expr("count_if(NOT is_loop)").alias("neighbours"),
    )
    return vertices.select("id").join(degrees, "id", "left").fillna(0)
