"""Triangle counts and clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.graph.structure import (
    build_simple_links,
    count_neighbours,
    join_endpoints,
)
from triplescape.runtime.scratch import materialize_to_parquet


def count_triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, neighbours, triangles, clustering) for each vertex of the simple undirected graph.

    Each link is oriented towards its higher-degree endpoint, which bounds out-degree by sqrt(2 E) and keeps it
    near zero for hubs. Each triangle is then found exactly once, as a common out-neighbour of a link's endpoints.
    """
    simple_links = materialize_to_parquet(build_simple_links(vertices, edges))
    degrees = materialize_to_parquet(count_neighbours(simple_links))
    oriented_links = materialize_to_parquet(
        join_endpoints(simple_links, degrees).selectExpr(
            "if(source_neighbours <= target_neighbours, src, dst) AS src",
            "if(source_neighbours <= target_neighbours, dst, src) AS dst",
        )
    )
    out_neighbours = materialize_to_parquet(
        oriented_links.groupBy(F.col("src").alias("id")).agg(
            F.collect_list("dst").alias("above")
        )
    )
    triangle_vertices = (
        join_endpoints(oriented_links, out_neighbours)
        .select(
            "src",
            "dst",
            F.explode(F.array_intersect("source_above", "target_above")).alias("apex"),
        )
        .select(F.explode(F.array("src", "dst", "apex")).alias("id"))
    )
    return (
        vertices.select("id")
        .join(degrees, "id", "left")
        .join(
            triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles")),
            "id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "clustering",
            F.expr(
                "if(neighbours < 2, 0, triangles / (neighbours / 2 * (neighbours - 1)))"
            ),
        )
    )
