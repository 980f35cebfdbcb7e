"""Vertex embeddings computed by smoothing random vectors over the graph (based on Chen et al., 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import uniform
from triplescape.operators.graph.adjacency import adjacency
from triplescape.operators.graph.structure import (
    add_reverse_edges,
    build_simple_links,
    count_neighbours,
)
from triplescape.runtime.scratch import checkpoint_dataframe, materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

# Self-loop weight factor. Without it, vectors would oscillate on bipartite graphs such as stars and trees.
_INERTIA = 0.25


def embed_vertices(
    vertices: DataFrame,
    edges: DataFrame,
    dimensions: int = 16,
    steps: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return (id, embedding) with a unit vector per non-isolated vertex. Nearby vertices get similar vectors.

    Each step updates a vertex with the weighted sum of its neighbours' vectors. Neighbours are weighted by
    1 / sqrt(degree) so that hubs do not collapse all embeddings to a single point.
    """
    simple_links = materialize_to_parquet(build_simple_links(vertices, edges))
    degrees = materialize_to_parquet(count_neighbours(simple_links))
    weighted_edges = skew_lookup_join(
        add_reverse_edges(simple_links),
        degrees.selectExpr("id AS src", "1 / sqrt(neighbours) AS weight"),
        "src",
    )
    self_loops = degrees.selectExpr(
        "id AS src", "id AS dst", f"{_INERTIA} * sqrt(neighbours) AS weight"
    )
    axes = [f"axis_{i}" for i in range(dimensions)]
    sum_exprs = [F.expr(f"sum(weight * {axis}) AS {axis}") for axis in axes]
    norm_expr = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)}) AS length"
    normalize_exprs = [
        f"if(length > 0, {axis} / length, sqrt(1 / {dimensions})) AS {axis}"
        for axis in axes
    ]
    with adjacency(
        weighted_edges.unionByName(self_loops),
        other_rows=degrees.count() * dimensions // 4,
    ) as graph:
        vectors = degrees.select(
            "id", *((uniform(seed, axis, "id") - 0.5).alias(axis) for axis in axes)
        )
        for _ in range(max(steps, 1)):
            summed = (
                graph.send(vectors).groupBy(F.col("dst").alias("id")).agg(*sum_exprs)
            )
            vectors = summed.selectExpr("*", norm_expr).selectExpr(
                "id", *normalize_exprs
            )
        return checkpoint_dataframe(
            vectors.select("id", F.array(*axes).alias("embedding"))
        )
