"""Breadth-first search (BFS) and value propagation over a graph."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.operators.graph.adjacency import adjacency
from triplescape.operators.graph.structure import (
    among,
    add_reverse_edges,
    build_simple_links,
)
from triplescape.runtime.scratch import checkpoint_dataframe

WAVES_PER_MERGE = 32


def propagate_bfs(
    simple_links: DataFrame, seeds: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Propagate values from `seeds` (id, values), returning one row per visited vertex with its BFS level as `wave`.

    Each vertex derives its values from its neighbours in the previous level: `agg_exprs` aggregates their values
    and their id, `src`. Only the frontier is shuffled. Because links are undirected, it is enough to exclude the
    current and previous frontiers to avoid revisiting a vertex.
    """
    with adjacency(add_reverse_edges(simple_links)) as graph:
        frontier = previous_frontier = checkpoint_dataframe(
            seeds.repartition(graph.partitions, "id")
        )
        visited = frontier.withColumn("wave", F.lit(0))
        for level in count(1):
            candidates = (
                graph.send(frontier).groupBy(F.col("dst").alias("id")).agg(*agg_exprs)
            )
            for seen in (frontier, previous_frontier):
                candidates = candidates.join(
                    seen.hint("shuffle_hash"), "id", "left_anti"
                )
            previous_frontier, frontier = frontier, checkpoint_dataframe(candidates)
            if frontier.isEmpty():
                break
            visited = visited.unionByName(frontier.withColumn("wave", F.lit(level)))
            if level % WAVES_PER_MERGE == 0:
                visited = checkpoint_dataframe(
                    visited.repartition(graph.partitions, "id")
                )
        return checkpoint_dataframe(visited.repartition(graph.partitions, "id"))


def find_max_out_degree_vertex(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `id` with the highest out-degree, breaking ties by smallest id. Empty if there are no vertices."""
    out_degrees = (
        among(edges, vertices)
        .groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("sent"))
    )
    return (
        vertices.join(out_degrees, "id", "left")
        .orderBy(F.desc_nulls_last("sent"), "id")
        .limit(1)
        .select("id")
    )


def shortest_paths(
    vertices: DataFrame, edges: DataFrame, focus: DataFrame
) -> DataFrame:
    """Return (id, hops, parent): the distance to the nearest `focus` vertex and the next hop with the smallest id."""
    seeds = focus.select("id", F.lit(None).cast("bigint").alias("parent"))
    visited = propagate_bfs(
        build_simple_links(vertices, edges),
        checkpoint_dataframe(seeds),
        [F.min("src").alias("parent")],
    )
    return (
        vertices.select("id")
        .join(visited, "id", "left")
        .select("id", F.col("wave").alias("hops"), "parent")
    )
