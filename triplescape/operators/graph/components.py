"""Connected components by graph contraction, in a number of iterations logarithmic in the graph size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.graph.structure import build_simple_links, to_undirected
from triplescape.runtime.scratch import LoopState, materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, component, component_size), labelling each component by its smallest id. Direction is ignored."""
    assignments = vertices.select("id").join(
        contract_components(build_simple_links(vertices, edges)), "id", "left"
    )
    assignments = materialize_to_parquet(
        assignments.withColumn("component", F.coalesce("component", "id"))
    )
    component_sizes = assignments.groupBy("component").agg(
        F.count("*").alias("component_size")
    )
    return skew_lookup_join(assignments, component_sizes, "component").select(
        "id", "component", "component_size"
    )


def contract_components(simple_links: DataFrame) -> DataFrame:
    """Return materialized (id, component) rows for the endpoints of distinct links (src < dst).

    The smallest vertex of each component is omitted. In each iteration, every vertex with a smaller neighbour merges
    into its smallest neighbour, and the process repeats on the contracted graph. A vertex that takes part in no merge
    has a smaller neighbour in the next iteration.
    """
    edge_state, merge_history = LoopState(), []
    remaining_edges = edge_state.save(simple_links)
    while not remaining_edges.isEmpty():
        merge_history.append(
            _compress_paths(
                remaining_edges.groupBy(F.col("dst").alias("id")).agg(
                    F.min("src").alias("component")
                )
            )
        )
        remaining_edges = edge_state.save(
            to_undirected(
                apply_merges(remaining_edges, merge_history[-1], "src", "dst")
            ).distinct()
        )
    assignments = (
        merge_history.pop()
        if merge_history
        else remaining_edges.toDF("id", "component")
    )
    for merges in reversed(merge_history):
        assignments = materialize_to_parquet(
            apply_merges(merges, assignments, "component").unionByName(assignments)
        )
    return assignments


def apply_merges(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace each id in `columns` with the id it was merged into, if any."""
    remapped = df
    for column in columns:
        id_mapping = merges.select(
            F.col("id").alias(column), F.col("component").alias("into")
        )
        remapped = skew_lookup_join(remapped, id_mapping, column, "left", like=df)
        remapped = remapped.withColumn(column, F.coalesce("into", column)).drop("into")
    return remapped


def _compress_paths(merges: DataFrame) -> DataFrame:
    """Map each vertex to the root of its merge chain by pointer jumping, which halves the chains in each iteration."""
    state = LoopState()
    merges = state.save(merges.withColumn("before", F.col("id")))
    while not merges.filter("component <> before").isEmpty():
        merges = state.save(
            apply_merges(
                merges.withColumn("before", F.col("component")), merges, "component"
            )
        )
    return merges.select("id", "component")
