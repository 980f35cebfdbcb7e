"""K-core decomposition by iterated h-indexes (Montresor, De Pellegrini and Miorandi, 2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.graph.adjacency import Adjacency, adjacency
from triplescape.operators.graph.structure import add_reverse_edges, build_simple_links
from triplescape.runtime.scratch import LoopState, checkpoint_dataframe

# A checkpoint inherits its plan's size estimate, a product whose digit count quadruples with every iteration and would
# soon exhaust driver memory. Periodically writing to a table resets the estimate to the actual size.
_CHECKPOINT_INTERVAL = 3


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, neighbours, core) for each vertex of the simple undirected graph.

    Estimates start at the degree and never increase, so they are exact once none changes. All core levels converge
    concurrently, whereas peeling would process them sequentially. An iteration recomputes only the vertices where a
    neighbour's estimate dropped below their own, so slow convergence of a few does not reprocess the whole graph.
    """
    with adjacency(add_reverse_edges(build_simple_links(vertices, edges))) as graph:
        degrees = graph.edges.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("neighbours")
        )
        cores = checkpoint_dataframe(
            degrees.selectExpr(
                "*", "neighbours AS core", f"{graph.edge_count}L AS before"
            )
        )
        state, iteration = LoopState(), 0
        while not cores.filter("core < before").isEmpty():
            h_indexes = _h_indexes(_get_active_neighbour_estimates(graph, cores))
            updated = cores.join(h_indexes.hint("shuffle_hash"), "id", "left")
            updated = updated.selectExpr(
                "id", "neighbours", "least(core, h) AS core", "core AS before"
            )
            if (iteration := iteration + 1) % _CHECKPOINT_INTERVAL == 0:
                updated = state.save(updated).repartition(graph.partitions, "id")
            cores = checkpoint_dataframe(updated)
    vertex_cores = vertices.select("id").join(cores, "id", "left").fillna(0)
    return vertex_cores.select("id", "neighbours", F.col("core").cast("int"))


def _get_active_neighbour_estimates(graph: Adjacency, cores: DataFrame) -> DataFrame:
    """Return all neighbour estimates as (src, core) for vertices where one may have just dropped below their own."""
    decreases = graph.send(cores.filter("core < before")).groupBy(
        F.col("dst").alias("id")
    )
    decreases = decreases.agg(
        F.min("core").alias("lowest"), F.max("before").alias("highest")
    )
    active_vertices = cores.join(decreases.hint("shuffle_hash"), "id").filter(
        "lowest < core AND core <= highest"
    )
    return graph.deliver(
        graph.send(active_vertices.select("id")), cores.select("id", "core")
    ).select("src", "core")


def _h_indexes(heard: DataFrame) -> DataFrame:
    """Compute each vertex's h-index: the largest `h` such that h neighbours have an estimate of at least h.

    Neighbours are pre-aggregated by estimate, so even a hub's window partition holds only the distinct estimates.
    """
    return (
        heard.groupBy("src", "core")
        .count()
        .selectExpr(
            "src AS id",
            "least(core, sum(count) OVER (PARTITION BY src ORDER BY core DESC)) AS h",
        )
        .groupBy("id")
        .agg(F.expr("max(h) AS h"))
    )
