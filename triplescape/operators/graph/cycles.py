"""Strongly connected components (SCCs) and rank sinks, the components that a random walk cannot leave."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import seeded_hash
from triplescape.operators.graph.blocks import Block, edge_blocks, in_blocks
from triplescape.operators.graph.components import apply_merges
from triplescape.operators.graph.structure import (
    among,
    merge_parallel_edges,
    join_endpoints,
)
from triplescape.runtime.parcels import to_numpy_columns, pack_parcels, unpack_parcels
from triplescape.runtime.scratch import LoopState, materialize_to_parquet
from triplescape.runtime.shipping import register_pickle_by_value
from triplescape.runtime.skew import skew_lookup_join

register_pickle_by_value(__name__)

STEPS_PER_CHECK = 4


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, group_id), where `group_id` is the smallest id in the vertex's strongly connected component.

    Two contractions alternate until no edges remain: non-branching paths collapse into single edges, and vertices
    known to share a cycle are merged. Both use pointer jumping, so their iteration count is logarithmic in the path
    or cycle length. Each removed vertex records a predecessor (`before`) and a successor (`after`), and belongs to
    their component if and only if both are in the same one.
    """
    edge_state, removal_history = LoopState(), []
    remaining_edges = edge_state.save(
        _simplify_edges(among(edges.select("src", "dst"), vertices))
    )
    for round_index in count():
        remaining_edges, path_vertices = _contract_paths(remaining_edges)
        remaining_edges = edge_state.save(remaining_edges)
        removal_history.append(path_vertices)
        if remaining_edges.isEmpty():
            break
        remaining_edges, cycle_vertices = _contract_cycles(remaining_edges, round_index)
        remaining_edges = edge_state.save(remaining_edges)
        removal_history.append(cycle_vertices)
    merges = vertices.selectExpr("id", "id AS component").filter("false")
    for removed_vertices in reversed(removal_history):
        same_component = apply_merges(
            removed_vertices, merges, "before", "after"
        ).filter("before = after")
        merges = materialize_to_parquet(
            same_component.selectExpr("id", "before AS component").union(merges)
        )
    assignments = materialize_to_parquet(
        apply_merges(vertices.selectExpr("id", "id AS component"), merges, "component")
    )
    group_ids = materialize_to_parquet(
        assignments.groupBy("component").agg(F.min("id").alias("group_id"))
    )
    return skew_lookup_join(assignments, group_ids, "component").select(
        "id", "group_id"
    )


def find_rank_sinks(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, group_id, group_size, edges_in, edges_out, trapped) per vertex, describing its SCC.

    `trapped` marks rank sinks: components with an internal edge, even a self-loop, but no outgoing edge. Rank that
    flows in can leave only by teleportation. Parallel edges are counted individually.
    """
    components = materialize_to_parquet(strongly_connected_components(vertices, edges))
    component_edges = join_endpoints(
        merge_parallel_edges(edges), components, like=edges
    ).selectExpr("*", "source_group_id = target_group_id AS within")
    cross_weight_sql = "if(within, 0L, weight)"
    flows = component_edges.selectExpr(
        f"stack(2, source_group_id, 0L, {cross_weight_sql}, target_group_id, {cross_weight_sql}, 0L) AS (group_id, entering, leaving)",
        "within",
    )
    totals = components.unionByName(flows, allowMissingColumns=True).groupBy("group_id")
    totals = totals.agg(
        F.expr("count(id) AS group_size"),
        F.expr("coalesce(sum(entering), 0) AS edges_in"),
        F.expr("coalesce(sum(leaving), 0) AS edges_out"),
        F.expr("coalesce(bool_or(within) AND sum(leaving) = 0, false) AS trapped"),
    )
    return skew_lookup_join(
        components, materialize_to_parquet(totals), "group_id"
    ).select("id", *totals.columns)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("src", "dst").filter("src <> dst").distinct()


def _contract_paths(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace each non-branching path with a shortcut edge.

    Returns the edges between branching vertices and (id, before, after) for the removed path vertices. A vertex with
    no incoming or no outgoing edge cannot be on a cycle and is dropped.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, NULL, dst, dst, src, NULL) AS (id, before, after)"
    )
    agg_exprs = [
        "min(before) AS before",
        "min(after) AS after",
        "least(count(before), 2) * count(after) AS ways_through",
    ]
    vertices = materialize_to_parquet(
        endpoints.groupBy("id").agg(*map(F.expr, agg_exprs))
    )
    path_vertices = _find_path_endpoints(vertices.filter("ways_through = 1"))
    return (
        _simplify_edges(
            among(
                edges.union(path_vertices.select("before", "after")),
                vertices.filter("ways_through > 1"),
            )
        ),
        path_vertices,
    )


def _find_path_endpoints(interior_vertices: DataFrame) -> DataFrame:
    """Return (id, before, after) with the path endpoints of each interior vertex (in-degree and out-degree 1).

    Each vertex holds one pointer per direction. A pointer is `open` while it targets another interior vertex, and
    then jumps to that vertex's target. It also tracks the lowest id visited. Seeing that id again indicates an
    isolated cycle, which is labelled with that id.
    """
    pointers = interior_vertices.selectExpr(
        "id", "stack(2, false, before, true, after) AS (forward, end)"
    )
    reverse_pointers = pointers.selectExpr(
        "end AS id", "NOT forward AS forward", "id AS end", "true AS open"
    )
    pointers = pointers.join(reverse_pointers, pointers.columns, "left").fillna(
        {"open": False}
    )
    state = LoopState()
    pointers = state.save(pointers.withColumn("lowest", F.col("id")))
    while not pointers.filter("open").isEmpty():
        next_pointers = pointers.selectExpr(
            "id AS end", "forward", "struct(end, open, lowest) AS next"
        )
        jumped_pointers = (
            pointers.filter("open")
            .join(next_pointers, ["end", "forward"])
            .selectExpr(
                "id",
                "forward",
                "if(lowest = next.lowest, lowest, next.end)",
                "next.open AND lowest <> next.lowest",
                "least(lowest, next.lowest)",
            )
        )
        pointers = state.save(pointers.filter("NOT open").union(jumped_pointers))
    return materialize_to_parquet(
        _pivot_by_direction(pointers, "end", forward="after", backward="before")
    )


def _contract_cycles(edges: DataFrame, round_index: int) -> tuple[DataFrame, DataFrame]:
    """Merge vertices that share a cycle, returning the remaining edges and (id, before, after) for merged vertices.

    Each vertex gets a unique random label, and minimum labels are propagated in both directions. A vertex with equal
    upstream and downstream labels shares a cycle with the vertex that label came from. If propagation converged, an
    edge whose endpoints have different labels is on no cycle and is dropped, splitting the graph for the next round.
    """
    labels, converged = _propagate_min_labels(edges, round_index)
    resolved = labels.filter("upstream = downstream")
    component_ids = materialize_to_parquet(
        resolved.groupBy("upstream").agg(F.min("id").alias("component"))
    )
    merges = materialize_to_parquet(
        skew_lookup_join(resolved, component_ids, "upstream")
        .filter("id <> component")
        .select("id", "component")
    )
    if converged:
        unresolved_edges = join_endpoints(
            edges, labels.filter("upstream <> downstream")
        )
        edges = unresolved_edges.filter(
            "source_upstream = target_upstream AND source_downstream = target_downstream"
        )
    else:
        edges = apply_merges(edges, merges, "src", "dst")
    return _simplify_edges(edges.select("src", "dst")), merges.selectExpr(
        "id", "component AS before", "component AS after"
    )


def _propagate_min_labels(edges: DataFrame, round_index: int) -> tuple[DataFrame, bool]:
    """Return materialized (id, upstream, downstream) labels and whether they converged to the minimum in each direction.

    Only changed labels are sent along the edges. Every few supersteps, pointer jumping replaces each label with the
    current label of the vertex it came from. Where that helps little, as on a chain of bidirectional edges,
    propagation stops before convergence and contraction takes over. Each later round allows more iterations.
    """
    vertex_ids = edges.selectExpr(
        "explode(array(bigint(src), bigint(dst))) AS id"
    ).distinct()
    # The hash is injective on 64-bit ids, so no two vertices get the same initial label.
    initial_label = seeded_hash(round_index, "pivot", "id").alias("n")
    labels = vertex_ids.select(
        "id",
        F.expr("explode(array(true, false)) AS forward"),
        initial_label,
        F.lit(True).alias("changed"),
    )
    propagation_edges = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )
    propagation_edges = propagation_edges.union(labels.select("id", "id", "forward"))
    state = LoopState()
    send_labels = in_blocks(_send_labels)
    build_rows = in_blocks(_build_label_rows)
    with edge_blocks(
        propagation_edges.selectExpr(
            "src", "dst", "forward AS src_tag", "forward AS dst_tag"
        )
    ) as graph:
        for _ in range(graph.edge_count.bit_length() + STEPS_PER_CHECK * round_index):
            messages = graph.dealt(labels.withColumnRenamed("forward", "tag"))
            for _ in range(STEPS_PER_CHECK):
                messages = graph.stage(messages, send_labels)
            label_rows = graph.stage(messages, build_rows, "n bigint, changed boolean")
            updated_labels = state.save(
                label_rows.selectExpr("id", "tag = 1 AS forward", "n", "changed")
            )
            if converged := updated_labels.filter("changed").isEmpty():
                break
            labels = _jump_pointers(updated_labels, initial_label)
    return (
        materialize_to_parquet(
            _pivot_by_direction(
                updated_labels, "n", forward="upstream", backward="downstream"
            )
        ),
        converged,
    )


def _merge_label_messages(
    block: Block, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vertex's minimum label and changed flag, from saved rows or the previous superstep's messages."""
    if "n" in rows.column_names:
        saved_columns = to_numpy_columns(rows)
        order = np.argsort(block.find(saved_columns))
        return saved_columns["n"][order], saved_columns["changed"][order]
    messages = unpack_parcels(rows)
    routes, received_labels = block.inbox.arrived(messages.get("news"))
    min_labels = messages["known"]["n"].copy()
    np.minimum.at(min_labels, block.inbox.ends(routes), received_labels)
    return min_labels, min_labels < messages["known"]["n"]


def _send_labels(block: Block, rows: pa.Table) -> pa.Table:
    min_labels, changed = _merge_label_messages(block, rows)
    active_edges = np.flatnonzero(changed[block.edges["vertex"]])
    sentinel = np.iinfo(np.int64).max
    outgoing_labels = np.full(block.receiver_count, sentinel)
    np.minimum.at(
        outgoing_labels,
        block.edges["receiver"][active_edges],
        min_labels[block.edges["vertex"][active_edges]],
    )
    routes = np.flatnonzero((outgoing_labels < sentinel)[block.outbox.end])
    messages = block.outbox.sent(routes, outgoing_labels[block.outbox.ends(routes)])
    return pack_parcels({"known": {"n": min_labels}, "news": messages}, block.task)


def _build_label_rows(block: Block, parcels: pa.Table) -> pa.Table:
    min_labels, changed = _merge_label_messages(block, parcels)
    return block.rows(n=min_labels, changed=changed)


def _jump_pointers(labels: DataFrame, initial_label: Column) -> DataFrame:
    origin_labels = labels.select(initial_label, "forward", F.col("n").alias("further"))
    joined = skew_lookup_join(labels, origin_labels, ["n", "forward"])
    return joined.selectExpr(
        "id", "forward", "further AS n", "changed OR further < n AS changed"
    )


def _pivot_by_direction(
    rows: DataFrame, value_column: str, forward: str, backward: str
) -> DataFrame:
    return rows.groupBy("id").agg(
        F.expr(f"min({value_column}) FILTER (WHERE NOT forward) AS {backward}"),
        F.expr(f"min({value_column}) FILTER (WHERE forward) AS {forward}"),
    )
