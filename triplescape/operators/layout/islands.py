"""Pack small components (islands), which repulsion pushes to the canvas border, around the giant component."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import clamp, seeded_hash, uniform
from triplescape.functions.geometry import min_separation
from triplescape.operators.drawing.proximity import within_radius
from triplescape.operators.graph.components import connected_components
from triplescape.operators.layout.canvas import filter_placed
from triplescape.operators.layout.overlap_removal import CanvasTooFullError
from triplescape.operators.numbering import with_row_index
from triplescape.runtime.scratch import LoopState, materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

_NODE_COLUMNS = ("id", "component", "size", "x", "y")
_FEWEST_TRIALS, _MOST_TRIALS = 4, 1024


def pack_islands(
    vertices: DataFrame,
    edges: DataFrame,
    side: float,
    reach: float = 1000.0,
    margin: float = 100.0,
    seed: int = 0,
) -> DataFrame:
    """Translate each island towards the fixed giant component and return (id, component, in_giant, size, x, y).

    Only placed vertices are returned. Each island samples positions within `reach` of a vertex of the giant
    component and at least `margin` inside the canvas, and takes one that overlaps no other component. Remaining
    islands retry with more samples, and `reach` doubles whenever an attempt places none. Nothing moves if the
    giant component has no placed vertices. Raises `CanvasTooFullError` if an island fits nowhere on the canvas.
    """
    components = materialize_to_parquet(connected_components(vertices, edges))
    largest = components.orderBy(F.desc("component_size"), "component").first()
    in_giant = F.col("component") == F.lit(largest and largest.component)
    nodes = materialize_to_parquet(
        filter_placed(vertices).join(components, "id").select(*_NODE_COLUMNS)
    )
    packed = nodes.filter(in_giant)
    pending = nodes.filter(~in_giant)
    anchors = with_row_index(packed, ["id"], name="anchor").selectExpr(
        "anchor", "x AS anchor_x", "y AS anchor_y"
    )
    anchor_count = anchors.count()
    pending_count = pending.count()
    trial_budget = _FEWEST_TRIALS * pending_count + _MOST_TRIALS
    state = LoopState()
    for attempt in count():
        if not pending_count or not anchor_count:
            break
        num_trials = min(trial_budget // pending_count, _MOST_TRIALS)
        candidates = _sample_candidate_positions(
            pending, anchors, anchor_count, num_trials, reach, seed + attempt
        )
        newly_packed = materialize_to_parquet(
            _place_islands(
                pending,
                materialize_to_parquet(
                    _compute_offsets(candidates, side, reach, margin)
                ),
                packed,
            )
        )
        packed = packed.unionByName(newly_packed)
        pending = state.save(pending.join(newly_packed, "id", "left_anti"))
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count == previous_count:
            if reach > 2 * side:
                raise CanvasTooFullError(
                    f"there is no room for the islands of {pending_count} vertices"
                )
            reach *= 2
    return packed.unionByName(pending).select(
        "id", "component", in_giant.alias("in_giant"), "size", "x", "y"
    )


def _sample_candidate_positions(
    islands: DataFrame,
    anchors: DataFrame,
    anchor_count: int,
    num_trials: int,
    reach: float,
    seed: int,
) -> DataFrame:
    """Sample one candidate position per island and `trial`.

    Each row holds the island's bounding box, the position of a reference vertex (`handle_x`, `handle_y`), and a
    target position for that vertex near a random anchor (`spot_x`, `spot_y`).
    """
    bounding_boxes = islands.groupBy("component").agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"high_{axis}") for axis in "xy"),
        *(
            F.min_by(axis, seeded_hash(seed, "handle", "id")).alias(f"handle_{axis}")
            for axis in "xy"
        ),
    )
    trials = bounding_boxes.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(num_trials)))
    )
    anchor_index = F.pmod(
        seeded_hash(seed, "anchor", "component", "trial"), anchor_count
    )
    distance = reach * F.sqrt(uniform(seed, "spot length", "component", "trial"))
    angle = 2 * math.pi * uniform(seed, "spot angle", "component", "trial")
    return skew_lookup_join(
        trials.withColumn("anchor", anchor_index), anchors, "anchor"
    ).withColumns(
        {
            "spot_x": F.col("anchor_x") + distance * F.cos(angle),
            "spot_y": F.col("anchor_y") + distance * F.sin(angle),
        }
    )


def _compute_offsets(
    candidates: DataFrame, side: float, reach: float, margin: float
) -> DataFrame:
    """Return (component, trial, dx, dy), clamped to the margins, for candidates that remain within `reach`."""

    def clamp_offset(axis: str) -> Column:
        low, high, target, reference = (
            F.col(f"{name}_{axis}") for name in ("low", "high", "spot", "handle")
        )
        # Pad the margin slightly to absorb rounding error. An island too wide for the margins is centred.
        effective_margin = F.least(
            F.lit(margin + 1e-9 * side), (side - (high - low)) / 2
        )
        return clamp(
            target - reference, effective_margin - low, side - effective_margin - high
        )

    offsets = candidates.withColumns({"dx": clamp_offset("x"), "dy": clamp_offset("y")})
    within_reach = (
        F.expr("hypot(handle_x + dx - anchor_x, handle_y + dy - anchor_y)") < reach
    )
    return offsets.filter(within_reach | F.lit(reach > side)).select(
        "component", "trial", "dx", "dy"
    )


def _place_islands(
    islands: DataFrame, offsets: DataFrame, packed: DataFrame
) -> DataFrame:
    """Return the translated nodes of islands with a collision-free position. The smaller component id wins conflicts."""
    trial_key = ["component", "trial"]
    candidate_nodes = materialize_to_parquet(
        skew_lookup_join(islands, offsets, "component").selectExpr(
            "id", *trial_key, "size", "x + dx AS x", "y + dy AS y"
        )
    )
    colliding_trials = (
        _find_collisions(candidate_nodes, packed).select(*trial_key).distinct()
    )
    selected_trials = materialize_to_parquet(
        offsets.join(colliding_trials, trial_key, "left_anti")
        .groupBy("component")
        .agg(F.min("trial").alias("trial"))
    )
    moved_nodes = materialize_to_parquet(
        skew_lookup_join(candidate_nodes, selected_trials, trial_key).select(
            *_NODE_COLUMNS
        )
    )
    rejected_components = (
        _find_collisions(moved_nodes, moved_nodes)
        .filter("component > near_component")
        .select("component")
        .distinct()
    )
    return skew_lookup_join(
        moved_nodes,
        materialize_to_parquet(rejected_components),
        "component",
        "left_anti",
    )


def _find_collisions(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
    """Pair each node with the component (`near_component`) of every node in `other_nodes` that it overlaps.

    The radius search runs in both directions because only the larger node of a pair is sure to find the other.
    """

    def find_overlaps(query_nodes: DataFrame, target_nodes: DataFrame) -> DataFrame:
        queries = query_nodes.filter("size > 0").withColumn(
            "radius", min_separation("size", "size")
        )
        points = target_nodes.withColumnsRenamed(
            {name: f"near_{name}" for name in ("size", "x", "y")}
        )
        overlaps = within_radius(queries, points).filter(
            F.col("distance") < min_separation("size", "near_size")
        )
        return overlaps.select(*nodes.drop("size", "x", "y").columns, "near_component")

    other_nodes = other_nodes.selectExpr(
        "component AS near_component", "size", "x", "y"
    )
    return find_overlaps(nodes, other_nodes).union(find_overlaps(other_nodes, nodes))
