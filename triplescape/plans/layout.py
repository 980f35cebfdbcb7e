"""Queries for force computation and graph layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplescape.jobs.draw import DRAWN_VERTICES, draw, redraw
from triplescape.jobs.resumable import SAVED_POINTS, resumable_layout
from triplescape.operators.graph.structure import among
from triplescape.operators.layout import islands, multilevel, overlap_removal
from triplescape.operators.layout.canvas import (
    place_at_neighbour_mean,
    with_canvas_columns,
    filter_placed,
    assign_random_positions,
)
from triplescape.operators.layout.force_directed import (
    LayoutSettings,
    lay_out_edges,
    lay_out_from,
    lay_out_in_full,
)
from triplescape.operators.layout.forces import (
    with_all_forces,
    with_attraction,
    with_repulsion,
)
from triplescape.operators.layout.repulsion import (
    CutoffRepulsion,
    ExactRepulsion,
    GridRepulsion,
)
from triplescape.operators.layout.shards import WithinTasks
from triplescape.plans.inputs import (
    GRAPH_CTE,
    KEPT_CTE,
    STORED_DATASET,
    STORED_SIDE,
    create_scratch_target,
    read_stored_graph,
    round_trip_text_files,
    create_working_copy,
)
from triplescape.sources.tables import (
    CANVAS_META,
    DRAWN_EDGES,
    EXCERPT_EDGES,
    EXCERPT_VERTICES,
    PREDICATE_CATALOG,
    TRIPLE_LINES,
    VERTICES,
)

DRAFT_SETTINGS = LayoutSettings(iterations=20)
EXCERPT_SETTINGS = LayoutSettings(iterations=5, margin=0, repulsion=ExactRepulsion())
CUTOFF_SETTINGS = LayoutSettings(
    iterations=3, margin=0, repulsion=CutoffRepulsion(radius=2)
)

# Both CTEs define the initial positions `at_0` (g, id, size, x, y, w, k) and `arcs` (g, src, dst); g is the graph id.
_EXCERPT_START_CTE = """
at_0 AS (
    SELECT excerpt_id AS g, id, size, x, y, (ceil(count(*) OVER excerpt / 1000) + 1) * 2000 AS w,
        0.3 * sqrt(w * w / count(*) OVER excerpt) AS k
    FROM excerpt_vertices WHERE isfinite(size) AND isfinite(x) AND isfinite(y)
    WINDOW excerpt AS (PARTITION BY excerpt_id)
),
arcs AS (SELECT excerpt_id AS g, src, dst FROM excerpt_edges)"""

_STORED_START_CTE = f"""
at_0 AS (
    SELECT 0 AS g, id, size, x, y, {STORED_SIDE}::DOUBLE AS w, 0.3 * sqrt(w * w / count(*) OVER ()) AS k
    FROM vertices WHERE isfinite(size) AND isfinite(x) AND isfinite(y)
),
arcs AS (SELECT 0 AS g, src, dst FROM encoded_triples)"""

_GAP_COLUMNS_SQL = "a.id, a.k, a.x - b.x AS dx, a.y - b.y AS dy, sqrt(dx * dx + dy * dy) AS r, r - 2 * (a.size + b.size) AS gap"


def _repulsion_sql(points: str, within: str = "true") -> str:
    return f"""
    SELECT id, dx * k * k / if(gap = 0, 1e-9, gap) ** 2 AS fx, dy * k * k / if(gap = 0, 1e-9, gap) ** 2 AS fy
    FROM (SELECT {_GAP_COLUMNS_SQL} FROM {points} a JOIN {points} b USING (g)) WHERE {within}"""


def _attraction_sql(points: str) -> str:
    return f"""
    SELECT id, -dx * gap / k AS fx, -dy * gap / k AS fy FROM (
        SELECT {_GAP_COLUMNS_SQL} FROM (FROM arcs UNION ALL SELECT g, dst, src FROM arcs) e
        JOIN {points} a ON a.id = src AND a.g = e.g JOIN {points} b ON b.id = dst AND b.g = e.g
    )"""


def _iterations_cte(iterations: int, within: str = "true") -> str:
    """Build the CTEs `at_1`, `at_2`, ... that hold the positions after each iteration."""
    return ",".join(f"""
        at_{i} AS MATERIALIZED (
            SELECT g, id, size, least(w, greatest(0, x + fx * scale)) AS x,
                least(w, greatest(0, y + fy * scale)) AS y, w, k
            FROM at_{i - 1} JOIN (
                SELECT id, sum(fx) AS fx, sum(fy) AS fy, sqrt(sum(fx) ** 2 + sum(fy) ** 2) AS force
                FROM ({_repulsion_sql(f"at_{i - 1}", within)} UNION ALL {_attraction_sql(f"at_{i - 1}")}) GROUP BY id
            ) USING (id),
            LATERAL (SELECT if(force > 0, least(force, w / 10 * (1 - {i} / {iterations})) / force, 0) AS scale)
        )""" for i in range(1, iterations + 1))


def _read_excerpts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the placed vertices, with one canvas per excerpt, and the edges with both endpoints in the same excerpt."""
    vertices = filter_placed(EXCERPT_VERTICES.read(spark, folder))
    edges = among(EXCERPT_EDGES.read(spark, folder), vertices, by=["excerpt_id"])
    return with_canvas_columns(vertices, by=["excerpt_id"]), edges


def layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the layout job for 20 iterations on every dataset's triple files and return its edge rows."""
    target = create_scratch_target(spark)
    draw(
        round_trip_text_files(TRIPLE_LINES.read(spark, folder)),
        PREDICATE_CATALOG.read(spark, folder),
        target,
        DRAFT_SETTINGS,
    )
    return target.read(DRAWN_EDGES)


def layout_job_canvases(spark: SparkSession, folder: str) -> DataFrame:
    """Run the layout job on a copy of the canvas table and return the appended canvas rows."""
    target = create_working_copy(spark, folder, CANVAS_META)
    existing_canvases = target.read(CANVAS_META)
    draw(
        round_trip_text_files(TRIPLE_LINES.read(spark, folder)),
        PREDICATE_CATALOG.read(spark, folder),
        target,
        DRAFT_SETTINGS,
    )
    return target.read(CANVAS_META).exceptAll(existing_canvases)


NEW_CANVASES_SQL = f"""
WITH {KEPT_CTE}
SELECT dataset, ((ceil(count(DISTINCT name) / 1000) + 1) * 2000)::BIGINT AS width, width AS height
FROM kept_mentions GROUP BY dataset"""


def layout_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Redraw the stored graph's dataset, preserving existing ids and positions, and return the updated vertices."""
    lines = TRIPLE_LINES.read(spark, folder)
    catalog = PREDICATE_CATALOG.read(spark, folder)
    target = create_scratch_target(spark)
    redraw(
        STORED_DATASET,
        lines,
        catalog,
        VERTICES.read(spark, folder),
        STORED_SIDE,
        target,
    )
    return target.read(DRAWN_VERTICES).drop("dataset")


def layout_given_canvas(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out the stored graph on its canvas from random positions; return one row per edge with both endpoints."""
    return lay_out_edges(*read_stored_graph(spark, folder), STORED_SIDE, DRAFT_SETTINGS)


def multilevel_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a multilevel layout of the whole stored graph, refining from communities to individual vertices."""
    return multilevel.multilevel_layout(*read_stored_graph(spark, folder), STORED_SIDE)


def force_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out every excerpt from its own initial positions, with exact repulsion."""
    vertices = EXCERPT_VERTICES.read(spark, folder)
    edges = EXCERPT_EDGES.read(spark, folder)
    return lay_out_from(vertices, edges, EXCERPT_SETTINGS, by=["excerpt_id"])


EXCERPT_LAYOUT_SQL = f"""
WITH {_EXCERPT_START_CTE}, {_iterations_cte(5)}
SELECT id, excerpt_id, name, p.size, p.x, p.y FROM at_5 p JOIN excerpt_vertices USING (id)"""


def full_length_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out each excerpt within a single task, from random positions, for the full 500 ln V iterations."""
    vertices = EXCERPT_VERTICES.read(spark, folder)
    edges = EXCERPT_EDGES.read(spark, folder)
    positions = lay_out_in_full(
        vertices, edges, by=["excerpt_id"], schedule=WithinTasks()
    )
    return positions.selectExpr(
        "id", "excerpt_id", "side", "iterations AS rounds", "x", "y"
    )


def force_layout_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out the excerpts, stopping after two iterations and resuming; return every checkpointed iteration."""
    points, edges = _read_excerpts(spark, folder)
    checkpoint_target = create_scratch_target(spark)
    resumable_layout(points, edges, EXCERPT_SETTINGS, checkpoint_target, stop_after=2)
    resumable_layout(points, edges, EXCERPT_SETTINGS, checkpoint_target)
    history = checkpoint_target.history(SAVED_POINTS).join(
        points.select("id", "excerpt_id"), "id"
    )
    return history.selectExpr("id", "iteration AS round_no", "excerpt_id", "x", "y")


EXCERPT_LAYOUT_HISTORY_SQL = (
    f"WITH {_EXCERPT_START_CTE}, {_iterations_cte(5)} "
    + " UNION ALL ".join(
        f"SELECT id, {i} AS round_no, g AS excerpt_id, x, y FROM at_{i}"
        for i in range(1, 6)
    )
)


def cutoff_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Continue the stored layout for three iterations, with repulsion limited to nearby vertices."""
    return lay_out_from(
        *read_stored_graph(spark, folder), CUTOFF_SETTINGS, STORED_SIDE
    ).select("id", "x", "y")


CUTOFF_LAYOUT_SQL = f"WITH {_STORED_START_CTE}, {_iterations_cte(3, 'r <= 2 * k')} SELECT id, x, y FROM at_3"


def random_start_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign seeded, uniformly random positions to all vertices on a canvas sized for the vertex count."""
    points = assign_random_positions(
        with_canvas_columns(VERTICES.read(spark, folder)), seed=0
    )
    return points.selectExpr("id", "name", "size", "width AS side", "x", "y")


def repulsion_forces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact repulsive force on each vertex from all other vertices in its excerpt."""
    points, _ = _read_excerpts(spark, folder)
    return with_repulsion(points, ExactRepulsion()).select(
        "id", "excerpt_id", "fx", "fy"
    )


REPULSION_SQL = f"""
WITH {_EXCERPT_START_CTE}
SELECT id, g AS excerpt_id, sum(fx) AS fx, sum(fy) AS fy FROM at_0 JOIN ({_repulsion_sql("at_0")}) USING (id)
GROUP BY ALL"""


def approx_repulsion(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the repulsive force on each stored vertex, to within 5% of the summed pairwise forces."""
    points = with_canvas_columns(
        filter_placed(VERTICES.read(spark, folder)), STORED_SIDE
    )
    return with_repulsion(points, GridRepulsion.accurate()).select("id", "fx", "fy")


def attraction_forces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the attractive force that the edges exert on each placed vertex of the stored graph."""
    vertices, edges = read_stored_graph(spark, folder)
    return with_attraction(
        with_canvas_columns(filter_placed(vertices), STORED_SIDE), edges
    ).select("id", "fx", "fy")


ATTRACTION_SQL = f"""
WITH {_STORED_START_CTE}
SELECT id, coalesce(sum(fx), 0) AS fx, coalesce(sum(fy), 0) AS fy
FROM at_0 LEFT JOIN ({_attraction_sql("at_0")}) USING (id) GROUP BY id"""


def net_forces(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net force on each excerpt vertex, which shows how far the initial layout is from equilibrium."""
    return with_all_forces(*_read_excerpts(spark, folder), ExactRepulsion()).select(
        "id", "excerpt_id", "fx", "fy"
    )


NET_FORCES_SQL = f"""
WITH {_EXCERPT_START_CTE}
SELECT id, g AS excerpt_id, sum(fx) AS fx, sum(fy) AS fy
FROM at_0 JOIN ({_repulsion_sql("at_0")} UNION ALL {_attraction_sql("at_0")}) USING (id) GROUP BY ALL"""


def place_new_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Place vertices without a valid position at the mean of their neighbours, so that a layout can continue."""
    return place_at_neighbour_mean(*read_stored_graph(spark, folder)).withColumnRenamed(
        "wave", "placed_round"
    )


NEIGHBOUR_PLACEMENT_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
reached(id, x, y, placed_round) USING KEY (id) AS (
    SELECT id, x, y, 0 FROM vertices WHERE isfinite(x) AND isfinite(y)
    UNION ALL
    SELECT dst, avg(f.x), avg(f.y), min(f.placed_round) + 1
    FROM reached f JOIN steps ON src = f.id ANTI JOIN recurring.reached r ON r.id = dst GROUP BY dst
)
SELECT id, r.x, r.y, placed_round FROM vertices LEFT JOIN reached r USING (id)"""


def remove_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Separate overlapping nodes in the stored layout while preserving its overall shape."""
    return overlap_removal.remove_overlaps(VERTICES.read(spark, folder), STORED_SIDE)


def pack_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each small connected component of the stored layout into free space next to the giant component."""
    return islands.pack_islands(*read_stored_graph(spark, folder), STORED_SIDE)
