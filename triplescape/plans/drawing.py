"""Queries that publish, serve and inspect drawings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.jobs.draw import publish
from triplescape.jobs.serving import (
    SEARCH_INDEX,
    SPATIAL_EDGES,
    publish_geometries,
    publish_search_index,
    render,
)
from triplescape.jobs.tiling import EDGE_TILES, write_edge_tiles
from triplescape.operators.drawing import audit, bundling, edges, proximity, tiles
from triplescape.plans.inputs import (
    PLACED_CTE,
    STORED_DATASET,
    STORED_SIDE,
    create_scratch_target,
    read_stored_graph,
    create_working_copy,
)
from triplescape.runtime.scratch import ScratchFolder
from triplescape.sources.tables import CANVAS_META, DRAWN_EDGES, PREDICATE_IDS, VERTICES

_NUMBER_PATTERN = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

SEGMENTS_CTE = rf"""
parsed AS (
    SELECT *, try_cast(n.x1 AS DOUBLE) AS x1, try_cast(n.y1 AS DOUBLE) AS y1,
        try_cast(n.x2 AS DOUBLE) AS x2, try_cast(n.y2 AS DOUBLE) AS y2
    FROM (
        SELECT *, regexp_extract(
            position, '^LINESTRING\({_NUMBER_PATTERN} {_NUMBER_PATTERN},{_NUMBER_PATTERN} {_NUMBER_PATTERN}\)$', ['x1', 'y1', 'x2', 'y2']) AS n
        FROM drawn_edges
    )
),
segments AS (FROM parsed WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)),
ends AS (
    SELECT dataset, source_id AS id, source_label AS label, source_size AS size, x1 AS x, y1 AS y FROM segments
    UNION ALL SELECT dataset, target_id, target_label, target_size, x2, y2 FROM segments
),
extents AS (SELECT dataset, max(width)::DOUBLE AS w, max(height)::DOUBLE AS h FROM canvas_meta GROUP BY ALL)"""

# Parametric line clipping: the segment's parameter intervals within [l, r] and within [b, t] must overlap.
_INTERSECTS_BOX_SQL = """
    w > 0 AND h > 0 AND (x1 <> x2 OR x1 BETWEEN l AND r) AND (y1 <> y2 OR y1 BETWEEN b AND t)
    AND greatest(0, (if(x1 < x2, l, r) - x1) / nullif(x2 - x1, 0), (if(y1 < y2, b, t) - y1) / nullif(y2 - y1, 0))
        <= least(1, (if(x1 < x2, r, l) - x1) / nullif(x2 - x1, 0), (if(y1 < y2, t, b) - y1) / nullif(y2 - y1, 0))"""


def _tile_sql(coordinate: str) -> str:
    return f"least(greatest(floor({coordinate} / ({STORED_SIDE} / 2 ** zoom)), 0), 2 ** zoom - 1)::INT"


def _read_published_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return DRAWN_EDGES.read(spark, folder), CANVAS_META.read(spark, folder)


def republish_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published edges after overwriting the dataset's previous drawing with the stored one."""
    target = create_working_copy(spark, folder, DRAWN_EDGES, CANVAS_META)
    publish(STORED_DATASET, *read_stored_graph(spark, folder), STORED_SIDE, target)
    return target.read(DRAWN_EDGES)


def publish_spatial_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the drawings with a WKB geometry column for spatial tools; return the edges with it hex-encoded."""
    target = create_scratch_target(spark)
    publish_geometries(DRAWN_EDGES.read(spark, folder), target)
    hex_encoded = target.read(SPATIAL_EDGES).withColumn("geometry", F.hex("geometry"))
    return hex_encoded.withColumnRenamed("geometry", "geometry_hex")


SPATIAL_EDGES_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT dataset, source_id, target_id, source_label, target_label, source_size, target_size, edge_label,
    '010200000002000000' || array_to_string(flatten(
        [list_reverse(regexp_extract_all(hex(if(v = 0, 0, v)::BIT::BLOB), '..')) FOR v IN [x1, y1, x2, y2]]
    ), '') AS geometry_hex,
    least(x1, x2) AS min_x, least(y1, y2) AS min_y, greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y
FROM segments"""


def render_drawings(spark: SparkSession, folder: str) -> DataFrame:
    """Render each published drawing as a 1024x1024 PNG image; return the images row by row."""
    return render(*_read_published_tables(spark, folder), ScratchFolder(spark).path)


def name_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the autocomplete index: the ten most important nodes and their coordinates for each word prefix."""
    target = create_scratch_target(spark)
    publish_search_index(VERTICES.read(spark, folder), target)
    return target.read(SEARCH_INDEX)


def labelled_edge_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Merge parallel edges into one weighted line, labelled with its main predicate."""
    return edges.build_labelled_lines(
        *read_stored_graph(spark, folder), PREDICATE_IDS.read(spark, folder)
    )


def overview_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subgraph induced by the 200 most important vertices, as an overview of a large graph."""
    return edges.build_overview(*read_stored_graph(spark, folder))


OVERVIEW_SQL = """
WITH chosen AS (FROM vertices WHERE isfinite(size) ORDER BY size DESC, id LIMIT 200),
pairs AS (
    SELECT src, dst, a.name AS source_name, b.name AS target_name, count(*) AS weight
    FROM encoded_triples JOIN chosen a ON a.id = src JOIN chosen b ON b.id = dst WHERE src <> dst GROUP BY ALL
)
FROM pairs
UNION ALL SELECT id, NULL, name, NULL, 0 FROM chosen WHERE NOT EXISTS (FROM pairs WHERE id IN (src, dst))"""


def drawn_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the node list for viewers and name search from the published edges."""
    return edges.build_node_list(DRAWN_EDGES.read(spark, folder))


NODE_LIST_SQL = (
    f"WITH {SEGMENTS_CTE} SELECT *, count(*) AS degree FROM ends GROUP BY ALL"
)


def viewport_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published drawing's edges in a rectangular viewport, including those that only cross it."""
    return tiles.filter_edges_in_viewport(
        *_read_published_tables(spark, folder), across=(0.25, 0.375), up=(0.5, 0.625)
    )


VIEWPORT_SQL = f"""
WITH {SEGMENTS_CTE},
views AS (SELECT *, 0.25 * w AS l, 0.375 * w AS r, 0.5 * h AS b, 0.625 * h AS t FROM extents)
SELECT dataset, source_id, target_id, position,
    x1 BETWEEN l AND r AND x2 BETWEEN l AND r AND y1 BETWEEN b AND t AND y2 BETWEEN b AND t AS inside
FROM segments JOIN views USING (dataset) WHERE {_INTERSECTS_BOX_SQL}"""


def edge_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Split each published drawing into a 16x16 grid of map tiles and count the edges written per tile."""
    target = create_scratch_target(spark)
    write_edge_tiles(*_read_published_tables(spark, folder), target)
    return (
        target.read(EDGE_TILES)
        .groupBy("dataset", "tile_x", "tile_y")
        .agg(F.count("*").alias("edges"))
    )


EDGES_PER_TILE_SQL = f"""
WITH {SEGMENTS_CTE},
tiles AS (
    SELECT extents.*, i::INT AS tile_x, j::INT AS tile_y,
        i * w / 16 AS l, (i + 1) * w / 16 AS r, j * h / 16 AS b, (j + 1) * h / 16 AS t
    FROM extents, range(16) across(i), range(16) up(j)
)
SELECT dataset, tile_x, tile_y, count(*) AS edges FROM segments JOIN tiles USING (dataset)
WHERE {_INTERSECTS_BOX_SQL} GROUP BY ALL"""


def density_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored drawing per tile at every zoom level, for zoomed-out heat maps."""
    return tiles.compute_tile_density(VERTICES.read(spark, folder), STORED_SIDE)


DENSITY_SQL = f"""
WITH {PLACED_CTE}
SELECT zoom::INT AS zoom, {_tile_sql("x")} AS tile_x, {_tile_sql("y")} AS tile_y, count(*) AS nodes,
    avg(x) AS mean_x, avg(y) AS mean_y, max(size) AS max_size
FROM placed, range(9) zooms(zoom) GROUP BY ALL"""


def label_zoom_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum zoom level at which each node is labelled, so that no tile shows more than ten labels."""
    return tiles.compute_label_zooms(VERTICES.read(spark, folder), STORED_SIDE)


LABEL_ZOOMS_SQL = f"""
WITH {PLACED_CTE},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY zoom, {_tile_sql("x")}, {_tile_sql("y")} ORDER BY size DESC, id) AS place
    FROM placed, range(11) zooms(zoom)
)
SELECT id, name, (min(zoom) FILTER (place <= 10))::INT AS min_zoom FROM ranked GROUP BY ALL"""


def tile_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate edges into one weighted line per pair of tiles, for zoomed-out views."""
    return tiles.compute_tile_flows(*read_stored_graph(spark, folder), STORED_SIDE)


TILE_FLOWS_SQL = f"""
WITH {PLACED_CTE}
SELECT zoom::INT AS zoom, {_tile_sql("a.x")} AS from_x, {_tile_sql("a.y")} AS from_y,
    {_tile_sql("b.x")} AS to_x, {_tile_sql("b.y")} AS to_y, count(*) AS edges, avg(length) AS mean_length
FROM placed_edges, range(1, 5) zooms(zoom) GROUP BY ALL"""


def edge_bundling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published edges with long, nearby, roughly parallel edges bundled together."""
    return bundling.bundle_edges(DRAWN_EDGES.read(spark, folder))


def node_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of stored nodes that are closer than the minimum distance for their sizes."""
    return proximity.overlaps(VERTICES.read(spark, folder))


_DISTANCE_SQL = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"

OVERLAPS_SQL = f"""
WITH {PLACED_CTE}
SELECT a.id AS id_a, b.id AS id_b, {_DISTANCE_SQL} AS distance, 2 * (a.size + b.size) AS needed
FROM placed a JOIN placed b ON a.id < b.id WHERE distance < needed"""


def nearest_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Find each stored node's five nearest neighbours on the canvas and flag those linked to it by an edge."""
    vertices, encoded_triples = read_stored_graph(spark, folder)
    return proximity.with_link_flag(proximity.nearest(vertices), encoded_triples)


NEAREST_VERTICES_SQL = f"""
WITH {PLACED_CTE},
nearest AS (
    SELECT a.id, row_number() OVER (PARTITION BY a.id ORDER BY {_DISTANCE_SQL}, b.id)::INT AS place,
        b.id AS near_id, {_DISTANCE_SQL} AS distance
    FROM placed a JOIN placed b ON a.id <> b.id QUALIFY place <= 5
)
SELECT *, EXISTS (
    FROM encoded_triples WHERE least(src, dst) = least(id, near_id) AND greatest(src, dst) = greatest(id, near_id)
) AS linked
FROM nearest"""


def drawing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit published drawings for id collisions, inconsistent label positions, invalid geometry and missing canvases."""
    return audit.build_integrity_report(*_read_published_tables(spark, folder))


DAMAGE_REPORT_SQL = f"""
WITH {SEGMENTS_CTE},
names AS (
    SELECT dataset, source_id AS id, source_label FROM drawn_edges
    UNION SELECT dataset, target_id, target_label FROM drawn_edges
),
findings AS (
    SELECT dataset, 'edge' AS kind FROM drawn_edges
    UNION ALL SELECT dataset, 'segment' FROM segments
    UNION ALL SELECT dataset, 'canvas' FROM (SELECT DISTINCT * FROM canvas_meta)
    UNION ALL SELECT dataset, 'off' FROM segments JOIN extents USING (dataset)
        WHERE least(x1, y1, x2, y2) < 0 OR greatest(x1, x2) > w OR greatest(y1, y2) > h
    UNION ALL SELECT dataset, 'clash' FROM names GROUP BY dataset, id HAVING count(*) > 1
    UNION ALL SELECT dataset, 'moved' FROM ends GROUP BY dataset, label HAVING min(x) < max(x) OR min(y) < max(y)
)
SELECT dataset, count(*) FILTER (kind = 'edge') AS edges, count(*) FILTER (kind = 'canvas') AS canvases,
    edges - count(*) FILTER (kind = 'segment') AS malformed,
    if(canvases > 0, count(*) FILTER (kind = 'off'), NULL) AS off_canvas,
    count(*) FILTER (kind = 'clash') AS clashing_ids, count(*) FILTER (kind = 'moved') AS moved_labels
FROM findings GROUP BY dataset"""


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how far each entity would move if the stored layout replaced the published drawing."""
    published_edges = DRAWN_EDGES.read(spark, folder).filter(
        F.col("dataset") == STORED_DATASET
    )
    return audit.compute_drift(published_edges, VERTICES.read(spark, folder))


DRIFT_SQL = f"""
WITH {SEGMENTS_CTE},
a AS (
    SELECT label AS name, avg(x) AS x, avg(y) AS y
    FROM (SELECT DISTINCT label, x, y FROM ends WHERE dataset = '{STORED_DATASET}') GROUP BY ALL
),
b AS (FROM vertices WHERE isfinite(x) AND isfinite(y))
SELECT name, CASE WHEN a.x IS NULL THEN 'new_only' WHEN b.x IS NULL THEN 'old_only' ELSE 'both' END AS status,
    {_DISTANCE_SQL} AS moved
FROM a FULL JOIN b USING (name)"""


def drawing_tightness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each published layout's convergence as its mean edge length relative to the spread of its points."""
    return audit.compute_tightness(DRAWN_EDGES.read(spark, folder))


TIGHTNESS_SQL = f"""
WITH {SEGMENTS_CTE},
points AS (SELECT DISTINCT dataset, x, y FROM ends),
lengths AS (SELECT dataset, avg(sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2)) AS mean_length FROM segments GROUP BY ALL)
SELECT dataset, mean_length, sqrt(avg({_DISTANCE_SQL} ** 2)) AS spread, mean_length / nullif(spread, 0) AS ratio
FROM lengths JOIN points a USING (dataset) JOIN points b USING (dataset) GROUP BY dataset, mean_length"""


def edge_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-predicate edge length statistics for the stored layout, to show which predicates have long edges."""
    return audit.compute_edge_length_stats(
        *read_stored_graph(spark, folder), PREDICATE_IDS.read(spark, folder)
    )


EDGE_LENGTHS_SQL = f"""
WITH {PLACED_CTE}
SELECT pred, name, count(*) AS edges, avg(length) AS mean_length,
    list(length ORDER BY length)[ceil(count(*) / 2)::BIGINT] AS median_length,
    list(length ORDER BY length)[ceil(95 * count(*) / 100)::BIGINT] AS p95_length, max(length) AS max_length
FROM placed_edges LEFT JOIN predicate_ids ON id = pred WHERE src <> dst GROUP BY ALL"""


def approx_edge_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each published drawing's clutter by the estimated fraction of edge pairs that cross."""
    return audit.estimate_crossing_rates(DRAWN_EDGES.read(spark, folder))
