"""Invariant checks for queries whose expected output cannot be expressed in SQL.

Each check reads the query output from the `result` table.
"""

import math
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.support import arrow_to_tuples
from triplescape.plans.drawing import OVERLAPS_SQL, SEGMENTS_CTE
from triplescape.plans.inputs import (
    GRAPH_CTE,
    KEPT_CTE,
    PLACED_CTE,
    STORED_SIDE,
    TRIPLES_CTE,
)
from triplescape.plans.layout import NET_FORCES_SQL
from triplescape.plans.ranking import NODE_SIZES_SQL

_COORDINATES_SQL = "regexp_split_to_array(position[12:-2], '[ ,]')::DOUBLE[]"
_OFF_CANVAS = (
    f"(x BETWEEN 0 AND {STORED_SIDE} AND y BETWEEN 0 AND {STORED_SIDE}) IS NOT TRUE"
)


def _fetch_traversal_edges(tables):
    return tables.rows(f"WITH {GRAPH_CTE} FROM steps")


def _assert_short_edges(tables, lines_sql, points_sql, canvas_side):
    """Assert that the mean edge length is small relative to the canvas and to the RMS distance between vertices."""
    (mean_length,) = tables.row(
        f"SELECT avg(sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2)) FROM ({lines_sql}) t(x1, y1, x2, y2)"
    )
    (rms_distance,) = tables.row(
        f"SELECT sqrt(2 * var_pop(x) + 2 * var_pop(y)) FROM ({points_sql})"
    )
    assert mean_length < 0.2 * canvas_side
    assert mean_length < 0.8 * rms_distance


def layout_job(tables):
    tables.assert_same(
        "SELECT dataset, source_label, target_label, edge_label FROM result",
        f"WITH {KEPT_CTE} SELECT dataset, s, o, '' FROM kept",
    )
    tables.register(
        "lines", tables.arrow(f"SELECT *, {_COORDINATES_SQL} AS n FROM result")
    )
    nodes_sql = """
        SELECT dataset, source_label AS name, source_id AS id, source_size AS size, n[1] AS x, n[2] AS y FROM lines
        UNION SELECT dataset, target_label, target_id, target_size, n[3], n[4] FROM lines"""
    tables.register("drawn", tables.arrow(nodes_sql))
    tables.assert_same(
        "SELECT dataset, name, size FROM drawn",
        f"SELECT dataset, name, size FROM ({NODE_SIZES_SQL})",
    )
    stats_sql = "SELECT dataset, count(*), count(DISTINCT id), min(least(x, y)), max(greatest(x, y)) FROM drawn"
    for dataset, n_nodes, n_ids, min_coord, max_coord in tables.rows(
        f"{stats_sql} GROUP BY ALL"
    ):
        side = (math.ceil(n_nodes / 1000) + 1) * 2000
        where = f"WHERE dataset = '{dataset}'"
        assert n_ids == n_nodes and 0 <= min_coord <= max_coord <= side
        if n_nodes >= 100:
            _assert_short_edges(
                tables,
                f"SELECT n[1], n[2], n[3], n[4] FROM lines {where}",
                f"FROM drawn {where}",
                side,
            )


def layout_given_canvas(tables):
    tables.assert_same(
        "SELECT source_id, source_name, source_size, target_id, target_name, target_size FROM result",
        """SELECT a.id, a.name, a.size, b.id, b.name, b.size FROM encoded_triples
        JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst WHERE isfinite(a.size) AND isfinite(b.size)""",
    )
    points_sql = """SELECT source_id AS id, source_x AS x, source_y AS y FROM result
        UNION SELECT target_id, target_x, target_y FROM result"""
    tables.assert_none(
        f"SELECT id FROM ({points_sql}) GROUP BY id HAVING count(*) > 1 OR bool_or({_OFF_CANVAS})"
    )
    if tables.lifelike:
        _assert_short_edges(
            tables,
            "SELECT source_x, source_y, target_x, target_y FROM result",
            points_sql,
            STORED_SIDE,
        )


def layout_refresh_job(tables):
    tables.assert_same(
        "SELECT name, size FROM result",
        f"SELECT name, size FROM ({NODE_SIZES_SQL}) WHERE dataset = 'atlas'",
    )
    tables.assert_none("""FROM result r LEFT JOIN vertices v USING (name)
        WHERE r.id <> v.id OR (v.id IS NULL AND r.id IN (SELECT id FROM vertices))
            OR pinned IS DISTINCT FROM coalesce(isfinite(v.x) AND isfinite(v.y), false)
            OR (pinned AND (r.x <> v.x OR r.y <> v.y))""")
    tables.assert_none(
        "SELECT id FROM result GROUP BY id HAVING count(*) > 1 OR id IS NULL"
    )
    tables.assert_none(
        "SELECT x, y FROM result GROUP BY ALL HAVING count(*) > 1 AND NOT bool_and(pinned)"
    )
    tables.assert_none(f"FROM result WHERE NOT pinned AND {_OFF_CANVAS}")
    if tables.lifelike:
        (mean_length,) = tables.row(
            f"""WITH {KEPT_CTE} SELECT avg(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2))
            FROM kept JOIN result a ON a.name = s JOIN result b ON b.name = o
            WHERE dataset = 'atlas' AND a.pinned <> b.pinned"""
        )
        assert mean_length < 96_000


def _count_overlapping_pairs(tables, points_sql):
    return len(tables.rows(f"WITH vertices AS ({points_sql}) FROM ({OVERLAPS_SQL})"))


def multilevel_layout(tables):
    tables.assert_same("SELECT id, name FROM result", "SELECT id, name FROM vertices")
    tables.assert_none(f"FROM result WHERE {_OFF_CANVAS}")
    tables.assert_none("SELECT x, y FROM result GROUP BY ALL HAVING count(*) > 1")
    if tables.lifelike:
        lines_sql = "SELECT a.x, a.y, b.x, b.y FROM encoded_triples JOIN result a ON a.id = src JOIN result b ON b.id = dst"
        _assert_short_edges(tables, lines_sql, "FROM result", STORED_SIDE)
        assert _count_overlapping_pairs(tables, "FROM result") < 0.1 * len(
            tables.rows(OVERLAPS_SQL)
        )


def remove_overlaps(tables):
    tables.assert_same(
        "SELECT id, size FROM result", f"WITH {PLACED_CTE} SELECT id, size FROM placed"
    )
    tables.assert_none(f"FROM result WHERE {_OFF_CANVAS}")
    tables.assert_none("SELECT x, y FROM result GROUP BY ALL HAVING count(*) > 1")
    assert _count_overlapping_pairs(tables, "FROM result") <= 0.1 * len(
        tables.rows(OVERLAPS_SQL)
    )
    if tables.lifelike:
        mean_displacement, mean_size = tables.row(
            """SELECT avg(sqrt((r.x - v.x) ** 2 + (r.y - v.y) ** 2)), avg(v.size)
            FROM result r JOIN vertices v USING (id)"""
        )
        assert mean_displacement <= 2 * mean_size


def full_length_layout(tables):
    vertices_sql = "SELECT *, count(*) OVER (PARTITION BY excerpt_id) AS n FROM excerpt_vertices WHERE isfinite(size)"
    tables.assert_same(
        "SELECT id, excerpt_id, side, rounds FROM result WHERE x BETWEEN 0 AND side AND y BETWEEN 0 AND side",
        f"SELECT id, excerpt_id, ((ceil(n / 1000) + 1) * 2000)::BIGINT, floor(500 * ln(n))::INT FROM ({vertices_sql})",
    )
    if tables.lifelike:
        final_sql = f"SELECT r.*, size, 0.3 * side / sqrt(n) AS k FROM result r JOIN ({vertices_sql}) USING (id)"
        tables.register("final", tables.arrow(final_sql))
        (converged_fraction,) = tables.row(
            f"""WITH excerpt_vertices AS (SELECT id, excerpt_id, size, x, y FROM final)
            SELECT avg((sqrt(fx * fx + fy * fy) < k / 10)::INT) FROM ({NET_FORCES_SQL}) JOIN final USING (id)"""
        )
        assert converged_fraction >= 0.5


def random_start_positions(tables):
    tables.assert_same(
        "SELECT id, name, size, side FROM result",
        "SELECT id, name, size, ((ceil(count(*) OVER () / 1000) + 1) * 2000)::BIGINT FROM vertices",
    )
    tables.assert_none(
        "FROM result WHERE NOT (x >= 0 AND x < side AND y >= 0 AND y < side)"
    )
    tables.assert_none("SELECT x, y FROM result GROUP BY ALL HAVING count(*) > 1")
    cell_counts_sql = (
        "SELECT count(*) FROM result GROUP BY floor(4 * x / side), floor(4 * y / side)"
    )
    cell_counts = [count for (count,) in tables.rows(cell_counts_sql)]
    expected = sum(cell_counts) / 16
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) + 1
        for count in cell_counts + [0] * (16 - len(cell_counts))
    )


def approx_repulsion(tables):
    tables.assert_same(
        "SELECT id FROM result", f"WITH {PLACED_CTE} SELECT id FROM placed"
    )
    rows = np.array(
        tables.rows("SELECT size, x, y, fx, fy FROM result JOIN vertices USING (id)")
    ).reshape(-1, 5)
    forces, magnitude_sums = brute_force.repulsive_forces(
        rows[:, :3], k=0.3 * math.sqrt(STORED_SIDE**2 / max(len(rows), 1))
    )
    assert np.all(np.linalg.norm(rows[:, 3:] - forces, axis=1) <= 0.05 * magnitude_sums)


def republish_dataset(tables):
    tables.assert_same(
        "FROM result WHERE dataset <> 'atlas'",
        "FROM drawn_edges WHERE dataset <> 'atlas'",
    )
    tables.assert_same(
        f"SELECT * REPLACE ({_COORDINATES_SQL} AS position) FROM result WHERE dataset = 'atlas'",
        f"""WITH {PLACED_CTE}
        SELECT 'atlas', src, dst, a.name, b.name, a.size, b.size, '', [a.x, a.y, b.x, b.y] FROM placed_edges""",
    )


def labelled_edge_geometry(tables):
    tables.assert_same(
        f"SELECT * REPLACE ({_COORDINATES_SQL} AS position) FROM result",
        f"""WITH {PLACED_CTE},
        named AS (
            SELECT *, count(*) OVER (PARTITION BY src, dst, pred) AS n
            FROM placed_edges LEFT JOIN predicate_ids ON id = pred
        )
        SELECT src, dst, count(*), coalesce(first(name ORDER BY n DESC, name) FILTER (name IS NOT NULL), ''),
            first(length), first([a.x, a.y, b.x, b.y])
        FROM named GROUP BY src, dst""",
    )


def _parse_linestring(wkt):
    return [
        tuple(map(float, point.split()))
        for point in re.fullmatch(r"LINESTRING\((.*)\)", wkt)[1].split(",")
    ]


def edge_bundling(tables):
    tables.assert_same(
        "SELECT * EXCLUDE (bundle, lines, path) FROM result", "FROM drawn_edges"
    )
    tables.assert_none(
        "FROM result WHERE bundle IS NULL AND (path IS DISTINCT FROM position OR lines <> 1)"
    )
    segments_before, segments_after = set(), set()
    for position, path in tables.rows(
        "SELECT position, path FROM result WHERE bundle IS NOT NULL"
    ):
        endpoints, path_points = _parse_linestring(position), _parse_linestring(path)
        assert [path_points[0], path_points[-1]] == endpoints
        assert sum(math.dist(*seg) for seg in pairwise(path_points)) < 2 * math.dist(
            *endpoints
        )
        segments_before.add(tuple(sorted(endpoints)))
        segments_after.update(tuple(sorted(seg)) for seg in pairwise(path_points))
    if tables.lifelike:
        assert tables.row("SELECT count(bundle) / count(*) FROM result")[0] > 0.3
        assert sum(math.dist(*seg) for seg in segments_after) < 0.7 * sum(
            math.dist(*seg) for seg in segments_before
        )


def approx_edge_crossings(tables):
    segments_by_dataset = defaultdict(set)
    for dataset, x1, y1, x2, y2 in tables.rows(
        f"WITH {SEGMENTS_CTE} SELECT dataset, x1, y1, x2, y2 FROM segments"
    ):
        if (x1, y1) != (x2, y2):
            segments_by_dataset[dataset].add(min((x1, y1, x2, y2), (x2, y2, x1, y1)))
    actual = {
        dataset: (count, crossing_rate)
        for dataset, count, crossing_rate in tables.rows("FROM result")
    }
    assert set(actual) == {
        dataset
        for dataset, segments in segments_by_dataset.items()
        if len(segments) > 1
    }
    for dataset, (count, crossing_rate) in actual.items():
        expected_rate = brute_force.crossing_share(list(segments_by_dataset[dataset]))
        assert count == len(segments_by_dataset[dataset])
        assert abs(crossing_rate - expected_rate) <= max(0.1 * expected_rate, 0.001)


def extend_dictionary(tables):
    tables.assert_same(
        "SELECT name, stored_id, status FROM result",
        f"""WITH {KEPT_CTE}, today AS (SELECT DISTINCT name, true AS used FROM kept_mentions WHERE dataset = 'atlas')
        SELECT name, id, CASE WHEN id IS NULL THEN 'new' WHEN used THEN 'known' ELSE 'unused' END
        FROM today FULL JOIN vertices USING (name)""",
    )
    tables.assert_none(
        "SELECT id FROM result GROUP BY id HAVING count(*) > 1 OR id IS NULL OR id <> max(stored_id)"
    )


def stream_entity_ids(tables):
    tables.assert_same(
        "SELECT * EXCLUDE (id) FROM result",
        f"""WITH {TRIPLES_CTE} SELECT dataset, name, count(*) FILTER (sends), count(*) FILTER (NOT sends)
        FROM (SELECT dataset, unnest([s, o]) AS name, unnest([true, false]) AS sends FROM triples) GROUP BY ALL""",
    )
    tables.assert_none(
        "SELECT dataset, id FROM result GROUP BY ALL HAVING count(*) > 1 OR id IS NULL"
    )


def pagerank_warm_start(tables):
    edges = tables.rows(
        f"WITH {KEPT_CTE} SELECT s, o FROM kept WHERE dataset = 'atlas'"
    )
    expected_ranks = brute_force.pagerank(
        {name for edge in edges for name in edge}, edges, iterations=300
    )
    ranks = tables.rows("FROM result")
    assert sorted(name for name, rank in ranks if rank > 0) == sorted(expected_ranks)
    assert sum(abs(rank - expected_ranks[name]) for name, rank in ranks) <= 1e-4


def core_numbers(tables):
    edges = _fetch_traversal_edges(tables)
    neighbours = brute_force.build_adjacency(edges)
    cores = brute_force.core_numbers(
        [id for (id,) in tables.rows("SELECT id FROM vertices")], edges
    )
    assert sorted(tables.rows("FROM result")) == sorted(
        (id, len(neighbours[id]), core) for id, core in cores.items()
    )


def approx_reach(tables):
    tables.assert_same("SELECT id FROM result", "SELECT id FROM vertices")
    tables.assert_none(
        "FROM result WHERE NOT (within_one <= within_two AND within_two <= within_three)"
    )
    estimates = tables.rows("FROM result")
    edges = _fetch_traversal_edges(tables)
    reach_bitsets = {row[0]: 1 << i for i, row in enumerate(estimates)}
    for hops, tolerance, min_fraction in ((1, 0, 1), (2, 0.15, 0.95), (3, 0.15, 0.95)):
        previous_bitsets = dict(reach_bitsets)
        for src, dst in edges:
            reach_bitsets[dst] |= previous_bitsets[src]
        within_tolerance = [
            abs(row[hops] / reach_bitsets[row[0]].bit_count() - 1) <= tolerance
            for row in estimates
        ]
        assert sum(within_tolerance) >= min_fraction * len(within_tolerance)


def approx_betweenness(tables):
    tables.assert_same("SELECT id FROM result", "SELECT id FROM vertices")
    ids, estimates = (
        column.to_numpy()
        for column in tables.arrow("FROM result ORDER BY betweenness DESC, id")
    )
    exact = brute_force.betweenness(ids.tolist(), _fetch_traversal_edges(tables))
    assert (
        np.all(np.abs(estimates - exact) <= 0.25 * exact + 0.005)
        and not estimates[exact == 0].any()
    )
    assert estimates.sum() == pytest.approx(exact.sum(), rel=0.1)
    if tables.lifelike:
        assert np.sum(exact[:50] >= np.sort(exact)[-50]) >= 25


def render_drawings(tables):
    lines = defaultdict(list)
    pixel_coords_sql = "[x1 * 1024 / w, y1 * 1024 / h, x2 * 1024 / w, y2 * 1024 / h]"
    from_clause = "segments JOIN extents USING (dataset) WHERE w > 0 AND h > 0"
    for dataset, endpoints in tables.rows(
        f"WITH {SEGMENTS_CTE} SELECT dataset, {pixel_coords_sql} FROM {from_clause}"
    ):
        lines[dataset].append(endpoints)
    actual = tables.arrow("FROM result ORDER BY dataset, pixel_y")
    assert arrow_to_tuples(actual.select([0, 1])) == [
        (dataset, y) for dataset in sorted(lines) for y in range(1024)
    ]
    for i, dataset in enumerate(sorted(lines)):
        counts, shades = (
            np.concatenate(column.slice(1024 * i, 1024).to_numpy())
            for column in actual.columns[2:]
        )
        assert np.array_equal(
            counts, brute_force.rasterize_lines(lines[dataset], 1024).ravel()
        )
        assert np.array_equal(shades == 0, counts == 0) and shades.max() == 255
        assert np.all(np.diff(shades[np.argsort(counts)]) >= 0)


def name_search_index(tables):
    inverted_index = defaultdict(list)
    for vertex in tables.rows(
        f"WITH {PLACED_CTE} SELECT id, name, size, x, y FROM placed ORDER BY size DESC, id"
    ):
        for term in brute_force.search_terms(vertex[1]):
            inverted_index[term].append(vertex)
    expected = [
        (term, rank, len(postings), *vertex)
        for term, postings in inverted_index.items()
        for rank, vertex in enumerate(postings[:10], 1)
    ]
    assert sorted(tables.rows("FROM result")) == sorted(expected)


def approx_entity_counts(tables):
    exact_sql = f"""WITH {TRIPLES_CTE}
        SELECT dataset, p IS NULL AS is_total, coalesce(p, '') AS p, triples, entities FROM (
            SELECT dataset, p, count(*) // 2 AS triples, count(DISTINCT name) AS entities
            FROM mentions GROUP BY dataset, ROLLUP (p))"""
    tables.assert_same(
        "SELECT * EXCLUDE (entities) FROM result",
        f"SELECT * EXCLUDE (entities) FROM ({exact_sql})",
    )
    tables.assert_none(
        f"""FROM result r JOIN ({exact_sql}) e USING (dataset, is_total, p)
        WHERE abs(r.entities - e.entities) > greatest(2, 0.05 * e.entities)"""
    )


def preview_sample(tables):
    tables.register(
        "lines",
        tables.arrow(
            f"""WITH {TRIPLES_CTE} SELECT *, count(*) OVER (PARTITION BY dataset, p) AS population,
            (row_number() OVER (PARTITION BY dataset, p ORDER BY line_id) - 0.5) / population AS depth FROM triples"""
        ),
    )
    tables.assert_same(
        "FROM result", "SELECT DISTINCT result.* FROM result NATURAL JOIN lines"
    )
    tables.assert_same(
        "SELECT dataset, p, count(*) FROM result GROUP BY ALL",
        "SELECT dataset, p, least(count(*), 20) FROM lines GROUP BY ALL",
    )
    tables.assert_none(
        "SELECT avg(depth) FROM result NATURAL JOIN lines HAVING abs(avg(depth) - 0.5) > 1.5 / sqrt(count(*))"
    )


def suggest_keep_flags(tables):
    tables.assert_same(
        "SELECT dataset, p, label FROM result WHERE score BETWEEN 0 AND 1",
        f"""WITH {TRIPLES_CTE} SELECT t.dataset, p, min((keep <> 0)::INT)
        FROM triples t LEFT JOIN predicate_catalog c ON c.dataset = t.dataset AND name = p GROUP BY ALL""",
    )
    if tables.lifelike:
        (somers_d,) = tables.row(
            "SELECT avg(sign(a.score - b.score)) FROM result a, result b WHERE a.label > b.label"
        )
        assert (1 + somers_d) / 2 >= 0.8


def predict_entity_class(tables):
    tables.assert_same(
        "SELECT dataset, name, label FROM result",
        f"""WITH {TRIPLES_CTE}
        SELECT dataset, s, min(o) FILTER (p = 'is_a') FROM triples GROUP BY dataset, s HAVING bool_or(p <> 'is_a')""",
    )
    tables.assert_none(
        "FROM result r WHERE NOT EXISTS (FROM result WHERE label = r.predicted AND name <> r.name)"
    )
    if tables.lifelike:
        (accuracy,) = tables.row("SELECT avg((predicted = label)::INT) FROM result")
        (majority_baseline,) = tables.row(
            "SELECT avg((label = (SELECT mode(label) FROM result))::INT) FROM result"
        )
        assert accuracy >= majority_baseline + 0.15


def suggest_links(tables):
    edges = _fetch_traversal_edges(tables)
    held_out = {(a, b) for a, b in edges if str(a)[-1] == str(b)[-1]}
    neighbours = brute_force.build_adjacency(set(edges) - held_out)
    suggestions = defaultdict(list)
    for id, rank, candidate, score in tables.rows("FROM result ORDER BY id, place"):
        assert rank == len(suggestions[id]) + 1 and math.isfinite(score)
        assert (
            candidate != id
            and candidate in neighbours
            and candidate not in neighbours[id]
        )
        suggestions[id].append((score, candidate))
    ids_by_degree = sorted(neighbours, key=lambda id: (-len(neighbours[id]), id))
    hits = baseline_hits = 0
    for id, adjacent in neighbours.items():
        assert len({candidate for _, candidate in suggestions[id]}) == min(
            10, len(neighbours) - len(adjacent) - 1
        )
        assert all(a[0] >= b[0] for a, b in pairwise(suggestions[id]))
        baseline_candidates = [
            other
            for other in ids_by_degree[: len(adjacent) + 11]
            if other != id and other not in adjacent
        ]
        baseline_hits += sum(
            (id, candidate) in held_out for candidate in baseline_candidates[:10]
        )
        hits += sum((id, candidate) in held_out for _, candidate in suggestions[id])
    if tables.lifelike:
        assert hits >= 1.1 * baseline_hits


def vertex_embeddings(tables):
    edges = _fetch_traversal_edges(tables)
    rows = tables.rows("FROM result")
    assert sorted(id for id, _ in rows) == sorted({src for src, _ in edges})
    assert all(
        len(vector) == 16 and abs(math.hypot(*vector) - 1) < 1e-9 for _, vector in rows
    )
    if tables.lifelike:
        vectors = dict(rows)
        centroid = np.mean(list(vectors.values()), axis=0)
        assert (
            np.mean([np.dot(vectors[a], vectors[b]) for a, b in edges])
            >= centroid @ centroid + 0.3
        )
