"""Tests for spatial queries and metrics on graph drawings, checked against brute force on dense input."""

import math
import random
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import create_df, collect_sorted_rows
from triplescape.functions.geometry import SEGMENT_COLUMNS, linestring
from triplescape.operators.drawing.audit import estimate_crossing_rates
from triplescape.operators.drawing.bundling import bundle_edges
from triplescape.operators.drawing.edges import segments
from triplescape.operators.drawing.tiles import assign_edges_to_tiles

NODES_SCHEMA = "id bigint, size double, x double, y double"


def create_drawing_df(spark, lines):
    rows = [("d", "LINESTRING({} {},{} {})".format(*line)) for line in lines]
    return create_df(spark, "dataset string, position string", rows)


def distance(a, b):
    return math.sqrt((a[2] - b[2]) * (a[2] - b[2]) + (a[3] - b[3]) * (a[3] - b[3]))


def find_overlapping_pairs(nodes):
    return [
        (a[0], b[0])
        for a, b in combinations(nodes, 2)
        if distance(a, b) < 2 * (a[1] + b[1])
    ]


@pytest.fixture(scope="module")
def nodes():
    """Return a grid with tied distances, coincident nodes and multi-scale clusters, with negative to very large sizes."""
    rng = random.Random(0)
    positions = [(40.0 * i, 40.0 * j) for i in range(-4, 4) for j in range(-4, 4)] + [
        (7.0, 7.0)
    ] * 60
    positions += [
        (rng.gauss(9e3, stddev), rng.gauss(0, stddev))
        for stddev in (1e-6, 50, 1e4, 1e15)
        for _ in range(40)
    ]
    return [
        (id, rng.choice([10.0] * 20 + [0.0, -3.0, 0.001, 800.0]), *position)
        for id, position in enumerate(positions)
    ]


def test_positions_round_trip_exactly(spark):
    lines = [
        (0.1 + 0.2, 1e-300, -1.2345678901234567e7, 1.7976931348623157e308),
        (5e-324, 2e-3, 1e23, 512000.0),
    ]
    coordinates_df = create_df(
        spark, "x1 double, y1 double, x2 double, y2 double", lines
    )
    wkt_df = coordinates_df.select(linestring(*SEGMENT_COLUMNS).alias("position"))
    assert collect_sorted_rows(segments(wkt_df).select(*SEGMENT_COLUMNS)) == sorted(
        lines
    )


def test_edge_with_distant_endpoint_intersects_same_tiles_in_both_directions(spark):
    canvas_df = create_df(
        spark, "dataset string, width bigint, height bigint", [("d", 400, 400)]
    )
    tiled_df = assign_edges_to_tiles(
        create_drawing_df(spark, [(10, 10, 1e30, 2e30), (1e30, 2e30, 10, 10)]),
        canvas_df,
        tiles=4,
    )
    assert collect_sorted_rows(tiled_df.select("tile_x", "tile_y")) == sorted(
        [(0, 0), (0, 1), (1, 1), (1, 2), (1, 3), (2, 3)] * 2
    )


def test_crossing_rate_is_exact_for_small_input_and_approximate_when_sampled(spark):
    rng = random.Random(0)
    lines = list(
        {
            (rng.randrange(5), rng.randrange(9), rng.randrange(5, 9), rng.randrange(9))
            for _ in range(900)
        }
    )
    expected_rate = brute_force.crossing_share(lines)
    assert collect_sorted_rows(
        estimate_crossing_rates(create_drawing_df(spark, lines))
    ) == [("d", len(lines), pytest.approx(expected_rate))]
    estimated_rate = (
        estimate_crossing_rates(create_drawing_df(spark, lines), tested_pairs=20_000)
        .first()
        .crossing_share
    )
    assert estimated_rate == pytest.approx(expected_rate, rel=0.05)


def test_bundles_only_nearby_parallel_edges(spark):
    parallel_lines = [(0, 10, 1000, 10), (0, 20, 1000, 20), (1000, 30, 0, 30)]
    other_lines = [(500, -500, 500, 500), (1, 1, 2, 2)]
    bundle_size_by_path = {
        row.path: row.lines
        for row in bundle_edges(
            create_drawing_df(spark, parallel_lines + other_lines)
        ).collect()
    }
    assert bundle_size_by_path == {
        "LINESTRING(0.0 10.0,200.0 20.0,800.0 20.0,1000.0 10.0)": 3,
        "LINESTRING(0.0 20.0,200.0 20.0,800.0 20.0,1000.0 20.0)": 3,
        "LINESTRING(1000.0 30.0,800.0 20.0,200.0 20.0,0.0 30.0)": 3,
        "LINESTRING(500 -500,500 500)": 1,
        "LINESTRING(1 1,2 2)": 1,
    }
