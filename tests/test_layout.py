"""Tests for force computation and the iterative layout loop."""

import math
from dataclasses import replace

import numpy as np
import pytest
from tests.support import create_df, collect_sorted_rows
from triplescape.operators.layout.canvas import (
    force_input_columns,
    with_canvas_columns,
    assign_random_positions,
)
from triplescape.operators.layout.islands import pack_islands

CANVAS_SIDE = 100_000


def create_points_df(spark, points, *canvas_args):
    rows = [(id, *map(float, point)) for id, point in enumerate(points)]
    return with_canvas_columns(
        create_df(spark, "id bigint, size double, x double, y double", rows),
        *canvas_args,
    )


def create_edges_df(spark, edges):
    return create_df(spark, "src bigint, dst bigint", edges)


def collect_ordered_by_id(df, *columns):
    return np.array(collect_sorted_rows(df.select("id", *columns)))[:, 1:]


def to_numpy_columns(points_df, repulsion):
    table = repulsion.measured(points_df.select(force_input_columns())).toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


@pytest.fixture(scope="module")
def crowd():
    """Return uniform points, dense clusters, coincident points, a tangent pair, oversized points and outliers."""
    rng = np.random.default_rng(0)
    positions = [
        rng.uniform(0, CANVAS_SIDE, (400, 2)),
        rng.uniform(-9 * CANVAS_SIDE, 9 * CANVAS_SIDE, (10, 2)),
    ]
    positions += [
        rng.normal(rng.uniform(0, CANVAS_SIDE, 2), stddev, (200, 2))
        for stddev in (30, 300, 3000)
    ]
    points = np.column_stack([rng.uniform(5, 40, 1010), np.concatenate(positions)])
    tangent_points = [[10, 0, 0], [15, 30, 40]]
    oversized_points = [[900, 9, 9], [7000, 6e4, 0]]
    return np.concatenate(
        [points, [[10, 5e4, 5e4]] * 300, tangent_points, oversized_points]
    )


def test_initial_positions_depend_on_seed_not_row_order(spark):
    points_df = create_points_df(spark, [(1, 0, 0)] * 50)
    assert collect_sorted_rows(
        assign_random_positions(points_df, 1)
    ) == collect_sorted_rows(assign_random_positions(points_df.repartition(3), 1))
    assert not np.any(
        collect_ordered_by_id(assign_random_positions(points_df, 1), "x", "y")
        == collect_ordered_by_id(assign_random_positions(points_df, 2), "x", "y")
    )
