"""Tests for the accuracy and shuffle cost of sketch-based neighbourhood size estimates."""

import numpy as np
import pytest

from tests.support import graph, jobs_of, collect_sorted_rows, shuffle_write_bytes
from triplescape.operators.graph import reach as reaching
from triplescape.operators.graph.reach import reach


def test_shuffle_size_is_bounded_when_vertices_share_hubs(spark):
    vertex_count = 8000
    edges = [
        (src, dst)
        for src in range(vertex_count)
        for dst in (src % 4, src * 7 % vertex_count, (src * 11 + 1) % vertex_count)
    ]
    with jobs_of(spark) as jobs:
        actual = collect_sorted_rows(reach(*graph(spark, range(vertex_count), edges)))
    assert len(actual) == vertex_count
    assert shuffle_write_bytes(spark, jobs) < 600 * vertex_count


@pytest.mark.parametrize("piece", [2**12, 2**22], ids=["many pieces", "one piece"])
def test_estimates_are_within_tolerance_with_hubs_in_every_task(
    spark, tiny_tasks, monkeypatch, piece
):
    monkeypatch.setattr(reaching, "_PIECE", piece)
    edges = [
        *((0, id) for id in range(500)),
        *((id, id + 1) for id in range(490, 560)),
        (7, 7),
        (7, 999),
    ]
    actual = np.array(
        collect_sorted_rows(reach(*graph(spark, [*range(570), None], edges)))
    )
    adjacency = np.eye(570)
    for src, dst in edges[:-1]:
        adjacency[src, dst] = adjacency[dst, src] = 1
    expected = np.column_stack(
        [
            (np.linalg.matrix_power(adjacency, hops) > 0).sum(axis=1)
            for hops in (1, 2, 3)
        ]
    )
    assert (
        actual[:, 0].tolist() == list(range(570))
        and actual[:, 1].tolist() == expected[:, 0].tolist()
    )
    assert (
        np.mean(abs(actual[:, 2:] - expected[:, 1:]) <= 0.15 * expected[:, 1:]) > 0.98
    )
