"""Tests for graph algorithms on worst-case topologies: long chains, cycles and cliques."""

import random
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.support import create_df, graph, jobs_of, collect_sorted_rows
from triplescape.operators.graph import cores, traversal
from triplescape.operators.graph.components import connected_components
from triplescape.operators.graph.cores import core_numbers
from triplescape.operators.graph.cycles import (
    find_rank_sinks,
    strongly_connected_components,
)
from triplescape.operators.hierarchy import transitive_closure


def test_connected_components_of_long_sorted_and_shuffled_chains(spark):
    shuffled_ids = random.Random(0).sample(range(300, 400), 100)
    edges = [*pairwise(range(300)), *pairwise(shuffled_ids), (0, 999), (999, 300)]
    expected = (
        [(id, 0, 300) for id in range(300)]
        + [(id, 300, 100) for id in range(300, 400)]
        + [(400, 400, 1)]
    )
    assert (
        collect_sorted_rows(connected_components(*graph(spark, range(401), edges)))
        == expected
    )


def test_core_numbers_converge_on_clique_with_long_chain(spark):
    edges = [*combinations(range(6), 2), *pairwise(range(5, 25)), (0, 8)]
    actual = dict(
        core_numbers(*graph(spark, range(26), edges)).select("id", "core").collect()
    )
    assert actual == brute_force.core_numbers(range(26), edges)


def test_later_core_iterations_process_only_neighbors_of_changed_vertices(
    spark, monkeypatch
):
    message_counts = []
    original_h_indexes = cores._h_indexes
    monkeypatch.setattr(
        cores,
        "_h_indexes",
        lambda messages: message_counts.append(messages.count())
        or original_h_indexes(messages),
    )
    core_numbers(
        *graph(
            spark, range(36), [*combinations(range(30), 2), *pairwise(range(29, 36))]
        )
    )
    assert message_counts[0] > 0 and len(message_counts) > 4
    assert max(message_counts[2:]) <= 2


def test_only_last_cycle_in_chain_is_rank_sink(spark):
    cycles = [(id, id - id % 10 + (id + 1) % 10) for id in range(40)]
    edges = [*cycles, (0, 10), (0, 10), (11, 20), (21, 30), (40, 40), (5, 41)]
    components_df = (
        find_rank_sinks(*graph(spark, range(42), edges)).drop("id").distinct()
    )
    cycles = [
        (0, 10, 0, 3, False),
        (10, 10, 2, 1, False),
        (20, 10, 1, 1, False),
        (30, 10, 1, 0, True),
    ]
    assert collect_sorted_rows(components_df) == [
        *cycles,
        (40, 1, 0, 0, True),
        (41, 1, 1, 0, False),
    ]


def test_job_count_is_bounded_for_cycle_and_chain_of_100_000_vertices(spark):
    n = 100_000
    shuffled_ids = random.Random(0).sample(range(n), n)
    vertices_df, edges_df = graph(
        spark,
        range(2 * n),
        [*pairwise(shuffled_ids + shuffled_ids[:1]), *pairwise(range(n, 2 * n))],
    )
    with jobs_of(spark) as job_ids:
        summary_df = (
            find_rank_sinks(vertices_df, edges_df)
            .groupBy("group_size", "edges_in", "edges_out", "trapped")
            .count()
        )
    expected_chain_rows = [
        (1, 0, 1, False, 1),
        (1, 1, 0, False, 1),
        (1, 1, 1, False, n - 2),
    ]
    assert collect_sorted_rows(summary_df) == [*expected_chain_rows, (n, 0, 0, True, n)]
    assert len(job_ids) < 150


def test_job_count_is_bounded_for_long_cycles_without_unbranched_paths(spark):
    n = 5000
    ring_lattice = [(id, (id + step) % n) for id in range(n) for step in (1, 2)]
    bidirectional_chain = [
        edge for a, b in pairwise(range(n, 2 * n)) for edge in ((a, b), (b, a))
    ]
    with jobs_of(spark) as job_ids:
        components_df = strongly_connected_components(
            *graph(spark, range(2 * n), [*ring_lattice, *bidirectional_chain, (0, n)])
        )
    assert collect_sorted_rows(components_df) == [
        (id, id - id % n) for id in range(2 * n)
    ]
    assert len(job_ids) < 400


@pytest.mark.parametrize("steps_per_check", [1, 4])
def test_strongly_connected_components_match_brute_force(
    spark, tiny_tasks, monkeypatch, steps_per_check
):
    monkeypatch.setattr(
        "triplescape.operators.graph.cycles.STEPS_PER_CHECK", steps_per_check
    )
    rng = random.Random(steps_per_check)
    edges = [
        (id, id - id % 60 + (id + rng.randint(-2, 3)) % 60)
        for id in rng.choices(range(480), k=1100)
    ]
    edges += [(id, 480) for id in range(0, 480, 3)] + [(481, 482), (482, 481)]
    components_df = strongly_connected_components(*graph(spark, range(484), edges))
    assert collect_sorted_rows(components_df) == brute_force.strong_components(
        range(484), edges
    )


def test_shortest_paths_traverse_cycle_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(traversal, "WAVES_PER_MERGE", 3)
    vertices_df, edges_df = graph(
        spark, range(17), [(id, (id + 1) % 16) for id in range(16)]
    )
    expected = [
        (0, 0, None),
        *(
            (id, min(id, 16 - id), id - 1 if id <= 8 else (id + 1) % 16)
            for id in range(1, 16)
        ),
    ]
    assert collect_sorted_rows(
        traversal.shortest_paths(vertices_df, edges_df, vertices_df.filter("id = 0"))
    ) == [*expected, (16, None, None)]


def test_transitive_closure_of_long_cycle(spark):
    rows = [("d", str(n), "part_of", str((n + 1) % 37)) for n in range(37)]
    closure_df = transitive_closure(
        create_df(spark, "dataset string, s string, p string, o string", rows)
    )
    expected = [
        (str(a), str(b), (b - a) % 37) for a in range(37) for b in range(37) if a != b
    ]
    assert collect_sorted_rows(
        closure_df.select("descendant", "ancestor", "depth")
    ) == sorted(expected)
