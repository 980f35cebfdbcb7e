"""Brute-force reference implementations of the graph algorithms, for graphs that fit in memory."""

import math
import unicodedata
from collections import defaultdict

import numpy as np
import regex


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def pagerank(ids, edges, damping=0.85, iterations=100):
    index = {id: i for i, id in enumerate(ids)}
    src, dst = (
        np.array(
            [(index[a], index[b]) for a, b in edges if a in index and b in index], int
        )
        .reshape(-1, 2)
        .T
    )
    n_vertices = len(index)
    out_degree = np.bincount(src, minlength=n_vertices)
    rank = np.ones(n_vertices) / max(n_vertices, 1)
    for _ in range(iterations if n_vertices else 0):
        inflow = np.bincount(dst, rank[src] / out_degree[src], n_vertices)
        rank = (1 - damping) / n_vertices + damping * (
            inflow + rank[out_degree == 0].sum() / n_vertices
        )
    return dict(zip(index, rank.tolist(), strict=True))


def core_numbers(ids, edges):
    neighbours, remaining, cores, k = build_adjacency(edges), set(ids), {}, 0
    while remaining:
        peeled = {id for id in remaining if len(neighbours[id] & remaining) <= k}
        cores |= dict.fromkeys(peeled, k)
        remaining -= peeled
        k += not peeled
    return cores


def strong_components(ids, edges):
    """Pair each vertex with the smallest id in its strongly connected component. Ids must be consecutive from 0."""
    reachable = np.eye(len(ids), dtype=bool)
    reachable[tuple(np.array(edges).T)] = True
    for intermediate in ids:
        reachable |= reachable[:, [intermediate]] & reachable[intermediate]
    return list(enumerate((reachable & reachable.T).argmax(axis=1).tolist()))


def betweenness(ids, symmetric_edges):
    """Return betweenness centrality in the order of `ids`, using a breadth-first search from all sources at once.

    `symmetric_edges` must contain each edge in both directions.
    """
    index = {id: i for i, id in enumerate(ids)}
    n = len(ids)
    adjacency = np.zeros((n, n))
    path_counts = np.eye(n)
    dependency = np.zeros((n, n))
    for a, b in symmetric_edges:
        adjacency[index[a], index[b]] = 1
    levels = [path_counts > 0]
    while levels[-1].any():
        new_path_counts = (path_counts * levels[-1]) @ adjacency * (path_counts == 0)
        path_counts += new_path_counts
        levels.append(new_path_counts > 0)
    for level, next_level in zip(levels[-2:0:-1], levels[:1:-1], strict=True):
        dependency += (
            level
            * path_counts
            * ((next_level * (1 + dependency) / np.maximum(path_counts, 1)) @ adjacency)
        )
    return dependency.sum(axis=0) / max((n - 1) * (n - 2), 1)


def rasterize_lines(lines, pixels):
    """Count the lines that cover each pixel. Lines are (x1, y1, x2, y2) in pixel coordinates."""
    counts = np.zeros((pixels, pixels), int)
    for start, end in np.clip(np.floor(lines), 0, pixels - 1).reshape(-1, 2, 2, 1):
        steps = np.abs(end - start).max()
        x, y = np.floor(
            start + np.arange(steps + 1) * (end - start) / max(steps, 1) + 0.5
        ).astype(int)
        counts[y, x] += 1
    return counts


def search_terms(name):
    words = regex.findall(
        r"[\p{L}\p{N}]+",
        regex.sub(r"\p{M}", "", unicodedata.normalize("NFKD", name)).lower(),
    )
    suffixes = [
        word[n:]
        for word in words
        for n in range(len(word))
        if n == 0 or regex.match(r"\p{Script=Han}", word[n])
    ]
    return {
        suffix[: length + 1] for suffix in suffixes for length in range(len(suffix))
    }


def repulsive_forces(points, k, radius=math.inf):
    """Return the net repulsive force on each point (size, x, y) and the sum of its pairwise force magnitudes."""
    points = np.array(points, float).reshape(-1, 3)
    forces = np.zeros((len(points), 2))
    magnitude_sums = np.zeros(len(points))
    for i, point in enumerate(points):
        delta = point[1:] - points[:, 1:]
        distance = np.sqrt((delta * delta).sum(axis=1))
        gap = distance - 2 * (point[0] + points[:, 0])
        strength = (distance <= radius) * k * k / np.where(gap == 0, 1e-9, gap) ** 2
        forces[i], magnitude_sums[i] = (strength[:, None] * delta).sum(axis=0), (
            strength * distance
        ).sum()
    return forces, magnitude_sums


def layout(points, edges, canvas_side, iterations):
    """Run a force-directed layout on points (size, x, y) and return their final (x, y).

    Uses rate 10, coefficient 0.3 and no margin.
    """
    points, k = np.array(points, float), 0.3 * canvas_side / math.sqrt(len(points))
    for iteration in range(1, iterations + 1):
        forces, _ = repulsive_forces(points, k)
        for a, b in edges:
            delta = points[a, 1:] - points[b, 1:]
            attraction = (
                delta * (math.hypot(*delta) - 2 * (points[a, 0] + points[b, 0])) / k
            )
            forces[a] -= attraction
            forces[b] += attraction
        magnitudes = np.linalg.norm(forces, axis=1, keepdims=True)
        displacements = (
            forces
            / magnitudes
            * np.minimum(magnitudes, canvas_side / 10 * (1 - iteration / iterations))
        )
        points[:, 1:] = np.clip(points[:, 1:] + displacements, 0, canvas_side)
    return points[:, 1:]


def crossing_share(segments):
    def separates_endpoints(line, other):
        (x1, y1, x2, y2), endpoints = line, (other[:2], other[2:])
        start_side, end_side = (
            np.sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) for x, y in endpoints
        )
        return start_side * end_side < 0

    all_segments = np.array(segments, float).T.copy()
    crossings = sum(
        (
            separates_endpoints(seg, all_segments)
            & separates_endpoints(all_segments, seg)
        ).sum()
        for seg in segments
    )
    return crossings / (len(segments) * (len(segments) - 1))
