"""Vectorized kernels that compute pairwise sums inside tasks, without materializing pairs as rows.

Block-wise kernels require the rows of each `block` to be contiguous. Blocks are bounded in size, and Spark
co-locates the rows of each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from triplescape.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Replaces a zero gap between touching nodes to avoid division by zero.
TOUCHING_GAP = 1e-9

_STRIP_SIZE = 16
_PAIRS_PER_STEP = 32_768
_MIN_FILL_RATIO = 0.75
# Smallest gap, as a fraction of the graph's extent, at which coordinate products are precise enough.
_SAFE_GAP = 1e-5

Columns = dict[str, np.ndarray]


def select(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: values[rows] for name, values in columns.items()}


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct key, sorted by key, and the inverse index of every row."""
    order = np.lexsort(keys[::-1])
    is_first = np.any([_mark_run_starts(key[order]) for key in keys], axis=0)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a row-wise hash of the given 64-bit numeric columns."""
    hashes = np.uint64(len(columns))
    for column in columns:
        hashes = hash_array(hashes + column.view(np.uint64))
    return hashes.view(np.int64)


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Regroup batches so that no block is split, renumbering the blocks of each output batch from 0."""

    def to_columns(chunks: list[pa.RecordBatch]) -> Columns:
        table = pa.Table.from_batches(chunks)
        arrays = {name: table[name].to_numpy() for name in table.column_names}
        return arrays | {"block": np.cumsum(_mark_run_starts(arrays["block"])) - 1}

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        last_block_start = np.flatnonzero(blocks != blocks[-1]).max(initial=-1) + 1
        if last_block_start:
            yield to_columns([*pending, batch[:last_block_start]])
            pending = []
        pending.append(batch[last_block_start:])
    if pending:
        yield to_columns(pending)


def compute_repulsion_field(probes: Columns, sources: Columns) -> np.ndarray:
    """Compute each probe's repulsion per unit weight from its block's sources, and its gradient, as complex numbers.

    Probes are processed in strips, and strips with similar source counts are padded into one array, so
    thousands of tiny blocks need as few NumPy calls as one large block.
    """
    block = probes["block"]
    field = np.zeros((2, len(block)), complex)
    first_probe = np.flatnonzero(
        (np.arange(len(block)) - np.searchsorted(block, block)) % _STRIP_SIZE == 0
    )
    last_probe = np.r_[first_probe[1:], len(block)] - 1
    first_source = np.searchsorted(sources["block"], block[first_probe])
    source_count = (
        np.searchsorted(sources["block"], block[first_probe], "right") - first_source
    )
    strips = np.argsort(-source_count, kind="stable")[: np.count_nonzero(source_count)]
    while len(strips):
        offsets = np.arange(source_count[strips[0]])
        batch, strips = np.split(
            strips, [max(1, _PAIRS_PER_STEP // (_STRIP_SIZE * len(offsets)))]
        )
        valid_mask = offsets < source_count[batch, None]
        probe_idx = np.minimum(
            first_probe[batch, None] + np.arange(_STRIP_SIZE), last_probe[batch, None]
        )
        source_idx = first_source[batch, None] + offsets * valid_mask
        field[:, probe_idx] = _sum_repulsion(
            probes,
            probe_idx[:, :, None],
            sources,
            source_idx[:, None, :],
            valid_mask[:, None, :],
        )
    return field


def _sum_repulsion(
    probes: Columns,
    probe_idx: np.ndarray,
    sources: Columns,
    source_idx: np.ndarray,
    valid_mask: np.ndarray,
) -> list:
    """Sum the forces that the indexed sources exert on the indexed probes, and their gradients, over the last axis."""
    dx, dy = (probes[axis][probe_idx] - sources[axis][source_idx] for axis in "xy")
    distance, gap = dx * dx, dy * dy
    np.sqrt(np.add(distance, gap, out=distance), out=distance)
    np.subtract(
        distance,
        np.add(2 * probes["size"][probe_idx], 2 * sources["size"][source_idx], out=gap),
        out=gap,
    )
    squared_gap = np.square(gap, out=gap)
    squared_gap[squared_gap == 0] = TOUCHING_GAP**2
    strength = np.divide(
        sources["weight"][source_idx] * valid_mask, squared_gap, out=squared_gap
    )
    if "reach" in probes:
        strength *= distance <= probes["reach"][probe_idx]
    if "below_x" in probes:
        # Offsets of 0 or 1 on both axes mean the source was already counted for this target one level down.
        offset_x, offset_y = (
            probes[axis][probe_idx] - sources[axis][source_idx]
            for axis in ("below_x", "below_y")
        )
        strength *= (offset_x | offset_y).view(np.uint32) > 1
    force = np.vecdot(dx, strength) + 1j * np.vecdot(dy, strength)
    if not probes["shared"][probe_idx].any():
        return [force, np.zeros_like(force)]
    # The far-field force is 1 / conj(delta), which changes by -conj(offset) / conj(delta)^2.
    strength /= np.maximum(distance * distance, TOUCHING_GAP)
    return [
        force,
        -np.vecdot(dx * dx - dy * dy, strength) - 2j * np.vecdot(dx * dy, strength),
    ]


class AllPairsRepulsion:
    """Exact all-pairs repulsion within each graph of a task, with batching precomputed for reuse across iterations.

    Graphs of similar size are padded into one array with zero-weight vertices. Each pairwise distance is
    used for both vertices of the pair.
    """

    def __init__(self, vertices: Columns) -> None:
        order = np.argsort(vertices["graph"], kind="stable")
        _, starts, counts = np.unique(
            vertices["graph"][order], return_index=True, return_counts=True
        )
        graphs = np.argsort(-counts, kind="stable")
        self._stacks = []
        self._room = np.empty((2, counts.max(initial=_PAIRS_PER_STEP)))
        while len(graphs):
            width = counts[graphs[0]]
            num_similar = np.count_nonzero(counts[graphs] >= _MIN_FILL_RATIO * width)
            batch, graphs = np.split(
                graphs,
                [
                    max(
                        1,
                        min(num_similar, 2 * _PAIRS_PER_STEP // (_STRIP_SIZE * width)),
                    )
                ],
            )
            valid_mask = np.arange(width) < counts[batch, None]
            vertex_idx = order[starts[batch, None] + np.arange(width) * valid_mask]
            self._stacks.append(
                (
                    vertex_idx,
                    valid_mask,
                    2 * vertices["size"][vertex_idx],
                    vertices["mass"][vertex_idx] * valid_mask,
                )
            )

    def pushes(self, points: np.ndarray, is_moving: np.ndarray) -> np.ndarray:
        """Return the repulsive force per unit weight on each point, or 0 for graphs that have stopped moving."""
        forces = np.zeros_like(points)
        for vertex_idx, valid_mask, clearance, weight in self._stacks:
            if (active := is_moving[vertex_idx[:, 0]]).any():
                vertex_idx = vertex_idx[active]
                valid_mask = valid_mask[active]
                sums = _compute_pairwise_repulsion(
                    points.take(vertex_idx, axis=1),
                    clearance[active],
                    weight[active],
                    self._room,
                )
                for axis_forces, axis_sums in zip(forces, sums, strict=True):
                    axis_forces[vertex_idx[valid_mask]] = axis_sums[valid_mask]
        return forces


def _compute_pairwise_repulsion(
    points: np.ndarray, clearance: np.ndarray, weight: np.ndarray, buffers: np.ndarray
) -> np.ndarray:
    """Compute the repulsive forces on `points`, an array of shape (axis, graph, vertex).

    Each strip of vertices is paired with itself and all later vertices. Squared distances and sums are computed as
    matrix products. These lose precision when two nodes nearly touch, so such pairs are recomputed directly from
    their coordinate differences.
    """
    (num_graphs, width), ones, end = weight.shape, np.ones_like(weight), 0
    x, y = centred = points - points[..., :1]
    squared_norms = x * x + y * y
    left_factors = np.stack(
        [-2 * x, -2 * y, squared_norms, ones, clearance, ones], axis=2
    )
    right_factors = np.stack([x, y, ones, squared_norms, ones, clearance], axis=1)
    moments = np.stack([weight * x, weight * y, weight], axis=2)
    totals = np.zeros_like(moments)
    near_forces = np.zeros_like(points)
    min_squared_gap = _SAFE_GAP**2 * squared_norms.max()
    while (start := end) < width:
        end = min(
            start + max(1, _PAIRS_PER_STEP // (num_graphs * (width - start))), width
        )
        gap, pair_clearance = (
            buffer[: num_graphs * (end - start) * (width - start)].reshape(
                num_graphs, end - start, -1
            )
            for buffer in buffers
        )
        np.sqrt(
            np.abs(
                np.matmul(
                    left_factors[:, start:end, :4],
                    right_factors[:, :4, start:],
                    out=gap,
                ),
                out=gap,
            ),
            out=gap,
        )
        gap -= np.matmul(
            left_factors[:, start:end, 4:],
            right_factors[:, 4:, start:],
            out=pair_clearance,
        )
        if not np.square(gap, out=gap).min() > min_squared_gap:
            graph, target, source = near_pairs = np.unravel_index(
                np.flatnonzero(~(gap > min_squared_gap)), gap.shape
            )
            delta = points[:, graph, start + target] - points[:, graph, start + source]
            exact_gap = (
                np.sqrt(np.square(delta).sum(axis=0)) - pair_clearance[near_pairs]
            )
            delta /= np.square(np.where(exact_gap == 0, TOUCHING_GAP, exact_gap))
            np.add.at(
                near_forces,
                (slice(None), graph, start + target),
                delta * weight[graph, start + source],
            )
            np.add.at(
                near_forces,
                (slice(None), graph, start + source),
                -delta * weight[graph, start + target] * (start + source >= end),
            )
            gap[near_pairs] = np.inf
        strength = np.reciprocal(gap, out=gap)
        totals[:, start:end] += strength @ moments[:, start:]
        totals[:, end:] += strength[..., end - start :].mT @ moments[:, start:end]
    return near_forces + centred * totals[..., 2] - np.moveaxis(totals[..., :2], 2, 0)


def crossing_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (dataset, pairs, crossings) for each block of segments. A shared endpoint is not a crossing."""
    for columns in _rebatch_by_block(batches):
        block_sizes = np.bincount(columns["block"])
        block_ends = np.cumsum(block_sizes)
        crossings = np.zeros(block_ends[-1], dtype=np.int64)
        segments = np.stack([columns[name] for name in ("x1", "y1", "x2", "y2")])
        for lag in range(1, block_sizes.max()):
            first = segments[:, :-lag]
            second = segments[:, lag:]
            same_block = columns["block"][:-lag] == columns["block"][lag:]
            crossings[:-lag] += (
                same_block
                & _straddles_line(first, second)
                & _straddles_line(second, first)
            )
        yield pa.record_batch(
            {
                "dataset": pa.array(columns["dataset"][block_ends - 1], pa.string()),
                "pairs": block_sizes * (block_sizes - 1) // 2,
                "crossings": np.add.reduceat(crossings, block_ends - block_sizes),
            }
        )


def _straddles_line(lines: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return whether each segment's endpoints lie strictly on opposite sides of the corresponding line."""
    x1, y1, x2, y2 = lines
    with np.errstate(all="ignore"):
        sides = [
            np.sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))
            for x, y in (segments[:2], segments[2:])
        ]
    return sides[0] * sides[1] < 0
