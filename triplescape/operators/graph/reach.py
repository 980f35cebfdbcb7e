"""Neighbourhood size estimation with HyperLogLog sketches (Boldi, Rosa and Vigna, 2011).

A sketch is a row of one-byte registers. Each hop is one shuffle along packed edges, in which all sketches sent from one
task to another are compressed together. Vertices near the same hubs have near-identical sketches, which compress well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.graph.blocks import Block, edge_blocks, in_blocks
from triplescape.operators.graph.structure import add_reverse_edges, build_simple_links
from triplescape.operators.kernels import hash_rows
from triplescape.runtime.parcels import pack_bytes, unpack_bytes
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Batch size, in registers, for merging, compressing and estimating sketches.
_PIECE = 2**22

_NARROW_ROW_BYTES = 32


def reach(vertices: DataFrame, edges: DataFrame, precision: int = 10) -> DataFrame:
    """Count the vertices within one hop (exact) and within two and three hops (estimated) of each vertex.

    Vertices propagate sketches of 2^`precision` registers instead of sets, so a path through a hub costs no
    more than any other. The default precision has a standard error of 3.3%.
    """
    if not 4 <= precision <= 21:
        raise ValueError(f"precision must lie between 4 and 21, not {precision}")
    self_loops = vertices.filter("id IS NOT NULL").selectExpr("id AS src", "id AS dst")
    propagation_edges = materialize_to_parquet(
        add_reverse_edges(build_simple_links(vertices, edges)).unionByName(self_loops)
    )
    with edge_blocks(
        propagation_edges,
        other_rows=self_loops.count() * 2**precision // _NARROW_ROW_BYTES,
    ) as graph:
        parcels = graph.dealt(self_loops.selectExpr("src AS id", "0 AS tag"))
        for hop in (1, 2, 3):
            parcels = graph.stage(parcels, in_blocks(_send_sketches, precision, hop))
        estimates = materialize_to_parquet(
            graph.stage(
                parcels,
                in_blocks(_estimate_reach_sizes, precision),
                "two bigint, three bigint",
            )
        )
    one_hop_counts = propagation_edges.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("within_one")
    )
    return one_hop_counts.join(estimates, "id").selectExpr(
        "id",
        "within_one",
        "greatest(within_one, two) AS within_two",
        "greatest(within_one, two, three) AS within_three",
    )


def _send_sketches(
    precision: int, hop: int, block: Block, parcels: pa.Table
) -> pa.Table:
    """Propagate the sketches by one hop. Before the last hop, each task also retains its two-hop estimates."""
    sketches = (
        _init_sketches(block, precision)
        if hop == 1
        else _merge_received_sketches(block, parcels, precision)
    )
    self_messages = (
        [(block.task, "two", _estimate_cardinalities(sketches))] if hop == 3 else []
    )
    return pa.concat_tables(
        pack_bytes(messages, block.task)
        for messages in (self_messages, _pieces(block, sketches))
    )


def _estimate_reach_sizes(precision: int, block: Block, parcels: pa.Table) -> pa.Table:
    ((_, _, two_hop_bytes),) = unpack_bytes(parcels, "two")
    return block.rows(
        two=two_hop_bytes.view(np.int64),
        three=_estimate_cardinalities(
            _merge_received_sketches(block, parcels, precision)
        ),
    )


def _init_sketches(block: Block, precision: int) -> np.ndarray:
    """Build a singleton sketch per vertex. The low hash bits select a register, which stores the rank of the high bits."""
    hashes = hash_rows(block.vertices["id"]).view(np.uint64)
    sketches = np.zeros((block.vertex_count, 2**precision), np.uint8)
    sketches[np.arange(len(hashes)), hashes % 2**precision] = (
        44 - np.frexp(hashes >> 21)[1]
    )
    return sketches


def _pieces(
    block: Block, sketches: np.ndarray
) -> Iterator[tuple[int, str, np.ndarray]]:
    """Yield bounded-size batches of outgoing sketches for each destination task, in outbox route order."""
    senders = block.edges["vertex"][np.argsort(block.edges["receiver"], kind="stable")]
    counts = np.bincount(block.edges["receiver"], minlength=block.receiver_count)
    offsets = np.cumsum(counts) - counts
    batch_size = max(_PIECE // sketches.shape[1], 1)
    for task, receivers in block.outbox.by_peer():
        for start in range(0, len(receivers), batch_size):
            batch_receivers = receivers[start : start + batch_size]
            yield task, f"sketches {start}", _union_sketches(
                sketches, senders, offsets[batch_receivers], counts[batch_receivers]
            )


def _union_sketches(
    sketches: np.ndarray, senders: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Union the sketches in each slice of `senders`. Short slices are vectorised together; long ones run individually."""
    unions = sketches[senders[offsets]]
    max_short_length = min(counts.max(), 32)
    for position in range(1, max_short_length):
        rows = np.flatnonzero(counts > position)
        unions[rows] = np.maximum(
            unions[rows], sketches[senders[offsets[rows] + position]]
        )
    for row in np.flatnonzero(counts > max_short_length):
        unions[row] = sketches[senders[offsets[row] : offsets[row] + counts[row]]].max(
            axis=0
        )
    return unions


def _merge_received_sketches(
    block: Block, parcels: pa.Table, precision: int
) -> np.ndarray:
    """Union the sketches received by each vertex. Each task sends at most one sketch per vertex."""
    sketches = np.zeros((block.vertex_count, 2**precision), np.uint8)
    routes = dict(block.inbox.by_peer())
    for sender, kind, registers in unpack_bytes(parcels, "sketches"):
        start = int(kind.split()[1])
        batch = registers.reshape(-1, 2**precision)
        vertex_indexes = routes[sender][start : start + len(batch)]
        sketches[vertex_indexes] = np.maximum(sketches[vertex_indexes], batch)
    return sketches


def _estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate the cardinality of non-empty sketches using Ertl (2017), which is accurate for small and large sets."""
    num_registers = sketches.shape[1]
    inverse_powers = np.r_[0, 0.5 ** np.arange(1, 64)]
    batches = np.array_split(sketches, sketches.size // _PIECE + 1)
    harmonic_sums = np.concatenate(
        [inverse_powers[batch].sum(axis=1) for batch in batches]
    )
    zero_fraction = np.concatenate([(batch == 0).mean(axis=1) for batch in batches])
    sigma = zero_fraction + sum(
        zero_fraction ** (2.0**power) * 2.0 ** (power - 1) for power in range(1, 32)
    )
    return np.rint(
        num_registers**2 / (2 * np.log(2) * (num_registers * sigma + harmonic_sums))
    ).astype(np.int64)
