"""Size-bounded blocked Bloom filters over 64-bit hashes. Saturation adds false positives, never false negatives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.session import fits_broadcast
from triplescape.runtime.skew import skew_lookup_join

_BIT_SHIFTS = (0, 6, 12, 18)
_BLOCK_SHIFT = 24
_MAX_BROADCAST_BLOCKS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter for vectorized code on executors. Uses at most 32 MB regardless of the number of hashes."""

    blocks: np.ndarray

    MAX_BLOCKS = 2**22

    @classmethod
    def of(cls, df: DataFrame, hash_expr: str, size: int | None = None) -> BloomFilter:
        """Build a filter over `hash_expr` with `size` blocks, derived from the row count by default."""
        size = min(size or 4 * df.count() + 1, cls.MAX_BLOCKS)
        nonempty_blocks = _build_filter_blocks(df, hash_expr, size).toArrow()
        blocks = np.zeros(size, np.int64)
        blocks[nonempty_blocks["_filter_block"].to_numpy()] = nonempty_blocks[
            "_filter_bits"
        ].to_numpy()
        return cls(blocks.view(np.uint64))

    def block_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> _BLOCK_SHIFT) % len(self.blocks)).view(np.int64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        blocks = self.blocks[self.block_of(hashes)]
        candidate_indices = np.flatnonzero(blocks)
        blocks = blocks[candidate_indices]
        hashes = hashes[candidate_indices]
        for shift in _BIT_SHIFTS:
            matches = np.flatnonzero(blocks >> (hashes >> shift & 63) & 1)
            blocks = blocks[matches]
            hashes = hashes[matches]
            candidate_indices = candidate_indices[matches]
        return candidate_indices


def bloom_filtered_lookup(
    df: DataFrame, lookup_table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run `skew_lookup_join` for wide rows, such as documents, when few match the materialized `lookup_table`.

    The join key must have the same type on both sides. If the table is too large to broadcast, a Bloom filter of its
    keys is broadcast instead, and the rows that it rejects are not shuffled.
    """
    if fits_broadcast(lookup_table):
        return skew_lookup_join(df, lookup_table, key, how)
    hash_expr = f"xxhash64({key})"
    size = min(lookup_table.count() // 4 + 1, _MAX_BROADCAST_BLOCKS)
    blocks = F.broadcast(_build_filter_blocks(lookup_table, hash_expr, size))
    with_filter_bits = df.join(
        blocks, F.expr(f"_filter_block = {block_index_sql(hash_expr, size)}"), "left"
    )
    might_match = F.expr(
        f"~coalesce(_filter_bits, 0L) & ({_bit_mask_sql(hash_expr)}) = 0"
    )
    joined = skew_lookup_join(
        with_filter_bits.filter(might_match).select(*df.columns), lookup_table, key, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        with_filter_bits.filter(~might_match).select(*df.columns),
        allowMissingColumns=True,
    )


def block_index_sql(hash_expr: str, size: int) -> str:
    return f"shiftrightunsigned({hash_expr}, {_BLOCK_SHIFT}) % {size}"


def _bit_mask_sql(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )


def _build_filter_blocks(df: DataFrame, hash_expr: str, size: int) -> DataFrame:
    grouped = df.groupBy(F.expr(f"{block_index_sql(hash_expr, size)} AS _filter_block"))
    return grouped.agg(F.expr(f"bit_or({_bit_mask_sql(hash_expr)}) AS _filter_bits"))
