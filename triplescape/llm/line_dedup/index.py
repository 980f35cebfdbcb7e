"""Sharded, array-backed index of a corpus's duplicate lines, using about 20 bytes per line.

Each line's key is hashed to 128 bits. The first half selects a shard, whose minimal perfect hash maps the line to a
slot in three arrays: a fingerprint (the second half), the number of documents containing it, and their maximum id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import to_list_array, parent_indices, segment_sums
from triplescape.llm.common.batches import ColumnBatch, map_batches
from triplescape.llm.common.corpus import doc_id, sanitize_text, workspace
from triplescape.llm.line_dedup.perfect_hash import PerfectHash
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions

LINES_PER_SHARD = 2**18

_SHARD_ARRAY_TYPES = {
    "levels": "int",
    "bits": "bigint",
    "fingerprints": "bigint",
    "counts": "int",
    "keepers": "bigint",
}
_BYTES_PER_LINE = 21
_MAX_COUNT = 2**31 - 1


@dataclass(frozen=True)
class LineIndex:
    """Index of the line keys with at least `min_chars` code points that occur in at least `min_documents` documents.

    `lines` is the total number of keys. `shards` has one row of arrays for each non-empty shard, out of `shard_count`.
    """

    shards: DataFrame
    shard_count: int
    lines: int
    min_chars: int
    min_documents: int

    @property
    def size_in_bytes(self) -> int:
        return self.lines * _BYTES_PER_LINE


def build_line_index(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 2,
    shard_lines: int = LINES_PER_SHARD,
) -> LineIndex:
    """Count the lines in `documents` and index them in shards of up to roughly `shard_lines` lines.

    The index supports any threshold of `min_documents` or higher. Rarer lines can never be removed, so they are not
    stored; the fingerprint check rejects them on lookup. Each row counts as one document, however often it repeats a
    line, and a null id is treated as the smallest id. Other columns are ignored. Empty input produces an empty index.
    """
    if min_documents < 1 or shard_lines < 1:
        raise ValueError(
            "an indexed line is in at least one document, and a shard takes at least one line"
        )
    spark = documents.sparkSession
    texts_df = documents.select(non_null_doc_id(), sanitize_text().alias("text"))
    line_hashes_df = map_batches(
        texts_df,
        partial(_distinct_line_hashes, min_chars=min_chars),
        "high bigint, low bigint, holder bigint",
    )
    with workspace(spark) as save:
        counts_df = line_hashes_df.groupBy("high", "low").agg(
            F.count("*").alias("count"), F.max("holder").alias("keeper")
        )
        common_lines_df = materialize_to_parquet(
            counts_df.filter(F.col("count") >= min_documents)
        )
        line_count = common_lines_df.count()
        shard_count = max(
            math.ceil(line_count / shard_lines), get_shuffle_partitions(spark)
        )
        schema = ", ".join(
            [
                "shard bigint",
                *(
                    f"{name} array<{element_type}>"
                    for name, element_type in _SHARD_ARRAY_TYPES.items()
                ),
            ]
        )
        shards_df = (
            common_lines_df.withColumn("shard", F.pmod("high", shard_count))
            .groupBy("shard")
            .applyInArrow(_build_shard, schema)
        )
        return LineIndex(
            save(shards_df), shard_count, line_count, min_chars, min_documents
        )


def non_null_doc_id() -> Column:
    """Return the document id, replacing null with the minimum bigint value."""
    return F.coalesce(doc_id(), F.lit(-(2**63))).alias("holder")


class LineBatch:
    """A batch of texts split into lines. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.

    `hashes`, `owners` (row indices) and `numbers` (line numbers) cover the keys of at least `min_chars` code points.
    """

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        split_lines = pc.split_pattern(texts.fill_null(""), "\n")
        self._texts = texts
        self._lines = split_lines.flatten()
        self._bounds = split_lines.offsets.to_numpy()
        self.counts = np.diff(self._bounds)
        trimmed = pc.ascii_trim_whitespace(self._lines)
        eligible_indices = np.flatnonzero(
            pc.utf8_length(trimmed).to_numpy() >= min_chars
        )
        keys = (
            pc.ascii_lower(trimmed.take(eligible_indices))
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        self.hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8"
        ).reshape(-1, 2)
        self.owners = parent_indices(self.counts)[eligible_indices]
        self.numbers = eligible_indices - self._bounds[self.owners]

    def without(self, row_indices: np.ndarray, line_numbers: np.ndarray) -> pa.Array:
        """Return the texts with the given lines removed."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._bounds[row_indices] + line_numbers] = False
        remaining_lines = to_list_array(
            self._lines.filter(keep_mask), segment_sums(keep_mask, self._bounds)
        )
        return pc.if_else(
            self._texts.is_valid(),
            pc.binary_join(remaining_lines, pa.scalar("\n", self._lines.type)),
            None,
        )


class DuplicateLines(NamedTuple):
    """The `positions` of the probed lines to remove, and the number of documents containing each of them."""

    positions: np.ndarray
    counts: np.ndarray


class IndexShard:
    """One row of `LineIndex.shards`, loaded for lookups."""

    def __init__(self, shards: pa.Table, row: int = 0) -> None:
        levels, bits, *arrays = (
            shards[name][row].values.to_numpy() for name in _SHARD_ARRAY_TYPES
        )
        self._hash = PerfectHash(levels, bits)
        self._fingerprints, self._counts, self._keepers = arrays

    def surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> DuplicateLines:
        """Find the lines that occur in at least `min_documents` documents and are retained by a different document."""
        slots = self._hash.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        positions = np.flatnonzero(
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )
        return DuplicateLines(positions, self._counts[slots[positions]])


def _distinct_line_hashes(batch: pa.RecordBatch, min_chars: int) -> ColumnBatch:
    """Return the distinct line hashes of each text."""
    lines = LineBatch(batch["text"], min_chars)
    line_hashes = pa.table(
        {"high": lines.hashes[:, 0], "low": lines.hashes[:, 1], "owner": lines.owners}
    )
    distinct_hashes = line_hashes.group_by(
        line_hashes.column_names, use_threads=False
    ).aggregate([])
    high, low, row_indices = (
        distinct_hashes[name].to_numpy() for name in line_hashes.column_names
    )
    return {"high": high, "low": low, "holder": batch["holder"].to_numpy()[row_indices]}


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low, counts, max_doc_ids = (
        lines[name].to_numpy() for name in ("high", "low", "count", "keeper")
    )
    keys = np.column_stack([high, low]).view(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    counts = np.minimum(counts, _MAX_COUNT).astype(np.int32)
    arrays = (
        perfect_hash.levels,
        perfect_hash.bits.view(np.int64),
        low[slot_order],
        counts[slot_order],
        max_doc_ids[slot_order],
    )
    return pa.table(
        [lines["shard"][:1], *(to_list_array(array, [len(array)]) for array in arrays)],
        ["shard", *_SHARD_ARRAY_TYPES],
    )
