"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Based on Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from triplescape.llm.common.batches import ColumnBatch, map_partitions
from triplescape.llm.common.corpus import select_texts
from triplescape.llm.common.tokens import TokenEncoder, num_encoding_tasks

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"

# A sequence id stores its index within the partition in this many low bits, and the partition id above them.
_SEQUENCE_BITS = 36


class OpenBins:
    """Tracks up to `limit` open bins. Bit f of a bitmask is set if some bin has exactly f free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._free_bits = self._open = self._opened = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset within it."""
        if fit_mask := self._free_bits >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            # An item that fills a whole bin does not count towards the open-bin limit.
            if self._open == self._limit and size < self._capacity:
                self._take(_lowest_set_bit(self._free_bits))
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > size:
            self._by_free[free_space - size].append(bin_id)
            self._free_bits |= 1 << free_space - size
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 1024,
    min_lane_bytes: int = 16 * 2**20,
    max_lane_bytes: int = 2**30,
) -> DataFrame:
    """Tokenize and pack documents, returning (doc_id, piece, start, length, sequence_id, offset, ids) per piece.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than `capacity` are split,
    into full pieces and a remainder. `start` is a piece's position in its document and `offset` is its position in
    its sequence. `ids` are little-endian unsigned 32-bit integers, the format training data loaders read.

    Documents are hash-partitioned, and each partition (lane) is packed by one task with its own `open_bins`. Every
    partition leaves a few sequences underfilled, so there is at most one partition per `min_lane_bytes` of text. A
    lost partition must be repacked, so there is always at least one per `max_lane_bytes`. Each partition processes
    its documents in groups of about `open_bins`, longest first, so that short documents arrive while the bins they
    fit are still open. The order depends only on the row contents, so task retries produce the same packing.

    A null or empty text is encoded as just `end_id`. Every row is packed, including rows with null or duplicate
    ids. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("the capacity and the number of open bins must be positive")
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    row_count, total_bytes = texts_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_partitions = num_encoding_tasks(
        spark, total_bytes or 0, min_lane_bytes, max_lane_bytes
    )
    num_groups = max(math.ceil(row_count / (num_partitions * open_bins)), 1)
    partitioned_df = texts_df.withColumn(
        "draw", F.xxhash64("doc_id", "text")
    ).repartitionById(num_partitions, F.hash("draw"))
    sorted_df = partitioned_df.sortWithinPartitions(
        F.pmod("draw", F.lit(num_groups)), F.desc(F.octet_length("text")), "draw"
    )
    pack = partial(
        _pack_partition,
        encoder=TokenEncoder(spark, tokenizer_file, end_id),
        capacity=capacity,
        open_bins=open_bins,
    )
    return map_partitions(sorted_df.drop("draw"), pack, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return training rows as (sequence_id, ids, doc_ids, offsets), with each piece's offset for attention masks."""
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr("sort_array(collect_list(struct(offset, doc_id))) AS parts"),
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    capacity: int,
    open_bins: int,
) -> Iterator[ColumnBatch]:
    bins = OpenBins(capacity, open_bins)
    base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for batch in batches:
        token_ids, token_counts = encoder.encode(batch["text"])
        piece_counts = -(-token_counts // capacity)
        row_indices = parent_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            token_counts[row_indices] - piece_indices * capacity, capacity
        )
        bin_ids, offsets = np.array(
            [bins.place(length) for length in lengths.tolist()]
        ).T
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "sequence_id": base_sequence_id + bin_ids,
            "offset": offsets,
            "ids": [
                piece.tobytes()
                for piece in np.split(
                    token_ids.astype("<u4"), sizes_to_offsets(lengths)[1:-1]
                )
            ],
        }
