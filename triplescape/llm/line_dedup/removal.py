"""Remove lines that occur in many documents by probing an array-backed index instead of joining on lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import to_list_array, parent_indices, run_start_mask
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns, map_batches
from triplescape.llm.common.corpus import (
    DOC_KEY,
    doc_key,
    sanitize_text,
    unwrap_columns,
    workspace,
    wrap_columns,
)
from triplescape.llm.line_dedup.index import (
    LineIndex,
    LineBatch,
    IndexShard,
    non_null_doc_id,
    build_line_index,
)
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_min_task_rows
from triplescape.runtime.skew import BLOCK, HotKeys, skew_lookup_join

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

_DROPPED_LINES_SCHEMA = "dropped_lines array<struct<line: int, n_documents: int>>"


def remove_common_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return every row of `documents`, removing long lines that occur in at least `min_documents` documents.

    Texts are split on LF. Lines are compared after trimming ASCII whitespace and lowercasing A-Z, and count as long
    if they then have at least `min_chars` code points. Only the document with the largest id keeps such a line,
    including all its occurrences. Other lines are unchanged. Adds or overwrites two columns: `n_lines`, the count
    before removal, and `dropped_lines` (line, n_documents), sorted by zero-based line. Other columns pass through.

    A null or empty text counts as one empty line and is returned unchanged; a text that loses every line becomes
    empty. Texts and lines are never truncated. Every row counts as a document, including duplicates. Rows tied for
    the largest id all keep the line, and a null id is treated as the smallest. Empty input produces empty output.
    """
    index = build_line_index(documents, min_chars, min_documents)
    return remove_indexed_lines(documents, index, min_documents, broadcast_bytes)


def remove_indexed_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Like `remove_common_lines`, but use the counts in a prebuilt `index`, which may come from another corpus.

    An index of up to `broadcast_bytes` is broadcast and probed as the documents are scanned. For a larger index,
    line hashes are shuffled to its shards instead. Both strategies give the same result.
    """
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index has no lines of fewer than {index.min_documents} documents"
        )
    remove_lines = (
        _remove_via_broadcast
        if index.size_in_bytes <= broadcast_bytes
        else _remove_via_shuffle
    )
    return unwrap_columns(
        remove_lines(documents, index, min_documents),
        documents,
        "n_lines",
        "dropped_lines",
    )


def _remove_via_broadcast(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        index.shards.toArrow()
    )
    shard_count = index.shard_count
    min_chars = index.min_chars
    shards: dict[int, IndexShard] = {}

    def deduplicate_batch(batch: pa.RecordBatch) -> ColumnBatch:
        if not shards:
            shards.update(
                (shard_id, IndexShard(broadcast_index.value, row))
                for row, shard_id in enumerate(
                    broadcast_index.value["shard"].to_pylist()
                )
            )
        lines = LineBatch(batch["text"], min_chars)
        doc_ids = batch["holder"].to_numpy()[lines.owners]
        counts = _lookup_duplicate_counts(
            shards, shard_count, lines.hashes, doc_ids, min_documents
        )
        row_indices = lines.owners[counts > 0]
        line_numbers = lines.numbers[counts > 0]
        dropped_lines = pa.StructArray.from_arrays(
            [line_numbers, counts[counts > 0]], ["line", "n_documents"]
        )
        return {
            "text": lines.without(row_indices, line_numbers),
            "n_lines": lines.counts,
            "dropped_lines": to_list_array(
                dropped_lines, np.bincount(row_indices, minlength=len(batch))
            ),
        }

    return add_batch_columns(
        wrap_columns(documents, non_null_doc_id()),
        deduplicate_batch,
        f"text string, n_lines bigint, {_DROPPED_LINES_SCHEMA}",
    )


def _lookup_duplicate_counts(
    shards: Mapping[int, IndexShard],
    shard_count: int,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Return the document count of each line to remove, and 0 for each line to keep."""
    counts = np.zeros(len(hashes), np.int32)
    shard_ids = hashes[:, 0] % shard_count
    order = np.argsort(shard_ids)
    for probe_indices in np.split(
        order, np.flatnonzero(run_start_mask(shard_ids[order]))
    )[1:]:
        if shard := shards.get(shard_ids[probe_indices[0]]):
            duplicates = shard.surplus(
                hashes[probe_indices], doc_ids[probe_indices], min_documents
            )
            counts[probe_indices[duplicates.positions]] = duplicates.counts
    return counts


def _remove_via_shuffle(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Shuffle probes to their shards, replicating hot shards per shard-sized block of probes to avoid task skew."""
    spark = documents.sparkSession
    texts_df = documents.select(
        doc_key(), non_null_doc_id(), sanitize_text().alias("text")
    )
    schema = f"{DOC_KEY}, holder bigint, line int, high bigint, low bigint"
    with workspace(spark) as save:
        probes_df = materialize_to_parquet(
            map_batches(
                texts_df, partial(_build_probes, min_chars=index.min_chars), schema
            )
        )
        probes_df = probes_df.withColumn("shard", F.pmod("high", index.shard_count))
        hot_shards = HotKeys.find(
            probes_df,
            ["shard"],
            max(index.lines // index.shard_count, get_min_task_rows(spark)),
        )
        grouped_probes = hot_shards.left(
            probes_df, salt="xxhash64(doc_key, line, spark_partition_id())"
        ).groupBy("shard", BLOCK)
        matches_df = grouped_probes.cogroup(
            hot_shards.right(index.shards).groupBy("shard", BLOCK)
        ).applyInArrow(
            partial(_probe_shard, min_documents=min_documents),
            f"{DOC_KEY}, line int, n_documents int",
        )
        dropped_lines_agg = F.sort_array(
            F.collect_set(F.struct("line", "n_documents"))
        ).alias("dropped_lines")
        dropped_lines_df = save(matches_df.groupBy("doc_key").agg(dropped_lines_agg))
    joined_df = skew_lookup_join(
        wrap_columns(documents, doc_key()), dropped_lines_df, "doc_key", "left"
    )
    joined_df = joined_df.withColumn(
        "dropped_lines", F.expr("coalesce(dropped_lines, array())")
    )
    return add_batch_columns(
        joined_df,
        partial(_drop_lines, min_chars=index.min_chars),
        "text string, n_lines bigint",
    )


def _build_probes(batch: pa.RecordBatch, min_chars: int) -> ColumnBatch:
    lines = LineBatch(batch["text"], min_chars)
    doc_columns = {
        name: batch[name].take(lines.owners) for name in ("doc_key", "holder")
    }
    return doc_columns | {
        "line": lines.numbers,
        "high": lines.hashes[:, 0],
        "low": lines.hashes[:, 1],
    }


def _probe_shard(probes: pa.Table, shard: pa.Table, *, min_documents: int) -> pa.Table:
    positions = counts = np.empty(0, np.int32)
    if len(shard):
        hashes = np.column_stack([probes["high"].to_numpy(), probes["low"].to_numpy()])
        positions, counts = IndexShard(shard).surplus(
            hashes, probes["holder"].to_numpy(), min_documents
        )
    return (
        probes.select(["doc_key", "line"])
        .take(positions)
        .append_column("n_documents", pa.array(counts))
    )


def _drop_lines(batch: pa.RecordBatch, min_chars: int) -> ColumnBatch:
    lines = LineBatch(batch["text"], min_chars)
    dropped_lines = batch["dropped_lines"]
    row_indices = parent_indices(dropped_lines.value_lengths().to_numpy())
    line_numbers = dropped_lines.flatten().field("line").to_numpy()
    return {"text": lines.without(row_indices, line_numbers), "n_lines": lines.counts}
