"""Collision detection for large sets of signatures in which few keys collide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from triplescape.llm.common.arrays import to_list_array, run_start_mask
from triplescape.llm.common.batches import (
    ColumnBatch,
    map_partitions,
    map_batches,
    align_batches_by_key,
)
from triplescape.runtime.session import get_shuffle_partitions

Entries = dict[str, np.ndarray]

_COLUMNS = ("key", "node", "tag")


class Signatures(NamedTuple):
    """Unsigned 64-bit `keys`, each with the index of its source text (`owners`) and a caller-defined tag."""

    keys: np.ndarray
    owners: np.ndarray
    tags: np.ndarray | int = 0


def find_colliding_signatures(
    texts: DataFrame, signature_func: Callable[[pa.Array], Signatures]
) -> DataFrame:
    """Return the distinct signatures (key, node, tag) of `texts` (node, text) that share a key with another one."""

    def entries_of(batch: pa.RecordBatch) -> Entries:
        nodes, first_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        keys, text_indices, tags = signature_func(batch["text"].take(first_indices))
        return {
            "key": keys,
            "node": nodes[text_indices],
            "tag": np.broadcast_to(tags, len(keys)),
        }

    # Duplicate texts emit the same signatures, but at most once per batch.
    collisions = find_colliding_entries(texts.select("node", "text"), entries_of)
    return collisions.repartition(
        get_shuffle_partitions(texts.sparkSession), "key", "node"
    ).distinct()


def find_colliding_entries(
    df: DataFrame, entries_of: Callable[[pa.RecordBatch], Entries]
) -> DataFrame:
    """Return the entries (key, node, tag) extracted from `df` that share a key with a different entry.

    Entries are packed into arrays for the shuffle, with one shard per shuffle partition. Spark sorts each shard,
    spilling if needed, and the result is streamed key by key, so no shard has to fit in memory.

    Each batch sends only one representative per key to that key's shard; collisions detected within the batch are
    spread across all shards. A hot key therefore costs no more than in a partial aggregation. The input order must
    be deterministic, as from a scan, so that a retried task sees the same batches.
    """
    shards = get_shuffle_partitions(df.sparkSession)
    schema = ", ".join(
        [
            "shard int",
            "known array<boolean>",
            *(f"{name} array<bigint>" for name in _COLUMNS),
        ]
    )
    packed = map_batches(
        df, partial(_pack_entries, entries_of, shards), schema
    ).repartitionById(shards, "shard")
    value_columns = ("node", "tag", "known")
    entries = packed.selectExpr("posexplode(key) AS (place, key)", *value_columns)
    entries = entries.selectExpr(
        "key", *(f"{name}[place] AS {name}" for name in value_columns)
    )
    return map_partitions(
        entries.sortWithinPartitions("key"),
        _filter_collisions,
        "key bigint, node bigint, tag bigint",
    )


def _pack_entries(
    entries_of: Callable[[pa.RecordBatch], Entries], shards: int, batch: pa.RecordBatch
) -> ColumnBatch:
    entries = entries_of(batch)
    key_order = np.argsort(entries["key"])
    is_collision, is_representative = np.empty((2, len(key_order)), bool)
    is_collision[key_order], is_representative[key_order] = _collision_masks(
        {name: values[key_order] for name, values in entries.items()}
    )
    # Keep adjacent entries in the same shard so that they compress well.
    round_robin_keys = (
        entries["key"][:1] + np.arange(len(is_collision), dtype=np.uint64) // 64
    )
    output_indices = np.flatnonzero(is_collision | is_representative)
    shard_ids = (
        np.where(is_representative, entries["key"], round_robin_keys)[output_indices]
        % shards
    ).astype(np.min_scalar_type(shards))
    shard_order = output_indices[np.argsort(shard_ids, kind="stable")]
    nonempty_shards, sizes = np.unique(shard_ids, return_counts=True)
    columns = {
        name: values[shard_order].view(np.int64) for name, values in entries.items()
    } | {"known": is_collision[shard_order]}
    return {"shard": nonempty_shards.astype(np.int32)} | {
        name: to_list_array(values, sizes) for name, values in columns.items()
    }


def _filter_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in align_batches_by_key(batches, "key"):
        entries = {name: batch[name].to_numpy() for name in _COLUMNS}
        is_collision = (
            batch["known"].to_numpy(zero_copy_only=False) | _collision_masks(entries)[0]
        )
        yield {name: values[is_collision] for name, values in entries.items()}


def _collision_masks(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over key-sorted entries: those sharing a key with a different entry, and the first per key."""
    is_first = run_start_mask(entries["key"])
    group_ids = np.cumsum(is_first) - 1
    differs_from_previous = ~is_first & (
        run_start_mask(entries["node"]) | run_start_mask(entries["tag"])
    )
    return (
        np.bincount(group_ids[differs_from_previous], minlength=len(group_ids))[
            group_ids
        ]
        > 0,
        is_first,
    )
