"""Store a tokenised corpus as ORC files that support parallel reads by stripe and lookups by document id."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
)
from triplescape.llm.common.batches import (
    ColumnBatch,
    add_batch_columns,
    map_partitions,
)
from triplescape.llm.common.corpus import select_texts
from triplescape.llm.common.tokens import TokenEncoder, num_encoding_tasks
from triplescape.runtime.files import Location

_FILE_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)

# Global token offset of each shard, one per line. Written last, so it also serves as the completion marker.
_SHARD_OFFSETS_PATH = "_shard_starts"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
    bloom_fpp: float = 0.01,
    min_shard_bytes: int = 4 * 2**20,
    max_shard_bytes: int = 2**30,
) -> None:
    """Tokenise each text in full, append `end_id`, and write the token ids to a new `folder`, sorted by doc_id.

    Each shard is one ORC file covering a doc_id range. Integers are run-length encoded (RLE v2). Every stripe has a
    row index entry and a doc_id Bloom filter per `index_stride` rows. There is at most one shard per
    `min_shard_bytes` of text, but at least one per `max_shard_bytes`, which bounds the cost of a task retry.

    A null or empty text is encoded as just `end_id`. Every row is written, including duplicates; rows with the same
    doc_id are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces a
    readable, empty corpus. Fails if `folder` already exists.
    """
    spark = documents.sparkSession
    # The last sort key allows even identical rows to be split across shards.
    texts = select_texts(documents).withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    num_shards = num_encoding_tasks(
        spark, total_bytes or 0, min_shard_bytes, max_shard_bytes
    )
    sorted_texts = (
        texts.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encoded = map_partitions(
        sorted_texts,
        partial(_encode_shard, encoder=TokenEncoder(spark, tokenizer_path, end_id)),
        _FILE_SCHEMA,
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_fpp,
    }
    encoded.write.options(**options).orc(folder)
    shard_sizes = dict(_scan(spark, folder).groupBy("shard").sum("n_tokens").collect())
    shard_offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    (Location(spark, folder) / _SHARD_OFFSETS_PATH).write_text(
        "".join(f"{offset}\n" for offset in shard_offsets)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, where `start` is its global token offset.

    This is a plain ORC scan: large files are split across tasks at stripe boundaries, and a filter on `doc_id`
    prunes files, stripes and row groups using their statistics and Bloom filters.
    """
    shard_offsets = (Location(spark, folder) / _SHARD_OFFSETS_PATH).read_text().split()
    start = F.split(F.lit(",".join(shard_offsets)), ",").cast("array<bigint>")[
        F.col("shard")
    ] + F.col("shard_start")
    return _scan(spark, folder).select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def with_crc32(df: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32`, the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(batch: pa.RecordBatch) -> ColumnBatch:
        ids, sizes = flatten_list_array(batch["ids"])
        ids = ids.astype("<i4", copy=False)
        return {
            "ids_crc32": [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(sizes_to_offsets(sizes).tolist())
            ]
        }

    return add_batch_columns(df, compute_checksums, "ids_crc32 bigint", drop=["ids"])


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_FILE_SCHEMA).orc(folder)


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder
) -> Iterator[ColumnBatch]:
    shard = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        ids, token_counts = encoder.encode(batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "shard": np.full(len(batch), shard),
            "shard_start": token_offset + sizes_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
            "ids": to_list_array(ids, token_counts),
        }
        token_offset += len(ids)
