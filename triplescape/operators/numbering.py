"""Row numbering for groups of any size, without shuffling a whole group to one task as a window function would."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33
_MAX_ID = 2**63 - 1


def with_row_index(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "id"
) -> DataFrame:
    """Add a zero-based row index as column `name`, sorted by `order` and restarting for each `within` group.

    Rows are range-partitioned, sorted and materialized, so the index is stable across repeated reads.
    `order` should be unique within a group, because rows with equal keys cannot be split across partitions.
    """
    sort_keys = [*within, *order]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = materialize_to_parquet(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_serial", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    indexed_df = sorted_df.withColumn(
        name, partition_offset + F.col("_serial").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_serial")
    if not within:
        return indexed_df
    group_offsets = materialize_to_parquet(
        indexed_df.groupBy(*within).agg(F.min(name).alias("_first"))
    )
    return skew_lookup_join(indexed_df, group_offsets, within).select(
        *df.columns, (F.col(name) - F.col("_first")).alias(name)
    )


def top_n_per_group(
    df: DataFrame, n: int, order: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group, with their one-based rank in `place`.

    Spark limits each input partition to `n` rows per group before the shuffle (for `n` up to
    1000), so a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def find_unused_id_range(used_ids: DataFrame, count: int) -> int:
    """Return the start of `count` consecutive ids not in `used_ids`, directly after its maximum `id` if they fit."""
    max_used_id = used_ids.agg(F.max("id")).first()[0]
    if max_used_id is None:
        return 0
    if max_used_id + max(count, 1) <= _MAX_ID:
        return max_used_id + 1
    # By the pigeonhole principle, n ids leave at least one of the first n + 1 blocks unused.
    block_size = max(count, 1)
    used_blocks = used_ids.filter("id >= 0").selectExpr(f"id div {block_size} AS id")
    free_blocks = used_ids.sparkSession.range(used_ids.count() + 1).join(
        used_blocks.distinct(), "id", "left_anti"
    )
    return free_blocks.agg(F.min("id")).first()[0] * block_size
