"""Skew-resistant joins for data where one key, such as a hub entity, accounts for a large share of the rows.

Spark's built-in skew handling is based on shuffle size in bytes. Rows with a hot key are often similar and compress
so well that Spark misses the skew, so this module detects hot keys by row count and salts them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.scratch import checkpoint_dataframe
from triplescape.runtime.session import (
    get_broadcast_threshold,
    fits_broadcast,
    get_min_task_rows,
    get_shuffle_partitions,
)

BLOCK = "_block"
MAX_HOT_KEYS = 200_000

# Salt buckets are hash-partitioned and several can share a partition, so each is kept well below the partition size.
SALT_BUCKETS_PER_PARTITION = 4

# Expected number of occurrences in the `skew_lookup_join` sample of a key that fills a minimum-size task.
_MIN_SAMPLES_PER_HOT_KEY = 300

# Spark estimates a projection's size as a fraction of the table's compressed files, which can be under a byte per row.
# Unless the estimate is below the broadcast threshold by this factor, count the rows and assume `_KEY_BYTES` for each.
_SAFE_ESTIMATE, _KEY_BYTES = 16, 8


@dataclass(frozen=True)
class HotKeys:
    """The values of the join keys `on` that have too many rows for one task, on either side of a join.

    On each side, a hot key's rows are split into salt buckets, and each (left, right) bucket pair forms a block.
    `lanes` holds the bucket counts per hot key. Any matching left and right rows share exactly one block, so adding
    the block to the join keys neither drops nor duplicates rows. All other keys use block 0. Keys are hashed; a
    collision only causes unnecessary salting.
    """

    on: Sequence[str]
    lanes: DataFrame | None = None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        on: Sequence[str],
        left_bucket_size: int,
        right_bucket_size: int = 1,
        is_right: str = "false",
    ) -> HotKeys:
        """Find keys whose row count exceeds the bucket size on either side. `is_right` is a SQL predicate for the side.

        The result is broadcast, so bucket sizes are increased until there are at most `MAX_HOT_KEYS` hot keys.
        """
        bucket_counts_df = df.groupBy(F.expr(f"{_build_hash_expr(on)} AS _key")).agg(
            F.expr(
                f"greatest(ceil(count_if(NOT {is_right}) / {left_bucket_size}), 1) AS _left_lanes"
            ),
            F.expr(
                f"greatest(ceil(count_if({is_right}) / {right_bucket_size}), 1) AS _right_lanes"
            ),
        )
        hot_keys = bucket_counts_df.filter("_left_lanes > 1 OR _right_lanes > 1").take(
            MAX_HOT_KEYS + 1
        )
        if len(hot_keys) > MAX_HOT_KEYS:
            return cls.find(
                df, on, 4 * left_bucket_size, 4 * right_bucket_size, is_right
            )
        if not hot_keys:
            return cls(on)
        hot_keys_df = df.sparkSession.createDataFrame(
            pa.Table.from_pylist([row.asDict() for row in hot_keys])
        )
        return cls(on, F.broadcast(hot_keys_df))

    def __bool__(self) -> bool:
        return self.lanes is not None

    def left(self, df: DataFrame, salt: str) -> DataFrame:
        return self.split(df, "false", salt)

    def right(self, df: DataFrame, salt: str = "0") -> DataFrame:
        return self.split(df, "true", salt)

    def split(self, df: DataFrame, is_right: str, salt: str) -> DataFrame:
        """Replicate each row to every `BLOCK` of its salt bucket. The integer expression `salt` selects the bucket."""
        if self.lanes is None:
            return df.selectExpr("*", f"0L AS {BLOCK}")
        left_buckets = "coalesce(_left_lanes, 1)"
        right_buckets = "coalesce(_right_lanes, 1)"
        first_block = f"pmod({salt}, {left_buckets}) * {right_buckets}"
        left_blocks = f"sequence({first_block}, {first_block} + {right_buckets} - 1)"
        right_blocks = f"sequence(pmod({salt}, {right_buckets}), {left_buckets} * {right_buckets} - 1, {right_buckets})"
        return (
            df.join(self.lanes, F.expr(f"_key = {_build_hash_expr(self.on)}"), "left")
            .selectExpr(
                "*",
                f"explode(if({is_right}, {right_blocks}, {left_blocks})) AS {BLOCK}",
            )
            .drop("_key", "_left_lanes", "_right_lanes")
        )


def _build_hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"


def skew_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has few rows per key (inner, left, semi or anti).

    The lookup table is broadcast if it fits Spark's broadcast threshold. Otherwise, hot keys are estimated from a
    sample and salted; all rows are joined either way. If `df` is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as `like` to sample instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    estimated_small = fits_broadcast(lookup_df)
    if estimated_small and _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    def prevent_broadcast(side_df: DataFrame) -> DataFrame:
        """Force a sort-merge join when Spark's size underestimate would otherwise trigger a broadcast."""
        return side_df.hint("merge") if estimated_small else side_df

    hot_keys = _estimate_hot_keys(df if like is None else like, join_keys)
    if not hot_keys:
        return df.join(prevent_broadcast(lookup_df), join_keys, how)
    # Equal keys only produce the same hash if their data types match.
    schema = df.schema.toNullable()
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).try_cast(schema[key].dataType) for key in join_keys}
    )
    # Salting by partition id spreads even identical rows and, unlike a random salt, is stable across task retries.
    return (
        hot_keys.left(df, "spark_partition_id()")
        .join(prevent_broadcast(hot_keys.right(lookup_df)), [*join_keys, BLOCK], how)
        .drop(BLOCK)
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return fits_broadcast(
        df, _SAFE_ESTIMATE
    ) or df.count() * _KEY_BYTES <= get_broadcast_threshold(df.sparkSession)


def _estimate_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> HotKeys:
    spark = df.sparkSession
    min_samples = min(_MIN_SAMPLES_PER_HOT_KEY, get_min_task_rows(spark))
    sample_df = checkpoint_dataframe(
        df.select(*join_keys).sample(min_samples / get_min_task_rows(spark), seed=0)
    )
    sample_size = sample_df.count()
    if sample_size <= min_samples:
        return HotKeys(join_keys)
    bucket_size = math.ceil(
        sample_size / (SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
    )
    return HotKeys.find(sample_df, join_keys, max(bucket_size, min_samples))


def skew_inner_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], bucket_size: int = 2048
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key. The join keys must have matching types.

    The cost of a key is the product of its row counts on both sides, so the hot key threshold is much lower than
    in `skew_lookup_join`. Rows are salted by a hash of their content, so deduplicate them beforehand.
    """
    keys_df = left.selectExpr(*on, "false AS is_right").union(
        right.selectExpr(*on, "true")
    )
    hot_keys = HotKeys.find(keys_df, on, bucket_size, bucket_size, "is_right")
    join_keys = list(on)
    if hot_keys:
        left, right = hot_keys.left(
            left, _build_hash_expr(left.columns)
        ), hot_keys.right(right, _build_hash_expr(right.columns))
        join_keys.append(BLOCK)
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes but expensive to join.
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop(BLOCK)
