"""Shared helpers for document tables (doc_id, text) and their labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column, uniform
from triplescape.llm.common.filters import bloom_filtered_lookup
from triplescape.runtime.scratch import (
    ScratchFolder,
    scratch_scope,
    materialize_to_parquet,
)
from triplescape.runtime.session import overridden

DOC_KEY = "doc_key struct<doc_id: bigint, text_hash: bigint>"

_WORKSPACE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Larger batches would be split anyway, after using memory in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Return the join key that matches results to documents, even when IDs are null or duplicated."""
    return F.struct(
        doc_id(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    ).alias("doc_key")


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, sanitized `text` and `extra_columns`, to avoid name conflicts with operator columns."""
    return documents.select(doc_id(), sanitize_text().alias("text"), *extra_columns)


def wrap_columns(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Prepare for rewriting: sanitize non-null `text`, nest all other columns in `others` and add `extra_columns`."""
    passthrough_struct = F.struct("*").dropFields("text").alias("others")
    return documents.select(
        passthrough_struct,
        F.when(F.isnotnull("text"), sanitize_text()).alias("text"),
        *extra_columns,
    )


def unwrap_columns(
    wrapped: DataFrame, documents: DataFrame, *added_columns: str
) -> DataFrame:
    """Undo `wrap_columns`: restore the columns of `documents`, then append `added_columns`, replacing same-named ones."""
    original_columns = [
        name for name in documents.columns if name.lower() not in added_columns
    ]
    return wrapped.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in original_columns
        ),
        *added_columns,
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` against `excluded` on `doc_key`, preserving all document columns."""
    keyed = documents.select(F.struct("*").alias("row"), doc_key())
    return bloom_filtered_lookup(
        keyed,
        materialize_to_parquet(excluded.select("doc_key").distinct()),
        "doc_key",
        "left_anti",
    ).select("row.*")


def digest(text: ColumnOrName = "text") -> Column:
    """Return a 128-bit content hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def binary_labels(
    labels: DataFrame, label_column: str, key: str = "doc_id"
) -> DataFrame:
    """Return one (key, label) row per key, dropping null keys, non-binary values and keys with conflicting labels."""
    valid_labels = labels.selectExpr(key, f"int({label_column}) AS label").filter(
        f"{key} IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy(key).agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most `size` rows by hashing `keys`, so the result is independent of partitioning."""
    sample_score = uniform(0, "sample", *keys)
    # Without this filter, every partition would send its top `size` rows to the single task that merges them.
    return (
        df.filter(sample_score * df.count() < 2 * size)
        .orderBy(sample_score)
        .limit(size)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope for a multi-step computation and yield a function that persists its one result beyond the scope.

    Each step's shuffle files are deleted once it is materialized, and intermediate results are deleted on exit.
    """
    result_folder = ScratchFolder(spark)
    with scratch_scope(), overridden(spark, _WORKSPACE_CONF):
        yield result_folder.hold
