"""Helpers that apply vectorized functions to DataFrames in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplescape.llm.common.arrays import sizes_to_offsets, run_start_mask

ColumnBatch = Mapping[str, pa.Array | np.ndarray | list]

# Vectorized code needs about 20x the size of its input text in memory, so Spark's own batches are too large.
SLICE_BYTES = 3 * 2**20
MAX_BATCH_ROWS = 2**13


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `MAX_BATCH_ROWS` rows and `SLICE_BYTES` of text. An oversized row gets its own batch."""
    for batch in batches:
        string_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        row_bytes = sum(
            (
                pc.binary_length(column).fill_null(0).to_numpy()
                for column in string_columns
            ),
            np.zeros(len(batch), np.int64),
        )
        offsets, start = sizes_to_offsets(row_bytes), 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right"))
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), MAX_BATCH_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no `key` value spans two batches. Rows with the same key must be contiguous."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_run_start = int(np.flatnonzero(run_start_mask(keys))[-1])
        if last_run_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of column batches matching `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                arrow_schema,
            )

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each batch. It may return any number of rows."""
    return map_partitions(rows, lambda batches: map(func, batches), schema)


def add_batch_columns(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    added_ddl: str,
    drop: Iterable[str] = ("text",),
) -> DataFrame:
    """Add the columns declared in `added_ddl`, one value per row. Inputs in `drop` are not sent back to the JVM."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = rows.drop(*drop, *added_schema.names).schema.toNullable()
    passthrough_names = passthrough_schema.names
    return map_batches(
        rows,
        lambda batch: {
            **{name: batch[name] for name in passthrough_names},
            **func(batch),
        },
        StructType([*passthrough_schema, *added_schema]),
    )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
