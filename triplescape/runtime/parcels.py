"""Pack numeric columns for a shuffle into parcels: one compressed row per sender, receiver and kind.

A parcel stores each column as byte planes (the first byte of every value, then the second, and so on), so bytes that
rarely vary compress very well. Unsigned columns are intended for ascending indices and are delta-encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from triplescape.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

PARCEL_SCHEMA = (
    "task int, sender int, kind string, fields string, size int, batch binary"
)

# Maps each kind to a set of named, equal-length columns.
ColumnsByKind = dict[str, dict[str, np.ndarray]]

_PARCEL_ARROW_SCHEMA = pa.schema(
    {
        "task": "int32",
        "sender": "int32",
        "kind": "string",
        "fields": "string",
        "size": "int32",
        "batch": "binary",
    }
)
_ROWS_PER_PACK = 500_000


def to_numpy_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in table.column_names}


def pack_parcels(columns_by_kind: ColumnsByKind, sender: int) -> pa.Table:
    """Pack one parcel per kind and `task` value, preserving row order. Without a `task` column, rows go to `sender`."""
    parcels, codec = [], pa.Codec("zstd", 1)
    for kind, columns in columns_by_kind.items():
        payload = {name: column for name, column in columns.items() if name != "task"}
        order = slice(None)
        tasks = np.array([sender])
        sizes = np.array([len(next(iter(payload.values())))])
        if "task" in columns:
            if np.any(columns["task"][1:] < columns["task"][:-1]):
                order = np.argsort(columns["task"], kind="stable")
            sizes = np.bincount(columns["task"])
            tasks = np.flatnonzero(sizes)
            sizes = sizes[sizes > 0]
        starts = np.cumsum(sizes) - sizes
        planes = np.empty(
            (sum(column.itemsize for column in payload.values()), sizes.sum()), np.uint8
        )
        offset = 0
        for column in payload.values():
            planes[offset : offset + column.itemsize] = _to_byte_planes(
                column[order], starts
            )
            offset += column.itemsize
        fields = " ".join(
            f"{name}:{column.dtype.str}" for name, column in payload.items()
        )
        for task, start, size in zip(
            tasks.tolist(), starts.tolist(), sizes.tolist(), strict=True
        ):
            batch = codec.compress(
                np.ascontiguousarray(planes[:, start : start + size]), asbytes=True
            )
            parcels.append((task, sender, kind, fields, size, batch))
    return _to_arrow_table(parcels)


def unpack_parcels(parcels: pa.Table, *kinds: str) -> ColumnsByKind:
    """Unpack all parcels, or only those of the given `kinds`, setting `task` to each row's sender.

    Rows are ordered by sender, so sums over them are exactly reproducible.
    """
    if kinds:
        parcels = parcels.filter(pc.is_in(parcels["kind"], pa.array(kinds)))
    unpacked, codec = {}, pa.Codec("zstd")
    for kind, group in groupby(
        sorted(parcels.to_pylist(), key=_parcel_sort_key), lambda parcel: parcel["kind"]
    ):
        kind_parcels = list(group)
        (fields,) = {parcel["fields"] for parcel in kind_parcels}
        dtypes = {
            name: np.dtype(code)
            for name, code in (field.split(":") for field in fields.split())
        }
        senders, sizes = (
            np.array([parcel[name] for parcel in kind_parcels], np.int32)
            for name in ("sender", "size")
        )
        starts, row_bytes = np.cumsum(sizes) - sizes, sum(
            dtype.itemsize for dtype in dtypes.values()
        )
        batches = (
            codec.decompress(parcel["batch"], row_bytes * parcel["size"])
            for parcel in kind_parcels
        )
        chunks = [
            np.frombuffer(batch, np.uint8).reshape(row_bytes, -1) for batch in batches
        ]
        planes = chunks.pop() if len(chunks) == 1 else np.concatenate(chunks, axis=1)
        chunks.clear()
        unpacked[kind] = {}
        for name, dtype in dtypes.items():
            unpacked[kind][name], planes = (
                _from_byte_planes(planes, dtype, starts),
                planes[dtype.itemsize :],
            )
        unpacked[kind]["task"] = np.repeat(senders, sizes)
    return unpacked


def pack_bytes(
    payloads: Iterable[tuple[int, str, np.ndarray]], sender: int
) -> pa.Table:
    """Pack one parcel per (task, kind, array), keeping the raw byte layout. Suited to wide rows that are similar."""
    codec = pa.Codec("zstd", 3)
    return _to_arrow_table(
        [
            (task, sender, kind, "", array.nbytes, codec.compress(array, asbytes=True))
            for task, kind, array in payloads
        ]
    )


def unpack_bytes(
    parcels: pa.Table, prefix: str
) -> Iterator[tuple[int, str, np.ndarray]]:
    """Lazily yield (sender, kind, bytes) for each parcel from `pack_bytes` whose kind starts with `prefix`."""
    codec = pa.Codec("zstd")
    for index in np.flatnonzero(pc.starts_with(parcels["kind"], prefix)):
        (parcel,) = parcels.slice(index, 1).to_pylist()
        yield parcel["sender"], parcel["kind"], np.frombuffer(
            codec.decompress(parcel["batch"], parcel["size"]), np.uint8
        )


def pack_dataframe(df: DataFrame) -> DataFrame:
    """Pack non-null numeric rows into parcels of kind `rows`, addressed by their `task` column."""
    return df.mapInArrow(_pack_batches, PARCEL_SCHEMA)


def shuffle_and_reduce(
    df: DataFrame, num_partitions: int, reduce_fn: Callable[[dict], dict]
) -> DataFrame:
    """Shuffle non-null numeric rows by `task` as parcels, then apply `reduce_fn`, which must preserve the schema."""

    def unpack_and_reduce(parcels: pa.Table) -> pa.Table:
        columns = unpack_parcels(parcels)["rows"]
        del columns["task"]
        return pa.table(reduce_fn(columns))

    parcels = pack_dataframe(df).repartitionById(num_partitions, "task")
    return parcels.groupBy("task").applyInArrow(
        unpack_and_reduce, df.drop("task").schema.toNullable()
    )


def _to_arrow_table(parcels: list[tuple]) -> pa.Table:
    return (
        pa.table(
            list(map(list, zip(*parcels, strict=True))), schema=_PARCEL_ARROW_SCHEMA
        )
        if parcels
        else _PARCEL_ARROW_SCHEMA.empty_table()
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, num_rows = [], 0
    for batch in batches:
        if num_rows >= _ROWS_PER_PACK:
            yield from pack_parcels(
                {"rows": to_numpy_columns(pa.Table.from_batches(buffered))}, 0
            ).to_batches()
            buffered, num_rows = [], 0
        buffered.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield from pack_parcels(
            {"rows": to_numpy_columns(pa.Table.from_batches(buffered))}, 0
        ).to_batches()


def _to_byte_planes(column: np.ndarray, starts: np.ndarray) -> np.ndarray:
    if column.dtype.kind == "u" and len(column):
        deltas = np.diff(column, prepend=column[:1])
        deltas[starts] = column[starts]
        column = deltas
    return np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T


def _from_byte_planes(
    planes: np.ndarray, dtype: np.dtype, starts: np.ndarray
) -> np.ndarray:
    """Decode a column from the first `dtype.itemsize` byte planes."""
    column = np.empty(planes.shape[1], dtype)
    for byte in range(dtype.itemsize):
        column.view(np.uint8)[byte :: dtype.itemsize] = planes[byte]
    if dtype.kind == "u" and len(column):
        column[starts[1:]] -= np.add.reduceat(column, starts, dtype=dtype)[:-1]
        np.cumsum(column, dtype=dtype, out=column)
    return column


def _parcel_sort_key(parcel: dict) -> tuple[str, int]:
    return parcel["kind"], parcel["sender"]
