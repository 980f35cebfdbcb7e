"""Tests for serializing columns for a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplescape.runtime.parcels import pack_parcels, unpack_parcels


def test_packed_columns_are_compressed_and_round_trip_in_sender_order():
    row_ids = np.arange(30_000)
    columns = {
        "task": row_ids % 3,
        "place": row_ids.astype(np.uint32),
        "value": row_ids % 5 / 2,
        "odd": row_ids % 2 == 1,
    }
    packed = pa.concat_tables(
        [pack_parcels({"rows": columns}, sender) for sender in (7, 4)]
    )
    unpacked = unpack_parcels(packed.filter(pc.field("task") == 1))["rows"]
    assert unpacked.pop("task").tolist() == [4] * 10_000 + [7] * 10_000
    assert all(
        np.array_equal(unpacked[name], np.tile(columns[name][1::3], 2))
        for name in ("place", "value", "odd")
    )
    assert packed.nbytes < len(row_ids)
