"""Rasterise drawings into square greyscale images, with an edge count and a shade for each pixel."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import clamp
from triplescape.functions.geometry import SEGMENT_COLUMNS
from triplescape.operators.drawing.edges import segments
from triplescape.operators.drawing.tiles import get_canvas_extents
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions
from triplescape.runtime.shipping import register_pickle_by_value
from triplescape.runtime.skew import skew_lookup_join

register_pickle_by_value(__name__)

DEFAULT_RESOLUTION = 1024

_MAX_PIXELS_PER_CHUNK = 2**20


def rasterise_edges(
    drawn_edges: DataFrame, canvases: DataFrame, pixels: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Return (dataset, pixel_y, edges, shades) for every row of each dataset's image, with both arrays in x order.

    Datasets without a canvas or a well-formed edge are omitted. Off-canvas points are clamped to the border.
    Shades range from 0 (no edges) to 255 on a log scale, so that hubs do not dominate the image.

    Edges with the same endpoint pixels are drawn once, weighted by their count. Each task accumulates its lines
    into a partial image, so covered pixels are never exploded into rows.
    """
    lines = skew_lookup_join(
        segments(drawn_edges),
        get_canvas_extents(canvases).filter("width > 0 AND height > 0"),
        "dataset",
    )
    scaled_coords = (
        F.floor(F.col(name) * pixels / F.col(dimension))
        for name, dimension in zip(SEGMENT_COLUMNS, 2 * ("width", "height"))
    )
    pixel_coords = (
        clamp(coord, 0, pixels - 1).alias(name)
        for name, coord in zip(SEGMENT_COLUMNS, scaled_coords, strict=True)
    )
    lines = lines.groupBy("dataset", *pixel_coords).count()
    # An explicit partition count stops Spark from coalescing partitions that are small but compute-heavy.
    lines = lines.repartition(
        get_shuffle_partitions(drawn_edges.sparkSession), *SEGMENT_COLUMNS
    ).sortWithinPartitions("dataset")
    schema = "dataset string, pixel_y int, edges array<bigint>"
    layers = lines.mapInArrow(partial(_rasterise_batches, pixels=pixels), schema)
    image_rows = materialize_to_parquet(
        layers.groupBy("dataset", "pixel_y").applyInArrow(_merge_layers, schema)
    )
    max_counts = image_rows.groupBy("dataset").agg(
        F.max(F.array_max("edges")).alias("peak")
    )
    shades_expr = "transform(edges, count -> int(ceil(255 * (log1p(count) / log1p(peak))))) AS shades"
    return skew_lookup_join(
        image_rows, materialize_to_parquet(max_counts), "dataset"
    ).selectExpr("dataset", "pixel_y", "edges", shades_expr)


def _rasterise_batches(
    batches: Iterator[pa.RecordBatch], pixels: int
) -> Iterator[pa.RecordBatch]:
    for dataset, chunks in groupby(
        _chunk_lines(batches, pixels), lambda chunk: chunk["dataset"][0]
    ):
        image = np.zeros(pixels * pixels, np.int64)
        for chunk in chunks:
            starts, ends = np.array(
                [chunk[name].to_numpy() for name in SEGMENT_COLUMNS]
            ).reshape(2, 2, -1)
            num_steps = np.abs(ends - starts).max(axis=0)
            repeat_per_pixel = partial(np.repeat, repeats=num_steps + 1, axis=-1)
            step_index = np.arange(np.sum(num_steps + 1)) - repeat_per_pixel(
                np.cumsum(num_steps + 1) - num_steps - 1
            )
            length = repeat_per_pixel(np.maximum(num_steps, 1))
            # Integer arithmetic rounds half up exactly, so a line covers the same pixels in either direction.
            x, y = repeat_per_pixel(starts) + (
                2 * step_index * repeat_per_pixel(ends - starts) + length
            ) // (2 * length)
            np.add.at(
                image, y * pixels + x, repeat_per_pixel(chunk["count"].to_numpy())
            )
        image_rows = pa.ListArray.from_arrays(
            np.arange(0, image.size + 1, pixels, np.int32), image
        )
        row_indices = np.arange(pixels, dtype=np.int32)
        yield pa.record_batch(
            {
                "dataset": pa.repeat(dataset, pixels),
                "pixel_y": row_indices,
                "edges": image_rows,
            }
        )


def _chunk_lines(
    batches: Iterator[pa.RecordBatch], pixels: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into single-dataset chunks whose lines cover a bounded number of pixels."""
    for batch in batches:
        dataset_run_ends = pc.run_end_encode(batch["dataset"]).run_ends.to_pylist()
        boundaries = {
            *range(0, len(batch), _MAX_PIXELS_PER_CHUNK // pixels + 1),
            *dataset_run_ends,
        }
        yield from (batch[start:end] for start, end in pairwise(sorted(boundaries)))


def _merge_layers(layers: pa.Table) -> pa.Table:
    counts = (
        pc.list_flatten(layers["edges"]).to_numpy().reshape(len(layers), -1).sum(axis=0)
    )
    return layers[:1].drop_columns("edges").append_column("edges", pa.array([counts]))
