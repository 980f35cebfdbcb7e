"""Quality checks and metrics for drawings: data integrity, layout drift, edge lengths and edge crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import all_finite, seeded_hash
from triplescape.functions.geometry import SEGMENT_COLUMNS, distance, segment_within
from triplescape.operators import kernels
from triplescape.operators.drawing.edges import (
    explode_endpoints,
    edge_length,
    segments,
    with_segments,
)
from triplescape.operators.drawing.tiles import get_canvas_extents
from triplescape.operators.graph.structure import join_endpoints
from triplescape.operators.layout.canvas import filter_placed
from triplescape.operators.numbering import with_row_index
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions
from triplescape.runtime.skew import skew_lookup_join


def build_integrity_report(drawn_edges: DataFrame, canvases: DataFrame) -> DataFrame:
    """Count, per dataset, the inconsistencies that reruns and failed layouts leave in the published tables."""
    parsed_edges = materialize_to_parquet(with_segments(drawn_edges).drop("position"))
    extents = get_canvas_extents(canvases)
    is_on_canvas = segment_within(F.lit(0), F.lit(0), F.col("width"), F.col("height"))
    edge_counts = (
        skew_lookup_join(parsed_edges, extents, "dataset", "left")
        .groupBy("dataset")
        .agg(
            F.count("*").alias("edges"),
            F.count_if(~F.col("well_formed")).alias("malformed"),
            F.count_if(F.col("well_formed") & ~is_on_canvas).alias("off_canvas"),
        )
    )
    endpoints = explode_endpoints(parsed_edges, "well_formed")
    return (
        edge_counts.join(extents, "dataset", "full")
        .join(
            _count_conflicting_keys(endpoints, "id", ["label"], "clashing_ids"),
            "dataset",
            "left",
        )
        .join(
            _count_conflicting_keys(
                endpoints.filter("well_formed"), "label", ["x", "y"], "moved_labels"
            ),
            "dataset",
            "left",
        )
        .fillna(0)
        .withColumn("off_canvas", F.when(F.col("canvases") > 0, F.col("off_canvas")))
        .select(
            "dataset",
            "edges",
            "canvases",
            "malformed",
            "off_canvas",
            "clashing_ids",
            "moved_labels",
        )
    )


def _count_conflicting_keys(
    endpoints: DataFrame, key_column: str, value_columns: list[str], output_column: str
) -> DataFrame:
    """Count, per dataset, the keys that have more than one distinct combination of `value_columns`."""
    distinct_counts = (
        endpoints.select("dataset", key_column, *value_columns)
        .distinct()
        .groupBy("dataset", key_column)
        .count()
    )
    return (
        distinct_counts.filter("count > 1")
        .groupBy("dataset")
        .agg(F.count("*").alias(output_column))
    )


def compute_drift(drawn_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Compute the displacement, by vertex name, from one dataset's published drawing to the layout in `vertices`."""
    old_points = (
        explode_endpoints(segments(drawn_edges))
        .selectExpr("label AS name", "x", "y")
        .distinct()
    )
    old_positions = old_points.groupBy("name").agg(
        F.avg("x").alias("old_x"), F.avg("y").alias("old_y")
    )
    new_positions = vertices.filter(all_finite("x", "y")).select("name", "x", "y")
    status = (
        F.when(F.isnull("x"), "old_only")
        .when(F.isnull("old_x"), "new_only")
        .otherwise("both")
    )
    displacement = distance("old_x", "old_y", "x", "y")
    return old_positions.join(new_positions, "name", "full").select(
        "name", status.alias("status"), displacement.alias("moved")
    )


def compute_tightness(drawn_edges: DataFrame) -> DataFrame:
    """Compute, per dataset, the mean edge length, the root-mean-square distance between points, and their `ratio`.

    A random layout has a ratio near 0.9, and a converged layout a much lower one. The mean squared distance over
    all pairs of the distinct points is twice their variance, so no pairwise comparison is needed.
    """
    parsed_edges = segments(drawn_edges)
    mean_lengths = parsed_edges.groupBy("dataset").agg(
        F.avg(distance(*SEGMENT_COLUMNS)).alias("mean_length")
    )
    points = explode_endpoints(parsed_edges).select("dataset", "x", "y").distinct()
    rms_distances = points.groupBy("dataset").agg(
        F.expr("sqrt(2 * (var_pop(x) + var_pop(y))) AS spread")
    )
    return mean_lengths.join(rms_distances, "dataset").withColumn(
        "ratio", F.try_divide("mean_length", "spread")
    )


def compute_edge_length_stats(
    vertices: DataFrame, edges: DataFrame, predicates: DataFrame
) -> DataFrame:
    """Compute the mean, exact median, exact 95th percentile and maximum edge length per predicate."""
    placed_edges = join_endpoints(
        edges.filter("src <> dst"), filter_placed(vertices).select("id", "x", "y")
    )
    # Duplicate edges have equal lengths; a unique tie-breaker lets the sort spread them across partitions.
    lengths = materialize_to_parquet(
        placed_edges.select(
            "pred",
            edge_length().alias("length"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    stats = materialize_to_parquet(
        lengths.groupBy("pred").agg(
            F.count("*").alias("edges"),
            F.avg("length").alias("mean_length"),
            F.max("length").alias("max_length"),
        )
    )
    percentiles = [
        F.expr(
            f"max(if(place + 1 = ({percent} * edges + 99) div 100, length, NULL))"
        ).alias(name)
        for percent, name in ((50, "median_length"), (95, "p95_length"))
    ]
    return (
        skew_lookup_join(
            with_row_index(
                lengths, order=["length", "copy"], within=["pred"], name="place"
            ),
            stats,
            "pred",
        )
        .groupBy(*stats.columns)
        .agg(*percentiles)
        .join(predicates.withColumnRenamed("id", "pred"), "pred", "left")
        .select(
            "pred",
            "name",
            "edges",
            "mean_length",
            "median_length",
            "p95_length",
            "max_length",
        )
    )


def estimate_crossing_rates(
    drawn_edges: DataFrame, tested_pairs: int = 2_000_000, seed: int = 0
) -> DataFrame:
    """Count each dataset's distinct `segments` and estimate the fraction of segment pairs that cross.

    Segments are hashed into random buckets and compared pairwise within each bucket, so every pair is equally
    likely to be sampled. Buckets are sized to test about `tested_pairs` pairs; the default keeps the standard
    error near 0.0007 * sqrt(crossing_share). A drawing with fewer pairs uses one bucket, so its result is exact.
    """
    start = F.array("x1", "y1")
    end = F.array("x2", "y2")
    low = F.least(start, end)
    high = F.greatest(start, end)
    canonical_segments = (
        segments(drawn_edges)
        .filter(start != end)
        .select("dataset", low[0], low[1], high[0], high[1])
    )
    distinct_segments = materialize_to_parquet(
        canonical_segments.toDF("dataset", *SEGMENT_COLUMNS).distinct()
    )
    counts = materialize_to_parquet(
        distinct_segments.groupBy("dataset")
        .agg(F.count("*").alias("segments"))
        .filter("segments > 1")
    )
    num_buckets = F.expr(f"ceil(segments / greatest(8, {2 * tested_pairs} / segments))")
    bucket = F.pmod(seeded_hash(seed, "hand", *SEGMENT_COLUMNS), num_buckets)
    crossing_rates = (
        skew_lookup_join(distinct_segments, counts, "dataset")
        .select(
            F.xxhash64("dataset", bucket).alias("block"), "dataset", *SEGMENT_COLUMNS
        )
        .repartition(get_shuffle_partitions(drawn_edges.sparkSession), "block")
        .sortWithinPartitions("block")
        .mapInArrow(
            kernels.crossing_counts, "dataset string, pairs bigint, crossings bigint"
        )
        .groupBy("dataset")
        .agg(F.expr("sum(crossings) / sum(pairs)").alias("crossing_share"))
    )
    return counts.join(crossing_rates, "dataset")
