"""Streaming jobs over the triple change feed. Each function starts its queries and returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplescape.operators.catalog import filter_by_catalog
from triplescape.operators.changes import (
    aggregate_hourly_activity,
    filter_invalid_changes,
    get_latest_states,
    filter_valid_changes,
    deduplicate_changes,
)
from triplescape.operators.drawing.tiles import count_changes_per_tile
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import (
    IGNORED_CHANGES,
    TRIPLE_CHANGES,
    TRIPLE_STATES,
    Table,
)
from triplescape.sources.target import Append, Write
from triplescape.streaming.feed import Feed

HOURLY_CHANGES = Table(
    "hourly_changes",
    "dataset string, hour_start timestamp, adds bigint, deletes bigint, late_changes bigint",
    key=("dataset", "hour_start"),
)
STALE_TILES = Table(
    "stale_tiles",
    "dataset string, tile_x int, tile_y int, changes bigint, last_changed_at timestamp",
    key=("dataset", "tile_x", "tile_y"),
)


def watch_hours(feed: Feed, target: FolderTarget) -> list[StreamingQuery]:
    """Upsert hourly counts of adds, deletes and late-arriving changes for each dataset."""
    hourly_activity = aggregate_hourly_activity(feed.read(target.spark, TRIPLE_CHANGES))
    return [
        feed.deliver(
            "hours",
            hourly_activity,
            target,
            lambda batch_df: [target.upsert(HOURLY_CHANGES, batch_df)],
        )
    ]


def watch_triples(feed: Feed, target: FolderTarget) -> list[StreamingQuery]:
    """Upsert the latest state of each changed triple and quarantine invalid changes."""
    changes = feed.read(target.spark, TRIPLE_CHANGES)
    return [
        feed.deliver(
            "states",
            get_latest_states(changes),
            target,
            lambda batch_df: [target.upsert(TRIPLE_STATES, batch_df)],
        ),
        feed.deliver(
            "ignored",
            filter_invalid_changes(changes),
            target,
            lambda batch_df: [Append(IGNORED_CHANGES, batch_df)],
        ),
    ]


def start_stale_tile_streams(
    feed: Feed,
    target: FolderTarget,
    dataset: str,
    vertices: DataFrame,
    catalog: DataFrame,
    side_length: float,
    zoom: int = 5,
) -> list[StreamingQuery]:
    """Maintain per-tile change counts for one dataset's graph layout, counting only predicates the catalog allows."""
    valid_changes = filter_valid_changes(
        feed.read(target.spark, TRIPLE_CHANGES)
    ).filter(F.col("dataset") == dataset)

    def build_writes(batch_df: DataFrame) -> list[Write]:
        existing_counts = (
            target.read(STALE_TILES).filter(F.col("dataset") == dataset).drop("dataset")
        )
        updated_counts = (
            existing_counts.unionByName(
                count_changes_per_tile(
                    filter_by_catalog(batch_df, catalog), vertices, side_length, zoom
                )
            )
            .groupBy("tile_x", "tile_y")
            .agg(
                F.sum("changes").alias("changes"),
                F.max("last_changed_at").alias("last_changed_at"),
            )
        )
        return [
            target.upsert(
                STALE_TILES, updated_counts.withColumn("dataset", F.lit(dataset))
            )
        ]

    return [
        feed.deliver("tiles", deduplicate_changes(valid_changes), target, build_writes)
    ]
