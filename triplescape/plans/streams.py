"""Queries that replay a table through a streaming job, restart the job midway and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplescape.plans.inputs import (
    CHANGES_CTE,
    STORED_DATASET,
    STORED_SIDE,
    create_scratch_target,
)
from triplescape.sources.tables import (
    PREDICATE_CATALOG,
    TRIPLE_CHANGES,
    TRIPLE_LINES,
    TRIPLE_STATES,
    TRIPLES,
    VERTICES,
)
from triplescape.streaming import changes, lines
from triplescape.streaming.replay import replay


def stream_predicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update the predicate counts incrementally as triple files arrive."""
    target = create_scratch_target(spark)
    replay(
        TRIPLE_LINES.read(spark, folder), lambda feed: lines.keep_counting(feed, target)
    )
    return target.read(lines.PREDICATE_COUNTS)


def stream_curated_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Append the curated triples with exactly-once semantics as lines arrive."""
    target = create_scratch_target(spark)
    catalog = PREDICATE_CATALOG.read(spark, folder)
    replay(
        TRIPLE_LINES.read(spark, folder),
        lambda feed: lines.start_curation_streams(feed, target, catalog),
    )
    return target.read(TRIPLES)


def stream_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an entity dictionary with stable ids and up-to-date degrees as lines arrive."""
    target = create_scratch_target(spark)
    replay(
        TRIPLE_LINES.read(spark, folder),
        lambda feed: lines.keep_numbering(feed, target),
    )
    return target.read(lines.ENTITY_DEGREES)


def stream_change_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the change feed's adds, deletes and late arrivals per dataset in hourly windows."""
    target = create_scratch_target(spark)
    replay(
        TRIPLE_CHANGES.read(spark, folder),
        lambda feed: changes.watch_hours(feed, target),
    )
    return target.read(changes.HOURLY_CHANGES)


HOURLY_CHANGES_SQL = f"""
WITH {CHANGES_CTE}
SELECT dataset, date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start,
    count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_changes
FROM changes GROUP BY ALL"""


def stream_triple_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest state of each changed triple from a change feed with duplicate and out-of-order rows."""
    target = create_scratch_target(spark)
    replay(
        TRIPLE_CHANGES.read(spark, folder),
        lambda feed: changes.watch_triples(feed, target),
    )
    return target.read(TRIPLE_STATES)


TRIPLE_STATES_SQL = f"""
WITH {CHANGES_CTE}
SELECT dataset, s, p, o, op = 'add' AS present, change_id, make_timestamp(epoch_us(changed_at)) AS changed_at
FROM deciding"""


def stream_stale_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Track the tiles of the stored drawing that contain changed entities and need redrawing."""
    vertices = VERTICES.read(spark, folder)
    catalog = PREDICATE_CATALOG.read(spark, folder)
    target = create_scratch_target(spark)
    replay(
        TRIPLE_CHANGES.read(spark, folder),
        lambda feed: changes.start_stale_tile_streams(
            feed, target, STORED_DATASET, vertices, catalog, STORED_SIDE
        ),
    )
    return target.read(changes.STALE_TILES).drop("dataset")


STALE_TILES_SQL = f"""
WITH {CHANGES_CTE},
named AS (
    SELECT change_id, changed_at, unnest([s, o]) AS name FROM changes c
    WHERE dataset = '{STORED_DATASET}'
        AND NOT EXISTS (FROM predicate_catalog k WHERE k.dataset = c.dataset AND k.name = p AND keep = 0)
)
SELECT least(greatest(floor(x / 16000), 0), 31)::INT AS tile_x,
    least(greatest(floor(y / 16000), 0), 31)::INT AS tile_y,
    count(DISTINCT change_id) AS changes, make_timestamp(epoch_us(max(changed_at))) AS last_changed_at
FROM named JOIN vertices USING (name) WHERE isfinite(x) AND isfinite(y) GROUP BY ALL"""
