"""Streaming jobs over incoming triple lines. Each function starts its queries and returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplescape.operators.catalog import filter_by_catalog, predicate_counts
from triplescape.operators.numbering import with_row_index
from triplescape.operators.triples import filter_invalid_lines, parse
from triplescape.runtime.files import Location
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import INVALID_LINES, TRIPLE_LINES, TRIPLES, Table
from triplescape.sources.target import Append, Write
from triplescape.streaming.feed import Feed

PREDICATE_COUNTS = Table(
    "predicate_counts",
    "dataset string, name string, count bigint",
    key=("dataset", "name"),
)
ENTITY_DEGREES = Table(
    "entity_degrees",
    "dataset string, name string, id bigint, out_degree bigint, in_degree bigint",
    key=("dataset", "name"),
    set_once=("id",),
)
NEXT_IDS = Table("next_ids", "name string, next_id bigint", key=("name",))


def keep_counting(feed: Feed, target: FolderTarget) -> list[StreamingQuery]:
    """Upsert the running triple count for each predicate and quarantine invalid lines."""
    lines = feed.read(target.spark, TRIPLE_LINES)
    counts = predicate_counts(parse(lines))
    return [
        feed.deliver(
            "counts",
            counts,
            target,
            lambda batch_df: [target.upsert(PREDICATE_COUNTS, batch_df)],
        ),
        feed.deliver(
            "invalid",
            filter_invalid_lines(lines),
            target,
            lambda batch_df: [Append(INVALID_LINES, batch_df)],
        ),
    ]


def start_curation_streams(
    feed: Feed, target: FolderTarget, catalog: DataFrame
) -> list[StreamingQuery]:
    """Append triples that pass the catalog filter and quarantine invalid lines."""

    def build_writes(lines: DataFrame) -> list[Write]:
        return [
            Append(TRIPLES, filter_by_catalog(parse(lines), catalog)),
            Append(INVALID_LINES, filter_invalid_lines(lines)),
        ]

    return [
        feed.deliver(
            "curated", feed.read(target.spark, TRIPLE_LINES), target, build_writes
        )
    ]


def keep_numbering(feed: Feed, target: FolderTarget) -> list[StreamingQuery]:
    """Assign each entity a stable ID when it first appears and upsert its in-degree and out-degree.

    The query's keyed state tracks degrees and identifies new entities, so batches never read the entity dictionary.
    This ties the dictionary to the source's checkpoint directory, so starting from a different one is rejected.
    """
    if (
        target.has(ENTITY_DEGREES)
        and not Location(target.spark, f"{feed.progress}/entities/state").exists()
    ):
        raise ValueError(
            f"the target's entities were not numbered by the stream in {feed.progress}"
        )
    triples = parse(feed.read(target.spark, TRIPLE_LINES))
    # In a streaming query, now() is the micro-batch start time and does not change if the batch is retried.
    endpoints = triples.selectExpr(
        "dataset",
        "stack(2, s, 1, 0, o, 0, 1) AS (name, sent, received)",
        "now() AS batch",
    )
    entities = endpoints.groupBy(*ENTITY_DEGREES.key).agg(
        F.expr("sum(sent) AS out_degree"),
        F.expr("sum(received) AS in_degree"),
        F.expr("min(batch) = max(batch) AS is_new"),
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        id_offset = target.read(NEXT_IDS).agg(F.max("next_id")).first()[0] or 0
        new_entities = with_row_index(
            batch_df.filter("is_new"), ENTITY_DEGREES.key
        ).withColumn("id", F.col("id") + id_offset)
        entity_updates = new_entities.unionByName(
            batch_df.filter("NOT is_new"), allowMissingColumns=True
        )
        next_id_df = batch_df.agg(
            F.lit(ENTITY_DEGREES.name).alias("name"),
            (F.count_if("is_new") + id_offset).alias("next_id"),
        )
        return [
            target.upsert(ENTITY_DEGREES, entity_updates),
            target.upsert(NEXT_IDS, next_id_df),
        ]

    return [feed.deliver("entities", entities, target, build_writes)]
