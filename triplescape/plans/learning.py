"""Machine learning queries. Held-out evaluation metrics are logged and stored in the result's column metadata."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.operators.graph import structure
from triplescape.operators.learning import embeddings, entity_classes, keep_flags, links
from triplescape.plans.inputs import (
    read_all_triples,
    create_scratch_target,
    read_stored_graph,
)
from triplescape.runtime.scratch import ScratchFolder, materialize_to_parquet
from triplescape.sources.tables import PREDICATE_CATALOG, Table
from triplescape.sources.target import Replace

log = logging.getLogger(__name__)

VERTEX_EMBEDDINGS = Table("vertex_embeddings", "id bigint, embedding array<double>")


def _with_metric_metadata(
    df: DataFrame, column: str, metric_name: str, value: float | None
) -> DataFrame:
    log.info("%s: %s", metric_name, value)
    return df if value is None else df.withMetadata(column, {metric_name: value})


def suggest_keep_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that curators keep each predicate, using their existing flags as training labels."""
    catalog = PREDICATE_CATALOG.read(spark, folder)
    scored = keep_flags.suggest_flags(
        read_all_triples(spark, folder), catalog, ScratchFolder(spark).path
    )
    return _with_metric_metadata(
        scored, "score", "held_out_auc", keep_flags.held_out_auc(scored)
    )


def predict_entity_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each entity's class from its other facts, so that unlabelled nodes can be coloured too."""
    predictions = entity_classes.predict_classes(
        read_all_triples(spark, folder), ScratchFolder(spark).path
    )
    return _with_metric_metadata(
        predictions,
        "predicted",
        "held_out_accuracy",
        entity_classes.held_out_accuracy(predictions),
    )


def suggest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the top 10 missing links per vertex, holding out links whose endpoint ids end in the same digit."""
    known_links = materialize_to_parquet(
        structure.build_simple_links(*read_stored_graph(spark, folder))
    )
    is_held_out = F.expr("abs(src % 10) = abs(dst % 10)")
    suggestions = links.suggest_links(known_links.filter(~is_held_out))
    recall = links.held_out_recall(suggestions, known_links.filter(is_held_out))
    return _with_metric_metadata(suggestions, "score", "held_out_share_found", recall)


def vertex_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute low-dimensional embeddings of linked vertices that keep neighbours close, for related-entity search."""
    target = create_scratch_target(spark)
    target.commit(
        Replace(
            VERTEX_EMBEDDINGS,
            embeddings.embed_vertices(*read_stored_graph(spark, folder)),
        )
    )
    return target.read(VERTEX_EMBEDDINGS)
