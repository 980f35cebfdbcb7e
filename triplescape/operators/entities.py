"""Entity reports: name variants, class summaries and overlap between datasets."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.catalog import with_kept_flag
from triplescape.operators.triples import (
    CLASS_PREDICATE,
    TRIPLE_COLUMNS,
    explode_mentions,
)
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.shipping import register_pickle_by_value
from triplescape.runtime.skew import skew_lookup_join

register_pickle_by_value(__name__)


def _normalise_nfc_lower(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower())


def count_mentions(triples: DataFrame) -> DataFrame:
    """Count each name's occurrences as a subject or object, materialized as (dataset, name, mentions)."""
    return materialize_to_parquet(
        explode_mentions(triples)
        .groupBy("dataset", "name")
        .agg(F.count("*").alias("mentions"))
    )


def find_name_variants(triples: DataFrame) -> DataFrame:
    """Find names that differ only in case, spacing or Unicode form, with the most frequent one as `canonical`."""
    return find_variants_from_counts(count_mentions(triples))


def find_variants_from_counts(names: DataFrame) -> DataFrame:
    """Find name variants like `find_name_variants`, using the precomputed output of `count_mentions`."""
    # Spark cannot normalise Unicode, but only the few non-ASCII names need to go through the pandas UDF.
    is_ascii = F.octet_length("name") == F.length("name")
    ascii_names = names.where(is_ascii).withColumn("folded", F.lower("name"))
    non_ascii_names = names.where(~is_ascii).withColumn(
        "folded", F.pandas_udf(_normalise_nfc_lower, "string")("name")
    )
    normalised = materialize_to_parquet(
        ascii_names.union(non_ascii_names).withColumn(
            "folded", F.trim(F.regexp_replace("folded", " +", " "))
        )
    )
    canonical_names = (
        normalised.where(F.col("folded") != "")
        .groupBy("dataset", "folded")
        .agg(
            F.count("*").alias("spellings"),
            F.min(F.struct(-F.col("mentions"), "name")).alias("best"),
        )
        .where("spellings > 1")
        .select("dataset", "folded", F.col("best.name").alias("canonical"))
    )
    return skew_lookup_join(normalised, canonical_names, ["dataset", "folded"]).select(
        "dataset", "name", "mentions", "canonical"
    )


def summarise_classes(triples: DataFrame) -> DataFrame:
    """Build the class graph: count the distinct triples and subjects that link one class to another by `p`."""
    distinct_triples = triples.select("dataset", *TRIPLE_COLUMNS).distinct()
    class_triples = materialize_to_parquet(
        distinct_triples.where(F.col("p") == CLASS_PREDICATE)
    )
    object_classes = class_triples.selectExpr("dataset", "s AS o", "o AS target_class")
    subject_classes = class_triples.selectExpr("dataset", "s", "o AS source_class")
    subject_counts = (
        skew_lookup_join(
            distinct_triples.where(F.col("p") != CLASS_PREDICATE),
            object_classes,
            ["dataset", "o"],
            like=triples,
        )
        .groupBy("dataset", "s", "p", "target_class")
        .count()
    )
    return (
        skew_lookup_join(
            subject_counts, subject_classes, ["dataset", "s"], like=triples
        )
        .groupBy("dataset", "source_class", "p", "target_class")
        .agg(F.sum("count").alias("triples"), F.count("*").alias("subjects"))
    )


def overlap(triples: DataFrame) -> DataFrame:
    """Count the shared entities and triples for each pair of datasets with at least one entity in common."""
    entity_counts = materialize_to_parquet(
        _count_by_dataset_set(explode_mentions(triples), ["name"])
    )
    dataset_sizes = (
        entity_counts.select(F.explode("datasets").alias("dataset"), "count")
        .groupBy("dataset")
        .sum("count")
    )
    pair_columns = ["dataset_a", "dataset_b"]
    return (
        _shared(entity_counts, "shared_entities")
        .join(
            _shared(_count_by_dataset_set(triples, TRIPLE_COLUMNS), "shared_triples"),
            pair_columns,
            "left",
        )
        .join(dataset_sizes.toDF("dataset_a", "entities_a"), "dataset_a")
        .join(dataset_sizes.toDF("dataset_b", "entities_b"), "dataset_b")
        .selectExpr(
            *pair_columns,
            "shared_entities",
            "coalesce(shared_triples, 0) AS shared_triples",
            "shared_entities / (entities_a + entities_b - shared_entities) AS jaccard",
        )
    )


def _count_by_dataset_set(
    df: DataFrame, key_columns: list[str] | tuple[str, ...]
) -> DataFrame:
    """Count distinct keys by the exact set of `datasets` they occur in."""
    datasets_per_key = df.groupBy(*key_columns).agg(
        F.sort_array(F.collect_set("dataset")).alias("datasets")
    )
    return datasets_per_key.groupBy("datasets").count()


def _shared(dataset_set_counts: DataFrame, output_column: str) -> DataFrame:
    """Count the keys shared by each pair of datasets.

    Pairs are generated once per distinct set of datasets rather than once per key, and every pair appears in the output.
    """
    return (
        dataset_set_counts.select(
            "*", F.posexplode("datasets").alias("place", "dataset_a")
        )
        .withColumn(
            "dataset_b", F.expr("explode(slice(datasets, place + 2, size(datasets)))")
        )
        .groupBy("dataset_a", "dataset_b")
        .agg(F.sum("count").alias(output_column))
    )


def build_entity_cards(triples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (dataset, name, links_out, links_in, attributes) for each entity in the kept triples.

    Duplicate triples count once. `attributes` holds the sorted (p, o) pairs of the dropped triples that have the
    entity as their subject.
    """
    flagged_triples = with_kept_flag(
        triples.select("dataset", *TRIPLE_COLUMNS), catalog
    ).distinct()
    mentions = flagged_triples.selectExpr(
        "*", "stack(2, s, true, o, false) AS (name, is_subject)"
    ).where("kept OR is_subject")
    return (
        mentions.groupBy("dataset", "name")
        .agg(
            F.expr("count_if(kept AND is_subject) AS links_out"),
            F.expr("count_if(NOT is_subject) AS links_in"),
            F.expr(
                "sort_array(collect_list(struct(p, o)) FILTER (WHERE NOT kept)) AS attributes"
            ),
        )
        .where("links_out + links_in > 0")
    )
