"""Entity resolution: find names that refer to the same entity and rewrite triples to use one canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.entities import count_mentions, find_variants_from_counts
from triplescape.operators.graph.components import connected_components
from triplescape.operators.numbering import with_row_index
from triplescape.operators.similarity import SUBJECT_KEY, find_similar_subjects
from triplescape.operators.triples import TRIPLE_COLUMNS
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

_NAME_KEY = ["dataset", "name"]


def find_replacements(
    triples: DataFrame, threshold: float = 0.8, min_facts: int = 5
) -> DataFrame:
    """Return (dataset, name, replacement) for each non-canonical name in a dataset.

    Names match according to `find_name_variants` or, for non-empty subjects, `find_similar_subjects`. In each
    connected component of matches, the most mentioned name is canonical, with ties broken by name order.
    """
    mention_counts = count_mentions(triples)
    name_variants = (
        find_variants_from_counts(mention_counts)
        .filter("name <> canonical")
        .select("dataset", "name", "canonical")
    )
    matches = materialize_to_parquet(
        _match_similar_subjects(triples.filter("s <> ''"), threshold, min_facts).union(
            name_variants
        )
    )
    matched_names = materialize_to_parquet(
        matches.selectExpr(
            "dataset", "explode(array(name_a, name_b)) AS name"
        ).distinct()
    )
    matched_counts = mention_counts.selectExpr(*_NAME_KEY, "-mentions AS rarity").join(
        matched_names, _NAME_KEY
    )
    # Assign ids in priority order so that the smallest id in each component is the canonical name.
    name_ids = with_row_index(
        materialize_to_parquet(matched_counts), ["rarity", "name", "dataset"]
    ).select(*_NAME_KEY, "id")
    edges = skew_lookup_join(
        matches, name_ids.toDF("dataset", "name_a", "src"), ["dataset", "name_a"]
    )
    edges = skew_lookup_join(
        edges,
        name_ids.toDF("dataset", "name_b", "dst"),
        ["dataset", "name_b"],
        like=matches,
    )
    duplicates = materialize_to_parquet(
        connected_components(name_ids, materialize_to_parquet(edges))
        .filter("id <> component")
        .join(name_ids, "id")
    )
    canonical_names = name_ids.selectExpr("id AS component", "name AS replacement")
    return skew_lookup_join(duplicates, canonical_names, "component").select(
        *_NAME_KEY, "replacement"
    )


def apply_replacements(triples: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace each subject and object that matches a `name` in `replacements` with its `replacement`."""
    result = triples
    for column in ("s", "o"):
        result = skew_lookup_join(
            result,
            replacements.withColumnRenamed("name", column),
            ["dataset", column],
            "left",
            like=triples,
        )
        result = result.withColumn(column, F.coalesce("replacement", column)).drop(
            "replacement"
        )
    return result.select(*triples.columns)


def _match_similar_subjects(
    triples: DataFrame, threshold: float, min_facts: int
) -> DataFrame:
    """Return matches (dataset, name_a, name_b) with the same connected components as the full similarity join.

    Subjects with identical facts are linked to one representative, the first by name, and only representatives
    are compared. This avoids enumerating all pairs within a large group of exact duplicates.
    """
    facts = materialize_to_parquet(
        triples.select("dataset", *TRIPLE_COLUMNS).distinct()
    )
    fingerprint = F.expr(
        "array(count(*), bit_xor(xxhash64(1, p, o)), bit_xor(xxhash64(2, o, p))) AS facts"
    )
    subjects = materialize_to_parquet(
        facts.groupBy(*SUBJECT_KEY)
        .agg(fingerprint)
        .filter(F.col("facts")[0] >= min_facts)
    )
    representatives = materialize_to_parquet(
        subjects.groupBy("dataset", "facts").agg(F.min("s").alias("first"))
    )
    exact_matches = (
        skew_lookup_join(subjects, representatives, ["dataset", "facts"])
        .filter("s <> first")
        .select("dataset", "first", "s")
    )
    representative_facts = skew_lookup_join(
        facts,
        representatives.selectExpr("dataset", "first AS s"),
        SUBJECT_KEY,
        "left_semi",
    )
    return (
        find_similar_subjects(representative_facts, threshold, min_facts, True)
        .select("dataset", "name_a", "name_b")
        .union(exact_matches)
    )
