"""Operations on the predicate catalog, which holds predicate counts and the keep flags set by curators.

The count job only appends to the catalog, so a predicate may have multiple rows. Any row with keep = 0
drops the predicate, regardless of its other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import fits_broadcast
from triplescape.runtime.skew import skew_lookup_join


def predicate_counts(triples: DataFrame) -> DataFrame:
    """Count triples per predicate, including duplicates, as (dataset, name, count). Supports streaming input."""
    return triples.groupBy("dataset", F.col("p").alias("name")).count()


def get_dropped_predicates(catalog: DataFrame) -> DataFrame:
    """Return the distinct (dataset, p) pairs to exclude from drawings.

    Spark has no size statistics for a database-backed catalog. In that case the result is materialized, so
    that its actual size determines whether it is broadcast.
    """
    flagged = catalog.filter((F.col("keep") == 0) & F.col("name").isNotNull())
    dropped = flagged.select("dataset", F.col("name").alias("p")).distinct()
    return dropped if fits_broadcast(dropped) else materialize_to_parquet(dropped)


def filter_by_catalog(triples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the triples whose predicate is not dropped in their dataset."""
    return skew_lookup_join(
        triples, get_dropped_predicates(catalog), ["dataset", "p"], "left_anti"
    ).select(*triples.columns)


def with_kept_flag(triples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a `kept` column indicating whether each triple passes `filter_by_catalog`."""
    dropped = get_dropped_predicates(catalog).withColumn("kept", F.lit(False))
    return skew_lookup_join(triples, dropped, ["dataset", "p"], "left").fillna(
        {"kept": True}
    )


def resolve_keep_flags(catalog: DataFrame) -> DataFrame:
    """Return one row per predicate with its effective `keep` flag, whether flags conflict, and its row count."""
    is_dropped = F.count_if(F.col("keep") == 0) > 0
    return (
        catalog.filter(F.col("name").isNotNull())
        .groupBy("dataset", "name")
        .agg(
            F.when(is_dropped, 0).otherwise(F.max("keep")).alias("keep"),
            (is_dropped & (F.count_if(F.col("keep") != 0) > 0)).alias("disputed"),
            F.count("*").alias("catalog_rows"),
        )
    )


def merge_counts(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the catalog rows of each dataset in `counts` with one row per predicate, preserving keep flags.

    A flagged predicate with no remaining triples is retained with count 0, so its flag still applies if it
    reappears. Datasets absent from `counts` are unchanged.
    """
    counted_datasets = counts.select("dataset").distinct()
    existing_flags = (
        resolve_keep_flags(catalog)
        .filter(F.col("keep").isNotNull())
        .join(counted_datasets, "dataset", "left_semi")
    )
    updated_rows = counts.join(existing_flags, ["dataset", "name"], "full").fillna(
        {"count": 0}
    )
    return catalog.join(counted_datasets, "dataset", "left_anti").unionByName(
        updated_rows.select(*catalog.columns)
    )


def audit_catalog(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """Reconcile the source file counts with the catalog, giving every predicate in either a curation `status`."""
    status = (
        F.when(F.col("catalog_rows") == 0, "unlisted")
        .when(F.col("count") == 0, "vanished")
        .when(F.col("disputed"), "conflict")
        .when(F.col("keep") == 0, "dropped")
        .when(F.col("keep").isNotNull(), "kept")
        .otherwise("unreviewed")
    )
    return (
        counts.join(resolve_keep_flags(catalog), ["dataset", "name"], "full")
        .fillna({"count": 0, "catalog_rows": 0})
        .select(
            "dataset",
            "name",
            F.col("count").alias("triples"),
            "catalog_rows",
            status.alias("status"),
        )
    )
