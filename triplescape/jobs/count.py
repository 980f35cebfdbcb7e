"""Job that counts triples per dataset and predicate for curators to review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.lines import field, is_triple
from triplescape.jobs.quarantine import quarantine
from triplescape.operators.catalog import merge_counts
from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.sources.tables import PREDICATE_CATALOG
from triplescape.sources.target import Append, Replace, Target


@scratch_scope()
def count_predicates(lines: DataFrame, target: Target, strict: bool = False) -> None:
    """Append each predicate's triple count to the target's catalog, leaving existing rows unchanged."""
    counts, invalid_lines = _count_and_validate(lines)
    target.commit(*quarantine(invalid_lines, strict), Append(PREDICATE_CATALOG, counts))


@scratch_scope()
def recount_predicates(
    lines: DataFrame, target: Target, strict: bool = False, dataset: str | None = None
) -> None:
    """Upsert new counts into the catalog, preserving the curators' flags. The catalog update is idempotent.

    If all lines belong to one dataset, pass it as `dataset` to rewrite only its rows.
    """
    counts, invalid_lines = _count_and_validate(lines)
    catalog = target.read(PREDICATE_CATALOG)
    if dataset is not None:
        catalog = catalog.filter(F.col("dataset") == dataset)
    target.commit(
        *quarantine(invalid_lines, strict),
        Replace(PREDICATE_CATALOG, merge_counts(catalog, counts), dataset),
    )


def _count_and_validate(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the predicate counts and invalid lines from a single scan by giving each invalid line its own group."""
    is_valid = is_triple("line")
    invalid_line_columns = [
        F.when(~is_valid, F.col(name)).alias(name)
        for name in ("line_id", "file_name", "line")
    ]
    aggregated = materialize_to_parquet(
        lines.groupBy(
            "dataset",
            F.when(is_valid, field("line", 2)).alias("name"),
            *invalid_line_columns,
        ).count()
    )
    return aggregated.filter("name IS NOT NULL").select(
        "dataset", "name", "count"
    ), aggregated.filter("name IS NULL")
