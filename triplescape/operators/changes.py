"""Operations on the triple change feed, which may contain duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import all_of
from triplescape.operators.triples import TRIPLE_COLUMNS

_REQUIRED_COLUMNS = (
    "change_id",
    "dataset",
    "op",
    *TRIPLE_COLUMNS,
    "changed_at",
    "received_at",
)


def _is_valid_change() -> Column:
    return all_of(
        *(F.col(name).isNotNull() for name in _REQUIRED_COLUMNS),
        F.col("op").isin("add", "delete"),
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the adds and deletes that have no nulls in required columns."""
    return changes.filter(_is_valid_change())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return exactly the rows that `filter_valid_changes` rejects."""
    return changes.filter(~_is_valid_change())


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by `change_id`. Supports streaming input."""
    return changes.dropDuplicates(["change_id"])


def build_base_states(triples: DataFrame) -> DataFrame:
    """Convert a release's distinct triples to initial states that any change overrides."""
    null_change_columns = {
        "change_id": F.lit(None).cast("bigint"),
        "changed_at": F.lit(None).cast("timestamp"),
    }
    return (
        triples.select("dataset", *TRIPLE_COLUMNS)
        .distinct()
        .withColumns({"present": F.lit(True), **null_change_columns})
    )


def get_latest_states(
    changes: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return the latest state of each triple, merging `changes` with any `earlier` states. Supports streaming input.

    Ties are broken by the highest `change_id`. Deleted triples are kept as tombstones, so a late-arriving older
    add cannot restore them. Aggregating with max makes the result independent of row order and duplicates.
    """
    states = filter_valid_changes(changes).select(
        "dataset",
        *TRIPLE_COLUMNS,
        (F.col("op") == "add").alias("present"),
        "change_id",
        "changed_at",
    )
    return (
        (states if earlier is None else states.unionByName(earlier))
        .groupBy("dataset", *TRIPLE_COLUMNS)
        .agg(F.max(F.struct("changed_at", "change_id", "present")).alias("latest"))
        .select(
            "dataset",
            *TRIPLE_COLUMNS,
            "latest.present",
            "latest.change_id",
            "latest.changed_at",
        )
    )


def aggregate_hourly_activity(changes: DataFrame) -> DataFrame:
    """Count adds, deletes and changes received over an hour late, per dataset and UTC hour. Supports streaming input."""
    is_late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 1 HOUR")
    micros = F.unix_micros("changed_at")
    hour_start = F.timestamp_micros(micros - F.pmod(micros, 3_600_000_000))
    hourly_changes = filter_valid_changes(changes).withColumns(
        {"hour_start": hour_start, "late": is_late}
    )
    return (
        deduplicate_changes(
            hourly_changes.select("change_id", "dataset", "op", "hour_start", "late")
        )
        .groupBy("dataset", "hour_start")
        .agg(
            F.count_if(F.col("op") == "add").alias("adds"),
            F.count_if(F.col("op") == "delete").alias("deletes"),
            F.count_if("late").alias("late_changes"),
        )
    )
