"""Parse raw lines into triples and serialize triples back to lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.lines import (
    field,
    is_serializable_triple,
    has_fields,
    is_triple,
    triple_fields,
    format_triple_line,
)
from triplescape.runtime.scratch import materialize_to_parquet

TRIPLE_COLUMNS = ("s", "p", "o")
CLASS_PREDICATE = "is_a"


def parse(lines: DataFrame) -> DataFrame:
    """Parse valid lines, replacing `line` with `s`, `p` and `o`. Also supports streaming DataFrames."""
    return (
        lines.filter(is_triple("line")).select("*", *triple_fields("line")).drop("line")
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that `parse` skips, unchanged."""
    return lines.filter(~is_triple("line"))


def split_valid_invalid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the triples (dataset, s, p, o) and the invalid lines, both materialized in a single scan."""
    is_valid = is_triple("line")
    fields = (
        F.when(is_valid, field("line", position)).alias(name)
        for position, name in enumerate(TRIPLE_COLUMNS, start=1)
    )
    parsed = materialize_to_parquet(
        lines.select(
            "dataset",
            *fields,
            F.when(~is_valid, F.struct(*lines.columns)).alias("invalid"),
        )
    )
    return parsed.filter("p IS NOT NULL").drop("invalid"), parsed.filter(
        "p IS NULL"
    ).select("invalid.*")


def to_lines(triples: DataFrame) -> DataFrame:
    """Format each triple as a `line`, dropping those that cannot be serialized losslessly."""
    return triples.filter(is_serializable_triple(*TRIPLE_COLUMNS)).select(
        format_triple_line(*TRIPLE_COLUMNS).alias("line")
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count the lines per file that would fail a strict read, have extra fields or contain empty fields."""
    is_valid = is_triple("line")
    has_empty_field = F.array_contains(
        F.array(*(field("line", position) for position in (1, 2, 3))), ""
    )
    return lines.groupBy("dataset", "file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(~is_valid).alias("invalid_lines"),
        F.count_if(has_fields("line", 4)).alias("extra_field_lines"),
        F.count_if(is_valid & has_empty_field).alias("empty_field_lines"),
        F.min(F.when(~is_valid, F.col("line_id"))).alias("first_invalid_line_id"),
    )


def explode_mentions(triples: DataFrame) -> DataFrame:
    """Explode each triple into two rows, one with its subject and one with its object as `name`."""
    return triples.withColumn("name", F.explode(F.array("s", "o"))).drop("s", "o")


def get_distinct_entities(triples: DataFrame) -> DataFrame:
    """Return each dataset's distinct subjects and objects as (dataset, name)."""
    return explode_mentions(triples).select("dataset", "name").distinct()


def deduplicate_triples(triples: DataFrame) -> DataFrame:
    """Return one row per distinct triple in each dataset, with its line count, file count and first line id."""
    return triples.groupBy("dataset", *TRIPLE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min("line_id").alias("first_line_id"),
    )


def diff_triples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct triples present in only one input, with `status` set to added or removed."""
    old_tagged = old.select(*TRIPLE_COLUMNS, F.lit(False).alias("is_new"))
    new_tagged = new.select(*TRIPLE_COLUMNS, F.lit(True).alias("is_new"))
    return (
        old_tagged.union(new_tagged)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(
            F.bool_and("is_new").alias("only_new"), F.bool_or("is_new").alias("in_new")
        )
        .filter(F.col("only_new") | ~F.col("in_new"))
        .select(
            *TRIPLE_COLUMNS,
            F.when(F.col("only_new"), "added").otherwise("removed").alias("status"),
        )
    )
