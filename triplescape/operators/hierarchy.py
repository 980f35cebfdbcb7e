"""Transitive closure of hierarchical relations, such as geographic containment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.scratch import LoopState
from triplescape.runtime.skew import skew_inner_join

HIERARCHY_PREDICATES = ("part_of", "subclass_of")


def transitive_closure(
    triples: DataFrame, predicates: Sequence[str] = HIERARCHY_PREDICATES
) -> DataFrame:
    """Return (dataset, p, descendant, ancestor, depth) for each pair connected by a single-predicate path.

    Uses path doubling and is safe on cyclic graphs. A shortest path longer than `max_depth` has a shortest-path
    prefix of exactly that length, so only those prefixes are extended and each path in a tree is found once.
    """
    links = triples.filter(F.col("p").isin(*predicates)).filter(
        "s <> '' AND o <> '' AND s <> o"
    )
    links = links.selectExpr(
        "dataset", "p", "s AS descendant", "o AS ancestor", "1 AS depth"
    ).distinct()
    state, max_depth = LoopState(), 1
    paths = state.save(links)
    while not (longest_paths := paths.filter(F.col("depth") == max_depth)).isEmpty():
        prefixes = longest_paths.selectExpr(
            "dataset", "p", "descendant", "ancestor AS via"
        )
        suffixes = paths.selectExpr(
            "dataset",
            "p",
            "descendant AS via",
            "ancestor",
            f"depth + {max_depth} AS depth",
        )
        extended_paths = (
            skew_inner_join(prefixes, suffixes, ["dataset", "p", "via"])
            .filter("descendant <> ancestor")
            .drop("via")
        )
        grouped_paths = paths.unionByName(extended_paths).groupBy(
            "dataset", "p", "descendant", "ancestor"
        )
        paths = state.save(grouped_paths.agg(F.min("depth").alias("depth")))
        max_depth = 2 * max_depth
    return paths
