"""Link prediction from graph structure.

For vertex u, candidate v scores POPULARITY_WEIGHT times v's share of the total degree, plus 1 / degree(w) for
their lowest-degree common neighbour w, if any.

The exact top k candidates are found without enumerating all pairs. Each vertex ranks its neighbours by degree,
and a global ranking covers all vertices. Scores are non-increasing within a ranking, and u can exclude only
itself and its neighbours, so only the first degree(u) + 1 + k entries of each ranking need to be scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.operators.graph.structure import (
    add_reverse_edges,
    count_neighbours,
    to_undirected,
    join_endpoints,
)
from triplescape.operators.numbering import with_row_index, top_n_per_group
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import (
    overridden,
    estimate_num_partitions,
    get_shuffle_partitions,
)
from triplescape.runtime.skew import skew_lookup_join

POPULARITY_WEIGHT = 10.0
_PLACES_PER_TASK = 4096
# A task sorts and aggregates its candidates at the same time, so each counts as this many rows when sizing partitions.
_CANDIDATE_LOAD = 4


def suggest_links(simple_links: DataFrame, top_k: int = 10) -> DataFrame:
    """Return (id, place, suggested_id, score) for the `top_k` best non-neighbours of each non-isolated vertex."""
    degrees = materialize_to_parquet(count_neighbours(simple_links))
    vertex_count, total_degree = degrees.agg(F.count("*"), F.sum("neighbours")).first()
    edges_with_degrees = materialize_to_parquet(
        join_endpoints(add_reverse_edges(simple_links), degrees)
    )
    neighbours = edges_with_degrees.selectExpr(
        "src AS via", "dst AS suggested_id", "-target_neighbours AS rarity"
    )
    local_ranking = with_row_index(
        neighbours, order=["rarity", "suggested_id"], within=["via"], name="position"
    )
    global_ranking = with_row_index(
        degrees.selectExpr("id AS suggested_id", "-neighbours AS rarity"),
        ["rarity", "suggested_id"],
        name="position",
    )
    local_scans = edges_with_degrees.selectExpr(
        "src AS id",
        "dst AS via",
        "1 / target_neighbours AS closeness",
        f"least(source_neighbours + {top_k + 1}, target_neighbours) AS depth",
    )
    global_scans = degrees.selectExpr(
        "id",
        "0d AS closeness",
        f"least(neighbours + {top_k + 1}, {vertex_count}) AS depth",
    )
    spark = simple_links.sparkSession
    depths = local_scans.select("depth").union(global_scans.select("depth"))
    num_partitions = estimate_num_partitions(
        spark, depths.agg(F.sum("depth")).first()[0] or 0, _CANDIDATE_LOAD
    )
    # Candidates compress so well that AQE, which coalesces by shuffle bytes, would put far too many in each partition.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, shuffle_conf):
        candidates = skew_lookup_join(
            _positions(local_scans), local_ranking, ["via", "position"]
        ).drop("via")
        candidates = candidates.unionByName(
            skew_lookup_join(_positions(global_scans), global_ranking, "position")
        )
        return materialize_to_parquet(
            _select_top_candidates(candidates, simple_links, total_degree, top_k)
        )


def _select_top_candidates(
    candidates: DataFrame, simple_links: DataFrame, total_degree: int | None, top_k: int
) -> DataFrame:
    scored = (
        candidates.filter("id <> suggested_id")
        .groupBy("id", "suggested_id")
        .agg(
            F.max(
                F.col("closeness")
                - POPULARITY_WEIGHT / (total_degree or 1) * F.col("rarity")
            ).alias("score")
        )
        .join(
            add_reverse_edges(simple_links).toDF("id", "suggested_id"),
            ["id", "suggested_id"],
            "left_anti",
        )
    )
    top_candidates = top_n_per_group(
        scored, top_k, order=[F.desc("score"), "suggested_id"], within=["id"]
    )
    return top_candidates.select("id", "place", "suggested_id", "score")


def _positions(scans: DataFrame) -> DataFrame:
    """Explode each scan into one row per `position` in [0, `depth`), splitting long scans across tasks to avoid skew."""
    chunks = scans.withColumn(
        "start", F.expr(f"explode(sequence(0, depth - 1, {_PLACES_PER_TASK}))")
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(scans.sparkSession), *chunks.columns
    )
    last_position = F.least(F.col("start") + _PLACES_PER_TASK, "depth") - 1
    return repartitioned.withColumn(
        "position", F.explode(F.sequence("start", last_position))
    )


def held_out_recall(suggestions: DataFrame, held_out_links: DataFrame) -> float | None:
    """Return the fraction of held-out links that were suggested for at least one of their endpoints."""
    suggested_links = to_undirected(
        suggestions.selectExpr("id AS src", "suggested_id AS dst")
    ).distinct()
    flagged_links = held_out_links.join(
        suggested_links.withColumn("found", F.lit(1.0)), ["src", "dst"], "left"
    )
    return flagged_links.agg(F.avg(F.coalesce("found", F.lit(0.0)))).first()[0]
