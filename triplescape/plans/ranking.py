"""Queries that rank vertices by PageRank."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.jobs.resumable import resumable_pagerank
from triplescape.operators.graph import entity_graph
from triplescape.operators.graph import pagerank as ranking
from triplescape.plans.inputs import (
    GRAPH_CTE,
    KEPT_CTE,
    read_all_triples,
    read_current_release,
    create_scratch_target,
    read_kept_triples,
    read_stored_graph,
)
from triplescape.sources.tables import PREDICATE_CATALOG, VERTICES

log = logging.getLogger(__name__)

PERSONALIZATION_CLASS = "Class:Film"

# Standard power iteration over nodes (g, id, restart) and arcs (g, src, dst), where g is the graph id.
_PAGERANK_CTE = """
fan AS (SELECT g, src AS id, count(*) AS out_degree FROM arcs GROUP BY ALL),
walk(i, g, id, restart, out_degree, rank) AS (
    SELECT 0, g, id, restart, out_degree, restart FROM nodes LEFT JOIN fan USING (g, id)
    UNION ALL
    SELECT i + 1, g, id, restart, out_degree, 0.15 * restart + 0.85 * (
        coalesce(inflow, 0) + restart * sum(if(out_degree IS NULL, rank, 0)) OVER (PARTITION BY g))
    FROM walk LEFT JOIN (
        SELECT w.g, dst AS id, sum(rank / out_degree) AS inflow
        FROM walk w JOIN arcs a ON a.g = w.g AND a.src = w.id GROUP BY ALL
    ) USING (g, id)
    WHERE i < 100
)"""

_STORED_GRAPH_PAGERANK_CTE = f"""{GRAPH_CTE},
nodes AS (SELECT 0 AS g, id, 1 / count(*) OVER () AS restart FROM vertices),
arcs AS (SELECT 0 AS g, src, dst FROM edges),
{_PAGERANK_CTE}"""

_NODES_FROM_ARCS_CTE = """
nodes AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY g) AS restart
    FROM (SELECT DISTINCT g, unnest([src, dst]) AS id FROM arcs)
)"""


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for every vertex of the stored graph."""
    vertices, edges = read_stored_graph(spark, folder)
    return vertices.select("id", "name").join(ranking.pagerank(vertices, edges), "id")


PAGERANK_SQL = f"""
WITH RECURSIVE {_STORED_GRAPH_PAGERANK_CTE}
SELECT id, name, rank FROM walk JOIN vertices USING (id) WHERE i = 100"""


def pagerank_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the stored graph, stopping after 10 iterations and resuming; return the checkpointed and final ranks."""
    vertices, edges = read_stored_graph(spark, folder)
    checkpoint_target = create_scratch_target(spark)
    saved_ranks = resumable_pagerank(
        vertices, edges, checkpoint_target, stop_after=10
    ).withColumnRenamed("rank", "saved_rank")
    return saved_ranks.join(
        resumable_pagerank(vertices, edges, checkpoint_target), "id"
    )


SAVED_AND_FINAL_RANKS_SQL = f"""
WITH RECURSIVE {_STORED_GRAPH_PAGERANK_CTE}
SELECT id, max(rank) FILTER (i = 10) AS saved_rank, max(rank) FILTER (i = 100) AS rank FROM walk GROUP BY id"""


def personalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank on the stored graph with films as seeds, to size nodes in a film-focused drawing."""
    vertices, edges = read_stored_graph(spark, folder)
    return ranking.pagerank_around(
        vertices, edges, focus=vertices.filter(F.col("name") == PERSONALIZATION_CLASS)
    )


PERSONALIZED_PAGERANK_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
seeds AS (SELECT DISTINCT src AS id FROM edges JOIN vertices ON id = dst WHERE name = '{PERSONALIZATION_CLASS}'),
nodes AS (
    SELECT 0 AS g, id, if(id IN (FROM seeds), 1 / (SELECT count(*) FROM seeds), 0) AS restart FROM vertices
),
arcs AS (SELECT 0 AS g, src, dst FROM edges),
{_PAGERANK_CTE}
SELECT id, restart > 0 AS is_seed, rank FROM walk WHERE i = 100"""


def node_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for each dataset's curated entities and derive the node sizes used for drawing."""
    vertices, edges = entity_graph.entity_graph(read_kept_triples(spark, folder))
    return entity_graph.sized(vertices, edges).select("dataset", "name", "rank", "size")


NODE_SIZES_SQL = f"""
WITH RECURSIVE {KEPT_CTE},
arcs AS (SELECT dataset AS g, s AS src, o AS dst FROM kept),
{_NODES_FROM_ARCS_CTE},
{_PAGERANK_CTE}
SELECT g AS dataset, id AS name, rank, 10 * ln(exp(1) + 1000 * rank) AS size FROM walk WHERE i = 100"""


def rank_shift_by_curation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each entity's PageRank before and after filtering by the catalog's keep flags."""
    return entity_graph.rank_shift(
        read_all_triples(spark, folder), PREDICATE_CATALOG.read(spark, folder)
    )


RANK_SHIFT_SQL = f"""
WITH RECURSIVE {KEPT_CTE},
arcs AS (SELECT 'a' || dataset AS g, s AS src, o AS dst FROM triples UNION ALL SELECT 'k' || dataset, s, o FROM kept),
{_NODES_FROM_ARCS_CTE},
{_PAGERANK_CTE}
SELECT g[2:] AS dataset, id AS name, max(rank) FILTER (g[1] = 'a') AS rank_all,
    max(rank) FILTER (g[1] = 'k') AS rank_kept
FROM walk WHERE i = 100 GROUP BY 1, 2"""


def pagerank_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start PageRank on the new release from the stored ranks, stopping once the L1 error is at most 1e-4."""
    ranks, iterations = entity_graph.reranked(
        read_current_release(spark, folder), VERTICES.read(spark, folder), 1e-4
    )
    log.info("the warm start needed %d iterations", iterations)
    return ranks.withMetadata("rank", {"iterations": iterations})
