"""Curation queries: maintain the predicate catalog and assess each predicate's impact on a drawing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplescape.jobs.count import count_predicates, recount_predicates
from triplescape.operators import catalog, estimates, profiling
from triplescape.operators.layout.canvas import DEFAULT_COEFFICIENT
from triplescape.plans.inputs import (
    KEPT_CTE,
    TRIPLES_CTE,
    read_all_triples,
    create_scratch_target,
    read_kept_triples,
    round_trip_text_files,
    create_working_copy,
)
from triplescape.sources.tables import PREDICATE_CATALOG, TRIPLE_LINES


def count_predicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the count job on every dataset's triple files and return the rows it appended."""
    target = create_scratch_target(spark)
    count_predicates(round_trip_text_files(TRIPLE_LINES.read(spark, folder)), target)
    return target.read(PREDICATE_CATALOG).drop("keep")


PREDICATE_COUNTS_SQL = f"WITH {TRIPLES_CTE} SELECT dataset, p AS name, count(*) AS count FROM triples GROUP BY ALL"


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after upserting new counts, without duplicating rows or losing `keep` flags."""
    target = create_working_copy(spark, folder, PREDICATE_CATALOG)
    recount_predicates(TRIPLE_LINES.read(spark, folder), target)
    return target.read(PREDICATE_CATALOG)


MERGED_CATALOG_SQL = f"""
WITH counts AS ({PREDICATE_COUNTS_SQL}),
carried AS (
    SELECT dataset, name, if(bool_or(keep = 0), 0, max(keep)) AS keep FROM predicate_catalog
    WHERE name IS NOT NULL AND keep IS NOT NULL AND dataset IN (SELECT dataset FROM counts) GROUP BY ALL
)
SELECT dataset, name, coalesce(count, 0) AS count, keep FROM counts FULL JOIN carried USING (dataset, name)
UNION ALL FROM predicate_catalog WHERE dataset NOT IN (SELECT dataset FROM counts)"""


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find predicates that are unlisted, missing from the data, unreviewed or have conflicting flags."""
    return catalog.audit_catalog(
        PREDICATE_CATALOG.read(spark, folder),
        catalog.predicate_counts(read_all_triples(spark, folder)),
    )


CATALOG_AUDIT_SQL = f"""
WITH counts AS ({PREDICATE_COUNTS_SQL}),
listed AS (
    SELECT dataset, name, count(*) AS n, bool_or(keep = 0) AS drops, bool_or(keep <> 0) AS keeps
    FROM predicate_catalog WHERE name IS NOT NULL GROUP BY ALL
)
SELECT dataset, name, coalesce(count, 0) AS triples, coalesce(n, 0) AS catalog_rows,
    CASE WHEN n IS NULL THEN 'unlisted' WHEN count IS NULL THEN 'vanished' WHEN drops AND keeps THEN 'conflict'
        WHEN drops THEN 'dropped' WHEN keeps THEN 'kept' ELSE 'unreviewed' END AS status
FROM counts FULL JOIN listed USING (dataset, name)"""


def canvas_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the graph size, canvas size, iteration count and ideal distance for a layout with the current flags."""
    lines = TRIPLE_LINES.read(spark, folder)
    predicate_catalog = PREDICATE_CATALOG.read(spark, folder)
    return profiling.forecast_canvas(lines, predicate_catalog, DEFAULT_COEFFICIENT)


CANVAS_PLAN_SQL = f"""
WITH {KEPT_CTE},
sizes AS (
    SELECT dataset,
        (SELECT count(*) FROM triples t WHERE t.dataset = d.dataset) AS triples,
        (SELECT count(*) FROM kept t WHERE t.dataset = d.dataset) AS edges,
        (SELECT count(DISTINCT name) FROM kept_mentions t WHERE t.dataset = d.dataset) AS entities
    FROM (SELECT DISTINCT dataset FROM triple_lines) d
)
SELECT *, ((ceil(entities / 1000) + 1) * 2000)::BIGINT AS side,
    floor(500 * ln(greatest(entities, 1)))::INT AS rounds,
    0.3 * sqrt(side * side / nullif(entities, 0)) AS ideal_distance
FROM sizes"""


def predicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each predicate to show whether it links entities or holds literal values."""
    return profiling.profile_predicates(read_all_triples(spark, folder))


PREDICATE_PROFILE_SQL = f"""
WITH {TRIPLES_CTE},
marked AS (
    SELECT *, count(DISTINCT o) OVER (PARTITION BY dataset, p, s) AS fan_out,
        EXISTS (FROM triples u WHERE u.dataset = t.dataset AND u.s = t.o) AS links
    FROM triples t
)
SELECT dataset, p, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects,
    count(DISTINCT (s, o)) AS pairs, max(fan_out) AS max_objects, avg(links::INT) AS link_share,
    avg(length(o)) AS mean_object_length
FROM marked GROUP BY ALL"""


def predicate_drop_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each kept predicate, compute how much the graph and its canvas would shrink if it were dropped."""
    return profiling.compute_drop_impact(read_kept_triples(spark, folder))


DROP_IMPACT_SQL = f"""
WITH {KEPT_CTE},
entities AS (SELECT dataset, name, min(p) AS low, max(p) AS high FROM kept_mentions GROUP BY ALL),
losses AS (
    SELECT dataset, p, count(*) AS lost_edges,
        (SELECT count(*) FROM entities e WHERE e.dataset = k.dataset AND low = p AND high = p) AS lost_entities,
        (SELECT count(*) FROM entities e WHERE e.dataset = k.dataset) AS total
    FROM kept k GROUP BY dataset, p
)
SELECT * EXCLUDE (total), total - lost_entities AS entities_left,
    ((ceil(entities_left / 1000) + 1) * 2000)::BIGINT AS side_left
FROM losses"""


def predicate_top_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each predicate's five most frequent objects, which indicate its meaning and the hubs it creates."""
    return profiling.get_top_objects(read_all_triples(spark, folder))


TOP_OBJECTS_SQL = f"""
WITH {TRIPLES_CTE}
SELECT dataset, p, row_number() OVER (PARTITION BY dataset, p ORDER BY count(*) DESC, o)::INT AS place, o,
    count(*) AS triples, count(*) / sum(count(*)) OVER (PARTITION BY dataset, p) AS share
FROM triples GROUP BY dataset, p, o QUALIFY place <= 5"""


def redundant_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find predicates that duplicate or invert another predicate and therefore add redundant edges."""
    return profiling.find_redundant_predicates(read_all_triples(spark, folder))


REDUNDANT_PREDICATES_SQL = f"""
WITH {TRIPLES_CTE},
pairs AS (
    SELECT dataset, s, p, o, count(*) OVER (PARTITION BY dataset, p) AS total
    FROM (SELECT DISTINCT dataset, s, p, o FROM triples WHERE s <> o)
),
others AS (
    SELECT dataset, s, o, p AS q, 'same' AS direction FROM pairs
    UNION ALL SELECT dataset, o, s, p, 'inverse' FROM pairs
)
SELECT dataset, p, q, direction, count(*) AS shared_pairs, count(*) / max(total) AS share
FROM pairs JOIN others USING (dataset, s, o) WHERE p <> q OR direction = 'inverse'
GROUP BY ALL HAVING share >= 0.5"""


def preview_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform sample of up to 20 triples per predicate, to review before setting its `keep` flag."""
    return profiling.sample(read_all_triples(spark, folder))


def approx_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many nodes each dataset and each predicate would contribute to a drawing."""
    return estimates.estimate_entity_counts(read_all_triples(spark, folder))
