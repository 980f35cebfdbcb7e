"""Entity queries: entity resolution, hub detection, and class and hierarchy structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.jobs.cards import ENTITY_CARDS, publish_cards
from triplescape.jobs.merge import merge_entities
from triplescape.operators import entities, estimates, hierarchy, similarity
from triplescape.operators.triples import TRIPLE_COLUMNS, parse
from triplescape.plans.inputs import (
    KEPT_CTE,
    TRIPLES_CTE,
    read_all_triples,
    create_scratch_target,
)
from triplescape.runtime.scratch import ScratchFolder
from triplescape.sources.tables import PREDICATE_CATALOG, TRIPLE_LINES
from triplescape.sources.text import read_lines


def entity_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find entity names that differ only by case, spacing or Unicode form, and propose a canonical name."""
    return entities.find_name_variants(read_all_triples(spark, folder))


# DuckDB lowercases per character, so this misses the few context-sensitive rules, such as the Greek final sigma.
NAME_VARIANTS_SQL = f"""
WITH {TRIPLES_CTE},
names AS (
    SELECT dataset, name, count(*) AS mentions,
        trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS folded
    FROM mentions GROUP BY dataset, name
)
SELECT dataset, name, mentions,
    first(name) OVER (PARTITION BY dataset, folded ORDER BY mentions DESC, name) AS canonical
FROM names WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY dataset, folded) > 1"""


def similar_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find merge candidates: subject pairs whose facts have a Jaccard similarity of at least 0.8."""
    return similarity.find_similar_subjects(read_all_triples(spark, folder))


SIMILAR_ENTITIES_SQL = f"""
WITH {TRIPLES_CTE},
facts AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, s) AS n
    FROM (SELECT DISTINCT dataset, s, p, o FROM triples) QUALIFY n >= 5
)
SELECT dataset, a.s AS name_a, b.s AS name_b, count(*) AS shared_facts,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM facts a JOIN facts b USING (dataset, p, o) WHERE a.s < b.s
GROUP BY dataset, a.s, b.s, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""


def merge_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each dataset's triple files with canonical entity names, then read back the distinct triples."""
    output_path = ScratchFolder(spark).path
    merge_entities(
        TRIPLE_LINES.read(spark, folder), output_path, create_scratch_target(spark)
    )
    return (
        parse(read_lines(spark, output_path))
        .groupBy("dataset", *TRIPLE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


MERGED_TRIPLES_SQL = f"""
WITH RECURSIVE {TRIPLES_CTE},
matches(dataset, a, b) AS MATERIALIZED (
    SELECT dataset, name, canonical FROM ({NAME_VARIANTS_SQL})
    UNION SELECT dataset, name_a, name_b FROM ({SIMILAR_ENTITIES_SQL}) WHERE name_a <> ''
),
steps AS (FROM matches UNION SELECT dataset, b, a FROM matches),
joined AS (FROM steps UNION SELECT dataset, j.a, s.b FROM joined j JOIN steps s USING (dataset) WHERE j.b = s.a),
best AS (
    SELECT dataset, a AS name, first(b ORDER BY uses DESC, b) AS replacement
    FROM joined JOIN (SELECT dataset, name AS b, count(*) AS uses FROM mentions GROUP BY ALL) USING (dataset, b)
    GROUP BY ALL
)
SELECT t.dataset, coalesce(x.replacement, s) AS s, p, coalesce(y.replacement, o) AS o, count(*) AS copies
FROM triples t
LEFT JOIN best x ON x.dataset = t.dataset AND x.name = s LEFT JOIN best y ON y.dataset = t.dataset AND y.name = o
GROUP BY ALL"""


def approx_hub_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hub entities that will dominate ranking and layout, without counting every entity."""
    return estimates.find_hub_entities(read_all_triples(spark, folder))


HUB_ENTITIES_SQL = f"""
WITH {TRIPLES_CTE}
SELECT dataset, name, count(*) AS mentions FROM mentions GROUP BY dataset, name
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY dataset)"""


def dataset_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entities and triples shared by each pair of datasets, to decide which to draw together."""
    return entities.overlap(read_all_triples(spark, folder))


DATASET_OVERLAP_SQL = f"""
WITH {TRIPLES_CTE},
names AS (SELECT *, count(*) OVER (PARTITION BY dataset) AS n FROM (SELECT DISTINCT dataset, name FROM mentions)),
facts AS (SELECT DISTINCT dataset, s, p, o FROM triples)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*) AS shared_entities,
    (SELECT count(*) FROM facts x JOIN facts y USING (s, p, o) WHERE x.dataset = a.dataset AND y.dataset = b.dataset)
        AS shared_triples,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM names a JOIN names b USING (name) WHERE a.dataset < b.dataset GROUP BY a.dataset, b.dataset, a.n, b.n"""


def class_summary_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each dataset into a graph of its classes and the predicates between them."""
    return entities.summarise_classes(read_all_triples(spark, folder))


CLASS_SUMMARY_SQL = f"""
WITH {TRIPLES_CTE}, facts AS (SELECT DISTINCT dataset, s, p, o FROM triples)
SELECT t.dataset, a.o AS source_class, t.p, b.o AS target_class, count(*) AS triples,
    count(DISTINCT t.s) AS subjects
FROM facts t
JOIN facts a ON a.dataset = t.dataset AND a.s = t.s AND a.p = 'is_a'
JOIN facts b ON b.dataset = t.dataset AND b.s = t.o AND b.p = 'is_a'
WHERE t.p <> 'is_a' GROUP BY ALL"""


def hierarchy_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transitive closure of the place and class hierarchies, so a drawing can be collapsed along them."""
    return hierarchy.transitive_closure(read_all_triples(spark, folder))


HIERARCHY_CLOSURE_SQL = f"""
WITH RECURSIVE {TRIPLES_CTE},
up AS (SELECT DISTINCT dataset, p, s, o FROM triples WHERE p IN ('part_of', 'subclass_of') AND '' NOT IN (s, o)),
chains(dataset, p, descendant, ancestor, depth) USING KEY (dataset, p, descendant, ancestor) AS (
    SELECT *, 1 FROM up
    UNION ALL
    SELECT DISTINCT c.dataset, c.p, c.descendant, up.o, c.depth + 1
    FROM chains c JOIN up ON (up.dataset, up.p, up.s) = (c.dataset, c.p, c.ancestor)
    ANTI JOIN recurring.chains r
        ON r.dataset = c.dataset AND r.p = c.p AND r.descendant = c.descendant AND r.ancestor = up.o
)
FROM chains WHERE descendant <> ancestor"""


def entity_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build one record per drawn entity with its undrawn attributes, such as dates, for a viewer to show on click."""
    target = create_scratch_target(spark)
    publish_cards(
        read_all_triples(spark, folder), PREDICATE_CATALOG.read(spark, folder), target
    )
    return target.read(ENTITY_CARDS)


ENTITY_CARDS_SQL = f"""
WITH {KEPT_CTE},
links AS (SELECT DISTINCT dataset, s, p, o FROM kept),
facts AS (SELECT dataset, s, p, o FROM triples EXCEPT FROM links)
SELECT dataset, name,
    (SELECT count(*) FROM links l WHERE l.dataset = e.dataset AND s = name) AS links_out,
    (SELECT count(*) FROM links l WHERE l.dataset = e.dataset AND o = name) AS links_in,
    coalesce(
        (SELECT list(struct_pack(p, o) ORDER BY p, o) FROM facts f WHERE f.dataset = e.dataset AND s = name), []
    ) AS attributes
FROM (SELECT DISTINCT dataset, name FROM kept_mentions) e"""
