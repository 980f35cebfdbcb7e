"""Queries for incremental updates between dataset releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.jobs import release
from triplescape.operators.dictionary import decode
from triplescape.operators.triples import (
    TRIPLE_COLUMNS,
    diff_triples,
    get_distinct_entities,
)
from triplescape.plans.inputs import (
    CHANGES_CTE,
    KEPT_CTE,
    STORED_DATASET,
    TRIPLES_CTE,
    read_all_triples,
    read_current_release,
    create_scratch_target,
    read_stored_graph,
)
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.sources.tables import (
    PREDICATE_IDS,
    TRIPLE_CHANGES,
    TRIPLE_STATES,
    VERTICES,
)
from triplescape.sources.target import Append


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next release by merging the change feed into each dataset's triples."""
    target = create_scratch_target(spark)
    release.initialize_release(read_all_triples(spark, folder), target)
    release.merge_changes(TRIPLE_CHANGES.read(spark, folder), target)
    return (
        target.read(TRIPLE_STATES)
        .filter("present")
        .select("dataset", *TRIPLE_COLUMNS, "change_id")
    )


NEXT_RELEASE_SQL = f"""
WITH {TRIPLES_CTE}, {CHANGES_CTE}
SELECT dataset, s, p, o, change_id
FROM (SELECT DISTINCT dataset, s, p, o FROM triples) FULL JOIN deciding USING (dataset, s, p, o)
WHERE op IS DISTINCT FROM 'delete'"""


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triples added and removed since the stored graph was built, to decide whether to redraw it."""
    vertices, edges = read_stored_graph(spark, folder)
    stored_triples = decode(edges, vertices, PREDICATE_IDS.read(spark, folder)).dropna()
    return diff_triples(stored_triples, read_current_release(spark, folder))


RELEASE_DIFF_SQL = f"""
WITH {KEPT_CTE},
today AS (SELECT s, p, o FROM kept WHERE dataset = '{STORED_DATASET}'),
earlier AS (
    SELECT s.name AS s, p.name AS p, o.name AS o FROM encoded_triples
    JOIN vertices s ON s.id = src JOIN predicate_ids p ON p.id = pred JOIN vertices o ON o.id = dst
)
SELECT *, 'added' AS status FROM (FROM today EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM today)"""


def extend_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Add the new release's entities to the stored dictionary without changing or reusing any id."""
    vertices = VERTICES.read(spark, folder)
    target = create_scratch_target(spark)
    entity_names = materialize_to_parquet(
        get_distinct_entities(read_current_release(spark, folder))
    )
    target.commit(Append(release.STABLE_IDS, vertices))
    release.add_names(entity_names, target)
    status = (
        F.when(F.isnull("stored_id"), "new")
        .when(F.isnull("dataset"), "unused")
        .otherwise("known")
    )
    return (
        target.read(release.STABLE_IDS)
        .join(vertices.selectExpr("name", "id AS stored_id"), "name", "left")
        .join(entity_names, "name", "left")
        .select("name", "id", "stored_id", status.alias("status"))
    )
