"""Shared query inputs: DataFrame readers and SQL CTEs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.operators.catalog import filter_by_catalog
from triplescape.operators.triples import parse
from triplescape.runtime.scratch import ScratchFolder
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import (
    ENCODED_TRIPLES,
    PREDICATE_CATALOG,
    TRIPLE_LINES,
    VERTICES,
    Table,
)
from triplescape.sources.target import Append
from triplescape.sources.text import read_lines, write_lines

# Source dataset and canvas side length of the stored graph (vertices, predicate_ids, encoded_triples).
STORED_DATASET = "atlas"
STORED_SIDE = 512_000


def read_all_triples(spark: SparkSession, folder: str) -> DataFrame:
    return parse(TRIPLE_LINES.read(spark, folder))


def read_kept_triples(spark: SparkSession, folder: str) -> DataFrame:
    return filter_by_catalog(
        read_all_triples(spark, folder), PREDICATE_CATALOG.read(spark, folder)
    )


def read_current_release(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current curated triples of the stored graph's dataset."""
    return read_kept_triples(spark, folder).filter(F.col("dataset") == STORED_DATASET)


def read_stored_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return VERTICES.read(spark, folder), ENCODED_TRIPLES.read(spark, folder)


def round_trip_text_files(lines: DataFrame) -> DataFrame:
    """Write the lines of all datasets to triple files and read them back."""
    scratch = ScratchFolder(lines.sparkSession)
    write_lines(lines, scratch.path)
    return read_lines(lines.sparkSession, scratch.path)


def create_scratch_target(spark: SparkSession) -> FolderTarget:
    return FolderTarget(spark, ScratchFolder(spark).path)


def create_working_copy(
    spark: SparkSession, folder: str, *tables: Table
) -> FolderTarget:
    """Create a scratch target seeded with copies of `tables` from `folder`."""
    target = create_scratch_target(spark)
    target.commit(*(Append(table, table.read(spark, folder)) for table in tables))
    return target


FIELDS_CTE = "fields AS (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM triple_lines)"

TRIPLES_CTE = f"""{FIELDS_CTE},
triples AS (SELECT line_id, dataset, file_name, f[1] AS s, f[2] AS p, f[3] AS o FROM fields WHERE len(f) >= 3),
mentions AS (SELECT dataset, p, unnest([s, o]) AS name FROM triples)"""

KEPT_CTE = f"""{TRIPLES_CTE},
kept AS (
    SELECT * FROM triples t
    WHERE NOT EXISTS (FROM predicate_catalog c WHERE c.dataset = t.dataset AND c.name = t.p AND c.keep = 0)
),
kept_mentions AS (SELECT dataset, p, unnest([s, o]) AS name FROM kept)"""

GRAPH_CTE = """
edges AS (FROM encoded_triples WHERE src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)),
steps AS (SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)"""

PLACED_CTE = """
placed AS (FROM vertices WHERE isfinite(size) AND isfinite(x) AND isfinite(y)),
placed_edges AS (
    SELECT e.*, a, b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS length
    FROM encoded_triples e JOIN placed a ON a.id = e.src JOIN placed b ON b.id = e.dst
)"""

CHANGES_CTE = """
changes AS (SELECT DISTINCT * FROM triple_changes WHERE op IN ('add', 'delete') AND COLUMNS(*) IS NOT NULL),
deciding AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY dataset, s, p, o ORDER BY changed_at DESC, change_id DESC) = 1
)"""
