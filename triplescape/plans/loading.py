"""Queries that read, validate, encode and write triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplescape.jobs import load
from triplescape.operators.dictionary import predicate_ids
from triplescape.operators.relational import build_trade_triples
from triplescape.operators.triples import (
    TRIPLE_COLUMNS,
    deduplicate_triples,
    build_file_report,
    parse,
    to_lines,
)
from triplescape.plans.inputs import (
    FIELDS_CTE,
    KEPT_CTE,
    STORED_DATASET,
    TRIPLES_CTE,
    read_all_triples,
    create_scratch_target,
    read_kept_triples,
    read_stored_graph,
)
from triplescape.runtime.scratch import ScratchFolder
from triplescape.sources.tables import PREDICATE_IDS, TRIPLE_LINES, TRIPLES
from triplescape.sources.text import read_lines, write_lines


def parse_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into a typed triple table, quarantining invalid lines."""
    target = create_scratch_target(spark)
    load.load_triples(TRIPLE_LINES.read(spark, folder), target)
    return target.read(TRIPLES)


TRIPLES_SQL = f"WITH {TRIPLES_CTE} SELECT line_id, dataset, s, p, o FROM triples"


def validate_triple_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report which files would fail a strict read or lose fields, as a check before a long run."""
    return build_file_report(TRIPLE_LINES.read(spark, folder))


FILE_REPORT_SQL = f"""
WITH {FIELDS_CTE}
SELECT dataset, file_name, count(*) AS lines,
    count(*) FILTER (len(f) < 3) AS invalid_lines,
    count(*) FILTER (len(f) > 3) AS extra_field_lines,
    count(*) FILTER (len(f) >= 3 AND '' IN (f[1], f[2], f[3])) AS empty_field_lines,
    min(line_id) FILTER (len(f) < 3) AS first_invalid_line_id
FROM fields GROUP BY ALL"""


def filter_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the triples by the predicate catalog's keep flags."""
    return TRIPLES.conform(read_kept_triples(spark, folder))


KEPT_TRIPLES_SQL = f"WITH {KEPT_CTE} SELECT line_id, dataset, s, p, o FROM kept"


def distinct_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate triples, since duplicates inflate counts, rank and attraction."""
    return deduplicate_triples(read_all_triples(spark, folder))


DISTINCT_TRIPLES_SQL = f"""
WITH {TRIPLES_CTE}
SELECT dataset, s, p, o, count(*) AS copies, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id
FROM triples GROUP BY ALL"""


def entity_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign dense ids to each dataset's curated entities in name order, so that reruns are deterministic."""
    target = create_scratch_target(spark)
    load.number_entities(read_kept_triples(spark, folder), target)
    return target.read(load.ENTITY_DICTIONARY)


ENTITY_DICTIONARY_SQL = f"""
WITH {KEPT_CTE}
SELECT DISTINCT dataset, name, dense_rank() OVER (PARTITION BY dataset ORDER BY name) - 1 AS id
FROM kept_mentions"""


def predicate_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign dense ids to each dataset's curated predicates in name order, as a lookup for the encoded triples."""
    return predicate_ids(read_kept_triples(spark, folder))


PREDICATE_DICTIONARY_SQL = f"""
WITH {KEPT_CTE}
SELECT DISTINCT dataset, p AS name, dense_rank() OVER (PARTITION BY dataset ORDER BY p) - 1 AS id FROM kept"""


def encode_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary-encode the curated triples as integer edges and write them together with both dictionaries."""
    target = create_scratch_target(spark)
    load.encode_lines(read_kept_triples(spark, folder), target)
    return target.read(load.ENCODED_LINES)


ENCODED_LINES_SQL = f"""
WITH {KEPT_CTE}, entities AS ({ENTITY_DICTIONARY_SQL})
SELECT line_id, t.dataset, a.id AS src, dense_rank() OVER (PARTITION BY t.dataset ORDER BY p) - 1 AS pred,
    b.id AS dst
FROM kept t
JOIN entities a ON a.dataset = t.dataset AND a.name = s
JOIN entities b ON b.dataset = t.dataset AND b.name = o"""


def export_triple_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the stored graph into triple files that the count and layout jobs can read."""
    vertices, edges = read_stored_graph(spark, folder)
    output_path = ScratchFolder(spark).path
    load.export_graph(
        edges,
        vertices,
        PREDICATE_IDS.read(spark, folder),
        output_path,
        create_scratch_target(spark),
    )
    return read_lines(spark, output_path, STORED_DATASET).select("line")


EXPORTED_LINES_SQL = r"""
SELECT concat_ws(chr(9), s.name, p.name, o.name) AS line
FROM encoded_triples
JOIN vertices s ON s.id = src JOIN predicate_ids p ON p.id = pred JOIN vertices o ON o.id = dst
WHERE o.name <> '' AND NOT regexp_matches(s.name || p.name || o.name, '[\t\r\n]')"""


def tables_to_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales tables as triple files, so that business data can be counted, ranked and drawn."""
    table_names = ("customer", "supplier", "nation", "region", "lineitem")
    tables = {
        name: spark.read.parquet(f"{folder}/{name}.parquet") for name in table_names
    }
    output_path = ScratchFolder(spark).path
    write_lines(to_lines(build_trade_triples(**tables)), output_path)
    return parse(read_lines(spark, output_path, "trade")).select(*TRIPLE_COLUMNS)


TRADE_TRIPLES_SQL = r"""
FROM (
    SELECT c_name AS s, 'lives_in' AS p, n_name AS o FROM customer JOIN nation ON c_nationkey = n_nationkey
    UNION ALL SELECT c_name, 'segment', c_mktsegment FROM customer
    UNION ALL SELECT s_name, 'based_in', n_name FROM supplier JOIN nation ON s_nationkey = n_nationkey
    UNION ALL SELECT n_name, 'part_of', r_name FROM nation JOIN region ON n_regionkey = r_regionkey
    UNION ALL SELECT s_name, 'supplies', 'Part#' || l_partkey FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
)
WHERE s <> '' AND o <> '' AND NOT regexp_matches(s || o, '[\t\r\n]')"""
