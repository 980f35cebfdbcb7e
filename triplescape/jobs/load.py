"""Jobs that convert triples between text lines, typed tables and dictionary-encoded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplescape.functions.lines import is_serializable_triple
from triplescape.jobs.quarantine import quarantine
from triplescape.operators import dictionary
from triplescape.operators.triples import (
    TRIPLE_COLUMNS,
    filter_invalid_lines,
    parse,
    to_lines,
)
from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.sources.tables import ENCODED_TRIPLES, TRIPLES, Table
from triplescape.sources.target import Append, Replace, Target
from triplescape.sources.text import write_lines

ENTITY_DICTIONARY = Table("entity_dictionary", "dataset string, name string, id bigint")
PREDICATE_DICTIONARY = Table("predicate_dictionary", ENTITY_DICTIONARY.columns)
ENCODED_LINES = Table(
    "encoded_lines",
    "line_id bigint, dataset string, src bigint, pred bigint, dst bigint",
)
UNEXPORTABLE_TRIPLES = Table(
    "unexportable_triples", f"{ENCODED_TRIPLES.columns}, s string, p string, o string"
)


def load_triples(lines: DataFrame, target: Target, strict: bool = False) -> None:
    """Append valid lines to the triples table, partitioned by dataset, and quarantine invalid lines."""
    target.commit(
        *quarantine(filter_invalid_lines(lines), strict), Append(TRIPLES, parse(lines))
    )


@scratch_scope()
def number_entities(triples: DataFrame, target: Target) -> None:
    """Overwrite the entity dictionary. IDs are deterministic for a given set of triples."""
    target.commit(Replace(ENTITY_DICTIONARY, dictionary.entity_ids(triples)))


@scratch_scope()
def encode_lines(triples: DataFrame, target: Target) -> None:
    """Overwrite both dictionaries and the encoded triples in a single commit to keep them consistent."""
    triples = materialize_to_parquet(TRIPLES.conform(triples))
    entity_ids = dictionary.entity_ids(triples)
    predicate_ids = dictionary.predicate_ids(triples)
    target.commit(
        Replace(ENTITY_DICTIONARY, entity_ids),
        Replace(PREDICATE_DICTIONARY, predicate_ids),
        Replace(ENCODED_LINES, dictionary.encode(triples, entity_ids, predicate_ids)),
    )


@scratch_scope()
def export_graph(
    encoded: DataFrame,
    entity_ids: DataFrame,
    predicate_ids: DataFrame,
    path: str,
    target: Target,
) -> None:
    """Export a graph as triple files to the new directory `path`.

    Triples with an unknown ID or an unserializable name are appended to `UNEXPORTABLE_TRIPLES` instead.
    """
    decoded = materialize_to_parquet(
        dictionary.decode(encoded, entity_ids, predicate_ids)
    )
    write_lines(to_lines(decoded), path)
    target.commit(
        Append(
            UNEXPORTABLE_TRIPLES,
            decoded.filter(~is_serializable_triple(*TRIPLE_COLUMNS)),
        )
    )
