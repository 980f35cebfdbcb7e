"""Entity resolution job, run before counting and drawing so that each entity maps to a single node."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplescape.functions.lines import format_lossless_line
from triplescape.jobs.quarantine import quarantine
from triplescape.operators.merging import apply_replacements, find_replacements
from triplescape.operators.triples import TRIPLE_COLUMNS, split_valid_invalid
from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.sources.tables import Table
from triplescape.sources.target import Append, Target
from triplescape.sources.text import write_lines

MERGED_NAMES = Table("merged_names", "dataset string, name string, replacement string")


@scratch_scope()
def merge_entities(
    lines: DataFrame, path: str, target: Target, strict: bool = False
) -> None:
    """Canonicalize the entity names in valid lines and write them as triple files to the new directory `path`.

    Duplicates are kept because they affect ranks and layouts. The name mapping and invalid lines go to `target`.
    """
    triples, invalid_lines = split_valid_invalid(lines)
    quarantine_writes = quarantine(invalid_lines, strict)
    replacements = materialize_to_parquet(find_replacements(triples))
    write_lines(
        apply_replacements(triples, replacements).select(
            "dataset", format_lossless_line(*TRIPLE_COLUMNS).alias("line")
        ),
        path,
    )
    target.commit(*quarantine_writes, Append(MERGED_NAMES, replacements))
