"""Idempotent jobs that update stored tables from one release to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplescape.operators.changes import (
    build_base_states,
    filter_invalid_changes,
    get_latest_states,
)
from triplescape.operators.dictionary import new_entries
from triplescape.runtime.scratch import scratch_scope
from triplescape.sources.tables import IGNORED_CHANGES, TRIPLE_STATES, Table
from triplescape.sources.target import Append, Replace, Target

STABLE_IDS = Table("lasting_ids", "id bigint, name string")


def initialize_release(triples: DataFrame, target: Target) -> None:
    """Write the distinct triples as the base snapshot that changes are merged into."""
    target.commit(Replace(TRIPLE_STATES, build_base_states(triples)))


def merge_changes(changes: DataFrame, target: Target) -> None:
    """Merge a change feed into the triple states and quarantine each invalid change once."""
    new_invalid_changes = (
        filter_invalid_changes(changes)
        .distinct()
        .join(target.read(IGNORED_CHANGES), "change_id", "left_anti")
    )
    target.commit(
        Append(IGNORED_CHANGES, new_invalid_changes),
        Replace(
            TRIPLE_STATES,
            get_latest_states(changes, earlier=target.read(TRIPLE_STATES)),
        ),
    )


@scratch_scope()
def add_names(names: DataFrame, target: Target) -> None:
    """Assign an unused ID to each of the distinct `names` not yet in `STABLE_IDS`."""
    target.commit(Append(STABLE_IDS, new_entries(target.read(STABLE_IDS), names)))
