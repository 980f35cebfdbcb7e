"""Job that publishes entity cards, the details a viewer displays when a node is clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplescape.operators.entities import build_entity_cards
from triplescape.runtime.scratch import scratch_scope
from triplescape.sources.tables import Table
from triplescape.sources.target import Replace, Target

ENTITY_CARDS = Table(
    "entity_cards",
    "dataset string, name string, links_out bigint, links_in bigint, attributes array<struct<p: string, o: string>>",
    by_dataset=True,
)


@scratch_scope()
def publish_cards(triples: DataFrame, catalog: DataFrame, target: Target) -> None:
    """Overwrite the cards table with each drawn entity's link counts and the attributes excluded by curation."""
    target.commit(Replace(ENTITY_CARDS, build_entity_cards(triples, catalog)))
