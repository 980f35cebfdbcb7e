"""Connected components for similarity graphs, which consist of many small clusters and a few very large stars."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.batches import ColumnBatch, map_partitions
from triplescape.operators.graph.components import apply_merges, contract_components
from triplescape.operators.graph.structure import to_undirected
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions

EDGES_PER_TASK_CONF = "spark.triplescape.llm.linksPerTask"


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in `edges` (src, dst). A component's ID is its smallest node.

    Each task contracts a bounded partition of the edges locally. The distributed algorithm only has to merge
    components across partitions, which eliminates most of its iterations.
    """
    edges = materialize_to_parquet(edges)
    min_partitions = math.ceil(
        edges.count() / int(edges.sparkSession.conf.get(EDGES_PER_TASK_CONF, "1000000"))
    )
    num_partitions = max(min_partitions, get_shuffle_partitions(edges.sparkSession))
    local_labels = materialize_to_parquet(
        map_partitions(
            edges.repartition(num_partitions),
            _contract_to_stars,
            "node bigint, component bigint",
        )
    )
    min_labels = local_labels.groupBy("node").agg(F.min("component").alias("root"))
    cross_partition_edges = to_undirected(
        local_labels.join(min_labels, "node").selectExpr(
            "component AS src", "root AS dst"
        )
    ).distinct()
    return materialize_to_parquet(
        apply_merges(
            min_labels, contract_components(cross_partition_edges), "root"
        ).selectExpr("node", "root AS component")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        nodes, components = local_components(
            edges["src"].to_numpy(), edges["dst"].to_numpy()
        )
        yield {"node": nodes, "component": components}
