"""Pre-partitioned edges for iterative algorithms that repeatedly join them to changing vertex values."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from triplescape.runtime.scratch import checkpoint_dataframe
from triplescape.runtime.session import (
    get_min_task_rows,
    overridden,
    estimate_num_partitions,
)
from triplescape.runtime.skew import BLOCK, SALT_BUCKETS_PER_PARTITION, HotKeys

_ITERATIVE_SPARK_CONF = {
    # Data sizes are known up front. AQE would add a job per iteration and lose the partitioning of checkpoints.
    "spark.sql.adaptive.enabled": False,
    "spark.sql.optimizer.runtime.bloomFilter.enabled": False,
    # Every iteration ends in a checkpoint or a table, so its shuffle files can be removed from executor disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # These two reduce the planning and codegen cost of running the same query repeatedly.
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
}


def iterative_spark_conf(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for iterative jobs with a fixed partition count."""
    partition_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.limit.initialNumPartitions": num_partitions,
    }
    return overridden(spark, _ITERATIVE_SPARK_CONF | partition_conf)


class Adjacency:
    """Edges partitioned by source, checkpointed and cached, so that an iteration shuffles only vertex values.

    To handle skew, a hub's edges are salted across several partitions and its value is replicated to each of them.
    """

    def __init__(
        self,
        edges: DataFrame,
        edge_count: int,
        num_partitions: int,
        extra_keys: Sequence[str],
    ) -> None:
        self.partitions = num_partitions
        self.edge_count = edge_count
        rows_per_salt_bucket = math.ceil(
            edge_count / (SALT_BUCKETS_PER_PARTITION * num_partitions)
        )
        self._lane_rows = max(
            rows_per_salt_bucket, get_min_task_rows(edges.sparkSession)
        )
        self._keys = ["src", *extra_keys]
        self._hubs = self._find_hubs(edges, self._keys)
        if self._hubs:
            edges = self._hubs.left(edges, salt="xxhash64(dst)")
            self._keys = [*self._keys, BLOCK]
        self.edges = checkpoint_dataframe(
            edges.repartition(num_partitions, *self._keys).sortWithinPartitions("src")
        ).persist()

    def send(self, vertex_values: DataFrame) -> DataFrame:
        """Inner join the edges to `vertex_values` (one row per `id`) on `src`."""
        vertex_values = vertex_values.withColumnRenamed("id", "src")
        if self._hubs:
            vertex_values = self._hubs.right(vertex_values)
        return self.edges.join(vertex_values.hint("shuffle_hash"), self._keys)

    def deliver(self, messages: DataFrame, vertex_values: DataFrame) -> DataFrame:
        """Inner join `messages` to `vertex_values` (one row per `id`) on `dst`."""
        vertex_values = vertex_values.withColumnRenamed("id", "dst")
        hubs = self._receiving_hubs
        if not hubs:
            return messages.join(vertex_values.hint("shuffle_hash"), "dst")
        salted = hubs.left(messages.drop(BLOCK), salt="xxhash64(src)")
        return salted.join(
            hubs.right(vertex_values).hint("shuffle_hash"), ["dst", BLOCK]
        )

    @cached_property
    def _receiving_hubs(self) -> HotKeys:
        return self._find_hubs(self.edges, ["dst"])

    def _find_hubs(self, edges: DataFrame, join_keys: Sequence[str]) -> HotKeys:
        return (
            HotKeys.find(edges, join_keys, self._lane_rows)
            if self.edge_count > self._lane_rows
            else HotKeys(join_keys)
        )


@contextmanager
def adjacency(
    edges: DataFrame, other_rows: int = 0, extra_keys: Sequence[str] = ()
) -> Iterator[Adjacency]:
    """Prepare distinct `edges` for an iterative algorithm and tune the session until the context exits.

    `other_rows` is the number of rows an iteration processes in addition to the edges. `extra_keys` are additional
    join keys, present in both the edges and the vertex values, that identify a source together with its id.
    Results must be materialized before the context exits.
    """
    spark = edges.sparkSession
    edges = checkpoint_dataframe(edges)
    edge_count = edges.count()
    num_partitions = estimate_num_partitions(spark, edge_count + other_rows)
    with iterative_spark_conf(spark, num_partitions):
        graph = Adjacency(edges, edge_count, num_partitions, extra_keys)
        try:
            yield graph
        finally:
            graph.edges.unpersist()
