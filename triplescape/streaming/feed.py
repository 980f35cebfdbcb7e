"""File-based streaming source with exactly-once delivery to a target."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triplescape.runtime.scratch import ScratchFolder, scratch_scope
from triplescape.runtime.session import overridden
from triplescape.sources.folder import FolderTarget
from triplescape.sources.tables import TRIPLE_LINES, Table
from triplescape.sources.target import Write
from triplescape.sources.text import stream_lines

# Changes must be processed however late they arrive, so state cannot be evicted by a watermark.
# RocksDB keeps this unbounded state on disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class Feed:
    """Streaming source that reads files from the `inbox` directory and stores checkpoints under `progress`.

    Files are read as Parquet, or as plain-text triples if `text_of` names their dataset. With a trigger `interval`,
    such as "1 minute", queries run until stopped. Otherwise, they terminate after processing all available files.
    """

    inbox: str
    progress: str
    files_per_batch: int | None = None
    interval: str | None = None
    text_of: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.text_of is None:
            return reader.schema(table.columns).parquet(
                self.inbox, recursiveFileLookup=True
            )
        if table != TRIPLE_LINES:
            raise ValueError(f"text files cannot hold {table.name}")
        return stream_lines(reader, self.inbox, self.text_of)

    def deliver(
        self,
        name: str,
        stream_df: DataFrame,
        target: FolderTarget,
        build_writes: Callable[[DataFrame], Sequence[Write]],
    ) -> StreamingQuery:
        """Start a query that commits `build_writes(batch_df)` for each micro-batch of new or updated rows.

        Commits are tagged with the query ID and batch ID for idempotency. If the job crashes after committing but
        before Spark checkpoints the batch, the batch is retried without being committed twice. Only the first batch
        after a start can be such a retry, so the target's commit log is checked for that batch only.
        """
        spark, is_first_batch = target.spark, True

        @scratch_scope()
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal is_first_batch
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            tag = f"{name}_{query_id.replace('-', '')}_{batch_id}"
            # Fully materialize the batch even on a retry, or the state store would miss its updates.
            materialized_df = ScratchFolder(spark).hold(batch_df)
            if not (is_first_batch and target.has_commit(tag)):
                target.commit(*build_writes(materialized_df), tag=tag)
            is_first_batch = False

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        missing_conf = {
            key: value
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        with overridden(spark, missing_conf):
            return writer.start(checkpointLocation=f"{self.progress}/{name}")


def await_all_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
