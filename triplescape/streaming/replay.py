"""Replay stored rows through a streaming job to backfill its tables or test restart recovery."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from triplescape.runtime.scratch import ScratchFolder, scratch_scope
from triplescape.runtime.session import overridden, estimate_num_partitions
from triplescape.streaming.feed import Feed, await_all_queries


@scratch_scope()
def replay(
    rows: DataFrame,
    start: Callable[[Feed], list[StreamingQuery]],
    runs: int = 2,
    batches_per_run: int = 2,
) -> None:
    """Shuffle `rows` into files and stream them through the job over `runs` runs that share a checkpoint.

    Each run starts the job, processes the newly added files and waits for its queries to terminate.
    """
    spark = rows.sparkSession
    scratch_dir = ScratchFolder(rows.sparkSession)
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    num_batches = runs * batches_per_run
    files_per_batch = estimate_num_partitions(spark, rows.count() // num_batches)
    rows.repartition(num_batches * files_per_batch).write.parquet(staging_dir.path)
    files = [name for name in staging_dir.names() if name.endswith(".parquet")]
    files_per_run = math.ceil(len(files) / runs)
    source = Feed(input_dir.path, (scratch_dir / "progress").path, files_per_batch)
    with overridden(spark, {"spark.sql.shuffle.partitions": files_per_batch}):
        for offset in range(0, len(files), files_per_run):
            for name in files[offset : offset + files_per_run]:
                (staging_dir / name).move_to(input_dir / name)
            await_all_queries(start(source))
