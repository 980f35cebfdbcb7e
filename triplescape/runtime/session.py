"""SparkSession defaults, temporary config overrides and partition sizing."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MIN_TASK_ROWS = "spark.triplescape.minRowsPerTask"
MAX_TASK_ROWS = "spark.triplescape.maxRowsPerTask"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, long-running iterative jobs would retain all their checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build and compile the same expressions repeatedly.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# TCP adds about 40 ms to every Python task. Local only: a cluster's temp paths can be too long for Unix domain sockets.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": os.name == "posix"}


def build_session(
    app_name: str = "triplescape",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. If `master` is omitted, spark-submit sets it."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and is_local(master) else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether `master` selects local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows that justifies the overhead of an additional task."""
    return int(spark.conf.get(MIN_TASK_ROWS, "30000"))


def estimate_num_partitions(
    spark: SparkSession, num_rows: int, row_weight: int = 1
) -> int:
    """Estimate a partition count for `num_rows` rows: one per core if worthwhile, more if tasks would be too large.

    `row_weight` is the memory footprint of one row, as a multiple of a narrow row's.
    """
    useful_parallelism = min(
        math.ceil(num_rows / get_min_task_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    min_partitions = math.ceil(
        num_rows * row_weight / int(spark.conf.get(MAX_TASK_ROWS, "4000000"))
    )
    return max(2, useful_parallelism, min_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages too expensive per row to let AQE coalesce small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, safety_factor: int = 1) -> bool:
    """Whether the optimizer's estimate of the frame's size goes `times` into `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes * safety_factor <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
