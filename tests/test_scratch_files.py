"""Tests for the cleanup of shuffle files on executor disks between job steps."""

import time
from pathlib import Path

from triplescape.runtime.scratch import materialize_to_parquet


def test_materialize_to_parquet_removes_upstream_shuffle_files(spark):
    local_dirs = list(
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    materialized_df = materialize_to_parquet(
        spark.range(20_000).repartition(4).groupBy("id").count()
    )
    deadline = time.monotonic() + 3
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert materialized_df.count() == 20_000
