"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from triplescape.runtime.files import Location
from triplescape.runtime.session import is_local, overridden

_scratch_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)

# Without this, Spark keeps shuffle files until their plan is garbage-collected on the driver.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="triplescape-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class ScratchFolder(Location):
    """A uniquely named folder in the checkpoint directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/triplescape-{uuid.uuid4().hex}",
        )
        scoped_folders = _scratch_scope.get()
        if scoped_folders is not None:
            scoped_folders.append(self)

    def hold(self, df: DataFrame) -> DataFrame:
        """Write `df` to this folder as Parquet and read it back, cleaning up its upstream shuffle files."""
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Results must be written elsewhere before then."""
    scoped_folders: list[ScratchFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            folder.discard()


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a scratch folder and read it back.

    Unlike a checkpoint, this allows column pruning in later scans and gives the optimizer accurate size
    statistics, so the result is broadcast only when it is actually small.
    """
    return ScratchFolder(df.sparkSession).hold(df)


class LoopState:
    """Materializes a loop's state DataFrame between iterations, keeping only the latest version."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, ScratchFolder(df.sparkSession)
        saved_df = self._folder.hold(df)
        if previous_folder is not None:
            previous_folder.discard()
        return saved_df
