"""A folder of Parquet tables as a job output target.

    <root>/<table>/commit=<id>.append/             rows appended by a commit
    <root>/<table>/commit=<id>.replace/            rows that supersede all earlier rows
    <root>/<table>/commit=<id>.replace.<dataset>/  rows that supersede one dataset's earlier rows
    <root>/_commits/<id>                           commit marker, written last; folders without one are ignored
    <root>/_numbers/<number>/                      reserves the sequence number that prefixes a commit id

Nothing is overwritten or deleted, so an interrupted run affects neither readers nor the next run. Jobs may append
or replace different datasets concurrently; a table that is read and then rewritten requires a single writer.

A long-running writer lists the commit log only at startup. After that it probes for the next sequence number and
caches the list of parts for each table it upserts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.runtime.files import Location
from triplescape.sources.dataset_folders import (
    DatasetNames,
    get_folder_key,
    to_folder_keys,
)
from triplescape.sources.tables import Table
from triplescape.sources.target import Append, Replace, Write

# Compact a table after this many upserts, provided that together they reach this fraction of its base size.
# This keeps reads cheap and makes compaction cost scale with the volume of changes rather than the table size.
UPSERTS_PER_REWRITE = 16
_REWRITE_FRACTION = 0.5

# Placeholder id for a pending commit. It sorts after all real commit ids.
_UNCOMMITTED_ID = "9999999999"


class FolderTarget:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._log = self._root / "_commits"
        self._names = DatasetNames(self._root)
        self._last_number: int | None = None
        # Cached current parts and their sizes for each upserted table. Safe because this target is their only writer.
        self._upserted: dict[str, dict[str, int]] = {}

    def has(self, table: Table) -> bool:
        return bool(self._current_parts(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's committed rows. For a keyed table, return only the latest row per key."""
        parts = self._current_parts(table)
        df = self._in_force(table, parts)
        return (
            _get_latest_per_key(table, df)
            if table.key and len(parts) > 1
            else df.drop("commit")
        )

    def history(self, table: Table) -> DataFrame:
        """Return every row ever committed to the table, including superseded rows."""
        return self._scan(table, self._parts(table)).drop("commit")

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit, or an empty dict if there are no commits."""
        commit_ids = self._commits()
        return (
            json.loads((self._log / commit_ids[-1]).read_text()) if commit_ids else {}
        )

    def has_commit(self, tag: str) -> bool:
        return any(f"-{tag}-" in commit_id for commit_id in self._commits())

    def upsert(self, table: Table, rows: DataFrame) -> Write:
        """Build the write that upserts `rows` (one per key): an append, or a full replace when compaction is due."""
        parts = self._current_parts(table)
        if table.name not in self._upserted:
            self._upserted[table.name] = {
                part: self._folder(table, part).size() for part in parts
            }
        sizes = list(self._upserted[table.name].values())
        if (
            len(parts) < UPSERTS_PER_REWRITE
            or sum(sizes[1:]) < _REWRITE_FRACTION * sizes[0]
        ):
            return Append(table, rows)
        updates_df = table.conform(rows).withColumn("commit", F.lit(_UNCOMMITTED_ID))
        return Replace(
            table,
            _get_latest_per_key(
                table, self._in_force(table, parts).unionByName(updates_df)
            ),
        )

    def commit(
        self,
        *writes: Write,
        tag: str = "run",
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Run the writes, then publish them atomically. `tag` (no dots) and `notes` support recovery on restart."""
        commit_id = f"{self._next_number():010d}-{tag}-{uuid.uuid4().hex[:12]}"
        parts = [(write, f"{commit_id}.{_get_write_kind(write)}") for write in writes]
        for write, part in parts:
            self._write(write, self._folder(write.table, part))
        (self._log / commit_id).publish_text(json.dumps(dict(notes or {})))
        for write, part in parts:
            if (sizes := self._upserted.get(write.table.name)) is not None:
                retained_sizes = {} if _get_write_kind(write) == "replace" else sizes
                self._upserted[write.table.name] = retained_sizes | {
                    part: self._folder(write.table, part).size()
                }

    def _next_number(self) -> int:
        if self._last_number is None:
            self._last_number = max(
                (int(commit_id.partition("-")[0]) for commit_id in self._commits()),
                default=0,
            )
        sequence_number = self._last_number + 1
        while (marker := self._root / "_numbers" / str(sequence_number)).exists():
            sequence_number += 1
        marker.make_folder()
        self._last_number = sequence_number
        return sequence_number

    def _write(self, write: Write, folder: Location) -> None:
        df = write.table.conform(write.rows)
        if write.table.by_dataset:
            to_folder_keys(df).write.partitionBy("dataset").parquet(folder.path)
            self._names.record_written(df, folder)
        else:
            df.write.parquet(folder.path)
        if isinstance(write, Replace) and write.dataset is not None:
            self._names.record([write.dataset])

    def _commits(self) -> list[str]:
        return [name for name in self._log.names() if name[0].isdigit()]

    def _parts(self, table: Table) -> list[str]:
        """Return the `<id>.<kind>` name of each of the table's committed folders, oldest first."""
        commit_ids = set(self._commits())
        parts = (
            name.removeprefix("commit=") for name in (self._root / table.name).names()
        )
        return [part for part in parts if part.partition(".")[0] in commit_ids]

    def _current_parts(self, table: Table) -> list[str]:
        """Return the parts from the most recent full replace onward."""
        if table.name in self._upserted:
            return list(self._upserted[table.name])
        parts = self._parts(table)
        replace_indices = [
            index
            for index, part in enumerate(parts)
            if part.partition(".")[2] == "replace"
        ]
        return parts[max(replace_indices, default=0) :]

    def _in_force(self, table: Table, parts: list[str]) -> DataFrame:
        """Read `parts`, excluding rows superseded by a later replace of their dataset."""
        parsed_parts = (part.partition(".replace.") for part in parts)
        last_replaced = {
            self._names.name_of(key): commit_id
            for commit_id, separator, key in parsed_parts
            if separator
        }
        df = self._scan(table, parts)
        if not last_replaced:
            return df
        min_commit_by_dataset = F.map_from_arrays(
            F.lit(list(last_replaced)), F.lit(list(last_replaced.values()))
        )
        return df.filter(
            F.col("commit")
            >= F.coalesce(min_commit_by_dataset[F.col("dataset")], F.lit(""))
        )

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        """Read `parts`, with a `commit` column identifying the part each row came from."""
        if not parts:
            return table.empty(self.spark).withColumn("commit", F.lit(_UNCOMMITTED_ID))
        reader = self.spark.read.schema(f"{table.columns}, commit string")
        reader = reader.option("basePath", (self._root / table.name).path)
        df = reader.parquet(*(self._folder(table, part).path for part in parts))
        return (self._names.restored(df) if table.by_dataset else df).select(
            *table.types, "commit"
        )

    def _folder(self, table: Table, part: str) -> Location:
        return self._root / table.name / f"commit={part}"


def _get_write_kind(write: Write) -> str:
    if isinstance(write, Append):
        return "append"
    return (
        "replace"
        if write.dataset is None
        else f"replace.{get_folder_key(write.dataset)}"
    )


def _get_latest_per_key(table: Table, rows: DataFrame) -> DataFrame:
    sequence_number = F.substring_index("commit", "-", 1).cast("bigint")
    value_columns = (name for name in table.types if name not in table.key)
    agg_exprs = (
        (
            F.max(name) if name in table.set_once else F.max_by(name, sequence_number)
        ).alias(name)
        for name in value_columns
    )
    return rows.groupBy(*table.key).agg(*agg_exprs).select(*table.types)
