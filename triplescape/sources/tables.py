"""Definitions of the tables shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    `key` is the primary key for upserts. `set_once` columns are populated only by a row's first upsert; later
    upserts pass null for them. `by_dataset` partitions file storage by dataset. `split_by` is the integer column
    used to range-partition parallel JDBC reads. Writers may omit `optional` columns, which then take the target's
    default value.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    by_dataset: bool = False
    optional: tuple[str, ...] = ()
    set_once: tuple[str, ...] = ()
    split_by: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.columns)
        }

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
        return self.scan(spark, f"{folder}/{self.name}.parquet")

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.columns).parquet(path)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` in schema order, casting them to the declared types."""
        # String columns are never cast, because a cast would block predicate pushdown to the database.
        return df.selectExpr(
            *(
                (
                    f"`{name}`"
                    if dtype == "string"
                    else f"CAST(`{name}` AS {dtype}) AS `{name}`"
                )
                for name, dtype in self.types.items()
                if name in df.columns or name not in self.optional
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).filter("false")


TRIPLE_LINES = Table(
    "triple_lines", "line_id bigint, dataset string, file_name string, line string"
)
INVALID_LINES = Table("invalid_lines", TRIPLE_LINES.columns)
TRIPLES = Table(
    "triples",
    "line_id bigint, dataset string, s string, p string, o string",
    by_dataset=True,
)

TRIPLE_CHANGES = Table(
    "triple_changes",
    "change_id bigint, dataset string, op string, s string, p string, o string,"
    " changed_at timestamp, received_at timestamp",
)
IGNORED_CHANGES = Table("ignored_changes", TRIPLE_CHANGES.columns)
TRIPLE_STATES = Table(
    "triple_states",
    "dataset string, s string, p string, o string, present boolean, change_id bigint, changed_at timestamp",
    key=("dataset", "s", "p", "o"),
)

PREDICATE_CATALOG = Table(
    "predicate_catalog",
    "dataset string, name string, count bigint, keep int",
    optional=("keep",),
)
CANVAS_META = Table("canvas_meta", "dataset string, width bigint, height bigint")
DRAWN_EDGES = Table(
    "drawn_edges",
    "dataset string, source_id bigint, target_id bigint, source_label string, target_label string,"
    " source_size double, target_size double, edge_label string, position string",
    by_dataset=True,
    split_by="source_id",
)

VERTICES = Table("vertices", "id bigint, name string, size double, x double, y double")
PREDICATE_IDS = Table("predicate_ids", "id bigint, name string")
ENCODED_TRIPLES = Table("encoded_triples", "src bigint, pred bigint, dst bigint")

EXCERPT_VERTICES = Table(
    "excerpt_vertices",
    "id bigint, excerpt_id bigint, name string, size double, x double, y double",
)
EXCERPT_EDGES = Table("excerpt_edges", "excerpt_id bigint, src bigint, dst bigint")
