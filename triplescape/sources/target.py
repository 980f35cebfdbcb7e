"""Storage interface that jobs write to, backed by either a directory or a database."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from triplescape.sources.tables import Table


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a whole table, or only the rows of `dataset` if one is given."""

    table: Table
    rows: DataFrame
    dataset: str | None = None


Write = Append | Replace


class Target(Protocol):
    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""

    def read(self, table: Table) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame if it has never been written."""

    def commit(self, *writes: Write) -> None:
        """Commit `writes` atomically. On failure, raise without making any of them visible."""
