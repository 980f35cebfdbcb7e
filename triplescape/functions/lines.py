"""Parse and format triple lines: tab-separated subject, predicate and object, with no quoting or escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplescape.functions.columns import ColumnOrName, as_column

TAB = "\t"


def field(line: ColumnOrName, position: int) -> Column:
    """Return the field at the 1-based `position`. The line must have at least that many fields."""
    return F.substring_index(F.substring_index(line, TAB, position), TAB, -1)


def has_fields(line: ColumnOrName, min_fields: int) -> Column:
    """Return whether the line has at least `min_fields` (two or more) fields, ignoring trailing empty ones."""
    line = as_column(line)
    trimmed = F.when(line.endswith(TAB), F.rtrim(line, F.lit(TAB))).otherwise(line)
    return F.octet_length(
        F.substring_index(line, TAB, min_fields - 1)
    ) < F.octet_length(trimmed)


def is_triple(line: ColumnOrName) -> Column:
    return F.coalesce(has_fields(line, 3), F.lit(False))


def triple_fields(line: ColumnOrName) -> list[Column]:
    """Split a valid line into `s`, `p` and `o` columns. Values are not trimmed and extra fields are ignored."""
    return [
        field(line, position).alias(name)
        for position, name in enumerate(("s", "p", "o"), start=1)
    ]


def is_serializable_triple(s: ColumnOrName, p: ColumnOrName, o: ColumnOrName) -> Column:
    """Return whether the triple round-trips through a file unchanged."""
    return F.coalesce(
        ~F.concat(s, p, o).rlike(r"[\t\r\n]") & (as_column(o) != ""), F.lit(False)
    )


def format_triple_line(s: ColumnOrName, p: ColumnOrName, o: ColumnOrName) -> Column:
    return F.concat_ws(TAB, s, p, o)


def format_lossless_line(s: ColumnOrName, p: ColumnOrName, o: ColumnOrName) -> Column:
    """Format any parsed triple so it round-trips, appending a fourth field if the object is empty or ends in CR."""
    return F.concat_ws(
        TAB, s, p, o, F.when((as_column(o) == "") | as_column(o).endswith("\r"), ".")
    )
