"""Shared column expression helpers."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(*conditions: Column) -> Column:
    return reduce(operator.and_, conditions)


def all_finite(*values: ColumnOrName) -> Column:
    """Return true if no value is null, NaN or infinite, else false. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(
        all_of(*(F.abs(value) < float("inf") for value in values)), F.lit(False)
    )


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    return F.least(F.lit(high), F.greatest(F.lit(low), value))


def seeded_hash(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic 64-bit hash of the arguments, so task retries and reruns produce the same values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a deterministic uniform sample from [0, 1). Different salts give independent samples."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)
