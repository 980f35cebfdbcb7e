"""Map dataset names to and from `dataset=<key>` partition folder names.

Short names are percent-encoded, which leaves plain names unchanged. Longer names could exceed the folder name length
limit once escaped, so their key is a readable prefix plus a hash, and the full name is stored in the file
`_dataset_names/<key>`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.runtime.files import Location

# A byte expands to up to five characters once Spark re-escapes the percent-encoding; folder names are limited to 255.
_MAX_SHORT_NAME_BYTES = 48
_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"
_READABLE_CHARS = _HASH_CHARS = 32
# This character never appears in a percent-encoded name.
_HASH_SEPARATOR = "@"


def to_folder_keys(df: DataFrame) -> DataFrame:
    # Also encode a leading underscore, so a name cannot collide with Spark's default partition for null or empty values.
    encoded = F.regexp_replace(F.url_encode("dataset"), "^_", "%5F")
    prefix = F.substring(
        F.regexp_replace("dataset", _NON_ALPHANUMERIC_PATTERN, ""), 1, _READABLE_CHARS
    )
    hashed = F.concat(
        prefix,
        F.lit(_HASH_SEPARATOR),
        F.substring(F.sha2("dataset", 256), 1, _HASH_CHARS),
    )
    return df.withColumn(
        "dataset",
        F.when(F.octet_length("dataset") > _MAX_SHORT_NAME_BYTES, hashed).otherwise(
            encoded
        ),
    )


def get_folder_key(name: str) -> str:
    """Return the key for a dataset name, for use in other file names."""
    if len(name.encode()) <= _MAX_SHORT_NAME_BYTES:
        return quote(name, safe="")
    prefix = re.sub(_NON_ALPHANUMERIC_PATTERN, "", name)[:_READABLE_CHARS]
    return f"{prefix}{_HASH_SEPARATOR}{hashlib.sha256(name.encode()).hexdigest()[:_HASH_CHARS]}"


class DatasetNames:
    """A registry of the full dataset names for the hashed keys used anywhere under `root`."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "_dataset_names"

    def record(self, names: Iterable[str]) -> None:
        for name in names:
            if (
                _HASH_SEPARATOR in (key := get_folder_key(name))
                and not (self._folder / key).exists()
            ):
                (self._folder / key).publish_text(name)

    def record_written(self, df: DataFrame, output_dir: Location) -> None:
        """Record the long dataset names in `df` after writing it. `df` is only rescanned if a hashed key is new."""
        keys = (
            folder.removeprefix("dataset=")
            for folder in output_dir.names()
            if _HASH_SEPARATOR in folder
        )
        if not all((self._folder / key).exists() for key in keys):
            long_names_df = (
                df.select("dataset")
                .filter(F.octet_length("dataset") > _MAX_SHORT_NAME_BYTES)
                .distinct()
            )
            self.record(name for (name,) in long_names_df.toLocalIterator())

    def name_of(self, key: str) -> str:
        return (
            (self._folder / key).read_text() if _HASH_SEPARATOR in key else unquote(key)
        )

    def restored(self, df: DataFrame) -> DataFrame:
        """Replace folder keys with dataset names. Partition pruning still applies to filters on the name."""
        name = F.url_decode(F.coalesce("dataset", F.lit("")))
        if keys := [key for key in self._folder.names() if not key.startswith("_")]:
            long_names = F.map_from_arrays(
                F.lit(keys), F.lit([self.name_of(key) for key in keys])
            )
            name = F.coalesce(long_names[F.col("dataset")], name)
        return df.withColumn("dataset", name)
