"""Filter URLs with hand-written rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)
from triplescape.llm.common.batches import add_batch_columns
from triplescape.llm.common.corpus import binary_labels, bounded_sample, sanitize_text
from triplescape.llm.common.logistic import LinearModel, SparseMatrix, fit_logistic

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lower-case host, including its subdomains, and the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_url_parts(url: str = "url") -> list[Column]:
    """Extract the `host` (ASCII lower-cased) and `path` columns. Both are empty if the URL is null or has no `://`."""
    host = F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1)
    return [
        F.translate(
            host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        ).alias("host"),
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def fit_url_model(
    labelled: DataFrame,
    dimensions: int = 2**18,
    penalty: float = 0.1,
    max_training_rows: int = 50_000,
) -> LinearModel:
    """Train a URL blocking model on at most `max_training_rows` distinct URLs from `labelled` (url, blocked).

    Rows with nulls and URLs with conflicting labels are ignored. With no usable rows, every URL scores 0.5.
    """
    sample = bounded_sample(
        binary_labels(labelled, "blocked", key="url"), max_training_rows, "url"
    )
    training_data = sample.select(*parse_url_parts(), "label").toArrow()
    return fit_logistic(
        _hash_ngrams(training_data, dimensions),
        training_data["label"].to_numpy().astype(float),
        penalty,
    )


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, block_score) for each row of `pages` (page_id, url).

    The longest matching rule applies, and block rules win ties. If no rule matches, `rule` is null and the URL is
    blocked when its score exceeds `threshold`. Null or malformed URLs are treated as having an empty host and path,
    and long URLs are not truncated. Rows are classified independently without a shuffle, so null and duplicate ids
    pass through and frequent hosts cause no skew. Other columns are ignored, and empty input gives empty output.
    """
    scored = add_batch_columns(
        pages.select("page_id", *parse_url_parts()),
        lambda batch: {
            "block_score": model.probabilities(_hash_ngrams(batch, len(model.weights)))
        },
        "block_score double",
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.coalesce(
            *(F.when(condition, rule.name) for condition, rule in rule_conditions),
            F.lit(None).cast("string"),
        ).alias("rule"),
        F.coalesce(
            *(F.when(condition, rule.verdict) for condition, rule in rule_conditions),
            model_verdict,
        ).alias("verdict"),
        "block_score",
    )


def _hash_ngrams(urls: pa.RecordBatch | pa.Table, dimensions: int) -> SparseMatrix:
    """Return n-gram counts, hashed separately for host and path and scaled so that long paths do not dominate."""
    entries = []
    for salt, field in enumerate(("host", "path")):
        texts = [f"^{text}$" for text in urls[field].to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        char_hashes = mix64(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") * 2 + salt
        )
        for length in NGRAM_LENGTHS:
            counts = np.maximum(sizes - length + 1, 0)
            hashes = rolling_hashes(
                char_hashes, concat_ranges(sizes_to_offsets(sizes)[:-1], counts), length
            )
            row_indices = parent_indices(counts)
            entries.append(
                (
                    row_indices,
                    (hashes % dimensions).astype(np.int64),
                    1 / np.sqrt(counts[row_indices]),
                )
            )
    return SparseMatrix(
        (len(urls), dimensions), *map(np.concatenate, zip(*entries, strict=True))
    )
