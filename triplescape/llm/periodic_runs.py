"""Detect and collapse periodic runs (consecutively repeated word sequences) using seed-and-extend.

A run with period q matches itself at lag q over all but q of its words. The k-grams of this guaranteed overlap are
indexed, and two occurrences of the same k-gram within a text form a seed. Each seed is extended along its diagonal
unless an earlier extension at the same lag already covers it.

Longer periods guarantee longer overlaps, so periods are searched in bands, with k at least the band's longest
period. Within a run, such a k-gram next occurs exactly one period later. Pairing consecutive occurrences therefore
finds every run at its first word and with its smallest period, using at most one seed per word and band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.arrays import parent_indices, run_start_mask
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns
from triplescape.llm.common.corpus import unwrap_columns, wrap_columns
from triplescape.llm.common.spans import cut_out, merge_spans
from triplescape.llm.common.words import EncodedWords

_RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


@dataclass(frozen=True)
class PeriodicityRule:
    """Thresholds for a run: at least `min_words` words and `min_repeats` repetitions of its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run holds its period at least three times")

    def shortest_run(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def overlap(self, min_period: int) -> int:
        """Return the guaranteed self-overlap, in words, of any run with a period of at least `min_period`."""
        periods = range(min_period, max(min_period, self.min_words) + 1)
        return min(self.shortest_run(period) - period for period in periods)


def collapse_runs(
    documents: DataFrame, rule: PeriodicityRule = PeriodicityRule()
) -> DataFrame:
    """Return every row of `documents` with each run in `text` collapsed to its first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span that
    satisfies `rule`. Runs may overlap and nest; a word is removed if it lies past the first period of any run.
    Three columns are added, replacing any with the same name: `n_words` (before removal), `runs` (start, length,
    period) sorted by start and then period, and `n_removed_words`. All other columns pass through.

    Texts without runs, including null and empty ones, are returned unchanged. Long texts are not truncated.
    Rows are processed independently without a shuffle, so null ids and duplicate rows pass through. Empty input
    produces empty output.
    """
    added_schema = (
        f"text string, n_words bigint, runs array<{_RUN_TYPE}>, n_removed_words bigint"
    )
    collapsed = add_batch_columns(
        wrap_columns(documents), partial(_collapse_batch, rule=rule), added_schema
    )
    return unwrap_columns(collapsed, documents, "n_words", "runs", "n_removed_words")


def most_repeated_run(runs: str = "runs") -> Column:
    """Return the run with the highest length / period, or null if there are no runs.

    Ratios are compared exactly, and ties resolve to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _collapse_batch(batch: pa.RecordBatch, rule: PeriodicityRule) -> ColumnBatch:
    words = EncodedWords(batch["text"].fill_null(""))
    runs = find_periodic_runs(words, rule)
    spans = [
        merge_spans(
            (start + period, length - period) for start, length, period in doc_runs
        )
        for doc_runs in runs
    ]
    return {
        "text": list(map(cut_out, batch["text"].to_pylist(), spans)),
        "n_words": words.counts,
        "runs": runs,
        "n_removed_words": [
            sum(length for _, length in doc_spans) for doc_spans in spans
        ],
    }


def find_periodic_runs(
    words: EncodedWords, rule: PeriodicityRule
) -> list[list[tuple[int, int, int]]]:
    """Return each text's runs as (start, length, period), sorted by start and then period."""
    doc_indices = parent_indices(words.counts)
    # Symbols include the text's index, so seeds and extensions cannot cross text boundaries.
    symbols = doc_indices << 32 | words.codes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words.counts]
    for start, period, end in sorted(_iter_periodic_spans(symbols, rule)):
        if end - start >= rule.shortest_run(period):
            runs[doc_indices[start]].append(
                (start - int(words.bounds[doc_indices[start]]), end - start, period)
            )
    return runs


def _iter_periodic_spans(
    symbols: np.ndarray, rule: PeriodicityRule
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, lag, end) for every extended seed."""
    ngram_index, min_period = _NGramIndex(symbols), 1
    end_by_lag: dict[int, int] = {}
    while ngram_index.widen(rule.overlap(min_period)):
        for start, lag in ngram_index.seeds(min_period):
            if (seed_end := start + lag + ngram_index.width) > end_by_lag.get(lag, 0):
                end_by_lag[lag] = _extended(symbols, seed_end, lag)
                yield start, lag, end_by_lag[lag]
        min_period = ngram_index.width + 1


def _extended(symbols: np.ndarray, end: int, lag: int) -> int:
    """Return the first position at or after `end` whose symbol differs from the one `lag` positions earlier.

    Scans in doubling strides and stops at the end of `symbols` if there is no mismatch.
    """
    stride = 16
    while len(chunk := symbols[end : end + stride]):
        if len(
            mismatches := np.flatnonzero(chunk != symbols[end - lag :][: len(chunk)])
        ):
            return end + int(mismatches[0])
        end, stride = end + len(chunk), 2 * stride
    return end


class _NGramIndex:
    """Index of the repeated n-grams of `width` symbols, sorted by n-gram and then by position.

    Each longer n-gram is identified by the ids of the two shorter ones that cover it (prefix doubling). This
    distinguishes n-grams exactly, without hashing, and only revisits positions that still repeat.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.width, self._length = 1, len(symbols)
        self._keep_repeated(np.arange(len(symbols)), symbols)

    def widen(self, width: int) -> bool:
        """Extend the indexed n-grams to `width` symbols and return whether any of them repeat."""
        while self.width < width:
            step = min(self.width, width - self.width)
            id_by_position = np.zeros(self._length + step, np.int64)
            id_by_position[self._positions] = self._names
            suffix_ids = id_by_position[self._positions + step]
            self._keep_repeated(
                self._positions[suffix_ids > 0],
                (self._names << 32 | suffix_ids)[suffix_ids > 0],
            )
            self.width += step
        return len(self._positions) > 0

    def seeds(self, min_lag: int) -> Iterator[tuple[int, int]]:
        """Return (start, lag), in text order, for n-grams that next occur `min_lag` to `width` symbols later."""
        starts = self._positions[:-1]
        lags = np.diff(self._positions)
        seed_indices = np.flatnonzero(
            (np.diff(self._names) == 0) & (lags >= min_lag) & (lags <= self.width)
        )
        seed_indices = seed_indices[np.argsort(starts[seed_indices])]
        return zip(
            starts[seed_indices].tolist(), lags[seed_indices].tolist(), strict=True
        )

    def _keep_repeated(self, positions: np.ndarray, ngrams: np.ndarray) -> None:
        order = np.argsort(ngrams, kind="stable")
        is_first = run_start_mask(ngrams[order])
        is_repeated = ~(is_first & np.roll(is_first, -1))
        self._positions, self._names = (
            positions[order[is_repeated]],
            np.cumsum(is_first)[is_repeated],
        )
