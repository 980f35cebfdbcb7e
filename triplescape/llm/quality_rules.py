"""Filter low-quality documents using two fixed rules and an isolation forest over text statistics.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (2008): random splits isolate an outlier in few steps, so
a short mean path length across many trees marks a document as anomalous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.batches import ColumnBatch, add_batch_columns, split_batches
from triplescape.llm.common.corpus import (
    binary_labels,
    bounded_sample,
    sanitize_text,
    workspace,
)
from triplescape.llm.common.statistics import ratio_matrix, text_counts, text_statistics
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

# Duplicate lines are excluded: good documents have them too, but rarely enough to be flagged as outliers.
FEATURES = (
    "word_length",
    "symbols_per_word",
    "punctuation_per_word",
    "repeat_share",
    "upper_share",
    "short_share",
    "alphabetic_share",
)

# Scores are quantised to this many steps before thresholding, which bounds the size of the calibration table.
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules, the isolation forest and threshold calibration.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    percent of its words are in repeats.

    Each of the `trees` is fitted on its own sample of `tree_rows` documents that pass the base rules. Low-quality
    documents come in clusters of similar texts, which would mask each other in larger trees.

    Calibration weights a rejected good document `false_rejection_cost` times as much as an accepted bad one. If
    either class has no labels, the threshold is `default_threshold`, raised as needed to accept all documents
    labelled good.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 300
    tree_rows: int = 64
    false_rejection_cost: float = 1.0
    default_threshold: float = 0.7
    seed: int = 0

    def base_failed(
        self, n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


class IsolationForest:
    """Isolation forest with trees stored in binary heap layout.

    The children of node i are 2i and 2i + 1. A leaf above the maximum depth routes all rows to the left.
    """

    def __init__(
        self, sample: np.ndarray, trees: int, tree_rows: int, seed: int
    ) -> None:
        rng = np.random.default_rng(seed)
        subsample_size = min(tree_rows, len(sample))
        self._depth = math.ceil(math.log2(max(subsample_size, 1)))
        self._usual_length = _average_path_length(subsample_size)
        self._features = np.zeros((trees, 2**self._depth), np.intp)
        self._cuts = np.full((trees, 2**self._depth), np.inf)
        self._lengths = np.zeros((trees, 2 * 2**self._depth))
        for tree in range(trees):
            self._grow(
                tree,
                1,
                sample[rng.choice(len(sample), subsample_size, replace=False)],
                rng,
            )

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if level == self._depth or not len(splittable_features):
            self._lengths[tree, node << self._depth - level] = (
                level + _average_path_length(len(rows))
            )
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = rows[:, feature]
        split_value = rng.uniform(values.min(), values.max())
        self._features[tree, node], self._cuts[tree, node] = feature, split_value
        self._grow(tree, 2 * node, rows[values <= split_value], rng)
        self._grow(tree, 2 * node + 1, rows[values > split_value], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where 0.5 is neutral.

        A forest fitted on fewer than two rows scores every row 0.5.
        """
        if not self._usual_length:
            return np.full(len(rows), 0.5)
        total_length = np.zeros(len(rows))
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for features, split_values, path_lengths in zip(
            self._features, self._cuts, self._lengths, strict=True
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(self._depth):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > split_values[nodes]
                )
            total_length += path_lengths[nodes]
        return np.exp2(-total_length / len(self._lengths) / self._usual_length)


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of splits needed to isolate one of `n_rows` rows."""
    return (
        max(n_rows - 1, 0)
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
    )


def assess_quality(
    documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `text_statistics` along with `base_failed`, `anomaly_score` and `kept`.

    A document is kept if it passes the base rules and its score does not exceed the threshold that minimises the
    misclassification cost on `labels` (doc_id, quality), where 1 is good. Null and conflicting labels are ignored.

    Null and empty texts have no words and fail the base rules. Long texts are not truncated. The result depends
    only on the text, so rows with null or duplicate ids are assessed normally. Other columns are ignored, and empty
    input produces empty output.
    """
    with workspace(documents.sparkSession) as save:
        _, scored, threshold_step = _fit_quality_model(documents, labels, rules)
        return save(
            scored.withColumn(
                "kept", F.expr(f"NOT base_failed AND step <= {threshold_step}")
            ).drop("step")
        )


def filter_low_quality(
    documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_quality` marks as kept, with all their columns.

    Text statistics are recomputed, which is cheaper than shuffling the texts to join them with their assessments.
    """
    with workspace(documents.sparkSession):
        forest, _, threshold_step = _fit_quality_model(documents, labels, rules)

    def passes_filter(texts: pa.Array) -> pa.Array:
        results = (
            _score_statistics(text_counts(batch), forest, rules)
            for batch in split_batches([pa.record_batch({"text": texts})])
        )
        return pa.array(
            np.concatenate(
                [
                    ~result["base_failed"] & (result["step"] <= threshold_step)
                    for result in results
                ]
            )
        )

    return documents.filter(F.arrow_udf(passes_filter, "boolean")(sanitize_text()))


def _fit_quality_model(
    documents: DataFrame, labels: DataFrame, rules: QualityRules
) -> tuple[IsolationForest, DataFrame, int]:
    """Return the fitted forest, the per-document statistics and scores, and the quantised threshold."""
    stats = materialize_to_parquet(text_statistics(documents))
    passing = stats.filter(
        ~rules.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    )
    sample = bounded_sample(passing, rules.trees * rules.tree_rows, "doc_key").toArrow()
    forest = IsolationForest(
        ratio_matrix(sample, FEATURES), rules.trees, rules.tree_rows, rules.seed
    )
    score_batch = partial(_score_statistics, forest=forest, rules=rules)
    scored = materialize_to_parquet(
        add_batch_columns(
            stats, score_batch, "base_failed boolean, anomaly_score double, step bigint"
        )
    )
    threshold_step = _select_threshold_step(
        scored.filter("NOT base_failed"), binary_labels(labels, "quality"), rules
    )
    return forest, scored, threshold_step


def _score_statistics(
    counts: ColumnBatch | pa.RecordBatch, forest: IsolationForest, rules: QualityRules
) -> ColumnBatch:
    scores = forest.scores(ratio_matrix(counts, FEATURES))
    return {
        "base_failed": rules.base_failed(
            np.asarray(counts["n_words"]), np.asarray(counts["n_repeat_words"])
        ),
        "anomaly_score": scores,
        "step": np.ceil(scores * _SCORE_STEPS).astype(np.int64),
    }


def _select_threshold_step(
    scored: DataFrame, labels: DataFrame, rules: QualityRules
) -> int:
    """Return the threshold step with the lowest cost over all labelled documents, taking the middle one on a tie."""
    counts = np.zeros((2, _SCORE_STEPS + 1))
    for label, step, count in (
        skew_lookup_join(scored, labels, "doc_id")
        .groupBy("label", "step")
        .count()
        .collect()
    ):
        counts[label, step] = count
    bad_counts, good_counts = counts
    if not (bad_counts.any() and good_counts.any()):
        return max(
            round(rules.default_threshold * _SCORE_STEPS),
            *np.flatnonzero(good_counts).tolist(),
            0,
        )
    costs = bad_counts.cumsum() + rules.false_rejection_cost * (
        good_counts.sum() - good_counts.cumsum()
    )
    best_steps = np.flatnonzero(costs == costs.min())
    return int(best_steps[len(best_steps) // 2])
