"""Score document quality with regularised quadratic discriminant analysis of text statistics.

Based on Friedman, "Regularized Discriminant Analysis" (1989). High-quality documents form one tight cluster, while
low-quality ones deviate from it in many directions. Two Gaussians with different covariances can separate these
classes, but a linear decision boundary cannot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.llm.common.batches import (
    ColumnBatch,
    add_batch_columns,
    map_partitions,
)
from triplescape.llm.common.corpus import binary_labels
from triplescape.llm.common.logistic import sigmoid
from triplescape.llm.common.statistics import (
    RATIOS,
    feature_matrix,
    feature_vector,
    ratio_sql,
    text_statistics,
)
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

# Log-transform unbounded ratios and arcsine-transform proportions to bring both closer to a Gaussian.
FEATURES = (
    "ln(1 + n_words)",
    *(
        (
            f"asin(sqrt({ratio_sql(name)}))"
            if name.endswith("_share")
            else f"ln(1 + {ratio_sql(name)})"
        )
        for name in RATIOS
    ),
)

_VARIANCE_FLOOR = 1e-6


class Gaussian:
    """Multivariate normal density. The Cholesky factor is inverted once, so scoring is a single matrix product."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray) -> None:
        cholesky_factor = np.linalg.cholesky(covariance)
        self.mean = mean
        self._whitening = np.linalg.inv(cholesky_factor).T
        self._half_log_determinant = np.log(np.diag(cholesky_factor)).sum()

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log density, up to a constant that depends only on the number of features."""
        return (
            -np.square((rows - self.mean) @ self._whitening).sum(axis=1) / 2
            - self._half_log_determinant
        )


@dataclass(frozen=True)
class DiscriminantModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(rows)
            - self.bad.log_density(rows)
            + self.prior_log_odds
        )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.2,
    shrinkage: float = 0.2,
) -> DataFrame:
    """Train on `labels` (doc_id, quality) and return (doc_id, score) for each row of `documents`.

    The score is the probability that the text is high quality, and depends only on the full text. Null and empty
    texts are scored as having no words; rows with null or duplicate ids are scored normally. Null and conflicting
    labels are ignored. If either class has no labels, every score is the smoothed fraction of positive labels, or
    0.5 with no labels at all. Other columns are ignored, and empty input produces empty output.
    """
    features = materialize_to_parquet(quality_features(documents))
    return apply_discriminant(
        features, fit_discriminant(features, labels, pooling, shrinkage)
    )


def quality_features(documents: DataFrame) -> DataFrame:
    return text_statistics(documents).select("doc_id", feature_vector(FEATURES))


def fit_discriminant(
    features: DataFrame, labels: DataFrame, pooling: float, shrinkage: float
) -> DiscriminantModel:
    """Fit the model on all labelled rows, collecting only their aggregated moments to the driver.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards the pooled
    diagonal by `shrinkage`.
    """
    dim = len(FEATURES) + 1
    labelled = skew_lookup_join(
        features, binary_labels(labels, "quality"), "doc_id"
    ).select("label", "features")
    totals = (
        map_partitions(labelled, _compute_class_moments, "cell int, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    moments = np.zeros(2 * dim * dim)
    for cell, total in totals.collect():
        moments[cell] = total
    moments = moments.reshape(2, dim, dim)
    counts = moments[:, 0, 0]
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Gaussian(np.zeros(dim - 1), np.eye(dim - 1))
        return DiscriminantModel(standard_normal, standard_normal, prior_log_odds)
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    blended = (1 - pooling) * covariances + pooling * pooled
    regularised = (1 - shrinkage) * blended + np.diag(
        shrinkage * np.diag(pooled) + _VARIANCE_FLOOR
    )
    return DiscriminantModel(*map(Gaussian, means, regularised), prior_log_odds)


def apply_discriminant(features: DataFrame, model: DiscriminantModel) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "score": model.probabilities(
                feature_matrix(batch["features"], len(FEATURES))
            )
        }

    return add_batch_columns(features, score_batch, "score double", drop=["features"])


def _compute_class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Accumulate the Gram matrix of (1, *features) for each class and yield the flattened cells."""
    moments = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for batch in batches:
        rows = np.column_stack(
            [np.ones(len(batch)), feature_matrix(batch["features"], len(FEATURES))]
        )
        for label in (0, 1):
            class_rows = rows[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield {"cell": np.arange(moments.size), "total": moments.ravel()}
