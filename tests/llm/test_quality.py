"""Tests for the quality rules, the isolation forest and the quadratic discriminant analysis (QDA) classifier."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    edge_case_documents,
    sort_rows,
    create_df_with_conflicting_columns,
    words,
)
from tests.support import create_df
from triplescape.llm.quality_classifier import Gaussian, quality_features, score_quality
from triplescape.llm.quality_rules import (
    IsolationForest,
    QualityRules,
    filter_low_quality,
    assess_quality,
)

_JUNK_GENERATORS = (" | ".join, lambda tokens: "!! ".join(tokens).upper(), "$$$ ".join)


def is_good(id):
    return id % 8 > 0


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels DataFrames. Every eighth document is junk, and the first half is labelled."""
    texts = [
        (" ".join if is_good(doc_id) else _JUNK_GENERATORS[doc_id % 3])(
            words(100 + doc_id % 200, doc_id)
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(is_good(doc_id)), None) for doc_id in range(300)]
    return create_df(
        spark, DOCUMENTS_SCHEMA, enumerate(texts)
    ), create_df_with_conflicting_columns(
        spark, LABELS_SCHEMA, [*labels, *labels[:9], (None, 0, 0)]
    )


def test_rule_statistics_match_brute_force_on_edge_cases(spark, tiny_slices):
    rows = [
        *edge_case_documents(),
        (20, " ".join(map(str, range(49)))),
        (21, " ".join(map(str, range(50)))),
    ]
    rows += [
        (22 + extra, " ".join(map(str, [*range(45 + extra), *range(15 + extra)])))
        for extra in (0, 1)
    ]
    assessed_df = assess_quality(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows),
        create_df(spark, LABELS_SCHEMA, []),
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [(doc_id, *brute_force.rule_statistics(text)) for doc_id, text in rows]
    assert sort_rows(assessed_df.select(columns).collect()) == sort_rows(expected)
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_isolation_forest_rejects_unlabelled_junk_and_keeps_prose(corpus):
    kept_ids = {
        doc_id
        for doc_id, _ in filter_low_quality(*corpus).filter("doc_id >= 300").collect()
    }
    good_ids = set(filter(is_good, range(300, 600)))
    assert len(kept_ids - good_ids) <= 1 and len(good_ids - kept_ids) <= 2


def test_labels_calibrate_anomaly_threshold(spark, corpus):
    documents_df, _ = corpus
    positive_labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(600)]
    )
    assert (
        assess_quality(documents_df, positive_labels_df)
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )


def test_calibrated_threshold_minimizes_cost(spark, corpus):
    # Flip every tenth synthetic label so that no threshold has zero cost.
    labels = np.array([is_good(doc_id) != (doc_id % 10 == 3) for doc_id in range(600)])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(label), 0) for doc_id, label in enumerate(labels)],
    )
    assessed_df = assess_quality(
        corpus[0], labels_df, QualityRules(false_rejection_cost=0.2)
    ).filter("NOT base_failed")
    doc_ids, scores, is_kept = map(
        np.array,
        zip(
            *assessed_df.select("doc_id", "anomaly_score", "kept").collect(),
            strict=True,
        ),
    )

    def compute_cost(keep_mask):
        return np.sum(keep_mask & ~labels[doc_ids]) + 0.2 * np.sum(
            ~keep_mask & labels[doc_ids]
        )

    assert compute_cost(is_kept) == pytest.approx(
        min(compute_cost(scores <= step / 10_000) for step in range(10_001))
    )


def test_isolation_forest_matches_recursive_reference():
    rng = np.random.default_rng(0)
    sample = rng.exponential(size=(1000, 3))
    points = rng.exponential(2, size=(100, 3))
    expected = brute_force.isolation_scores(sample, points, trees=600, tree_rows=64)
    assert IsolationForest(sample, 600, 64, seed=0).scores(points) == pytest.approx(
        expected, abs=0.03
    )


def test_qda_scores_match_in_memory_reference(corpus):
    feature_matrix = np.array(
        [features for _, features in sorted(quality_features(corpus[0]).collect())]
    )
    expected = brute_force.discriminant_scores(
        feature_matrix[:300],
        is_good(np.arange(300)),
        feature_matrix,
        pooling=0.9,
        shrinkage=0.4,
    )
    scores = [
        score
        for _, score in sorted(
            score_quality(*corpus, pooling=0.9, shrinkage=0.4).collect()
        )
    ]
    assert scores == pytest.approx(expected, rel=1e-5, abs=1e-300)


def test_outliers_have_highest_anomaly_scores():
    sample = np.random.default_rng(0).normal(size=(1000, 3))
    centre_score, boundary_score, outlier_score = IsolationForest(
        sample, 100, 64, seed=0
    ).scores(np.array([[0.0] * 3, [1.5] * 3, [6.0] * 3]))
    assert centre_score < 0.45 < boundary_score < 0.65 < outlier_score


@pytest.mark.parametrize("rows", [0, 1, 2, 50])
def test_isolation_forest_fit_on_identical_rows_returns_neutral_scores(rows):
    assert np.allclose(
        IsolationForest(np.ones((rows, 2)), 5, 64, seed=0).scores(np.eye(2)), 0.5
    )


def test_qda_separates_unlabelled_junk_from_prose(spark, corpus):
    documents_df, labels_df = corpus
    edge_case_rows = [(None, text) for _, text in edge_case_documents()]
    scores = score_quality(
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, documents_df.collect() + edge_case_rows
        ),
        labels_df,
    ).collect()
    assert len(scores) == 600 + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score > 0.5) == is_good(doc_id)
        for doc_id, score in scores
        if doc_id is not None
    )


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 1 / 2), ([(5, 1, 0), (7, 1, 0), (8, None, 0)], 3 / 4)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    scores = score_quality(
        create_df(spark, DOCUMENTS_SCHEMA, edge_case_documents()),
        create_df(spark, LABELS_SCHEMA, labels),
    ).collect()
    assert [score for _, score in scores] == pytest.approx(
        [prior] * len(edge_case_documents())
    )


def test_log_density_matches_multivariate_normal():
    mean = np.array([1.0, 2.0])
    covariance = np.array([[2.0, 0.9], [0.9, 1.0]])
    point = np.array([0.5, 4.0])
    expected = (
        -(
            (point - mean) @ np.linalg.solve(covariance, point - mean)
            + np.log(np.linalg.det(covariance))
        )
        / 2
    )
    assert Gaussian(mean, covariance).log_density(point[None]) == pytest.approx(
        [expected]
    )
