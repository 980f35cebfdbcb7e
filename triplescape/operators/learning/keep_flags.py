"""Predict which predicates to draw, using the curators' keep flags as labels."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import seeded_hash
from triplescape.operators.catalog import resolve_keep_flags
from triplescape.operators.profiling import PREDICATE_KEY, count_object_usage
from triplescape.runtime.scratch import materialize_to_parquet


def build_predicate_features(triples: DataFrame) -> DataFrame:
    """Build a `features` array for each predicate from statistics of its objects."""
    features = F.expr("""array(
            sum(n * int(is_subject)) / sum(n),
            sum(n * int(o RLIKE '[0-9]')) / sum(n),
            sum(n * int(o RLIKE r'^\\p{Lu}')) / sum(n),
            ln(1 + sum(n * char_length(o)) / sum(n)),
            count(*) / sum(n),
            ln(sum(n))
        )""")
    return (
        count_object_usage(triples)
        .groupBy(*PREDICATE_KEY)
        .agg(features.alias("features"))
    )


def suggest_flags(
    triples: DataFrame,
    catalog: DataFrame,
    model_path: str,
    num_folds: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return (dataset, p, label, score), where `score` is the logistic regression probability of keeping a predicate.

    Folds are assigned by predicate name, so a labelled row is scored by a model that never saw its name in any
    dataset. Unlabelled rows are scored by a model trained on all labels, saved to the new directory `model_path`.
    """
    labels = resolve_keep_flags(catalog).selectExpr(
        "dataset", "name AS p", "int(keep <> 0) AS label"
    )
    features_df = materialize_to_parquet(
        build_predicate_features(triples).join(labels, PREDICATE_KEY, "left")
    )
    labelled = features_df.filter("label IS NOT NULL")
    fold = F.pmod(seeded_hash(seed, "fold", "p"), num_folds)
    scored_folds = [
        score_predicates(
            labelled.filter(fold == i), _fit_model(labelled.filter(fold != i))
        )
        for i in range(num_folds)
    ]
    model = _fit_model(labelled)
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    return materialize_to_parquet(
        reduce(
            DataFrame.union,
            scored_folds,
            score_predicates(features_df.filter("label IS NULL"), model),
        )
    )


def score_predicates(
    features_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Score the output of `build_predicate_features`. If `model` is None (no training labels), every score is 0.5."""
    log_odds = F.lit(model.intercept if model else 0.0)
    for i, weight in enumerate(model.coefficients.toArray().tolist() if model else []):
        log_odds += weight * F.col("features")[i]
    return features_df.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("features")


def held_out_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC over the labelled predicates, or None unless both kept and dropped ones are present."""
    labelled = scored.filter("label IS NOT NULL")
    if labelled.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)


def _fit_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    if labelled.isEmpty():
        return None
    training_df = labelled.withColumn("features", array_to_vector(F.col("features")))
    return LogisticRegression(regParam=0.02, maxIter=20, tol=1e-3).fit(training_df)
