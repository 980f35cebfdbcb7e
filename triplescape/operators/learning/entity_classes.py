"""Predict an entity's class from the predicates it occurs with, using multinomial naive Bayes.

Training only requires counts, so the models for all folds are fitted in one pass and stored as ordinary tables.
Folds are assigned by entity name, so a fold's model never sees the labels of that fold's names in any dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.functions.columns import seeded_hash
from triplescape.operators.triples import CLASS_PREDICATE
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.session import get_shuffle_partitions
from triplescape.runtime.skew import skew_lookup_join

NUM_FOLDS = 10
_SMOOTHING = 0.3


def build_subject_features(triples: DataFrame) -> DataFrame:
    """Return (dataset, name, label, fold, features) for every subject with at least one non-class triple.

    The features are the subject's outgoing and incoming predicates, so each predicate contributes at most two.
    """
    roles = triples.withColumn("gives_class", F.col("p") == CLASS_PREDICATE).selectExpr(
        "*", "stack(2, s, true, '>', o, false, '<') AS (name, is_subject, direction)"
    )
    return (
        roles.groupBy("dataset", "name")
        .agg(
            F.expr("min(o) FILTER (WHERE is_subject AND gives_class) AS label"),
            F.expr("bool_or(is_subject AND NOT gives_class) AS has_facts"),
            F.expr(
                "sort_array(collect_set(direction || p) FILTER (WHERE NOT gives_class)) AS features"
            ),
        )
        .filter("has_facts")
        .select(
            "dataset",
            "name",
            "label",
            F.pmod(seeded_hash(0, "fold", "name"), NUM_FOLDS).alias("fold"),
            "features",
        )
    )


@dataclass(frozen=True)
class ClassModel:
    """Per-fold naive Bayes parameters, stored in log space.

    `classes` has columns (fold, label, prior, unseen) and `evidence` has (fold, feature, label, bonus). A class's
    score is its `prior`, plus `unseen` for every feature of the entity, plus a `bonus` for each of those features
    that occurred with the class in training.
    """

    classes: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, subjects: DataFrame) -> ClassModel:
        occurrences = subjects.select(
            "fold", "label", F.explode("features").alias("feature")
        )
        vocabulary_size = occurrences.select("feature").distinct().count()
        feature_counts = _sum_over_other_folds(
            occurrences, ["label", "feature"], count=F.lit(1)
        )
        class_totals = _sum_over_other_folds(
            subjects, ["label"], members=F.lit(1), features=F.size("features")
        )
        unseen_log_prob = F.ln(
            _SMOOTHING / (F.col("features") + _SMOOTHING * vocabulary_size)
        )
        return cls(
            class_totals.select(
                "fold",
                "label",
                F.ln("members").alias("prior"),
                unseen_log_prob.alias("unseen"),
            ),
            feature_counts.select(
                "fold",
                "feature",
                "label",
                F.ln(1 + F.col("count") / _SMOOTHING).alias("bonus"),
            ),
        )

    def save(self, path: str) -> None:
        self.classes.write.parquet(f"{path}/classes")
        self.evidence.write.parquet(f"{path}/evidence")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassModel:
        return cls(
            spark.read.parquet(f"{path}/classes"),
            spark.read.parquet(f"{path}/evidence"),
        )

    def predict(self, subjects: DataFrame) -> DataFrame:
        """Add `predicted`: the top-scoring class seen with any of the entity's features, or else the majority class.

        Many entities share a feature set, so each distinct fold and feature set (`profile`) is scored only once.
        """
        subjects = subjects.withColumn("profile", F.xxhash64("fold", "features"))
        profiles = subjects.select("profile", "fold", "features").distinct()
        # Partition by profile so that its scores for all classes are aggregated without another shuffle.
        features = profiles.repartition(
            get_shuffle_partitions(subjects.sparkSession), "profile"
        ).selectExpr(
            "profile",
            "fold",
            "size(features) AS feature_count",
            "explode(features) AS feature",
        )
        best_labels = (
            skew_lookup_join(
                features,
                materialize_to_parquet(
                    self.evidence.join(self.classes, ["fold", "label"])
                ),
                ["fold", "feature"],
            )
            .groupBy("profile", "label")
            .agg(F.expr("max(prior + feature_count * unseen) + sum(bonus) AS score"))
            .groupBy("profile")
            .agg(_argmax_label("score").alias("best"))
        )
        majority_labels = self.classes.groupBy("fold").agg(
            _argmax_label("prior").alias("commonest")
        )
        predictions = skew_lookup_join(
            skew_lookup_join(subjects, majority_labels, "fold", "left"),
            materialize_to_parquet(best_labels),
            "profile",
            "left",
            like=subjects,
        )
        return predictions.withColumn(
            "predicted", F.coalesce("best", "commonest")
        ).drop("profile", "best", "commonest")


def _argmax_label(score_col: str) -> Column:
    """Return the label with the highest score. Scores are rounded so that summation order cannot affect ties."""
    return F.min(F.struct(F.expr(f"-rint(({score_col}) * 1e9)"), "label"))["label"]


def _sum_over_other_folds(
    df: DataFrame, keys: list[str], **value_exprs: Column
) -> DataFrame:
    """For each `fold` and key, sum `value_exprs` over the labelled rows of all other folds."""
    labelled = df.filter("label IS NOT NULL")
    fold_sums = labelled.groupBy("fold", *keys).agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    out_of_fold_sums = fold_sums.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0L, {NUM_FOLDS - 1}), fold))")
    )
    return out_of_fold_sums.groupBy("fold", *keys).agg(
        *(F.sum(name).alias(name) for name in value_exprs)
    )


def predict_classes(triples: DataFrame, model_path: str) -> DataFrame:
    """Fit a model, save and reload it, and return (dataset, name, label, predicted). `model_path` must not exist."""
    subjects = materialize_to_parquet(build_subject_features(triples))
    ClassModel.fit(subjects).save(model_path)
    predictions = ClassModel.load(triples.sparkSession, model_path).predict(subjects)
    predicted = F.coalesce("predicted", _fallback_label(subjects))
    return predictions.select("dataset", "name", "label", predicted.alias("predicted"))


def _fallback_label(subjects: DataFrame) -> Column:
    """Return the label for a fold whose model is empty because it holds every labelled name, or null if none exists."""
    labelled = subjects.filter("label IS NOT NULL")
    label, name = labelled.agg(F.min(F.struct("label", "name"))).first()[0] or (
        None,
        None,
    )
    alternate_label = (
        labelled.filter(F.col("name") != F.lit(name)).agg(F.min("label")).first()[0]
    )
    return F.when(F.col("name") == F.lit(name), F.lit(alternate_label)).otherwise(
        F.lit(label)
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    return predictions.agg(
        F.avg((F.col("predicted") == F.col("label")).cast("double"))
    ).first()[0]
