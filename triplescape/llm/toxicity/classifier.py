"""Train and apply a linear toxicity classifier using probabilistic labels from voters (labelling functions).

Term statistics are computed in Spark, and the vocabulary is never collected. Selected terms are stored in a fixed-width
Bloom filter whose blocks also serve as the classifier's features, so model size is independent of vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplescape.functions.columns import uniform
from triplescape.llm.common.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_list_array,
    mix64,
    parent_indices,
)
from triplescape.llm.common.batches import ColumnBatch, add_batch_columns, map_batches
from triplescape.llm.common.corpus import select_texts, workspace
from triplescape.llm.common.filters import BloomFilter, block_index_sql
from triplescape.llm.common.logistic import LinearModel, SparseMatrix, fit_logistic
from triplescape.llm.common.words import ALPHANUMERIC_TABLE, EncodedWords
from triplescape.llm.toxicity.label_model import UNLABELLED, LabelModel, fit_label_model
from triplescape.llm.toxicity.profiles import build_profiles
from triplescape.llm.toxicity.voters import (
    LEXICONS,
    MAX_VOTERS,
    PATTERNS,
    Terms,
    Voters,
    hash_lexicons,
)
from triplescape.runtime.scratch import materialize_to_parquet
from triplescape.runtime.skew import skew_lookup_join

BatchFunction = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class WeakSupervisionSettings:
    """Settings for training the toxicity classifier with weak supervision.

    The voters are the configured `lexicons` and `patterns`, plus `mined_voters` lexicons mined from all labelled
    documents. A term is mined if its precision, smoothed with one extra clean text, is at least `mined_precision`,
    and at most `chance_terms` terms are expected to look as toxic by chance. The label model and the classifier's term
    selection both use the full corpus. Every selected term is kept and hashed into `features`. At every stage, a
    cluster of exact and near duplicates has a total weight of about one.

    Texts with identical votes and features are aggregated into one training example. If there are more than
    `max_training_rows` examples, a weighted sample of about that size is used. `penalty` regularises term weights
    towards 0 and configured voter weights towards `voter_prior` (in log odds), so a voter that never fired during
    training is still trusted.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    mined_voters: int = 8
    mined_precision: float = 0.75
    chance_terms: float = 10.0
    features: int = 2**18
    max_training_rows: int = 50_000
    penalty: float = 0.05
    voter_prior: float = 8.0

    def __post_init__(self) -> None:
        if len(self.lexicons) + len(self.patterns) + self.mined_voters > MAX_VOTERS:
            raise ValueError(f"a panel has at most {MAX_VOTERS} voters")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over `terms` and configured `voters`, with voter accuracies and dependencies."""

    terms: BloomFilter
    voters: Voters
    linear: LinearModel
    voter_accuracies: dict[str, float]
    voter_parents: dict[str, str]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: WeakSupervisionSettings = WeakSupervisionSettings(),
) -> ToxicityModel:
    """Train a toxicity model on `documents` and any available `labels` (doc_id, toxic), without shuffling text.

    Labels are used to mine lexicons and anchor the label model; the classifier is trained only on posteriors. Null
    and conflicting labels are ignored. With no labels or no documents, the model relies on the configured voters.
    """
    base_voters = Voters(hash_lexicons(settings.lexicons), settings.patterns)
    voter_names = [
        *base_voters.names,
        *(f"mined_{i}" for i in range(settings.mined_voters)),
    ]
    with workspace(documents.sparkSession):
        profiles = build_profiles(documents, labels, base_voters)
        vote_fn = _build_vote_function(
            _mine_lexicon_terms(profiles, settings),
            len(base_voters.names),
            settings.mined_voters,
        )
        votes, pattern_labels, counts = _count_vote_patterns(profiles, vote_fn)
        label_model = fit_label_model(votes, pattern_labels, counts, len(voter_names))
        term_filter, frequencies = _select_informative_terms(
            profiles, vote_fn, label_model, settings.features
        )
        sample = _stratified_sample(
            _build_training_examples(profiles, vote_fn, term_filter, frequencies),
            settings.max_training_rows,
        )
    blocks, sizes = flatten_list_array(sample["terms"].combine_chunks())
    sample_votes = sample["votes"].to_numpy()
    weights = sample["weight"].to_numpy()
    # Use mined words as term features only. Features for their voters would take weight from related, unmined words.
    features = _features(
        term_filter, base_voters, parent_indices(sizes), blocks, sample_votes
    )
    prior = np.repeat(
        [0, settings.voter_prior], [len(term_filter.blocks), len(base_voters.names)]
    )
    linear_model = fit_logistic(
        features, label_model.posteriors(sample_votes), settings.penalty, weights, prior
    )
    accuracies = dict(
        zip(voter_names, label_model.accuracies(votes, counts).tolist(), strict=True)
    )
    parents = {
        voter_names[voter]: voter_names[parent]
        for voter, parent in enumerate(label_model.parents)
        if parent >= 0
    }
    return ToxicityModel(term_filter, base_voters, linear_model, accuracies, parents)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score) for each row, where score is the probability that the text is toxic.

    Features indicate which terms occur and which voters fire anywhere in the text, so abuse is not diluted in long
    texts. Null and empty texts get the same score as any text with no known terms or votes. Rows are scored
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty input gives empty output.
    """

    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        terms = Terms.of(EncodedWords(batch["text"], ALPHANUMERIC_TABLE))
        votes = model.voters.votes(batch["text"], terms)
        features = _features(
            model.terms, model.voters, *terms.among(model.terms), votes
        )
        return {"score": model.linear.probabilities(features)}

    return add_batch_columns(select_texts(documents), score_batch, "score double")


def _features(
    term_filter: BloomFilter,
    voters: Voters,
    term_rows: np.ndarray,
    blocks: np.ndarray,
    votes: np.ndarray,
) -> SparseMatrix:
    """Build a feature matrix with one column per term block, followed by one per voter.

    The voter columns capture abusive phrases made up of individually harmless words.
    """
    vote_rows, voter_indices = np.nonzero(
        votes[:, None] >> np.arange(len(voters.names)) & 1
    )
    shape = (len(votes), len(term_filter.blocks) + len(voters.names))
    return SparseMatrix(
        shape,
        np.concatenate([term_rows, vote_rows]),
        np.concatenate([blocks, len(term_filter.blocks) + voter_indices]),
    )


def _aggregate_term_weights(
    profiles: DataFrame, probability_fn: BatchFunction
) -> DataFrame:
    """Return (term, toxic, total), where `total` sums `share` over the texts containing the term.

    `toxic` is the same sum with each text weighted by its toxicity probability from `probability_fn`.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> ColumnBatch:
        terms = Terms(*flatten_list_array(batch["terms"]))
        shares = batch["share"].to_numpy()
        codes, (toxic, total) = terms.totals(shares * probability_fn(batch), shares)
        return {"term": mix64(codes), "toxic": toxic, "total": total}

    partial_sums = map_batches(
        profiles, aggregate_batch, "term bigint, toxic double, total double"
    )
    return partial_sums.groupBy("term").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "total"))
    )


def _mine_lexicon_terms(
    profiles: DataFrame, settings: WeakSupervisionSettings
) -> BloomFilter:
    labelled = profiles.filter("label IS NOT NULL").selectExpr(
        "terms", "label", "labelled_share AS share"
    )
    base_rate = labelled.agg(
        F.expr("(coalesce(sum(share * label), 0) + 1) / (coalesce(sum(share), 0) + 2)")
    ).first()[0]
    term_stats = _aggregate_term_weights(
        labelled, lambda batch: batch["label"].to_numpy()
    )
    term_stats = materialize_to_parquet(
        term_stats.filter(f"total >= {settings.mined_precision} * (total + 1)")
    )
    # By the Chernoff bound, a harmless term looks this toxic with probability at most exp(-log-likelihood ratio).
    class_terms = (("toxic", base_rate), ("(total - toxic)", 1 - base_rate))
    log_ratio_sql = " + ".join(
        f"coalesce({count_sql} * ln({count_sql} / total / {expected_rate!r}d), 0)"
        for count_sql, expected_rate in class_terms
    )
    candidates = term_stats.filter(
        f"toxic >= {settings.mined_precision} * (total + 1) AND toxic > {base_rate!r}d * total"
    )
    mined_terms = candidates.filter(
        F.expr(log_ratio_sql)
        >= math.log((term_stats.count() + 1) / settings.chance_terms)
    )
    return BloomFilter.of(mined_terms, "term", settings.features)


def _build_vote_function(
    mined_filter: BloomFilter, num_base_voters: int, num_mined_voters: int
) -> BatchFunction:
    """Return a function that computes the configured and mined voters' votes for a batch of profiles.

    Mined terms are hash-partitioned across the mined voters.
    """

    def compute_votes(batch: pa.RecordBatch) -> np.ndarray:
        votes, (row_indices, blocks) = batch["votes"].to_numpy().copy(), Terms(
            *flatten_list_array(batch["terms"])
        ).among(mined_filter)
        for voter in range(num_mined_voters):
            votes[row_indices[blocks % num_mined_voters == voter]] |= (
                1 << num_base_voters + voter
            )
        return votes

    return compute_votes


def _count_vote_patterns(
    profiles: DataFrame, vote_fn: BatchFunction
) -> list[np.ndarray]:
    """Group documents by vote pattern and label, and return arrays of patterns, labels and summed shares."""
    with_votes = add_batch_columns(
        profiles,
        lambda batch: {"votes": vote_fn(batch)},
        "votes bigint",
        drop=["terms"],
    )
    counts = (
        with_votes.fillna({"label": UNLABELLED}).groupBy("votes", "label").sum("share")
    )
    return [
        column.to_numpy()
        for column in counts.toArrow().sort_by(
            [("votes", "ascending"), ("label", "ascending")]
        )
    ]


def _select_informative_terms(
    profiles: DataFrame, vote_fn: BatchFunction, label_model: LabelModel, width: int
) -> tuple[BloomFilter, np.ndarray]:
    """Return a Bloom filter of terms associated with high posteriors, and each block's approximate document frequency."""
    term_stats = _aggregate_term_weights(
        profiles, lambda batch: label_model.posteriors(vote_fn(batch))
    )
    # Smooth with a pseudo-count of three clean documents to exclude rare terms that have high posteriors by chance.
    informative_terms = materialize_to_parquet(
        term_stats.filter("toxic / (total + 3) > 0.5")
    )
    term_filter = BloomFilter.of(informative_terms, "term", width)
    by_block = informative_terms.groupBy(
        F.expr(block_index_sql("term", len(term_filter.blocks)))
    )
    blocks, totals = by_block.agg(F.round(F.sum("total"))).toArrow().columns
    return term_filter, np.bincount(
        blocks.to_numpy(), totals.to_numpy(), len(term_filter.blocks)
    )


def _build_training_examples(
    profiles: DataFrame,
    vote_fn: BatchFunction,
    term_filter: BloomFilter,
    frequencies: np.ndarray,
) -> DataFrame:
    """Materialize (votes, terms, texts), where `texts` sums the shares of texts with the same votes and term blocks.

    The blocks in `terms` are sorted by ascending frequency.
    """

    def featurize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        row_indices, blocks = Terms(*flatten_list_array(batch["terms"])).among(
            term_filter
        )
        blocks = blocks[np.lexsort((blocks, frequencies[blocks], row_indices))]
        return {
            "votes": vote_fn(batch),
            "terms": to_list_array(
                blocks, np.bincount(row_indices, minlength=len(batch))
            ),
        }

    features = add_batch_columns(
        profiles, featurize_batch, "votes bigint, terms array<int>"
    )
    return materialize_to_parquet(
        features.groupBy("votes", "terms").agg(F.sum("share").alias("texts"))
    )


def _stratified_sample(examples: DataFrame, size: int) -> pa.Table:
    """Return (votes, terms, weight) for about `size` examples, or all if fewer, with inverse probability weights.

    Examples are stratified by their rarest term block, or by votes if they have no terms, which bounds the number of
    strata. Small strata are kept in full and the others split the remaining budget equally, so that rare abuse signals
    are not lost to sampling.
    """
    examples = examples.withColumn("stratum", F.expr("coalesce(get(terms, 0), ~votes)"))
    strata = materialize_to_parquet(
        examples.groupBy("stratum").agg(
            F.count("*").alias("members"), F.sum("texts").alias("total")
        )
    )
    stratum_sizes = np.sort(strata.select("members").toArrow()["members"].to_numpy())
    quota = float(
        np.max(
            (size - sizes_to_offsets(stratum_sizes)[:-1])
            / np.arange(len(stratum_sizes), 0, -1),
            initial=0,
        )
    )
    inclusion_prob = F.when(F.col("members") <= quota, 1.0).otherwise(
        F.least(F.lit(1.0), quota * F.expr("texts / total"))
    )
    candidates = skew_lookup_join(examples, strata, "stratum").withColumn(
        "draw", uniform(0, "toxicity", "votes", "terms")
    )
    sample = candidates.filter(F.col("draw") < inclusion_prob).withColumn(
        "weight", F.col("texts") / inclusion_prob
    )
    return (
        sample.select("votes", "terms", "weight", "draw")
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )
