"""Tests for the toxicity voters (labelling functions), label model and classifier. The abusive texts are synthetic."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    edge_case_documents,
    apply_random_edits,
    random_text,
    create_df_with_conflicting_columns,
)
from tests.support import DuckDBTables, create_df
from triplescape.llm.common.words import ALPHANUMERIC_TABLE, EncodedWords
from triplescape.llm.queries import toxicity_scores
from triplescape.llm.toxicity.classifier import (
    WeakSupervisionSettings,
    fit_toxicity,
    score_toxicity,
)
from triplescape.llm.toxicity.label_model import UNLABELLED, fit_label_model
from triplescape.llm.toxicity.voters import (
    LEXICONS,
    PATTERNS,
    Terms,
    Voters,
    hash_lexicons,
)

ENGLISH_INSULTS = ["Idiot!", "moron", "pathetic", "loser", "scum", "TRASH"]
SYNTHETIC_INSULTS = [f"zgr\u00fc{letter}" for letter in "abcdefgh"]


def make_corpus(insults):
    """Generate a corpus in which every fifth document contains three insults."""
    rng = random.Random(0)
    return [
        (
            doc_id,
            " ".join(
                [random_text(40, doc_id), *rng.sample(insults, 0 if doc_id % 5 else 3)]
            ),
        )
        for doc_id in range(100, 700)
    ]


def words_in_vocabulary(model, words):
    matched_indices, _ = Terms.of(
        EncodedWords(pa.array(words), ALPHANUMERIC_TABLE)
    ).among(model.terms)
    return [words[i] for i in matched_indices]


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            score_toxicity(
                create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model
            ).collect()
        )
    ]


def test_voters_match_whole_words_and_phrases():
    voters = Voters(hash_lexicons(LEXICONS), PATTERNS)
    texts = pa.array(
        [
            "a dumbbell in Scunthorpe",
            "",
            "\u201cMORON\u201d",
            "You are such a loser, shut up",
            "sh1t",
        ]
    )
    votes = voters.votes(texts, Terms.of(EncodedWords(texts, ALPHANUMERIC_TABLE)))
    fired_voters = [
        {name for bit, name in enumerate(voters.names) if vote >> bit & 1}
        for vote in votes
    ]
    assert fired_voters == [
        set(),
        set(),
        {"stupidity"},
        {"contempt", "name_calling", "dismissal"},
        {"masked_word"},
    ]


def test_label_model_learns_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(40_000) < 0.2
    firing_rates = np.array([[0.01, 0.02, 0.05, 0.03, 0.15], [0.7, 0.6, 0.5, 0.8, 0.4]])
    vote_matrix = rng.random((len(is_toxic), 5)) < firing_rates[is_toxic.astype(int)]
    vote_matrix = np.column_stack(
        [vote_matrix, vote_matrix[:, 4] & (rng.random(len(is_toxic)) < 0.6)]
    )
    votes, counts = np.unique(vote_matrix @ 2 ** np.arange(6), return_counts=True)
    model = fit_label_model(votes, np.full(len(votes), UNLABELLED), counts, voters=6)
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert np.allclose(
        model.accuracies(votes, counts),
        [is_toxic[column].mean() for column in vote_matrix.T],
        atol=0.02,
    )
    posterior_without_dependent, posterior_with_dependent = model.posteriors(
        np.array([0b010001, 0b110001])
    )
    assert posterior_with_dependent == pytest.approx(
        posterior_without_dependent, abs=0.05
    )


def test_non_overlapping_voters_are_trusted_unless_labels_disagree():
    votes = np.array([0, 1, 2, 2])
    counts = np.array([900, 30, 30, 30])
    model = fit_label_model(votes, np.array([UNLABELLED] * 3 + [0]), counts, voters=4)
    assert (model.posteriors(np.array([0, 1, 2])) > 0.5).tolist() == [
        False,
        True,
        False,
    ]
    for vote_patterns in ([0, 1, 2, 4], [0, 1, 1, 1]):
        model = fit_label_model(
            np.array(vote_patterns), np.full(4, UNLABELLED), counts, voters=16
        )
        assert model.posteriors(np.array(vote_patterns)).round().tolist() == [
            0,
            1,
            1,
            1,
        ]


def test_few_labels_outweigh_many_unlabelled_rows_with_same_votes():
    votes = np.array([0, 0, 1, 2, 3, 12, 12])
    counts = np.array([9000, 900, 300, 300, 900, 2000, 20])
    model = fit_label_model(
        votes, np.array([UNLABELLED, 0, 1, 1, 1, UNLABELLED, 1]), counts, voters=4
    )
    assert np.all(model.posteriors(votes[2:]) > 0.9)


def test_default_voters_detect_toxicity_without_labels(spark):
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, make_corpus(ENGLISH_INSULTS))
    scores = score_toxicity(
        documents_df, fit_toxicity(documents_df, create_df(spark, LABELS_SCHEMA, []))
    ).collect()
    assert all((score > 0.5) == (doc_id % 5 == 0) for doc_id, score in scores)


def test_unknown_insults_are_mined_and_detected_at_any_text_length(spark):
    labels_df = create_df_with_conflicting_columns(
        spark,
        LABELS_SCHEMA,
        [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(100, 500)]
        + [(None, 1, 1)],
    )
    documents_df = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, make_corpus(SYNTHETIC_INSULTS) + edge_case_documents()
    )
    model = fit_toxicity(
        documents_df, labels_df, WeakSupervisionSettings(max_training_rows=300)
    )
    assert (
        max(
            accuracy
            for name, accuracy in model.voter_accuracies.items()
            if accuracy > 0
        )
        > 0.9
    )
    long_toxic_row = (
        0,
        f"{random_text(30_000, 0)} {' '.join(SYNTHETIC_INSULTS[:3]).upper()}",
    )
    scores = score_toxicity(
        documents_df.union(
            create_df_with_conflicting_columns(
                spark, DOCUMENTS_SCHEMA, [long_toxic_row]
            )
        ),
        model,
    ).collect()
    assert len(scores) == documents_df.count() + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score > 0.5} == {
        0,
        *range(100, 700, 5),
    }


def test_duplicated_long_toxic_texts_do_not_displace_insults_from_vocabulary(spark):
    word_lists = [
        [f"rare{text_index}x{word_index}" for word_index in range(2200)]
        + ENGLISH_INSULTS[:3]
        for text_index in range(2)
    ]
    duplicates = [
        " ".join([*word_list, f"edit{max(copy_index, 150)}"])
        for word_list in word_lists
        for copy_index in range(300)
    ]
    documents_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        make_corpus(ENGLISH_INSULTS) + list(enumerate(duplicates, 1000)),
    )
    model = fit_toxicity(documents_df, create_df(spark, LABELS_SCHEMA, []))
    assert (
        words_in_vocabulary(
            model, [*ENGLISH_INSULTS, *word_lists[0][:-3], *word_lists[1][:-3]]
        )
        == ENGLISH_INSULTS
    )
    assert all(
        (score > 0.5) == (doc_id % 5 == 0 or doc_id >= 1000)
        for doc_id, score in score_toxicity(documents_df, model).collect()
    )


def test_duplicate_texts_count_once_in_term_selection(spark):
    duplicates = [
        (doc_id, f"teapot {' '.join(ENGLISH_INSULTS[:3])}")
        for doc_id in range(1000, 1300)
    ]
    model = fit_toxicity(
        create_df(spark, DOCUMENTS_SCHEMA, make_corpus(ENGLISH_INSULTS) + duplicates),
        create_df(spark, LABELS_SCHEMA, []),
    )
    assert words_in_vocabulary(
        model, ["teapot", *ENGLISH_INSULTS]
    ) == ENGLISH_INSULTS and np.count_nonzero(model.terms.blocks) == len(
        ENGLISH_INSULTS
    )


def test_rare_insults_are_learned_when_corpus_far_exceeds_training_sample(spark):
    rare_insults = LEXICONS["profanity"]
    toxic_rows = [
        (1000 + i, f"{random_text(40, 1000 + i)} {word}")
        for i, word in enumerate(rare_insults * 6)
    ]
    documents_df = create_df(
        spark, DOCUMENTS_SCHEMA, make_corpus(ENGLISH_INSULTS) + toxic_rows
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, None, int(doc_id % 5 == 0 or doc_id >= 1000))
            for doc_id in range(600, 1010)
        ],
    )
    model = fit_toxicity(
        documents_df, labels_df, WeakSupervisionSettings(max_training_rows=25)
    )
    assert words_in_vocabulary(model, rare_insults) == rare_insults
    assert all(
        (score > 0.5) == (doc_id % 5 == 0 or doc_id >= 1000)
        for doc_id, score in score_toxicity(documents_df, model).collect()
    )


def test_detects_abusive_phrases_made_of_benign_words(spark):
    phrases = ["kill yourself", "go to hell", "i hate you"]
    benign_text = "yourself hell to you go hate kill i"
    rows = [
        (
            doc_id,
            f"{random_text(40, doc_id)} {benign_text if doc_id % 5 else phrases[doc_id % 3]}",
        )
        for doc_id in range(600)
    ]
    documents_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    scores = score_toxicity(
        documents_df, fit_toxicity(documents_df, create_df(spark, LABELS_SCHEMA, []))
    ).collect()
    assert {doc_id for doc_id, score in scores if score > 0.5} == set(range(0, 600, 5))


def test_near_duplicate_abusive_replies_do_not_affect_quoted_article_score(spark):
    article = [f"harmless{i}" for i in range(500)]
    replies = [
        (
            1000 + 5 * seed,
            f"{apply_random_edits(article, 10, seed)} {' '.join(SYNTHETIC_INSULTS[:3])}",
        )
        for seed in range(30)
    ]
    clean_texts = [" ".join(article), *(random_text(40, seed) for seed in range(50))]
    scores = []
    for rows in (
        make_corpus(SYNTHETIC_INSULTS),
        make_corpus(SYNTHETIC_INSULTS) + replies,
    ):
        labels_df = create_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in rows],
        )
        model = fit_toxicity(create_df(spark, DOCUMENTS_SCHEMA, rows), labels_df)
        assert (
            words_in_vocabulary(model, article + SYNTHETIC_INSULTS) == SYNTHETIC_INSULTS
        )
        scores.append(score_texts(spark, model, clean_texts))
    assert scores[1] == pytest.approx(scores[0], abs=1e-3) and max(scores[1]) < 0.01


def test_classifier_matches_dense_logistic_regression_and_uses_prior_for_unseen_voters(
    spark,
):
    texts = [text for _, text in make_corpus([*ENGLISH_INSULTS, SYNTHETIC_INSULTS[0]])]
    model = fit_toxicity(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)),
        create_df(spark, LABELS_SCHEMA, []),
    )
    unseen_texts = ["", "I will hurt you", "bullshit", SYNTHETIC_INSULTS[0]]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts + unseen_texts]
    lexicon_votes = [
        [not doc_terms.isdisjoint(words) for words in LEXICONS.values()]
        for doc_terms in term_sets
    ]
    pattern_votes = [
        [bool(re.search(pattern, text)) for pattern in PATTERNS.values()]
        for text in texts + unseen_texts
    ]
    vote_matrix = np.hstack([lexicon_votes, pattern_votes])
    votes = vote_matrix[: len(texts)] @ 2 ** np.arange(8)
    vote_patterns, counts = np.unique(votes, return_counts=True)
    posteriors = fit_label_model(
        vote_patterns, np.full(len(vote_patterns), UNLABELLED), counts, voters=16
    ).posteriors(votes)
    margins = Counter()
    for doc_terms, posterior in zip(term_sets, posteriors, strict=False):
        margins.update(dict.fromkeys(doc_terms, 2 * posterior - 1))
    vocabulary = [term for term, margin in margins.items() if margin > 3]
    features = np.hstack(
        [
            [[term in doc_terms for term in vocabulary] for doc_terms in term_sets],
            vote_matrix,
        ]
    ).astype(float)
    prior = np.repeat([0, WeakSupervisionSettings.voter_prior], [len(vocabulary), 8])
    *weights, bias = brute_force.logistic_regression(
        features[: len(texts)], posteriors, 0.05, prior=prior
    )
    scores = score_texts(spark, model, texts + unseen_texts)
    assert scores == pytest.approx(
        1 / (1 + np.exp(-features @ weights - bias)), abs=0.01
    )
    assert scores[-4] < 0.01 < 0.5 < min(scores[-3:-1])


def test_held_out_recall_and_precision(spark):
    tables = DuckDBTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    tables.register("result", toxicity_scores(spark, tables.folder).toArrow())
    metric_exprs = (
        "avg(predicted) FILTER (toxic = 1), avg(toxic) FILTER (predicted = 1)"
    )
    recall, precision = tables.row(
        f"SELECT {metric_exprs} FROM result JOIN labels USING (doc_id) WHERE held_out"
    )
    assert recall >= 0.9 and precision >= 0.97
