"""A generative label model for noisy, correlated voters, following Ratner et al., "Data Programming" (2016).

Each voter fires with a probability conditioned on a latent class. To avoid double-counting correlated voters, each
may also depend on one parent voter, taken from the Chow-Liu forest of their class-conditional mutual information.
The probabilities and dependencies are fitted by expectation maximisation (EM) on vote pattern counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from triplescape.llm.common.logistic import sigmoid

UNLABELLED = -1
INDEPENDENT = -1

# Additive smoothing for the firing rates, indexed by [class, fired].
_PSEUDO_COUNTS = np.array([[1.0, 0.01], [1.0, 0.05]])
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    `firing[voter, class, parent fired]` is the probability that the voter fires. `prior` is the fraction of toxic texts.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray

    def log_joints(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and vote pattern, indexed by [class, pattern]."""
        fired = _unpack_votes(votes, len(self.parents))
        firing_probs = self.firing[
            np.arange(len(self.parents)), :, _get_parent_votes(fired, self.parents)
        ]
        log_likelihoods = np.log(
            np.where(fired[:, :, None], firing_probs, 1 - firing_probs)
        ).sum(axis=1)
        return (log_likelihoods + np.log([1 - self.prior, self.prior])).T

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote pattern."""
        log_clean, log_toxic = self.log_joints(votes)
        return sigmoid(log_toxic - log_clean)

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each voter's expected precision, or NaN if it never fires."""
        fired = _unpack_votes(votes, len(self.parents))
        with np.errstate(invalid="ignore"):
            return (counts * self.posteriors(votes)) @ fired / (counts @ fired)


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, voters: int
) -> LabelModel:
    """Fit a label model to text `counts` per vote pattern and label. Known labels anchor the classes but are optional."""
    votes, labels, counts = _add_pseudo_labels(
        votes, labels, _extrapolate_labels(votes, labels, counts)
    )
    fired = _unpack_votes(votes, voters)

    def compute_class_weights(posteriors: np.ndarray) -> np.ndarray:
        posteriors = np.where(labels == UNLABELLED, posteriors, labels)
        return counts * np.stack([1 - posteriors, posteriors])

    def run_em(posteriors: np.ndarray, parents: np.ndarray) -> LabelModel:
        while True:
            model = _estimate_parameters(
                fired, compute_class_weights(posteriors), parents
            )
            posteriors, previous = model.posteriors(votes), posteriors
            if counts @ np.abs(posteriors - previous) <= _TOLERANCE * counts.sum():
                return model

    def penalised_log_likelihood(model: LabelModel) -> float:
        """Return the log-likelihood minus the Bayesian information criterion (BIC) penalty for the dependencies."""
        log_clean, log_toxic = model.log_joints(votes)
        log_likelihoods = np.where(
            labels == UNLABELLED,
            np.logaddexp(log_clean, log_toxic),
            np.where(labels, log_toxic, log_clean),
        )
        return counts @ log_likelihoods - np.log(counts.sum() + 2) * np.sum(
            model.parents != INDEPENDENT
        )

    # Start with dependencies and prune them later; otherwise two correlated voters could be mistaken for the class.
    initial_posteriors = np.where(votes > 0, 0.9, 0.0)
    best_model = run_em(
        initial_posteriors,
        _learn_dependencies(fired, compute_class_weights(initial_posteriors)),
    )
    for voter in np.flatnonzero(best_model.parents != INDEPENDENT):
        pruned_parents = np.where(
            np.arange(voters) == voter, INDEPENDENT, best_model.parents
        )
        best_model = max(
            best_model,
            run_em(best_model.posteriors(votes), pruned_parents),
            key=penalised_log_likelihood,
        )
    return best_model


def _extrapolate_labels(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Reweight counts so that a pattern's n labelled texts take n / (n + 1) of the weight of its unlabelled texts.

    Otherwise, many duplicates of one toxic text with an unusual vote pattern would be fitted as a kind of clean text.
    """
    pattern_ids = np.unique(votes, return_inverse=True)[1]
    is_labelled = labels != UNLABELLED
    labelled_counts, unlabelled_counts = (
        np.bincount(pattern_ids, counts * mask)[pattern_ids]
        for mask in (is_labelled, ~is_labelled)
    )
    return (
        counts
        * np.where(is_labelled, labelled_counts + 1 + unlabelled_counts, 1)
        / (labelled_counts + 1)
    )


def _add_pseudo_labels(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Append low-weight pseudo-labels that mark a text as toxic if and only if any voter fires.

    They resolve cases the data cannot identify, such as whether a voter that only ever fires alone is correct.
    """
    pseudo_labels = (votes > 0).astype(int)
    class_totals = np.bincount(pseudo_labels, counts)[pseudo_labels]
    pseudo_counts = counts / np.sqrt(class_totals)
    return [
        np.concatenate(pair)
        for pair in ((votes, votes), (labels, pseudo_labels), (counts, pseudo_counts))
    ]


def _unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(voters) & 1


def _get_parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == INDEPENDENT, 0, fired[:, parents])


def _estimate_parameters(
    fired: np.ndarray, weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    parent_one_hot = np.eye(2)[_get_parent_votes(fired, parents)]
    total_counts = (
        np.einsum("cn,nvp->vcp", weights, parent_one_hot)
        + _PSEUDO_COUNTS.sum(axis=1)[:, None]
    )
    fired_counts = (
        np.einsum("cn,nvp->vcp", weights, parent_one_hot * fired[:, :, None])
        + _PSEUDO_COUNTS[:, 1:]
    )
    return LabelModel(
        (weights[1].sum() + 0.1) / (weights.sum() + 1),
        parents,
        fired_counts / total_counts,
    )


def _learn_dependencies(fired: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of dependencies whose gain exceeds the BIC penalty."""
    voters = fired.shape[1]
    one_hot = np.eye(2)[fired].reshape(len(fired), 2 * voters)
    gains = np.zeros((voters, voters))
    for class_weights in weights:
        joint = (one_hot.T * class_weights) @ one_hot
        marginal = class_weights @ one_hot
        pmi = np.log(
            (joint * class_weights.sum() + 1e-12)
            / (np.outer(marginal, marginal) + 1e-12)
        )
        gains += (joint * pmi).reshape(voters, 2, voters, 2).sum(axis=(1, 3))
    parents = np.full(voters, INDEPENDENT)
    best_gains = np.full(voters, np.log(weights.sum() + 2))
    unvisited = np.ones(voters, bool)
    while unvisited.any():
        current = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[current] = False
        improved = unvisited & (gains[current] > best_gains)
        parents[improved], best_gains[improved] = current, gains[current, improved]
    return parents
