"""Weak supervision: estimate each labeler's accuracy from agreement, without ground truth.

A vote is 1, -1 or 0 (abstain). Spark counts the rows for each distinct vote pattern. These counts
are sufficient statistics for expectation-maximisation (Dawid and Skene, 1979), and the number of
patterns is bounded by the number of labelers, not by the size of the data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_INITIAL_ACCURACY = 0.8
# Every estimate is smoothed with this pseudo-count, which keeps it stable on tiny corpora.
_PSEUDO_COUNT = 10.0
_ACCURACY_RANGE = (0.01, 0.999)
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Label model where ``accuracy[j]`` is labeler j's accuracy on negative and positive rows."""

    prior: float
    accuracy: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each labeler's log-likelihood ratios for a negative and a positive vote."""
        specificity, sensitivity = self.accuracy.T
        return np.log((1 - sensitivity) / specificity), np.log(
            sensitivity / (1 - specificity)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        neg_weights, pos_weights = self.evidence()
        return sigmoid(
            self.prior_log_odds + (votes < 0) @ neg_weights + (votes > 0) @ pos_weights
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_shared_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float, max_rounds: int = 500
) -> LabelModel:
    """Fit one accuracy per labeler, given a fixed positive class prior.

    Use this for labelers that either vote for one class or abstain, as their votes cannot identify
    the prior. Accuracies are fitted assuming balanced classes and are floored at 0.5.

    A vote on which all other labelers abstain is scored at the initial accuracy. Scoring it with
    its own labeler's estimate would only slow convergence, especially on large corpora. Excluding
    it would let a few conflicts dominate the estimate for an otherwise uncontradicted labeler.
    """
    solo_counts = counts * (np.count_nonzero(votes, axis=1) == 1)
    solo_votes = (votes != 0).T @ solo_counts
    model = LabelModel(0.5, np.full((votes.shape[1], 2), _INITIAL_ACCURACY))
    for _ in _iter_fit_rounds(max_rounds, "the labelers' accuracies"):
        correct, total = _expected_vote_counts(
            votes, counts - solo_counts, model.posterior(votes)
        )
        accuracy = _smoothed_accuracy(
            correct.sum(1) + solo_votes * _INITIAL_ACCURACY, total.sum(1) + solo_votes
        )
        prev_model = model
        model = LabelModel(0.5, np.maximum(accuracy, 0.5)[:, None].repeat(2, axis=1))
        if np.abs(model.accuracy - prev_model.accuracy).max() < _TOLERANCE:
            break
    return LabelModel(prior, model.accuracy)


def fit_class_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: float,
    max_false_alarm_rate: float = 0.5,
    max_rounds: int = 500,
) -> LabelModel:
    """Fit an accuracy per labeler and class, along with the class prior, starting from ``prior``.

    Use this for rules that each detect one kind of defect, where passing is weak evidence and
    failing is strong evidence. Rows with more than one negative vote are initialised as negative.
    The fraction of positive rows that a rule rejects is capped at ``max_false_alarm_rate``;
    otherwise rows with a common defect could be learned as the positive class. A rule that
    performs worse than chance is ignored.
    """
    posterior = np.where((votes < 0).sum(1) > 1, 0.0, 1.0)
    for _ in _iter_fit_rounds(max_rounds, "the rules' accuracies"):
        accuracy = _smoothed_accuracy(*_expected_vote_counts(votes, counts, posterior))
        accuracy[:, 1] = np.maximum(accuracy[:, 1], 1 - max_false_alarm_rate)
        accuracy[:, 0] = np.maximum(accuracy[:, 0], 1 - accuracy[:, 1])
        positive_rate = (counts @ posterior + _PSEUDO_COUNT * prior) / (
            counts.sum() + _PSEUDO_COUNT
        )
        model = LabelModel(float(positive_rate), accuracy)
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def _iter_fit_rounds(max_rounds: int, description: str) -> Iterator[int]:
    """Yield round indices and log a convergence warning if the caller exhausts them."""
    yield from range(max_rounds)
    logging.getLogger(__name__).warning(
        "%s have not converged in %d rounds", description, max_rounds
    )


def _expected_vote_counts(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected correct and total vote counts per labeler and class."""
    class_counts = np.column_stack([1 - posterior, posterior]) * counts[:, None]
    correct = np.column_stack(
        [(votes < 0).T @ class_counts[:, 0], (votes > 0).T @ class_counts[:, 1]]
    )
    return correct, (votes != 0).T @ class_counts


def _smoothed_accuracy(correct: np.ndarray, total: np.ndarray) -> np.ndarray:
    smoothed = (correct + _PSEUDO_COUNT * _INITIAL_ACCURACY) / (total + _PSEUDO_COUNT)
    return smoothed.clip(*_ACCURACY_RANGE)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float = 0.01
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft labels using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in _iter_fit_rounds(200, "the classifier's weights"):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + penalty * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        # With billions of rows, rounding error keeps the step size itself above the tolerance.
        if gradient @ step < _TOLERANCE:
            break
    return weights
