"""Weak supervision: training models from noisy labeling functions, without ground truth."""

from dataclasses import dataclass

import numpy as np

# Prior probability of each vote (negative, abstain, positive) for negative and positive candidates.
PRIOR_VOTE_PROBABILITIES = np.array([[0.5, 0.48, 0.02], [0.005, 0.495, 0.5]])
PRIOR_POSITIVE_RATE = 0.2

# The prior's weight is this fraction of the candidate count plus a pseudocount. It determines the
# parameters that the votes cannot identify, consistently across corpus sizes.
PRIOR_WEIGHT_FRACTION = 0.01
PRIOR_PSEUDOCOUNT = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """Generative label model. ``reliability[labeler, label, vote + 1]`` is P(vote | label)."""

    true_share: float
    reliability: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes.

        A negative vote never raises the probability, a positive vote never lowers it, and rows
        where every labeler abstains get 0. These constraints prevent label switching when nearly
        all labelers abstain.
        """
        likelihoods = self.reliability[np.arange(votes.shape[1]), :, votes + 1]
        log_ratios = np.log(likelihoods[..., 1] / likelihoods[..., 0])
        log_ratios = np.where(log_ratios * votes < 0, 0, log_ratios).sum(axis=1)
        prior_log_odds = np.log(self.true_share / (1 - self.true_share))
        return sigmoid(log_ratios + prior_log_odds) * votes.any(axis=1)

    def labels(self, votes: np.ndarray) -> np.ndarray:
        """Return soft training labels: the posterior, or 0 for candidates with no positive vote."""
        return self.posterior(votes) * (votes > 0).any(axis=1)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Estimate labeler reliabilities by expectation-maximisation (Dawid and Skene, 1979).

    ``counts`` holds the number of candidates with each vote pattern in ``votes``.
    """
    one_hot = votes[:, :, None] == np.array([-1, 0, 1])
    support = one_hot.any(axis=0) | np.array([False, True, False])
    prior = _normalize(PRIOR_VOTE_PROBABILITIES * support[:, None, :])
    prior_weight = PRIOR_WEIGHT_FRACTION * counts.sum() + PRIOR_PSEUDOCOUNT

    model = LabelModel(PRIOR_POSITIVE_RATE, prior)
    posterior = model.posterior(votes)
    for _ in range(max_iterations):
        class_counts = counts[:, None] * np.column_stack([1 - posterior, posterior])
        positive_count = class_counts[:, 1].sum() + prior_weight * PRIOR_POSITIVE_RATE
        vote_counts = (
            np.einsum("pt,plv->ltv", class_counts, one_hot) + prior_weight * prior
        )
        model = LabelModel(
            positive_count / (counts.sum() + prior_weight), _normalize(vote_counts)
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max() < 1e-6:
            break
    return model


def _normalize(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.05,
    num_iterations: int = 400,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft labels and return its weights.

    Row i has the value ``values[j]`` for feature ``features[i, j]``. Each weight's step size is the
    inverse of a bound on its curvature, so rare features are fitted as well as common ones.
    """
    feature_ids, inverse = np.unique(features, return_inverse=True)

    def sum_by_feature(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            inverse.ravel(), np.outer(row_weights, values).ravel(), len(feature_ids)
        )

    curvature = sum_by_feature(np.full(len(targets), values.sum() / 4)) + l2_penalty
    weights = lookahead = np.zeros(len(feature_ids))
    for iteration in range(num_iterations):
        gradient = (
            sum_by_feature(sigmoid(lookahead[inverse] @ values) - targets)
            + l2_penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return np.bincount(feature_ids, weights, num_features)
