"""Label model and linear scorer for the quality classifier. Both train on bounded-size inputs."""

from typing import NamedTuple

import numpy as np

from wardmill.llm.words import Ragged

BAD, ABSTAIN, GOOD = range(3)

# Feature selection threshold: the z-score of a feature's association with the label must exceed it.
MIN_EVIDENCE = 4.0

DOCUMENTS_PER_BATCH = 500


class LabelModel(NamedTuple):
    """The good-class prior and conditional vote probabilities ``chances[labeler, is_good, vote]``."""

    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return sigmoid(
            total_log_ratio + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([[1 - self.good_share], [self.good_share]])
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )


class Features(NamedTuple):
    """A sparse feature matrix: each document's hash buckets and their values."""

    buckets: Ragged
    values: np.ndarray


class LinearScorer(NamedTuple):
    """A linear model with one weight per hash bucket and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, features: Features) -> np.ndarray:
        """Return the probability of the positive label for each document."""
        products = self.weights.take(features.buckets.values) * features.values
        return sigmoid(
            features.buckets.reduce(np.add, products).astype(float) + self.bias
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_steps: int = 200
) -> LabelModel:
    """Fit the model to distinct vote patterns by expectation-maximization (Dawid and Skene, 1979).

    Patterns are initialized as good unless a labeler votes ``BAD``, which also fixes which latent
    class is the good one. Smoothing with one pseudo-document per class avoids zero probabilities.
    """
    one_hot_votes = patterns[:, :, None] == np.arange(3)
    pseudocounts = np.array([[0.45, 0.45, 0.1], [0.01, 0.495, 0.495]])
    posterior = np.where((patterns == BAD).any(axis=1), 0.0, 1.0)
    for _ in range(max_steps):
        class_counts = np.stack([1 - posterior, posterior], axis=1) * counts[:, None]
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + pseudocounts
        )
        prior = (class_counts[:, 1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-6):
            break
    return model


def fit_scorer(
    features: Features,
    targets: np.ndarray,
    n_buckets: int,
    steps: int = 100,
    penalty: float = 1e-3,
) -> LinearScorer:
    """Fit an L2-regularized logistic regression to soft labels in [0, 1] using Adam.

    Buckets with no significant association with the targets keep a weight of 0, which prevents
    overfitting to rare words. With no training documents, every score is 0.5.
    """
    weights = np.zeros(n_buckets, np.float32)
    if not len(targets):
        return LinearScorer(weights, 0.0)
    feature_mask = _select_features(features, targets, n_buckets)
    entry_mask = feature_mask[features.buckets.values]
    rows = features.buckets.where(entry_mask).owners()
    columns = (np.cumsum(feature_mask) - 1)[features.buckets.values[entry_mask]]
    values = features.values[entry_mask].astype(float)
    # The last parameter is the bias.
    params = np.zeros(feature_mask.sum() + 1)
    params[-1] = np.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, params[columns] * values, len(targets)) + params[-1]
        errors = sigmoid(logits) - targets
        gradient = (
            np.bincount(columns, errors[rows] * values, len(params)) + penalty * params
        )
        gradient[-1] = errors.sum()
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        params -= (1 - step / (steps + 1)) * moment1 / (np.sqrt(moment2) + 1e-6)
    weights[feature_mask] = params[:-1]
    return LinearScorer(weights, float(params[-1]))


def _select_features(
    features: Features, targets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return a mask of buckets that occur in multiple documents and correlate with the targets."""
    centered = targets - targets.mean()
    bounds = features.buckets.bounds
    doc_freq, total, sum_squares, covariance = accumulators = np.zeros((4, n_buckets))
    for start in range(0, len(targets), DOCUMENTS_PER_BATCH):
        offsets = bounds[start : start + DOCUMENTS_PER_BATCH + 1]
        entries = slice(offsets[0], offsets[-1])
        values = features.values[entries].astype(float)
        entry_targets = np.repeat(
            centered[start : start + DOCUMENTS_PER_BATCH], np.diff(offsets)
        )
        for acc, terms in zip(
            accumulators, (1.0, values, values**2, values * entry_targets)
        ):
            np.add.at(acc, features.buckets.values[entries], terms)
    sum_sq_dev = sum_squares - total**2 / len(targets)
    return (
        covariance**2 > MIN_EVIDENCE**2 * targets.var() * sum_sq_dev + 1e-12
    ) & (doc_freq > 1)
