"""Fit an additive model with pairwise interactions to a sample using cyclic boosting.

Each round cycles through the terms, fits a shallow tree on each term's features, and adds it to the
term's lookup table, scaled by the learning rate. Main effects are fitted first. The feature pairs
that best explain the residuals are then fitted in the same way. Based on Lou et al. (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from hemline.llm.kernels.additive import AdditiveModel, bin_features, logistic


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size and regularisation."""

    n_bins: int = 32
    n_pairs: int = 6
    rounds: int = 60
    pair_rounds: int = 20
    tree_depth: int = 2
    learning_rate: float = 0.05
    leaf_penalty: float = 5.0


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to a feature matrix and 0/1 labels. With no rows, it always predicts 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, [], {})
    quantiles = np.arange(1, settings.n_bins) / settings.n_bins
    edges = [
        np.setdiff1d(np.quantile(values, quantiles), values.max())
        for values in features.T
    ]
    bins = bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_term(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit a tree to the residuals and return its table, row predictions and loss reduction."""
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probabilities = logistic(log_odds)
        residuals, weights = (
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in (labels - probabilities, probabilities * (1 - probabilities))
        )
        table = _fit_tree(
            residuals, weights, settings.tree_depth, settings.leaf_penalty
        )
        return table, table.ravel()[cells], float((table * residuals).sum())

    def boost(terms: list[tuple[int, ...]], n_rounds: int) -> None:
        for term in terms * n_rounds:
            table, predictions, _ = fit_term(term)
            tables[term] = tables.get(term, 0.0) + settings.learning_rate * table
            log_odds[:] += settings.learning_rate * predictions

    boost([(feature,) for feature in range(len(edges))], settings.rounds)
    pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -fit_term(pair)[2]
    )
    boost(pairs[: settings.n_pairs], settings.pair_rounds)
    return AdditiveModel(intercept, edges, tables)


def _fit_tree(
    residuals: np.ndarray, weights: np.ndarray, depth: int, penalty: float
) -> np.ndarray:
    """Fit a greedy tree to an N-D histogram and return the Newton step of each cell's leaf."""
    splits = []
    for axis, size in enumerate(residuals.shape if depth else ()):
        if size > 1:
            other_axes = tuple(
                other for other in range(residuals.ndim) if other != axis
            )
            left = residuals.sum(axis=other_axes).cumsum()
            left_weight = weights.sum(axis=other_axes).cumsum()
            right = left[-1] - left
            right_weight = left_weight[-1] - left_weight
            gains = (
                left**2 / (left_weight + penalty) + right**2 / (right_weight + penalty)
            )[:-1]
            splits.append((gains.max(), axis, gains.argmax() + 1))
    if not splits:
        return np.full(residuals.shape, residuals.sum() / (weights.sum() + penalty))
    _, axis, split_index = max(splits)
    children = zip(
        np.split(residuals, [split_index], axis), np.split(weights, [split_index], axis)
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, penalty) for child in children], axis
    )
