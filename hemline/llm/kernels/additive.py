"""Score texts with an additive model by binning features and summing lookup table entries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.arrays import utf8_bytes
from hemline.llm.kernels.measures import TextMetrics


class AdditiveModel(NamedTuple):
    """A model whose log odds are an intercept plus one entry from each lookup table.

    ``edges`` holds the bin edges of each feature. ``tables`` is keyed by one or two feature
    indices, and each table has one axis per feature, indexed by bin.
    """

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each row's bin index for each feature. A value on an edge falls in the lower bin."""
    return [
        np.searchsorted(bin_edges, values)
        for bin_edges, values in zip(edges, features.T)
    ]


def feature_lists(names: Sequence[str], texts: pa.Array) -> pa.Array:
    """Compute the named metrics for each text."""
    return pa.array(list(_extract_features(names, texts)), pa.list_(pa.float64()))


def text_chances(
    names: Sequence[str], model: AdditiveModel, texts: pa.Array
) -> pa.Array:
    """Predict the probability of label 1 for each text."""
    return pa.array(model.chances(_extract_features(names, texts)))


def _extract_features(names: Sequence[str], texts: pa.Array) -> np.ndarray:
    text_metrics = map(TextMetrics, utf8_bytes(texts))
    return np.array(
        [[metrics[name] for name in names] for metrics in text_metrics], np.float64
    )
