"""A generalized additive model with pairwise interactions (GA2M), based on Lou, Caruana, Gehrke and Hooker (2013).

The log odds are a sum of terms, each a lookup table over the bins of one or two features. Cyclic gradient boosting
adds a shallow tree to each table in turn, so that no single feature absorbs an effect shared by several.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

BINS = 64
_GAP_EDGES = 8
# Number of adjacent bins of each feature that are merged in an interaction table.
_PAIR_STEP = 4
_TREE_DEPTH = 2
# L2 regularization added to each leaf's Hessian sum to shrink leaves with little data.
_RIDGE = 0.3


class AdditiveModel(NamedTuple):
    """A fitted model, with bin ``edges`` per feature and lookup ``tables`` per feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_flat_indices(bins, term)]
        return _sigmoid(logits)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 40,
    learning_rate: float = 0.05,
    pairs: int = 8,
) -> AdditiveModel:
    """Fit main effects to labels in [0, 1], then fit the top ``pairs`` interactions to the residuals.

    With no training rows, the model always predicts 0.5.
    """
    edges = [_compute_bin_edges(values) for values in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    logits = np.full(len(labels), intercept)

    def boost(
        terms: list[tuple[int, ...]], fit_tree: Callable[..., np.ndarray]
    ) -> dict[tuple[int, ...], np.ndarray]:
        indices = {term: _flat_indices(bins, term) for term in terms}
        tables = {term: np.zeros(_shape(term)) for term in terms}
        for _, term in itertools.product(range(num_rounds), terms):
            update = learning_rate * fit_tree(
                *_build_histograms(
                    indices[term], _shape(term), _loss_derivatives(labels, logits)
                )
            )
            tables[term] += update
            logits[:] += update.ravel()[indices[term]]
        return tables

    main_effects = boost([(feature,) for feature in range(len(edges))], _tree)
    derivatives = _loss_derivatives(labels, logits)

    def score_pair(pair: tuple[int, int]) -> float:
        neg_grad, hess = _build_histograms(
            _flat_indices(bins, pair), _shape(pair), derivatives
        )
        return (neg_grad * _fit_pair_tree(neg_grad, hess)).sum()

    top_pairs = sorted(
        itertools.combinations(range(len(edges)), 2), key=score_pair, reverse=True
    )[:pairs]
    return AdditiveModel(
        intercept, edges, main_effects | boost(top_pairs, _fit_pair_tree)
    )


def _tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy tree to one feature's negative gradient and Hessian histograms; return each bin's leaf value."""
    if not depth or len(slope) == 1:
        return np.full(len(slope), slope.sum() / (curvature.sum() + _RIDGE))
    split = [
        (_split_sums(slope) ** 2 / (_split_sums(curvature) + _RIDGE))
        .sum(axis=0)
        .argmax()
        + 1
    ]
    return np.concatenate(
        [
            _tree(*child, depth - 1)
            for child in zip(np.split(slope, split), np.split(curvature, split))
        ]
    )


def _fit_pair_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each feature of a pair, and return each bin's leaf value.

    The splits are chosen jointly because, for a pure interaction, neither has any gain on its own.
    """
    neg_grad, hess = (
        _split_sums(_split_sums(hist).swapaxes(1, 2)).swapaxes(2, 3)
        for hist in (slope, curvature)
    )
    leaf_values = neg_grad / (hess + _RIDGE)
    gains = (neg_grad * leaf_values).sum(axis=(0, 1))
    row_split, col_split = np.unravel_index(gains.argmax(), gains.shape)
    rows, cols = np.indices(slope.shape)
    return leaf_values[
        (rows > row_split).astype(int),
        (cols > col_split).astype(int),
        row_split,
        col_split,
    ]


def _split_sums(hist: np.ndarray) -> np.ndarray:
    """Return the left and right sums for every candidate split along the last axis."""
    left = hist.cumsum(axis=-1)
    return np.stack([left[..., :-1], left[..., -1:] - left[..., :-1]])


def _loss_derivatives(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each row."""
    probabilities = _sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histograms(
    indices: np.ndarray,
    shape: tuple[int, ...],
    derivatives: tuple[np.ndarray, np.ndarray],
) -> list[np.ndarray]:
    return [
        np.bincount(indices, weights, np.prod(shape)).reshape(shape)
        for weights in derivatives
    ]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges midway between adjacent values. Most are at quantiles; the rest are at the widest gaps."""
    uniques, counts = np.unique(values, return_counts=True)
    quantile_idx = np.searchsorted(
        counts.cumsum(),
        np.arange(1, BINS - _GAP_EDGES) * len(values) / (BINS - _GAP_EDGES),
    )
    edge_idx = np.union1d(
        quantile_idx[quantile_idx < len(uniques) - 1],
        np.argsort(np.diff(uniques), kind="stable")[-_GAP_EDGES:],
    )
    return (uniques[edge_idx] + uniques[edge_idx + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features.T)
        ]
    )


def _shape(term: tuple[int, ...]) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // _PAIR_STEP,) * 2


def _flat_indices(bins: np.ndarray, term: tuple[int, ...]) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    return (
        bins[term[0]]
        if len(term) == 1
        else np.ravel_multi_index(bins[list(term)] // _PAIR_STEP, _shape(term))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
