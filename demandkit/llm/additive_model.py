"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

A row's log odds are a sum of lookup table entries: one per binned feature, and one for each of a
few binned feature pairs. Shallow trees are boosted round-robin, one feature at a time, and their
leaf values are added to that feature's table. The pairwise terms are then fitted to the residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Each tree has at most four leaves, L2-regularised by `penalty`."""

    bins: int = 64
    rounds: int = 100
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 50
    rate: float = 0.05
    penalty: float = 1.0


class Term(NamedTuple):
    """A lookup table over one or two features. A value on a bin edge falls in the lower bin."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialised term. `edges` holds the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            tuple(features),
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            bin_edges.searchsorted(X[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A GAM whose terms are centered on the training data, so each shows only its own effect."""

    intercept: float = 0.0
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls, X: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> "AdditiveModel":
        """Fit to a feature matrix and 0/1 labels. Empty input gives a model that predicts 0.5."""
        if not len(X):
            return cls()
        intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        log_odds = np.full(len(X), intercept)
        main_edges = _compute_bin_edges(X, params.bins)
        pair_edges = _compute_bin_edges(X, params.pair_bins)
        main_terms = [
            Term.blank([feature], main_edges) for feature in range(X.shape[1])
        ]
        _boost(main_terms, X, labels, log_odds, params.rounds, params)
        pair_terms = [
            Term.blank(pair, pair_edges) for pair in combinations(range(X.shape[1]), 2)
        ]
        grad_hess = _gradients_and_hessians(labels, log_odds)
        pair_terms.sort(
            key=lambda term: -_interaction_strength(
                _build_histogram(term, term.cells(X), grad_hess), params
            )
        )
        pair_terms = pair_terms[: params.pairs]
        _boost(pair_terms, X, labels, log_odds, params.pair_rounds, params)
        terms = []
        for term in main_terms + pair_terms:
            mean = term.table.take(term.cells(X)).mean()
            terms.append(term._replace(table=term.table - mean))
            intercept += mean
        return cls(float(intercept), tuple(terms))

    def effects(self, X: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds, with shape (n_rows, n_terms)."""
        contributions = [term.table.take(term.cells(X)) for term in self.terms]
        return np.reshape(contributions, (len(self.terms), len(X))).T

    def chances(self, X: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(X))
        return _sigmoid(log_odds)


def _compute_bin_edges(X: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Return bin edges midway between adjacent values: half quantile-based, half equal-width.

    Quantiles alone would miss the gap that separates a rare type of text from the majority.
    """
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    edges = []
    for column in X.T:
        values = np.unique(column)
        candidates = np.append(
            np.quantile(column, fractions), values[0] + np.ptp(values) * fractions
        )
        lower_idx = np.unique(values.searchsorted(candidates, "right") - 1)
        lower_idx = lower_idx[lower_idx < len(values) - 1]
        edges.append((values[lower_idx] + values[lower_idx + 1]) / 2)
    return edges


def _boost(
    terms: list[Term],
    X: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    params: BoostingParams,
) -> None:
    """Fit one tree per term in each round, updating the term tables and `log_odds` in place."""
    indices_by_term = [term.cells(X) for term in terms]
    for _ in range(n_rounds):
        for term, bin_indices in zip(terms, indices_by_term):
            histogram = _build_histogram(
                term, bin_indices, _gradients_and_hessians(labels, log_odds)
            )
            step = params.rate * _fit_tree(histogram, 2, params)
            term.table[...] += step
            log_odds += step.take(bin_indices)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log likelihood."""
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _build_histogram(
    term: Term, bin_indices: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per table bin, stacked along a new first axis."""
    sums = [np.bincount(bin_indices, weights, term.table.size) for weights in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _leaf_score(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + params.penalty)


def _fit_tree(histogram: np.ndarray, depth: int, params: BoostingParams) -> np.ndarray:
    """Fit a greedy tree of the given depth and return the Newton step of each bin's leaf."""
    total = histogram.reshape(2, -1).sum(1)
    splits = []
    for axis in range(1, histogram.ndim) if depth else ():
        marginal = (
            np.moveaxis(histogram, axis, 1).reshape(2, histogram.shape[axis], -1).sum(2)
        )
        left = marginal.cumsum(1)[:, :-1]
        scores = _leaf_score(left, params) + _leaf_score(total[:, None] - left, params)
        splits += [(scores.max(), axis, scores.argmax() + 1)] if len(scores) else []
    if not splits:
        return np.full(histogram.shape[1:], total[0] / (total[1] + params.penalty))
    _, axis, split_idx = max(splits)
    subtrees = (
        _fit_tree(child, depth - 1, params)
        for child in np.split(histogram, [split_idx], axis)
    )
    return np.concatenate(list(subtrees), axis - 1)


def _interaction_strength(histogram: np.ndarray, params: BoostingParams) -> float:
    """Score a feature pair by how well its best four-quadrant split explains the residuals."""
    top_left = histogram.cumsum(1).cumsum(2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    return sum(_leaf_score(quadrant, params) for quadrant in quadrants).max()
