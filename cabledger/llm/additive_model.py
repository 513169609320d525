"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Features are binned. The log odds are an intercept plus one lookup table entry per feature and one
per selected feature pair. Cyclic boosting adds a shallow tree to each term's table in turn, so
scoring needs no trees and every table can be inspected and plotted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from cabledger.llm.training import prior_logit, sigmoid

# Added to each leaf's Hessian sum to shrink the update for leaves with little data.
L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size, boosting cycles and learning rate."""

    bins: int = 64
    cycles: int = 100
    pairs: int = 6
    pair_bins: int = 16
    pair_cycles: int = 40
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table with an axis for each of its one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
        """Create a term with a zero-filled table over the features' bins."""
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(
        self, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
    ) -> np.ndarray:
        """Return the per-cell residual and Hessian sums, stacked on the first axis."""
        probs = sigmoid(logits)
        grad_stats = labels - probs, probs * (1 - probs)
        sums = [np.bincount(cells, stat, self.table.size) for stat in grad_stats]
        return np.reshape(sums, (2, *self.table.shape))


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARIZATION)


def _split_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_univariate_tree(histogram: np.ndarray, leaves: int) -> np.ndarray:
    """Grow a single-feature tree by greedy splitting and return its value for each bin."""
    cumsum = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = [0, histogram.shape[1]]
    for _ in range(min(leaves, histogram.shape[1]) - 1):
        gains = np.full(cumsum.shape[1], -np.inf)
        for start, end in pairwise(splits):
            total = cumsum[:, [end]] - cumsum[:, [start]]
            left = cumsum[:, start + 1 : end] - cumsum[:, [start]]
            gains[start + 1 : end] = (
                _split_gain(left) + _split_gain(total - left) - _split_gain(total)
            )
        splits = sorted([*splits, int(gains.argmax())])
    return np.repeat(_newton_step(np.diff(cumsum[:, splits])), np.diff(splits))


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree with one split per feature."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    gains = sum(map(_split_gain, quadrants))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_newton_step(quadrant[:, row, column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return gains.max(), leaf_values[2 * (rows > row) + (columns > column)]


def _compute_bin_edges(rows: np.ndarray, num_bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges near its quantiles, midway between adjacent values."""
    edges = []
    for column in rows.T:
        values = np.unique(column)
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        indices = np.unique(np.searchsorted(values, quantiles))
        indices = indices[indices < len(values) - 1]
        edges.append((values[indices] + values[indices + 1]) / 2)
    return edges


@dataclass
class AdditiveModel:
    """A binary classifier made up of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of features."""
        contributions = (term.table.take(term.cells(rows)) for term in self.terms)
        return sum(contributions, np.full(len(rows), self.intercept))

    def _boost(
        self,
        terms: list[Term],
        rows: np.ndarray,
        labels: np.ndarray,
        cycles: int,
        lr: float,
    ) -> None:
        logits = self.logits(rows)
        term_cells = [(term, term.cells(rows)) for term in terms]
        for term, cells in term_cells * cycles:
            histogram = term.histogram(cells, labels, logits)
            is_pair = len(term.features) == 2
            tree = (
                _fit_interaction_tree(histogram)[1]
                if is_pair
                else _fit_univariate_tree(histogram, leaves=3)
            )
            term.table[...] += lr * tree
            logits += lr * tree.take(cells)
        self.terms += terms

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        Return an intercept-only model unless both classes are present.
        """
        model = cls(prior_logit(labels), [])
        if len(np.unique(labels)) < 2:
            return model
        features = range(rows.shape[1])
        main_edges = _compute_bin_edges(rows, config.bins)
        pair_edges = _compute_bin_edges(rows, config.pair_bins)
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        model._boost(main_effects, rows, labels, config.cycles, config.learning_rate)
        logits = model.logits(rows)

        def score_interaction(pair: Term) -> float:
            return _fit_interaction_tree(
                pair.histogram(pair.cells(rows), labels, logits)
            )[0]

        pairs = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
        top_pairs = sorted(pairs, key=score_interaction, reverse=True)[: config.pairs]
        model._boost(top_pairs, rows, labels, config.pair_cycles, config.learning_rate)
        return model
