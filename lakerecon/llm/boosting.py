"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample of feature rows.

The model consists of a few small arrays, so a task can read and score texts in a single pass.
Training is deterministic.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BOOSTING_ROUNDS = 40
_LEARNING_RATE = 0.25
_NUM_BINS = 48
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 2.0
_NUM_FOLDS = 3


class TreeEnsemble(NamedTuple):
    """Full binary trees, stored one per array row with internal nodes in breadth-first order."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's uncalibrated log odds, the sum of its leaf values over all trees."""
        num_trees, num_internal_nodes = self.cuts.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = (
                2 * node_ids + 1 + (feature_values > self.cuts[tree_ids, node_ids])
            )
        return self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)


class Classifier(NamedTuple):
    """A tree ensemble and the isotonic curve that maps its margins to observed positive rates."""

    trees: TreeEnsemble
    knots: np.ndarray
    shares: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each sample."""
        return np.interp(self.trees.margins(samples), self.knots, self.shares)


def to_feature_matrix(column: pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Convert a collected column of equal-length arrays to a matrix with one row per array."""
    return column.combine_chunks().flatten().to_numpy().reshape(-1, num_features)


def fit_classifier(
    samples: np.ndarray, labels: np.ndarray, depth: int = 3
) -> tuple[Classifier, np.ndarray]:
    """Fit a classifier and return it with each sample's out-of-fold probability.

    Trains one ensemble per held-out fold. The classifier averages the ensembles and is calibrated
    on the out-of-fold margins. If all labels are identical it always predicts that label, and if
    the training set is empty it predicts 0.
    """
    fold_ids = np.empty(len(labels), np.int64)
    fold_ids[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _NUM_FOLDS
    oof_margins = np.zeros(len(labels))
    ensembles = []
    for holdout_mask in (fold_ids == fold for fold in range(_NUM_FOLDS)):
        ensembles.append(
            _fit_boosted_trees(samples[~holdout_mask], labels[~holdout_mask], depth)
        )
        oof_margins[holdout_mask] = ensembles[-1].margins(samples[holdout_mask])
    features, thresholds, leaf_values = map(np.concatenate, zip(*ensembles))
    knots, positive_rates = fit_isotonic(oof_margins, labels)
    classifier = Classifier(
        TreeEnsemble(features, thresholds, leaf_values / _NUM_FOLDS),
        knots,
        positive_rates,
    )
    return classifier, np.interp(oof_margins, knots, positive_rates)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators. Return the knots and fitted values."""
    if not len(margins):
        return np.zeros(1), np.zeros(1)
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    blocks: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        low = high
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            low, _, prev_positives, prev_count = blocks.pop()
            positives = positives + prev_positives
            count = count + prev_count
        blocks.append((low, high, positives, count))
    block_stats = np.array(blocks)
    return block_stats[:, :2].ravel(), np.repeat(
        block_stats[:, 2] / block_stats[:, 3], 2
    )


def _fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, depth: int
) -> TreeEnsemble:
    """Fit trees on binned features using Newton boosting with logistic loss."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    sample_indices = np.arange(len(labels))
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(_BOOSTING_ROUNDS):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.zeros(len(labels), np.int64)
        features, thresholds = [], []
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                bins, node_ids, 2**level, residuals, hessians
            )
            node_ids = 2 * node_ids + (
                bins[split_features[node_ids], sample_indices] > split_bins[node_ids]
            )
            features.extend(split_features)
            thresholds.extend(bin_edges[split_features, split_bins])
        residual_sums, hessian_sums = (
            np.bincount(node_ids, weights, 2**depth)
            for weights in (residuals, hessians)
        )
        leaf_values = (
            _LEARNING_RATE * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += leaf_values[node_ids]
        trees.append((features, thresholds, leaf_values))
    return TreeEnsemble(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``_NUM_BINS`` upper bin edges at the midpoints between distinct values.

    The last edge is infinite and represents no split.
    """
    unique_values = np.unique(column)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = bins + node_ids * _NUM_BINS

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    residual_sums = compute_left_sums(residuals)
    hessian_sums = compute_left_sums(hessians)
    gain = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
    gain += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_REGULARIZATION
    )
    gain[..., -1] += _MIN_GAIN
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
