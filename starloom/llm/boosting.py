"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile once. Each tree then grows level by level: the gradients of the
logistic loss are summed per node and bin, and cumulative sums over those histograms give the gain
of every candidate split at once. All trees are complete, so the children of node i are 2i + 1
and 2i + 2, and prediction traverses all trees for a batch of rows in ``depth`` vectorized steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 4096


class BoostingParams(NamedTuple):
    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 128
    least_leaf_rows: int = 5
    shrinkage: float = 1.0
    # Minimum loss reduction required to split. Limits overfitting to noisy labels.
    least_gain: float = 0.5


class GradientBoostedTrees(NamedTuple):
    """A tree ensemble. Rows go right if the feature exceeds the threshold (infinite if unsplit)."""

    features: np.ndarray  # trees x internal nodes
    thresholds: np.ndarray  # trees x internal nodes
    leaves: np.ndarray  # trees x leaves
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        margins = np.zeros(len(samples))
        for start in range(0, len(samples), _BATCH_ROWS):
            batch = samples[start : start + _BATCH_ROWS]
            node_ids = np.zeros((len(batch), num_trees), np.int64)
            for _ in range(num_internal.bit_length()):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, node_ids], axis=1
                )
                node_ids = (
                    2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
                )
            margins[start : start + len(batch)] = self.leaves[
                tree_ids, node_ids - num_internal
            ].sum(axis=1)
        return _logistic(self.bias + margins)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit a classifier to 0/1 labels. With no training samples, it always predicts 0.5."""
    num_internal = (1 << params.depth) - 1
    model = GradientBoostedTrees(
        np.zeros((params.trees, num_internal), np.int64),
        np.full((params.trees, num_internal), np.inf),
        np.zeros((params.trees, num_internal + 1)),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return model
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), model.bias)
    sample_ids = np.arange(len(samples))
    for tree in range(params.trees):
        predicted = _logistic(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node_ids = np.zeros(len(samples), np.int64)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node_ids, 1 << level, gradient, hessian, params
            )
            level_nodes = slice((1 << level) - 1, (2 << level) - 1)
            model.features[tree, level_nodes] = feature
            model.thresholds[tree, level_nodes] = edges[feature, split_bin]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], sample_ids] > split_bin[node_ids]
            )
        gradient_sum, hessian_sum = (
            np.bincount(node_ids, values, num_internal + 1)
            for values in (gradient, hessian)
        )
        model.leaves[tree] = (
            -params.learning_rate * gradient_sum / (hessian_sum + params.shrinkage)
        )
        margins += model.leaves[tree, node_ids]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between adjacent values. Unused edges are infinite.

    Most edges are at quantiles. The rest go in the widest gaps, where classes tend to separate.
    """
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    num_gap_edges = num_bins // 8
    if len(midpoints) >= num_bins:
        target_ranks = np.linspace(0, len(values), num_bins - num_gap_edges + 1)[1:-1]
        quantile_indices = np.minimum(
            np.searchsorted(np.cumsum(counts), target_ranks), len(midpoints) - 1
        )
        midpoints = midpoints[
            np.union1d(quantile_indices, np.argsort(-np.diff(distinct))[:num_gap_edges])
        ]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and highest left-child bin (the final bin if unsplit)."""
    num_bins = params.bins
    node_offsets = node_ids * params.bins
    histograms = np.array(
        [
            [
                np.bincount(flat_bins, weights, num_nodes * num_bins)
                for weights in (gradient, hessian, None)
            ]
            for flat_bins in (node_offsets + column for column in binned)
        ]
    )
    # Axes: statistic (gradient, hessian, count), node, feature, bin.
    left = (
        histograms.reshape(len(binned), 3, num_nodes, num_bins)
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def loss_reduction(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.shrinkage) / 2

    gain = loss_reduction(left) + loss_reduction(right) - loss_reduction(parent)
    gain[np.minimum(left[2], right[2]) < params.least_leaf_rows] = 0
    gain = gain.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return feature, np.where(
        gain.max(axis=1) > params.least_gain, split_bin, num_bins - 1
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
