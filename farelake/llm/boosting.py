"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied inside tasks.

The trees are oblivious: all nodes at a level share the same split. Evaluating a tree takes a few vectorized
comparisons and one table lookup, so a task scores millions of rows per second entirely in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS, _QUANTILE_SAMPLE = 24, 20_000
_SHRINKAGE = 3.0
_MAX_STEP = 4.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each with a feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        *,
        num_trees: int = 120,
        depth: int = 6,
        learning_rate: float = 0.25,
        rows_per_tree: int = 5_000,
    ) -> BoostedTrees:
        """Minimise the logistic loss with Newton steps; ``feature_matrix`` has one row per feature.

        Each tree's splits are chosen on about ``rows_per_tree`` examples, sampled in proportion to
        their absolute residual. Leaf values are then computed from all examples.
        """
        quantile_sample = feature_matrix[:, :: len(labels) // _QUANTILE_SAMPLE + 1]
        quantiles = np.quantile(
            quantile_sample, np.linspace(0, 1, _BINS)[:-1], axis=1, method="lower"
        ).T
        bins = np.array(list(map(np.searchsorted, quantiles, feature_matrix)), np.uint8)
        rng = np.random.default_rng(0)
        log_odds = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            sampling_probs = np.minimum(
                np.abs(residuals) * rows_per_tree / np.abs(residuals).sum(), 1
            )
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            weights = 1 / sampling_probs[sample_idx]
            features, split_bins = _find_best_splits(
                bins[:, sample_idx],
                residuals[sample_idx] * weights,
                hessians[sample_idx] * weights,
                depth,
            )

            leaf_idx = _leaf_indices(bins, features, split_bins)
            steps = np.bincount(leaf_idx, residuals, 2**depth) / (
                np.bincount(leaf_idx, hessians, 2**depth) + _SHRINKAGE
            )
            leaf_values = learning_rate * np.clip(steps, -_MAX_STEP, _MAX_STEP)
            log_odds += leaf_values[leaf_idx]
            fitted_trees.append(
                (features, quantiles[features, split_bins], leaf_values)
            )
        return cls(*map(np.array, zip(*fitted_trees, strict=True)))

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds of label 1 for each example."""
        scores = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            scores += leaf_values[_leaf_indices(feature_matrix, features, thresholds)]
        return scores


def _leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds, strict=True):
        leaf_idx += leaf_idx + (feature_matrix[feature] > threshold)
    return leaf_idx


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[int], list[int]]:
    """Greedily choose the feature and bin with the highest total split gain at each level."""
    num_features = len(bins)
    flat_bins = bins + _BINS * np.arange(num_features)[:, None]
    leaf_idx = np.zeros(bins.shape[1], np.int64)
    tiled_stats = np.tile(residuals, num_features), np.tile(hessians, num_features)
    features, split_bins = [], []
    for level in range(depth):
        keys = (flat_bins + leaf_idx * num_features * _BINS).ravel()
        histograms = np.array(
            [
                np.bincount(keys, stat, 2**level * num_features * _BINS)
                for stat in tiled_stats
            ]
        )
        left = histograms.reshape(2, -1, num_features, _BINS).cumsum(axis=3)
        gains = sum(
            residual_sum**2 / (hessian_sum + _SHRINKAGE)
            for residual_sum, hessian_sum in (left, left[..., -1:] - left)
        )
        feature, split_bin = divmod(int(gains.sum(axis=0)[:, :-1].argmax()), _BINS - 1)
        leaf_idx += leaf_idx + (bins[feature] > split_bin)
        features.append(feature)
        split_bins.append(split_bin)
    return features, split_bins
