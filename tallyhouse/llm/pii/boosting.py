"""Gradient-boosted trees with logistic loss, trained on a bounded sample and evaluated as one SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import array_literal

LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees, one per array row, with nodes numbered in level order from 1.

    From node ``n`` a sample goes to ``2n + 1`` if its feature ``features[tree, n]`` exceeds ``limits[tree, n]``, else
    to ``2n``. Indices below ``features.shape[1]`` are internal nodes; the rest have their values in ``leaves``.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit the ensemble, taking one Newton step on the residuals per tree. Features must be small integers."""
        splits = np.array(
            [
                (i, threshold)
                for i, values in enumerate(samples.T)
                for threshold in np.unique(values)
            ]
        )
        goes_right = (samples[:, splits[:, 0]] > splits[:, 1]).astype(np.float32)
        num_leaves = 1 << depth
        margins = np.zeros(len(samples))
        split_idx = np.zeros((trees, num_leaves), int)
        leaves = np.zeros((trees, num_leaves))
        for tree in range(trees):
            predicted, node = logistic(margins), np.ones(len(samples), int)
            grad_hess = np.stack(
                [labels - predicted, predicted * (1 - predicted)]
            ).astype(np.float32)
            for parent in range(1, num_leaves):
                node_rows = np.flatnonzero(node == parent)
                right = grad_hess[:, node_rows] @ goes_right[node_rows]
                left = grad_hess[:, node_rows].sum(axis=1, keepdims=True) - right
                split_idx[tree, parent] = np.argmax(
                    sum(
                        side[0] ** 2 / (side[1] + LEAF_PENALTY)
                        for side in (left, right)
                    )
                )
                node[node_rows] = 2 * parent + goes_right[
                    node_rows, split_idx[tree, parent]
                ].astype(int)
            residual_sum, hessian_sum = (
                np.bincount(node - num_leaves, weights, num_leaves)
                for weights in grad_hess
            )
            leaves[tree] = rate * residual_sum / (hessian_sum + LEAF_PENALTY)
            margins += leaves[tree, node - num_leaves]
        return cls(splits[split_idx, 0], splits[split_idx, 1], leaves)

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return self.leaves.shape[1].bit_length() - 1

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's raw margin: the sum of its leaf values across all trees."""
        tree = np.arange(len(self.leaves))
        node = np.ones((len(samples), len(self.leaves)), int)
        for _ in range(self.depth):
            node = 2 * node + (
                np.take_along_axis(samples, self.features[tree, node], 1)
                > self.limits[tree, node]
            )
        return self.leaves[tree, node - self.leaves.shape[1]].sum(axis=1)

    def margin_of(self, sample: Column) -> Column:
        """Compute :meth:`margins` in SQL. ``sample`` is evaluated repeatedly, so pass a column or a bound value."""

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return 2 * node + (
                    sample[tree["features"][node]] > tree["limits"][node]
                ).cast("int")

            leaf_node = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.lit(1), descend
            )
            return acc + tree["leaves"][leaf_node - self.leaves.shape[1]]

        def field_to_literal(name: str, dtype: str) -> Column:
            return F.array(
                *(array_literal(row, dtype) for row in getattr(self, name).tolist())
            ).alias(name)

        trees = F.arrays_zip(
            field_to_literal("features", "int"),
            field_to_literal("limits", "int"),
            field_to_literal("leaves", "double"),
        )
        return F.aggregate(trees, F.lit(0.0), add_leaf_value)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds, using Platt's label smoothing."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        predicted = logistic(design @ coefs)
        hessian = design.T @ (
            design * (predicted * (1 - predicted))[:, None]
        ) + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - predicted))
    return float(coefs[0]), float(coefs[1])


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``precision`` on held-out samples, or 1 if none does."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()]:
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return threshold
    return 1.0
