"""A binary decision tree that is trained on a small table and applied as a Spark expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Rows with ``feature <= threshold`` go to ``low``; leaves are labels."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def grow_tree(
    values: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    depth: int,
    leaf_cost: float,
) -> Tree:
    """Fit a tree using Gini impurity and cost-complexity pruning (Breiman et al., 1984).

    A subtree is kept only if it avoids more than ``leaf_cost`` errors per added leaf. A tied leaf
    predicts ``True``.
    """

    def grow(rows: np.ndarray, depth: int) -> tuple[Tree, float]:
        n_positive = int(labels[rows].sum())
        n_errors = min(n_positive, len(rows) - n_positive)
        leaf = 2 * n_positive >= len(rows), n_errors + leaf_cost
        if not depth or n_errors <= leaf_cost:
            return leaf
        splits = [
            (*_find_best_split(column, labels[rows]), i)
            for i, column in enumerate(values[rows].T)
        ]
        impurity, threshold, column = min(splits, key=lambda split: split[0])
        if impurity == np.inf:
            return leaf
        is_low = values[rows, column] <= threshold
        (low, low_cost), (high, high_cost) = (
            grow(rows[s], depth - 1) for s in (is_low, ~is_low)
        )
        subtree = Split(features[column], threshold, low, high), low_cost + high_cost
        return subtree if subtree[1] < leaf[1] else leaf

    return grow(np.arange(len(labels)), depth)[0]


def tree_to_sql(tree: Tree, struct: str) -> str:
    """Build a SQL expression that evaluates the tree on the named struct of features."""
    if not isinstance(tree, Split):
        return str(tree)
    condition = f"{struct}.{tree.feature} <= {tree.threshold!r}D"
    return f"if({condition}, {tree_to_sql(tree.low, struct)}, {tree_to_sql(tree.high, struct)})"


def _find_best_split(column: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return ``(impurity, threshold)`` for the column's lowest-impurity split."""
    distinct_values, inverse = np.unique(column, return_inverse=True)
    if len(distinct_values) < 2:
        return np.inf, 0.0
    n_low, low_pos = (
        np.bincount(inverse, weights).cumsum()[:-1] for weights in (None, labels)
    )
    n_high = len(labels) - n_low
    high_pos = labels.sum() - low_pos
    impurity = (
        low_pos * (n_low - low_pos) / n_low + high_pos * (n_high - high_pos) / n_high
    )
    best = impurity.argmin()
    return float(impurity[best]), float(distinct_values[best : best + 2].mean())
