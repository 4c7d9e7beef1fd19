"""Convert trained Spark ML decision trees so that a task or a column expression can apply them to array elements."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal tree node. A leaf is stored as its prediction."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def tree_of(model) -> Tree:
    """Extract the tree from a Spark ML decision tree model with continuous features."""

    def parse(nodes: Iterator[re.Match]) -> Tree:
        feature, threshold, prediction = next(nodes).groups()
        return (
            float(prediction)
            if prediction
            else Split(int(feature), float(threshold), parse(nodes), parse(nodes))
        )

    return parse(_NODE_PATTERN.finditer(model.toDebugString))


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the tree's prediction for each row of a feature matrix."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, predict(tree.low, features), predict(tree.high, features))


def as_sql(tree: Tree, features_col: str) -> str:
    """Compile the tree to nested SQL IF expressions over the array named ``features_col``."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = as_sql(tree.low, features_col)
    high = as_sql(tree.high, features_col)
    return f"IF({features_col}[{tree.feature}] <= {tree.threshold!r}D, {low}, {high})"
