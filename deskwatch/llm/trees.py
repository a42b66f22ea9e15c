"""Regression trees that are fitted on a bounded sample and evaluated as Spark expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float

    def opposite(self) -> "Condition":
        return Condition(self.feature, not self.above, self.threshold)

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.threshold) == self.above

    def sql(self, columns: Sequence[str]) -> str:
        return (
            f"{columns[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"
        )


@dataclass(frozen=True)
class Tree:
    """A leaf with a value, or a split condition with subtrees for rows that pass and fail it."""

    value: float
    test: Condition | None = None
    passed: "Tree | None" = None
    failed: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.test is None:
            return np.full(len(features), self.value)
        branch_predictions = self.passed.predict(features), self.failed.predict(
            features
        )
        return np.where(self.test.holds(features), *branch_predictions)

    def sql(self, columns: Sequence[str]) -> str:
        if self.test is None:
            return f"{self.value!r}D"
        return f"IF({self.test.sql(columns)}, {self.passed.sql(columns)}, {self.failed.sql(columns)})"

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path to each non-root node as a tuple of conditions."""
        if self.test is not None:
            for condition, branch in (self.test, self.passed), (
                self.test.opposite(),
                self.failed,
            ):
                yield (condition,)
                yield from ((condition, *subpath) for subpath in branch.paths())


@dataclass(frozen=True)
class TreeParams:
    """Maximum depth, minimum rows per leaf, and number of features randomly sampled per split."""

    depth: int
    min_leaf_rows: int
    features_per_split: int


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, weights: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces weighted squared error."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    cum_weights = np.cumsum(weights[order])
    splits = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
    splits = splits[
        (splits + 1 >= min_leaf_rows) & (len(values) - splits > min_leaf_rows)
    ]
    if not len(splits):
        return 0.0, 0.0
    left_sums = np.cumsum((residuals * weights)[order])[splits]
    gains = left_sums**2 / (
        cum_weights[splits] * (cum_weights[-1] - cum_weights[splits])
    )
    best_split = splits[gains.argmax()]
    return (
        float(gains.max()),
        float(sorted_values[best_split] + sorted_values[best_split + 1]) / 2,
    )


def fit_tree(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
) -> Tree:
    """Fit a tree by weighted least squares, equivalent to the Gini criterion for 0/1 targets."""

    def build_subtree(rows: np.ndarray, depth: int) -> Tree:
        mean = float(np.average(targets[rows], weights=weights[rows]))
        if depth == 0 or np.ptp(targets[rows]) == 0:
            return Tree(mean)
        residuals = targets[rows] - mean
        (gain, threshold), feature = max(
            (
                _find_best_split(
                    features[rows, i], residuals, weights[rows], params.min_leaf_rows
                ),
                i,
            )
            for i in rng.permutation(features.shape[1])[: params.features_per_split]
        )
        if gain <= 0:
            return Tree(mean)
        condition = Condition(int(feature), True, threshold)
        mask = condition.holds(features)[rows]
        return Tree(
            mean,
            condition,
            build_subtree(rows[mask], depth - 1),
            build_subtree(rows[~mask], depth - 1),
        )

    return build_subtree(np.arange(len(targets)), params.depth)
