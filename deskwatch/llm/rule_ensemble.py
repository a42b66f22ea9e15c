"""Sparse logistic regression over rules, based on Friedman and Popescu's rule ensembles (2008)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.llm.numerics import sigmoid
from deskwatch.llm.trees import Condition, TreeParams, fit_tree

RuleConditions = tuple[Condition, ...]

_NUM_TREES = 40
_TREE_PARAMS = TreeParams(depth=3, min_leaf_rows=3, features_per_split=6)
_LEARNING_RATE = 0.1
_NEWTON_STEPS = 12
_COORDINATE_DESCENT_SWEEPS = 25


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are an intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[RuleConditions, float]

    def rules(self, feature_names: Sequence[str]) -> dict[str, float]:
        """Map each rule, as a SQL predicate over the named features, to its weight."""
        return {
            " AND ".join(condition.sql(feature_names) for condition in rule): weight
            for rule, weight in self.weights.items()
        }

    def probability(self, feature_names: Sequence[str]) -> Column:
        """Return the predicted probability as a single column expression."""
        terms = [
            f"IF({rule}, {weight!r}D, 0D)"
            for rule, weight in self.rules(feature_names).items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def _generate_candidate_rules(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> dict[RuleConditions, np.ndarray]:
    """Extract rules from boosted tree paths, each with a mask of the rows it covers.

    If several rules split the rows identically, only the shortest is kept.
    """
    residuals = labels - np.average(labels, weights=weights)
    paths = set()
    for _ in range(_NUM_TREES):
        indices = rng.permutation(len(labels))[: (len(labels) + 1) // 2]
        tree = fit_tree(
            features[indices], residuals[indices], weights[indices], _TREE_PARAMS, rng
        )
        residuals = residuals - _LEARNING_RATE * tree.predict(features)
        paths.update(tuple(sorted(path)) for path in tree.paths())
    rules_by_split = {}
    for rule in sorted(paths, key=lambda path: (len(path), path)):
        covered = np.all([condition.holds(features) for condition in rule], axis=0)
        rules_by_split.setdefault(
            np.packbits(covered ^ covered[0]).tobytes(), (rule, covered)
        )
    return dict(rules_by_split.values())


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients minimising mean log loss plus ``penalties @ |coef|``.

    Each Newton step solves a quadratic approximation by coordinate descent with soft thresholding.
    """
    norm_weights = weights / weights.sum()
    intercept = 0.0
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(intercept + design @ coefficients)
        residuals = norm_weights * (labels - probabilities)
        curvature = norm_weights * np.maximum(probabilities * (1 - probabilities), 1e-4)
        means = curvature @ design / curvature.sum()
        scaled = (design - means) * np.sqrt(curvature)[:, None]
        hessian = scaled.T @ scaled
        neg_gradient = residuals @ design - residuals.sum() * means
        prev_coefficients = coefficients.copy()
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for index in np.flatnonzero(
                (coefficients != 0) | (np.abs(neg_gradient) > penalties)
            ):
                rho = neg_gradient[index] + hessian[index, index] * coefficients[index]
                updated = (
                    np.sign(rho)
                    * max(abs(rho) - penalties[index], 0)
                    / hessian[index, index]
                )
                neg_gradient -= hessian[index] * (updated - coefficients[index])
                coefficients[index] = updated
        intercept += residuals.sum() / curvature.sum() - means @ (
            coefficients - prev_coefficients
        )
    return float(intercept), coefficients


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    seed: int,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels.

    A larger ``penalty`` selects fewer rules. Longer rules are penalised slightly more.
    """
    if not len(labels):
        return RuleEnsemble(0.0, {})
    rules = _generate_candidate_rules(
        features, labels, weights, np.random.default_rng(seed)
    )
    design = (
        np.array(list(rules.values()), dtype=bool).reshape(len(rules), len(labels)).T
    )
    penalties = penalty * np.array([0.75 + len(rule) / 4 for rule in rules])
    intercept, coefficients = fit_lasso_logistic(design, labels, weights, penalties)
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, coefficients) if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)
