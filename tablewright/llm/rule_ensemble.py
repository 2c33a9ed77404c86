"""A sparse rule ensemble, based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).

Boosted trees generate the candidate rules: the path to each node is a conjunction of threshold
conditions. An L1-regularised logistic regression then selects and weights a small subset of them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, and_, itemgetter

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHRINKAGE = 0.3
# Fraction of rows and features sampled per tree, so that the trees generate different rules.
SUBSAMPLE_FRACTION = 0.6
LEAF_L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2
MIN_GAIN = 0.01
# Each additional condition raises a rule's penalty by this fraction, so longer rules must fit better to be selected.
CONDITION_PENALTY = 0.4
# The solver has converged when no optimality condition is violated by more than this fraction of the penalty.
LASSO_TOLERANCE = 0.01
MAX_LASSO_ROUNDS = 10_000
SWEEPS_PER_ROUND = 30


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on a Spark column or a NumPy array of feature values."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, get_feature: Callable[[str], Column] = F.col) -> Column:
        """Return the probability of label 1 as one column expression, which Spark compiles with its stage."""
        terms = [
            F.when(_evaluate_rule(rule, get_feature), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 1.0,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels, minimising total log-loss plus ``penalty`` times the L1 norm of the weights.

    Unless both classes are present, the model has no rules and predicts the smoothed positive rate.
    """
    prior_logit = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    candidates = set(
        _generate_candidate_rules(features, labels, prior_logit, n_trees, depth, seed)
    )
    rules = sorted(candidates, key=lambda rule: (len(rule), rule))
    if not rules or labels.min() == labels.max():
        return RuleEnsemble(prior_logit, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {
        np.packbits(_evaluate_rule(rule, features.get)).tobytes(): rule
        for rule in reversed(rules)
    }
    rules = list(rules_by_mask.values())
    matches = np.array([_evaluate_rule(rule, features.get) for rule in rules])
    lengths = np.array([*map(len, rules)])
    intercept, weights = lasso_logistic(
        matches, labels, penalty * (1 + CONDITION_PENALTY * (lengths - 1))
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float | np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit an L1-regularised logistic regression and return its intercept and weights.

    Each row of ``features`` is one 0/1 feature, and ``penalty`` is a scalar or one value per feature.
    Each iteration adds the feature that most violates the optimality conditions to the active set, and
    takes one proximal Newton step on that set.
    """
    design = np.vstack([np.ones(len(labels), dtype=bool), features])
    packed = np.packbits(np.vstack([design, labels == 1]), axis=0).T
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design, labels = (
        design[:, unique_indices].astype(np.float64),
        labels[unique_indices],
    )
    weights = np.zeros(len(design))
    penalties = np.append(0.0, np.full(len(features), penalty))

    def objective(candidate: np.ndarray) -> float:
        logits = candidate[candidate != 0] @ design[candidate != 0]
        return counts @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(candidate)

    for _ in range(MAX_LASSO_ROUNDS):
        probs = _sigmoid(weights[weights != 0] @ design[weights != 0])
        grad = design @ (counts * (probs - labels))
        violations = np.where(
            weights == 0,
            np.abs(grad) - penalties,
            np.abs(grad + penalties * np.sign(weights)),
        )
        if violations.max() <= LASSO_TOLERANCE * np.min(penalty):
            return float(weights[0]), weights[1:]
        active = np.union1d(
            np.flatnonzero(weights),
            [0, np.where(weights == 0, violations, -np.inf).argmax()],
        )
        hessian = (
            design[active]
            * (counts * np.maximum(probs * (1 - probs), 1e-9))
            @ design[active].T
        )
        step = np.zeros(len(design))
        step[active] = _newton_step(
            hessian, grad[active], weights[active], penalties[active]
        )
        current_loss = objective(weights)
        while objective(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    raise RuntimeError(
        f"the rule weights did not converge in {MAX_LASSO_ROUNDS} rounds"
    )


def _newton_step(
    hessian: np.ndarray,
    grad: np.ndarray,
    init_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Compute a proximal Newton step by coordinate descent on the penalised quadratic approximation."""
    weights = init_weights.copy()
    for _ in range(SWEEPS_PER_ROUND):
        for index, row in enumerate(hessian):
            linear_term = weights[index] * row[index] - grad[index]
            new_weight = (
                math.copysign(
                    max(abs(linear_term) - penalties[index], 0.0), linear_term
                )
                / row[index]
            )
            grad = grad + row * (new_weight - weights[index])
            weights[index] = new_weight
    return weights - init_weights


def _evaluate_rule(rule: Rule, get_feature: Callable) -> Column | np.ndarray:
    return reduce(
        and_, (condition.holds(get_feature(condition.feature)) for condition in rule)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior_logit: float,
    n_trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit trees by Newton boosting on the log-loss, and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(labels), prior_logit)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        sample_mask = rng.random(len(labels)) < SUBSAMPLE_FRACTION
        residuals, hessians = labels - probs, probs * (1 - probs)
        names = rng.permutation(list(features))[
            : math.ceil(SUBSAMPLE_FRACTION * len(features))
        ].tolist()
        nodes = [((), np.ones(len(labels), dtype=bool))]
        while nodes:
            path, node_mask = nodes.pop()
            row_mask = node_mask & sample_mask
            ordered = [
                (name, sort_orders[name][row_mask[sort_orders[name]]])
                for name in names
                if len(path) < depth
            ]
            splits = [
                (
                    *_find_best_split(
                        features[name][idx], residuals[idx], hessians[idx]
                    ),
                    name,
                )
                for name, idx in ordered
            ]
            gain, threshold, name = max(
                splits, key=itemgetter(0), default=(0.0, 0.0, "")
            )
            if gain < MIN_GAIN:
                logits[node_mask] += (
                    SHRINKAGE
                    * residuals[row_mask].sum()
                    / (hessians[row_mask].sum() + LEAF_L2_PENALTY)
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                redundant = [
                    prev
                    for prev in path
                    if (prev.feature, prev.above) == (name, condition.above)
                ]
                rule = tuple(sorted({*path, condition} - {*redundant}))
                nodes.append((rule, node_mask & condition.holds(features[name])))
                yield rule


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of the best split. Rows must be sorted by value."""
    candidates = np.flatnonzero(values[1:] > values[:-1])
    candidates = candidates[
        (candidates >= MIN_LEAF_ROWS - 1) & (candidates < len(values) - MIN_LEAF_ROWS)
    ]
    if not len(candidates):
        return 0.0, 0.0
    grad, hess = residuals.sum(), hessians.sum()
    left_grad = np.cumsum(residuals)[candidates]
    left_hess = np.cumsum(hessians)[candidates]
    gains = left_grad**2 / (left_hess + LEAF_L2_PENALTY) + (grad - left_grad) ** 2 / (
        hess - left_hess + LEAF_L2_PENALTY
    )
    split_index = candidates[gains.argmax()]
    return (
        gains.max() - grad**2 / (hess + LEAF_L2_PENALTY),
        float(values[split_index] + values[split_index + 1]) / 2,
    )
