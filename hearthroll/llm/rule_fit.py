"""A sparse rule ensemble (Friedman and Popescu, 2008): tree paths as rules, weighted by a logistic lasso."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.15
_ROWS_PER_TREE = 4_000
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 12
_SWEEPS = 60
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` if ``above``, else the opposite."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Works alike on arrays by name and on a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """The model as a plain expression over a struct of statistics."""
        terms = (
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def fit_rules(
    values: np.ndarray,
    labels: np.ndarray,
    names: Sequence[str],
    *,
    trees: int,
    depth: int,
    sparsity: float,
) -> RuleEnsemble:
    """Fit an ensemble to rows of statistics and labels of 0 or 1. Without both labels it has no rules.

    The lasso's penalty is ``sparsity`` over the root of the number of rows, which is how the gain of a
    rule that fits only noise shrinks.
    """
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    statistics = dict(zip(names, np.ascontiguousarray(values.T)))
    shortest: dict[bytes, Rule] = {}
    if 0 < labels.sum() < len(labels):
        for rule in sorted(
            _boosted_paths(statistics, labels, prior, trees, depth), key=len
        ):
            fired = _evaluate_rule(rule, statistics)
            # A rule tells the same as any other with the same rows, or with exactly the others.
            shortest.setdefault(np.packbits(fired ^ fired[0]).tobytes(), rule)
    if not shortest:
        return RuleEnsemble(prior, {})
    rules = list(shortest.values())
    fired = np.array([_evaluate_rule(rule, statistics) for rule in rules], np.float32).T
    intercept, weights = _fit_logistic_lasso(
        fired, labels, prior, sparsity / math.sqrt(len(labels))
    )
    strongest = sorted(
        np.flatnonzero(weights), key=lambda number: -abs(weights[number])
    )
    return RuleEnsemble(
        intercept, {rules[number]: float(weights[number]) for number in strongest}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _boosted_paths(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
) -> Iterator[Rule]:
    """The path to every node of boosted trees. Their depths and rows vary, so that the rules do."""
    random = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for tree in range(trees):
        likely = _sigmoid(log_odds)
        residuals = labels - likely
        curvature = likely * (1 - likely)
        nodes = [
            (
                (),
                random.permutation(len(labels))[
                    : min(math.ceil(0.7 * len(labels)), _ROWS_PER_TREE)
                ],
            )
        ]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _find_best_split(statistics, residuals, rows)
                if len(path) <= tree % depth
                else None
            )
            if split:
                sides = [
                    Condition(split[0], above, split[1]) for above in (False, True)
                ]
                nodes += [
                    ((*path, side), rows[side.holds(statistics)[rows]])
                    for side in sides
                ]
            elif path:
                step = residuals[rows].sum() / (curvature[rows].sum() + 1)
                log_odds[_evaluate_rule(path, statistics)] += _LEARNING_RATE * step
            if path:
                # A later condition on the same side of a statistic is the tighter one.
                yield tuple(
                    {
                        (condition.statistic, condition.above): condition
                        for condition in path
                    }.values()
                )


def _find_best_split(
    statistics: dict[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    """The statistic and threshold that explain most of the residuals of ``rows``, if any explains some."""
    best, split = 1e-12, None
    centred = residuals[rows] - residuals[rows].mean()
    left = np.arange(1, len(rows))
    for name, column in statistics.items():
        order = np.argsort(column[rows])
        values = column[rows][order]
        allowed = (values[:-1] < values[1:]) & (
            np.minimum(left, len(rows) - left) >= _MIN_LEAF_ROWS
        )
        gains = (
            allowed * np.cumsum(centred[order])[:-1] ** 2 / (left * (len(rows) - left))
        )
        if gains.max(initial=0) > best:
            at = gains.argmax()
            best = gains[at]
            split = (name, float(values[at] + values[at + 1]) / 2)
    return split


def _fit_logistic_lasso(
    fired: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> tuple[float, np.ndarray]:
    """The intercept and weights, by Newton steps whose penalised least squares go by coordinate descent."""
    means = fired.mean(axis=0)
    design = np.column_stack([np.ones(len(labels), np.float32), fired - means])
    penalties = np.array([0.0, *[penalty] * len(means)])

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return design @ weights.astype(np.float32)

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * log_odds(weights)
        ).mean() + penalties @ np.abs(weights)

    weights = np.array([prior, *[0.0] * len(means)])
    for _ in range(_NEWTON_STEPS):
        likely = _sigmoid(log_odds(weights))
        scaled = design * np.sqrt(np.maximum(likely * (1 - likely), 1e-3))[:, None]
        slope = (likely - labels).astype(np.float32) @ design / len(labels)
        step = (
            _coordinate_descent(
                weights, slope.astype(float), scaled.T @ scaled / len(labels), penalties
            )
            - weights
        )
        while loss(weights + step) > loss(weights) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights = weights + step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _coordinate_descent(
    start: np.ndarray, slope: np.ndarray, hessian: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic plus absolute penalties, sweeping the weights that are off zero or want to be."""
    weights = start.copy()
    for _ in range(_SWEEPS):
        before = weights.copy()
        for at in np.flatnonzero((weights != 0) | (np.abs(slope) > penalties)):
            pull = weights[at] * hessian[at, at] - slope[at]
            weight = (
                math.copysign(max(abs(pull) - penalties[at], 0), pull) / hessian[at, at]
            )
            slope += (weight - weights[at]) * hessian[at]
            weights[at] = weight
        if np.abs(weights - before).max() <= _TOLERANCE:
            break
    return weights
