"""Decision lists: ordered rules of threshold conditions, learned by sequential covering.

Each rule is grown on two thirds of the examples by information gain, and pruned on the other third
(Fürnkranz and Widmer, 1994; Cohen, 1995). The examples that it covers are then removed, and the
next rule is learned from the rest.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]

_MAX_FAILED_RULES = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. The first matching rule flags the row; unmatched rows are not flagged."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the positive examples. The list is empty if either class is absent.

    Args:
        features: one numeric array per feature.
        labels: a boolean label per example, true if it should be flagged.
        min_precision: the minimum precision of a rule, both on all remaining examples and on its
            pruning set.
        min_support: the minimum number of positive examples that a rule must cover.
        seed: the random seed for the grow/prune split.
    """
    rng = np.random.default_rng(seed)
    uncovered = np.ones(len(labels), bool)
    rules: list[Rule] = []
    failures = 0
    while failures < _MAX_FAILED_RULES and labels[uncovered].sum() >= min_support:
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[
                rng.permutation(np.flatnonzero(uncovered & class_mask))[1::3]
            ] = True
        grown_rule = _grow_rule(features, labels, uncovered & ~prune_mask)
        if not grown_rule.conditions:
            break
        rule = _prune_rule(grown_rule, features, labels, prune_mask)
        covered = uncovered & rule.holds(features)
        precision = min(
            _precision(labels[covered]), _precision(labels[covered & prune_mask])
        )
        if precision >= min_precision and labels[covered].sum() >= min_support:
            rules.append(rule)
            uncovered &= ~covered
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _precision(labels: np.ndarray) -> float:
    return labels.sum() / max(1, len(labels))


def _grow_rule(features: Examples, labels: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the highest-gain condition until only positives are covered or no gain is possible."""
    conditions: list[Condition] = []
    while 0 < _precision(labels[covered]) < 1:
        splits = [
            _find_best_threshold(feature, above, values[covered], labels[covered])
            for feature, values in features.items()
            if np.ptp(values[covered])
            for above in (True, False)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return Rule(tuple(conditions))


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best split's information gain, its margin (the tiebreaker) and its condition."""
    order = np.argsort(-values if above else values)
    values = values[order]
    split_indices = np.flatnonzero(np.diff(values))
    positives = np.cumsum(labels[order])[split_indices]
    gains = positives * np.log2(
        np.maximum(positives, 1) / (split_indices + 1) / labels.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / values.std()
    return (
        gains.max(),
        margin,
        Condition(feature, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    rule: Rule, features: Examples, labels: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes precision on the pruning set."""
    prefixes = [Rule(rule.conditions[: i + 1]) for i in range(len(rule.conditions))]
    return max(
        prefixes,
        key=lambda prefix: _precision(labels[prune_mask & prefix.holds(features)]),
    )
