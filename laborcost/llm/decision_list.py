"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# Stop training after this many consecutive rules, each grown on a new split, fail on the holdout set.
_PATIENCE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions with its predicted label, support (examples covered) and precision."""

    conditions: tuple[Condition, ...]
    verdict: bool
    support: int
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts the label of the first matching rule, or the default if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a single CASE expression."""
        return self._first(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as text, or null where the default applies."""
        return self._first(
            features, [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _first(
        self, features: Mapping[str, Column], values: Sequence, default: Column
    ) -> Column:
        case_expr = F
        for rule, value in zip(self.rules, values):
            case_expr = case_expr.when(_matches_all(rule.conditions, features), value)
        return case_expr.otherwise(default) if self.rules else default

    def __str__(self) -> str:
        lines = [
            f"if {rule}: {rule.verdict} ({rule.precision:.0%} of {rule.support})"
            for rule in self.rules
        ]
        return "\n".join([*lines, f"otherwise: {self.default}"])


def fit_decision_list(
    features: Features,
    labels: np.ndarray,
    *,
    max_conditions: int = 4,
    min_share: float = 0.002,
    seed: int = 0,
) -> DecisionList:
    """Learn rules for the minority class. The default is the majority class, or True in a tie.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining holdout set. It is accepted
    if its holdout precision exceeds 50% and it covers at least three examples and at least `min_share` of the total.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target = labels != default
    uncovered = np.ones(len(labels), bool)
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while failures < _PATIENCE and (is_target & uncovered).any():
        holdout = np.zeros(len(labels), bool)
        for class_mask in (is_target, ~is_target):
            holdout[rng.permutation(np.flatnonzero(class_mask & uncovered))[1::3]] = (
                True
            )
        unpruned = _grow_rule(features, is_target, uncovered & ~holdout, max_conditions)
        conditions = _prune_rule(unpruned, features, is_target, holdout)
        covered = (
            uncovered & _matches_all(conditions, features)
            if conditions
            else np.zeros(len(labels), bool)
        )
        if (
            covered.sum() >= max(3, min_share * len(labels))
            and is_target[covered].mean() > 0.5
        ):
            rules.append(
                Rule(
                    conditions,
                    not default,
                    int(covered.sum()),
                    float(is_target[covered].mean()),
                )
            )
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(tuple(rules), default)


def _matches_all(conditions: Sequence[Condition], features):
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _grow_rule(
    features: Features, is_target: np.ndarray, covered: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until the rule covers only the target class."""
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions
        and 0 < is_target[covered].sum() < covered.sum()
    ):
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[covered], is_target[covered])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best split in each direction as (gain, margin, condition). The margin breaks ties."""
    distinct, inverse = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    cum_targets = np.cumsum(np.bincount(inverse, is_target))[:-1]
    cum_rows = np.cumsum(np.bincount(inverse))[:-1]
    splits = []
    for above, true_positives, support in (
        (False, cum_targets, cum_rows),
        (True, is_target.sum() - cum_targets, len(values) - cum_rows),
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / support / is_target.mean()
        )
        best = int(np.argmax(gains))
        low, high = distinct[best : best + 2]
        splits.append(
            (
                float(gains[best]),
                float((high - low) / values.std()),
                Condition(name, above, float((low + high) / 2)),
            )
        )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    is_target: np.ndarray,
    holdout: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the prefix of `conditions` with the best holdout score, or an empty tuple if none scores above zero."""
    best_conditions, best_score = (), 0.0
    for length in range(1, len(conditions) + 1):
        is_correct = is_target[holdout & _matches_all(conditions[:length], features)]
        score = (2 * is_correct.sum() - len(is_correct)) / (len(is_correct) + 2)
        if score > best_score:
            best_conditions = conditions[:length]
            best_score = score
    return best_conditions
