"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning.

This follows IREP (Fürnkranz and Widmer, ICML 1994) with the growing and pruning criteria of RIPPER (Cohen, ICML 1995).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Condition(NamedTuple):
    """A comparison of a feature with a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on features given as arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        """Evaluate whether all conditions hold for features given as arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, case_expr
    )


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that cover the positive examples. The examples must be shuffled, with boolean `labels`.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the other third.
    Learning stops at the first rule that covers fewer than `min_support` positives, or whose precision on the pruning
    set is below `min_precision`.
    """
    rules = []
    while labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        prune_mask = rank_in_class % 3 == 0
        conditions = _grow_rule(_subset(features, ~prune_mask), labels[~prune_mask])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _subset(features, prune_mask), labels[prune_mask]
        )
        covered = rule.holds(features)
        eval_mask = covered & prune_mask if (labels & prune_mask).any() else covered
        if (
            labels[covered].sum() < min_support
            or not eval_mask.any()
            or labels[eval_mask].mean() < min_precision
        ):
            break
        rules.append(rule)
        features = _subset(features, ~covered)
        labels = labels[~covered]
    return rules


def _subset(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until no negative example remains or no split has positive gain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, labels)
        ]
        if not splits:
            break
        conditions.append(max(splits)[-1])
        covered = conditions[-1].holds(features)
        features, labels = _subset(features, covered), labels[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return `(gain, margin, condition)` for a feature's best split in each direction. The margin breaks ties."""
    levels, level_idx = np.unique(values, return_inverse=True)
    num_below = np.cumsum(np.bincount(level_idx))[:-1]
    pos_below = np.cumsum(np.bincount(level_idx, labels))[:-1]
    splits = []
    for above, size, num_pos in (
        (False, num_below, pos_below),
        (True, len(values) - num_below, labels.sum() - pos_below),
    ):
        gains = num_pos * np.log2(np.maximum(num_pos, 1) / size / labels.mean())
        if gains.max(initial=0) > 1e-9:
            low, high = levels[gains.argmax() :][:2]
            splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Condition(name, above, _round_between(low, high)),
                )
            )
    return splits


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval from `low` to `high`."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    conditions: list[Condition], features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Return the rule prefix that scores best on the held-out pruning set, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> float:
        covered_labels = labels[rule.holds(features)]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
