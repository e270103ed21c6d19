"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fuernkranz and Widmer, 1994): grow a rule on two
thirds of the examples, prune it on the held-out third, remove the examples it covers, and repeat.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the condition on a pandas DataFrame or a mapping of Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        """Evaluate the rule on a pandas DataFrame or a mapping of Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _find_best_condition(
    examples: pd.DataFrame, labels: np.ndarray
) -> Condition | None:
    """Return the midpoint split with the highest FOIL gain, or None if no gain is positive."""
    best_condition, best_gain = None, 1e-9
    for feature, values in examples.items():
        unique_values, ranks = np.unique(values, return_inverse=True)
        n_below = np.cumsum(np.bincount(ranks))[:-1]
        n_positive_below = np.cumsum(np.bincount(ranks, labels))[:-1]
        split_counts = {
            False: (n_positive_below, n_below),
            True: (labels.sum() - n_positive_below, len(labels) - n_below),
        }
        for above, (n_positive, n_covered) in split_counts.items():
            gains = n_positive * np.log2(
                np.maximum(n_positive, 1) / n_covered / labels.mean()
            )
            if gains.max(initial=0) > best_gain:
                best_index = gains.argmax()
                best_condition = Condition(
                    feature,
                    above,
                    float(unique_values[best_index : best_index + 2].mean()),
                )
                best_gain = gains[best_index]
    return best_condition


def _grow_rules(examples: pd.DataFrame, labels: np.ndarray) -> list[Rule]:
    """Grow a rule until it covers only positives or stops improving, and return its prefixes."""
    conditions = []
    while labels.any() and (condition := _find_best_condition(examples, labels)):
        conditions.append(condition)
        covered = condition.holds(examples).to_numpy()
        examples = examples[covered]
        labels = labels[covered]
    return [Rule(tuple(conditions[: index + 1])) for index in range(len(conditions))]


def _laplace_precision(rule: Rule, examples: pd.DataFrame, labels: np.ndarray) -> float:
    """Return the rule's Laplace-smoothed precision, which is 0.5 if it covers no examples."""
    covered_labels = labels[rule.holds(examples).to_numpy()]
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def _prune_rule(
    candidates: list[Rule], examples: pd.DataFrame, labels: np.ndarray
) -> Rule:
    """Return the shortest candidate that maximizes true positives minus false positives."""
    return max(
        candidates, key=lambda rule: np.where(labels, 1, -1)[rule.holds(examples)].sum()
    )


def learn_rules(
    examples: pd.DataFrame, labels: np.ndarray, min_precision: float = 0.6
) -> list[Rule]:
    """Learn rules that predict the positive ``labels`` and return them in discovery order.

    Each of three folds is tried in turn as the pruning set, and learning stops when none yields a
    new rule that reaches ``min_precision``. Ties between rules go to the shortest, and ties between
    conditions go to the earlier column.
    """
    rules, n_failed_folds = [], 0
    while n_failed_folds < 3 and labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        held_out = rank_in_class % 3 == n_failed_folds
        candidates = _grow_rules(examples[~held_out], labels[~held_out])
        pruning_set = examples[held_out], labels[held_out]
        if (
            not candidates
            or _laplace_precision(
                rule := _prune_rule(candidates, *pruning_set), *pruning_set
            )
            < min_precision
        ):
            n_failed_folds += 1
            continue
        rules.append(rule)
        uncovered = ~rule.holds(examples).to_numpy()
        examples = examples[uncovered]
        labels = labels[uncovered]
        n_failed_folds = 0
    return rules
