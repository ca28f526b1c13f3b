"""Decision lists: ordered conjunctions of threshold conditions, learned by sequential covering.

Rules are grown by FOIL gain and pruned on a holdout set, as in Cohen, "Fast Effective Rule Induction" (1995).
Sets of examples are stored as integer bitsets, with one bit per example.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from math import log2
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of quantiles per class. Candidate thresholds are the midpoints between adjacent quantiles.
QUANTILES = 32


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"

    def column(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(
            reduce(and_, (condition.column(features) for condition in rule)),
            format_rule(rule),
        )
    return case_expr


def learn_rules(
    features: Mapping[str, Sequence[float]],
    targets: Sequence[bool],
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that predict the positive class, fitting each on the examples not covered by earlier rules.

    Examples should be in random order, since every third is held out for pruning. A rule must cover at least
    ``min_support`` positives with a precision of at least ``min_precision``. Single-class input produces no rules.
    """
    conditions = _candidate_conditions(features, targets)
    positives = _to_bitset(targets)
    holdout = _to_bitset(index % 3 == 2 for index in range(len(targets)))
    rules, remaining = [], (1 << len(targets)) - 1
    while unpruned_rule := _grow_rule(conditions, remaining & ~holdout, positives):
        rule = _prune_rule(
            unpruned_rule, conditions, remaining & holdout, positives, min_precision
        )
        covered = reduce(and_, map(conditions.get, rule), remaining)
        if (covered & positives).bit_count() < min_support or _precision(
            covered, positives
        ) < min_precision:
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _to_bitset(flags: Iterable[bool]) -> int:
    return int("0" + "".join(["1" if flag else "0" for flag in flags]), 2)


def _precision(covered: int, positives: int) -> float:
    return (covered & positives).bit_count() / covered.bit_count() if covered else 0.0


def _candidate_conditions(
    features: Mapping[str, Sequence[float]], targets: Sequence[bool]
) -> dict[Condition, int]:
    """Map each candidate condition to the bitset of examples that satisfy it."""
    conditions = {}
    all_examples = (1 << len(targets)) - 1
    for name, values in features.items():
        quantiles = set()
        for label in set(targets):
            sorted_values = sorted(
                value for value, target in zip(values, targets) if target == label
            )
            quantiles.update(
                sorted_values[i * (len(sorted_values) - 1) // QUANTILES]
                for i in range(QUANTILES + 1)
            )
        for low, high in pairwise(sorted(quantiles)):
            threshold = float(f"{(low + high) / 2:.4g}")
            above = _to_bitset(value > threshold for value in values)
            conditions[Condition(name, True, threshold)] = above
            conditions[Condition(name, False, threshold)] = all_examples & ~above
    return conditions


def _grow_rule(
    conditions: Mapping[Condition, int], covered: int, positives: int
) -> Rule:
    """Greedily add conditions by FOIL gain until only positives are covered or no condition has positive gain."""

    def foil_gain(condition: Condition) -> float:
        new_covered = covered & conditions[condition]
        true_positives = (new_covered & positives).bit_count()
        return true_positives and true_positives * log2(
            _precision(new_covered, positives) / _precision(covered, positives)
        )

    rule = []
    while conditions and foil_gain(best := max(conditions, key=foil_gain)) > 0:
        rule.append(best)
        covered &= conditions[best]
    return tuple(rule)


def _prune_rule(
    rule: Rule,
    conditions: Mapping[Condition, int],
    holdout: int,
    positives: int,
    min_precision: float,
) -> Rule:
    """Drop trailing conditions if the ``holdout`` examples they exclude also meet ``min_precision``.

    The rule is returned unchanged if no prefix has a positive score on the holdout set.
    """
    coverage = [
        covered & holdout for covered in accumulate(map(conditions.get, rule), and_)
    ]
    scores = [
        (covered & positives).bit_count() - min_precision * covered.bit_count()
        for covered in coverage
    ]
    return rule[: scores.index(max(scores)) + 1] if max(scores) > 0 else rule
