"""Interpretable rejection rules learned by sequential covering, with all counts computed in Spark on the full dataset.

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the remaining third. The
examples it covers are then removed and the next rule is learned from the rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Adjacent histogram bins differ by a factor of about 1.09, so few bins are needed even for a wide value range.
_BINS_PER_DOUBLING = 8
_MIN_BIN_VALUE = 1e-4


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"`{self.feature}` {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first rule whose conditions all hold, and kept if no rule matches."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a Spark SQL expression for the 1-based index of the first matching rule, or null if none matches."""
        branches = [
            f"WHEN {_conjunction(rule)} THEN {index}"
            for index, rule in enumerate(self.rules, 1)
        ]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS INT)"

    def rejecting_rule(self) -> Column:
        return F.expr(self.sql())


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules over the numeric ``features`` that reject the rows where ``label`` is true.

    ``examples`` is scanned several times per rule, so it should be materialised. Rows with a null label or feature are
    ignored. Training stops at the first rule whose true positives minus false positives fall below ``min_support``
    overall, or below zero on the pruning set. The list is empty if there are no positive examples.
    """
    is_holdout = F.pmod(F.xxhash64(*features), 3) == 0
    valid_examples = examples.dropna(subset=list(features)).filter(label.isNotNull())
    model = DecisionList()
    while len(model.rules) < max_rules:
        uncovered = valid_examples.filter(model.rejecting_rule().isNull())
        unpruned_rule = _grow_rule(
            uncovered.filter(~is_holdout), features, label, max_conditions
        )
        rule = unpruned_rule and _prune_rule(
            unpruned_rule, uncovered, label, is_holdout, min_support
        )
        if not rule:
            break
        model = DecisionList((*model.rules, rule))
    return model


def _grow_rule(
    examples: DataFrame, features: Sequence[str], label: Column, max_conditions: int
) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        candidates = list(
            _candidate_conditions(examples.filter(_conjunction(rule)), features, label)
        )
        if not candidates:
            break
        *_, false_positives, condition = max(
            candidates, key=lambda candidate: candidate[:2]
        )
        rule += (condition,)
        if not false_positives:
            break
    return rule


def _candidate_conditions(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Iterator[tuple]:
    """Yield (FOIL gain, relative gap between bins, false positives, condition) for each split with positive gain."""
    values = examples.select(
        label.alias("reject"),
        F.posexplode(F.array(*(F.col(name).cast("double") for name in features))).alias(
            "feature", "value"
        ),
    )
    scaled = (
        F.signum("value")
        * F.log2(1 + F.abs("value") / _MIN_BIN_VALUE)
        * _BINS_PER_DOUBLING
    )
    histogram = values.groupBy("feature", F.ceil(scaled).alias("bin")).agg(
        F.count_if("reject").alias("bad"),
        F.count_if(~F.col("reject")).alias("good"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    for feature, group in groupby(
        sorted(histogram.collect()), key=lambda row: row.feature
    ):
        bins = list(group)
        n_pos = sum(row.bad for row in bins)
        n_neg = sum(row.good for row in bins)
        pos_below = neg_below = 0
        for lower, upper in pairwise(bins):
            pos_below = pos_below + lower.bad
            neg_below = neg_below + lower.good
            gap = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
            for above, tp, fp in (
                (False, pos_below, neg_below),
                (True, n_pos - pos_below, n_neg - neg_below),
            ):
                gain = tp and tp * (
                    log2(tp / (tp + fp)) - log2(n_pos / (n_pos + n_neg))
                )
                if gain > 0:
                    yield gain, gap, fp, Condition(
                        features[feature], above, _round_between(lower.high, upper.low)
                    )


def _prune_rule(
    rule: Rule, examples: DataFrame, label: Column, is_holdout: Column, min_support: int
) -> Rule:
    """Return the best prefix by pruning-set score, then overall score, or an empty rule if either is too low."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    scores = [
        F.expr(_conjunction(prefix)).cast("int") * (2 * label.cast("int") - 1)
        for prefix in prefixes
    ]
    totals = examples.agg(
        *(
            F.array(F.sum(score * is_holdout.cast("int")), F.sum(score))
            for score in scores
        )
    ).first()
    best_prefix, (holdout_score, overall_score) = max(
        zip(prefixes, totals), key=lambda pair: pair[1]
    )
    return best_prefix if holdout_score >= 0 and overall_score >= min_support else ()


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _conjunction(rule: Rule) -> str:
    return " AND ".join(map(str, rule)) or "true"
