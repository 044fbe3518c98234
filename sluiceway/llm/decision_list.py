"""Learn an ordered list of threshold rules by sequential covering (Cohen, 1995).

Each rule is grown one condition at a time on two thirds of the examples and pruned on the remaining third.
The examples it covers are then removed before learning the next rule. Counting and threshold search run
as DataFrame aggregations, and each search collects only the best condition to the driver.
"""

import itertools
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_FOLDS = 3
# Minimum true positives per rule, as a fraction of all examples (at least two). Rules below this are treated as noise.
MIN_SUPPORT = 0.001
MIN_PRECISION = 0.7


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``column > threshold`` if ``above``, otherwise ``column <= threshold``."""

    column: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        """Return whether a row satisfies the condition. Null values evaluate to false."""
        value = F.col(self.column)
        return value.isNotNull() & (
            value > self.threshold if self.above else value <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Rows that satisfy all of them are rejected."""

    conditions: tuple[Condition, ...] = ()

    def holds(self) -> Column:
        """Return whether a row matches the rule."""
        return reduce(
            operator.and_,
            [condition.holds() for condition in self.conditions],
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the first rule that rejects a row as a string, or null if the row is kept."""
        cases = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            cases = cases.when(rule.holds(), str(rule))
        return cases

    def sql(self) -> str:
        """Render the decision list as a SQL predicate that is true for the rows to keep."""
        cases = "".join(f"WHEN {rule} THEN false " for rule in self.rules)
        return f"CASE {cases}ELSE true END" if cases else "true"


def learn_decision_list(
    examples: DataFrame,
    feature_columns: Sequence[str],
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict ``is_bad`` from the numeric ``feature_columns``.

    Every example must have a ``fold`` below ``NUM_FOLDS``. The pruning fold rotates, and training stops when
    no fold yields another rule. ``examples`` is scanned many times, so persist it first.
    """
    min_support = max(2, MIN_SUPPORT * examples.count())
    rules, failures = [], 0
    for fold in itertools.cycle(range(NUM_FOLDS)):
        if (
            failures == NUM_FOLDS
            or len(rules) == max_rules
            or examples.filter("is_bad").count() < min_support
        ):
            return DecisionList(tuple(rules))
        unpruned_rule = _grow_rule(
            examples.filter(F.col("fold") != fold), feature_columns, max_conditions
        )
        if (
            rule := _prune(unpruned_rule, examples, F.col("fold") == fold, min_support)
        ) is None:
            failures += 1
        else:
            rules.append(rule)
            examples = examples.filter(~rule.holds())
            failures = 0


def _grow_rule(
    examples: DataFrame, feature_columns: Sequence[str], max_conditions: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        best = _rank_conditions(examples.filter(rule.holds()), feature_columns).first()
        if best is None:
            break
        rule = Rule(
            (
                *rule.conditions,
                Condition(
                    best.column,
                    best.above,
                    _choose_threshold(best.value, best.next_value),
                ),
            )
        )
        if best.bad == best.rows:
            break
    return rule


def _rank_conditions(examples: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Rank both sides of every split between adjacent values by FOIL gain, breaking ties by widest margin."""
    counts_df = (
        examples.unpivot(
            "is_bad",
            [F.col(name).cast("double").alias(name) for name in feature_columns],
            "column",
            "value",
        )
        .dropna()
        .groupBy("column", "value")
        .agg(F.count_if("is_bad").alias("bad"), F.count("*").alias("rows"))
    )
    feature_window = Window.partitionBy("column")
    ordered_window = feature_window.orderBy("value")
    splits_df = counts_df.select(
        "column",
        "value",
        F.lead("value").over(ordered_window).alias("next_value"),
        F.stddev_pop("value").over(feature_window).alias("spread"),
        *[
            F.sum(name).over(ordered_window).alias(f"{name}_below")
            for name in ("bad", "rows")
        ],
        *[
            F.sum(name).over(feature_window).alias(f"all_{name}")
            for name in ("bad", "rows")
        ],
    )
    candidates_df = splits_df.filter("next_value IS NOT NULL").selectExpr(
        "*",
        """stack(2, false, bad_below, rows_below,
                    true, all_bad - bad_below, all_rows - rows_below) AS (above, bad, rows)""",
    )
    gain = F.expr("bad * (log2(bad / rows) - log2(all_bad / all_rows))")
    margin = F.expr("try_divide(next_value - value, spread)")
    return candidates_df.filter(gain > 0).orderBy(
        gain.desc(), margin.desc(), "column", "value", "above"
    )


def _prune(
    unpruned_rule: Rule, examples: DataFrame, is_holdout: Column, min_support: float
) -> Rule | None:
    """Return the rule prefix with the best holdout precision, or None if its precision or support is too low."""
    prefixes = [
        Rule(unpruned_rule.conditions[:length])
        for length in range(1, len(unpruned_rule.conditions) + 1)
    ]
    if not prefixes:
        return None

    def compute_metrics(rule: Rule) -> Column:
        matched_label = F.when(rule.holds(), F.col("is_bad").cast("int"))
        return F.struct(
            F.sum(matched_label).alias("support"),
            F.avg(matched_label).alias("precision"),
            F.coalesce(
                F.avg(F.when(is_holdout, matched_label)), F.avg(matched_label)
            ).alias("unseen_precision"),
        )

    prefix_metrics = examples.agg(*map(compute_metrics, prefixes)).first()
    rule, metrics = max(
        zip(prefixes, prefix_metrics, strict=True),
        key=lambda pair: pair[1].unseen_precision,
    )
    is_precise = min(metrics.precision, metrics.unseen_precision) >= MIN_PRECISION
    return rule if is_precise and metrics.support >= min_support else None


def _choose_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits from the middle half of the range, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )
