"""Checks registered under their long ``expect_...`` names, for compatibility with existing suite files.

In addition to the ten basic checks, these cover column pairs, compound keys, ordering, distinct values,
quantiles and distributions. They use the kwargs ``min_value``, ``max_value`` and ``value_set``, and also
accept ``strict_min``, ``strict_max`` and, for checks that count rows, ``mostly``.
"""

import math
import operator
from collections.abc import Callable
from dataclasses import replace
from decimal import Decimal
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType

from sluiceway.functions.numbers import or_zero
from sluiceway.operators.ordered import OrderedRows
from sluiceway.quality import basic_checks as basic
from sluiceway.quality.extended_checks import build_percentile_query, satisfies
from sluiceway.quality.rules import (
    BATCH_COL,
    METRIC_COL,
    NUMBER_TYPES,
    CheckArguments,
    BatchRule,
    Bounds,
    InvalidCheckError,
    CheckResult,
    QueryRule,
    RowRule,
    Rule,
    SchemaRule,
    CheckRegistry,
    literal_for,
    tolerate,
)

# Percentiles that select the lower and upper of the two middle values.
_MEDIAN_PERCENTILES = {"lower": 50, "upper": Decimal("50.000000000001")}


class ExpectationArguments(CheckArguments):
    """Check arguments that use the kwarg names of the ``expect_...`` checks."""

    VALUES = "value_set"

    def bounds(self, data_type: DataType = DoubleType()) -> Bounds:
        low = self.bound("min_value", data_type)
        high = self.bound("max_value", data_type)
        return Bounds(
            low,
            high,
            bool(self.kwargs.get("strict_min")),
            bool(self.kwargs.get("strict_max")),
        )

    def pair(self) -> tuple[Column, Column]:
        """Return the columns named by ``column_A`` and ``column_B``."""
        return self.named(self.required("column_A")), self.named(
            self.required("column_B")
        )

    def column_list(self, expected_type: type[DataType] = DataType) -> list[Column]:
        """Return the columns named in ``column_list``, which must not be empty."""
        if not self.required("column_list", list):
            raise InvalidCheckError("column_list is empty")
        return [self.named(name, expected_type) for name in self.kwargs["column_list"]]


def _equal_to(
    build: Callable[[CheckArguments], Rule], args: ExpectationArguments
) -> Rule:
    """Build a range check with both bounds set to ``value``."""
    value = args.required("value")
    return build(
        CheckArguments({**args.kwargs, "min": value, "max": value}, args.table)
    )


def _is_null(args: ExpectationArguments) -> Rule:
    return RowRule(F.isnotnull(args.column()))


def _not_in_set(args: ExpectationArguments) -> Rule:
    value = args.column()
    return RowRule(args.is_listed(value), F.isnotnull(value))


def _regex_match_conditions(args: ExpectationArguments) -> list[Column]:
    regexes = (
        args.required("regex_list", list)
        if "regex_list" in args.kwargs
        else [args.required("regex")]
    )
    return [args.finds(regex) for regex in regexes]


def _matches_regex_list(args: ExpectationArguments) -> Rule:
    combine = {"any": operator.or_, "all": operator.and_}[
        args.kwargs.get("match_on", "any")
    ]
    return RowRule(
        ~reduce(combine, _regex_match_conditions(args)), F.isnotnull(args.column())
    )


def _not_matches_regex_list(args: ExpectationArguments) -> Rule:
    return RowRule(
        reduce(operator.or_, _regex_match_conditions(args)), F.isnotnull(args.column())
    )


def _pair_rule(args: ExpectationArguments, condition: Column) -> Rule:
    """Build a column-pair rule. Rows where both columns are null are skipped; a single null fails a comparison."""
    either_not_null = reduce(operator.or_, map(F.isnotnull, args.pair()))
    return RowRule(either_not_null & ~condition.eqNullSafe(True), either_not_null)


def _pair_equal(args: ExpectationArguments) -> Rule:
    return _pair_rule(args, operator.eq(*args.pair()))


def _pair_greater(args: ExpectationArguments) -> Rule:
    compare = operator.ge if args.kwargs.get("or_equal") else operator.gt
    return _pair_rule(args, compare(*args.pair()))


def _pair_in_set(args: ExpectationArguments) -> Rule:
    def column_equals(kwarg: str, expected: object) -> Column:
        name = args.required(kwarg)
        literal = (
            F.lit(None)
            if expected is None
            else literal_for(expected, args.type_of(name))
        )
        return F.lit(False) if literal is None else args.named(name).eqNullSafe(literal)

    matches = [
        column_equals("column_A", a) & column_equals("column_B", b)
        for a, b in args.required("value_pairs_set", list)
    ]
    return _pair_rule(args, F.array_contains(F.array(F.lit(False), *matches), True))


def _multicolumn_sum_equals(args: ExpectationArguments) -> Rule:
    columns = args.column_list(NumericType)
    any_not_null = F.isnotnull(F.coalesce(*columns))
    total = reduce(operator.add, map(or_zero, columns))
    return RowRule(
        any_not_null & (total != args.required("sum_total", NUMBER_TYPES)), any_not_null
    )


def _unique(args: ExpectationArguments) -> Rule:
    return basic.unique_key([args.column()], args.mostly())


def _compound_unique(args: ExpectationArguments) -> Rule:
    return basic.unique_key(args.column_list(), args.mostly())


def _monotonic(
    goes_wrong_way: Callable[[Column, Column], Column], args: ExpectationArguments
) -> Rule:
    """Check that values are monotonic when sorted by ``order_by``, which defaults to source order."""
    value = args.column()
    order_col = args.named(args.kwargs.get("order_by", "src_seq"))
    current = F.col("value")
    previous = F.col("before")
    is_violation = goes_wrong_way(current, previous) | (
        (current == previous) & bool(args.kwargs.get("strictly"))
    )

    def query(df: DataFrame) -> DataFrame:
        values_df = df.select(
            BATCH_COL, value.alias("value"), order_col.alias("place")
        ).dropna(subset="value")
        lagged_df = (
            OrderedRows(values_df, [BATCH_COL], ["place", "value"])
            .add(previous={"before": current})
            .rows
        )
        return lagged_df.groupBy(BATCH_COL).agg(
            F.array(F.count_if(is_violation), F.count("*")).alias(METRIC_COL)
        )

    return QueryRule(query, partial(tolerate, mostly=args.mostly()))


def _stddev(args: ExpectationArguments) -> Rule:
    return BatchRule(F.stddev_samp(args.column(NumericType)), args.bounds().judge)


def _median(args: ExpectationArguments) -> Rule:
    query = build_percentile_query(
        args.column(NumericType), _MEDIAN_PERCENTILES, F.expr("lower / 2 + upper / 2")
    )
    return QueryRule(query, args.bounds().judge)


def _quantiles(args: ExpectationArguments) -> Rule:
    """Check that each of ``quantile_ranges.quantiles`` is within its range in ``quantile_ranges.value_ranges``."""
    quantile_ranges = args.required("quantile_ranges", dict)
    percentiles, all_in_range = {}, F.lit(True)
    for quantile, (low, high) in zip(
        quantile_ranges["quantiles"], quantile_ranges["value_ranges"], strict=True
    ):
        name = f"quantile_{len(percentiles)}"
        percentiles[name] = 100 * Decimal(quantile)
        all_in_range &= (
            CheckArguments({"min": low, "max": high}, args.table)
            .bounds()
            .contain(F.col(name))
        )
    return QueryRule(
        build_percentile_query(args.column(NumericType), percentiles, all_in_range),
        CheckResult,
    )


def _value_counts_rule(
    args: ExpectationArguments,
    metric: Column,
    evaluate: Callable[[Column], CheckResult],
) -> Rule:
    """Build a rule on an aggregate of the column's non-null value counts (columns ``value`` and ``count``)."""
    value = args.column()

    def query(df: DataFrame) -> DataFrame:
        value_counts_df = (
            df.filter(F.isnotnull(value))
            .groupBy(BATCH_COL, value.alias("value"))
            .count()
        )
        return value_counts_df.groupBy(BATCH_COL).agg(metric.alias(METRIC_COL))

    return QueryRule(query, evaluate)


def _distinct_count(args: ExpectationArguments) -> Rule:
    evaluate = args.bounds().judge
    return _value_counts_rule(
        args, F.count("*"), lambda distinct_count: evaluate(or_zero(distinct_count))
    )


def _distinct_ratio(args: ExpectationArguments) -> Rule:
    return _value_counts_rule(args, F.count("*") / F.sum("count"), args.bounds().judge)


def _distinct_values(
    args: ExpectationArguments, only_listed: bool, all_listed: bool
) -> Rule:
    is_in_set = args.is_listed(F.col("value"))
    expected_count = len(set(args.values()))

    def evaluate(counts: Column) -> CheckResult:
        matched = or_zero(counts[0])
        unexpected = or_zero(counts[1])
        success = ((unexpected == 0) | (not only_listed)) & (
            (matched == expected_count) | (not all_listed)
        )
        return CheckResult(success, observed=matched + unexpected)

    return _value_counts_rule(
        args, F.array(F.count_if(is_in_set), F.count_if(~is_in_set)), evaluate
    )


def _most_common_value(args: ExpectationArguments) -> Rule:
    """Check that the mode is in ``value_set``. A tie with a value outside the set fails unless ``ties_okay``."""
    is_in_set = args.is_listed(F.col("value"))
    count = F.col("count")
    count_diff = F.max(F.when(is_in_set, count)) - or_zero(
        F.max(F.when(~is_in_set, count))
    )
    return _value_counts_rule(
        args, count_diff >= (0 if args.kwargs.get("ties_okay") else 1), CheckResult
    )


def _kl_divergence(args: ExpectationArguments) -> Rule:
    """Check that the Kullback-Leibler divergence from ``partition_object`` is at most ``threshold``.

    The partition assigns ``weights`` to a list of ``values``, or to the intervals between ``bins``. All
    other values share ``tail_weight_holdout``; without it, any such value makes the divergence infinite.
    """
    value = args.column()
    partition = args.required("partition_object", dict)
    to_literal = partial(literal_for, data_type=args.column_type())
    if "bins" in partition:
        edges = list(map(to_literal, partition["bins"]))
        buckets = [
            Bounds(low, high, strict_high=high is not edges[-1]).contain(value)
            for low, high in pairwise(edges)
        ]
    else:
        buckets = [value == to_literal(entry) for entry in partition["values"]]
    counts = [
        F.count_if(in_bucket)
        for in_bucket, _ in zip(buckets, partition["weights"], strict=True)
    ]
    counts.append(
        F.count(value)
        - F.aggregate(F.array(*counts), F.expr("0L"), lambda acc, x: acc + x)
    )

    holdout = float(args.kwargs.get("tail_weight_holdout") or 0)
    expected_probs = [
        (1 - holdout) * float(weight / sum(partition["weights"]))
        for weight in partition["weights"]
    ]
    expected_log_probs = F.lit(
        [math.log(prob) if prob else -math.inf for prob in (*expected_probs, holdout)]
    )

    def compute_kl_term(count: Column, expected_log_prob: Column) -> Column:
        observed_prob = count / F.count(value)
        return F.when(
            count > 0, observed_prob * (F.log(observed_prob) - expected_log_prob)
        ).otherwise(0.0)

    terms = F.zip_with(F.array(*counts), expected_log_probs, compute_kl_term)
    divergence = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    bounds = Bounds(None, F.lit(args.required("threshold", NUMBER_TYPES)))
    return BatchRule(F.when(F.count(value) > 0, divergence), bounds.judge)


def _has_type(args: ExpectationArguments) -> Rule:
    names = (
        args.required("type_list", list)
        if "type_list" in args.kwargs
        else [args.required("type_")]
    )
    actual = args.column_type()
    return SchemaRule(
        actual is not None
        and bool({actual.simpleString(), type(actual).__name__} & set(names))
    )


def _columns_in_order(args: ExpectationArguments) -> Rule:
    return SchemaRule(args.table.columns == args.required("column_list", list))


def _column_set(args: ExpectationArguments) -> Rule:
    compare = operator.eq if args.kwargs.get("exact_match", True) else operator.le
    return SchemaRule(
        compare(set(args.required("column_set", list)), set(args.table.columns))
    )


def _column_count(args: CheckArguments) -> Rule:
    count = F.lit(len(args.table.columns))
    evaluate = args.bounds().judge
    return BatchRule(F.max(count), lambda _: evaluate(count))


def _build_expectation_rule(
    build: Callable[[ExpectationArguments], Rule], args: CheckArguments
) -> Rule:
    expectation_args = ExpectationArguments(args.kwargs, args.table)
    rule = build(expectation_args)
    return (
        replace(rule, mostly=expectation_args.mostly())
        if isinstance(rule, RowRule)
        else rule
    )


_BUILDERS = {
    "expect_column_values_to_not_be_null": basic.not_null,
    "expect_column_values_to_be_null": _is_null,
    "expect_column_values_to_be_between": basic.between,
    "expect_column_values_to_be_in_set": basic.in_set,
    "expect_column_values_to_not_be_in_set": _not_in_set,
    "expect_column_values_to_match_regex": basic.matches,
    "expect_column_values_to_match_regex_list": _matches_regex_list,
    "expect_column_values_to_not_match_regex": _not_matches_regex_list,
    "expect_column_values_to_not_match_regex_list": _not_matches_regex_list,
    "expect_column_value_lengths_to_be_between": basic.length_between,
    "expect_column_value_lengths_to_equal": partial(_equal_to, basic.length_between),
    "expect_rows_to_satisfy": satisfies,
    "expect_column_pair_values_to_be_equal": _pair_equal,
    "expect_column_pair_values_A_to_be_greater_than_B": _pair_greater,
    "expect_column_pair_values_to_be_in_set": _pair_in_set,
    "expect_multicolumn_sum_to_equal": _multicolumn_sum_equals,
    "expect_column_values_to_be_unique": _unique,
    "expect_compound_columns_to_be_unique": _compound_unique,
    "expect_column_values_to_be_increasing": partial(_monotonic, operator.lt),
    "expect_column_values_to_be_decreasing": partial(_monotonic, operator.gt),
    "expect_table_row_count_to_be_between": basic.row_count_between,
    "expect_table_row_count_to_equal": partial(_equal_to, basic.row_count_between),
    "expect_column_min_to_be_between": partial(basic.statistic, stat="min"),
    "expect_column_max_to_be_between": partial(basic.statistic, stat="max"),
    "expect_column_mean_to_be_between": partial(basic.statistic, stat="mean"),
    "expect_column_sum_to_be_between": partial(basic.statistic, stat="sum"),
    "expect_column_stdev_to_be_between": _stddev,
    "expect_column_median_to_be_between": _median,
    "expect_column_quantile_values_to_be_between": _quantiles,
    "expect_column_unique_value_count_to_be_between": _distinct_count,
    "expect_column_proportion_of_unique_values_to_be_between": _distinct_ratio,
    "expect_column_distinct_values_to_be_in_set": partial(
        _distinct_values, only_listed=True, all_listed=False
    ),
    "expect_column_distinct_values_to_contain_set": partial(
        _distinct_values, only_listed=False, all_listed=True
    ),
    "expect_column_distinct_values_to_equal_set": partial(
        _distinct_values, only_listed=True, all_listed=True
    ),
    "expect_column_most_common_value_to_be_in_set": _most_common_value,
    "expect_column_kl_divergence_to_be_less_than": _kl_divergence,
    "expect_column_to_exist": basic.column_exists,
    "expect_column_values_to_be_of_type": _has_type,
    "expect_column_values_to_be_in_type_list": _has_type,
    "expect_table_columns_to_match_ordered_list": _columns_in_order,
    "expect_table_columns_to_match_set": _column_set,
    "expect_table_column_count_to_be_between": _column_count,
    "expect_table_column_count_to_equal": partial(_equal_to, _column_count),
}

EXPECTATIONS: CheckRegistry = {
    name: partial(_build_expectation_rule, build) for name, build in _BUILDERS.items()
}
