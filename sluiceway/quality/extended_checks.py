"""The basic checks with a failure tolerance, plus checks on column pairs, compound keys, conditions and distributions.

Every check that counts rows accepts ``mostly``, the fraction of evaluated rows that must pass.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from sluiceway.operators.ordered import compute_exact_percentiles
from sluiceway.quality.basic_checks import BASIC_CHECKS, ROW_CHECKS, unique_key
from sluiceway.quality.rules import (
    BATCH_COL,
    METRIC_COL,
    CheckArguments,
    BatchRule,
    InvalidCheckError,
    CheckResult,
    QueryRule,
    RowRule,
    CheckRegistry,
)

_COMPARABLE_TYPES = (NumericType, StringType, TimestampNTZType)
_ROW_COUNT_DECIMAL = DecimalType(36, 18)


def pair_greater(args: CheckArguments) -> RowRule:
    """Check that ``column_a`` > ``column_b`` (>= with ``or_equal``). Rows with a null in either column fail."""
    first_type = args.type_of(args.required("column_a"))
    a, b = _get_column_pair(
        args,
        next(
            (cls for cls in _COMPARABLE_TYPES if isinstance(first_type, cls)),
            NumericType,
        ),
    )
    allow_equal = args.kwargs.get("or_equal") is not None and args.required(
        "or_equal", bool
    )
    return RowRule(~(a >= b if allow_equal else a > b).eqNullSafe(True))


def pair_in_set(args: CheckArguments) -> RowRule:
    """Check that the string columns ``column_a`` and ``column_b`` match one of ``pairs``."""
    pairs = args.required("pairs", list)
    for pair in pairs:
        if not (
            isinstance(pair, list)
            and len(pair) == 2
            and all(isinstance(value, str | None) for value in pair)
        ):
            raise InvalidCheckError("pairs must hold two texts each")
    allowed_pairs = F.array(
        *[F.lit(pair).cast("array<string>") for pair in pairs]
    ).cast("array<array<string>>")
    return RowRule(
        ~F.array_contains(allowed_pairs, F.array(*_get_column_pair(args, StringType)))
    )


def satisfies(args: CheckArguments) -> RowRule:
    """Check that the SQL ``condition`` is not false. Null passes, as in a SQL CHECK constraint."""
    condition = F.expr(args.required("condition", str))
    args.table.filter(condition)
    return RowRule(~condition, F.isnotnull(condition))


def compound_unique(args: CheckArguments) -> QueryRule:
    """Check that ``columns`` form a unique compound key."""
    if not args.required("columns", list):
        raise InvalidCheckError("columns is empty")
    return unique_key(
        [args.named(name) for name in args.kwargs["columns"]], args.mostly()
    )


def quantile_between(args: CheckArguments) -> QueryRule:
    """Check that the nearest-rank ``quantile`` of ``column`` is between ``min`` and ``max``."""
    query = build_percentile_query(
        args.column(NumericType),
        {"found": 100 * args.share("quantile")},
        F.col("found"),
    )
    return QueryRule(query, args.bounds().judge)


def build_percentile_query(
    value: Column, percentiles: Mapping[str, Decimal | int], metric: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a query that computes ``metric`` from the exact, named percentiles of each batch."""

    def query(df: DataFrame) -> DataFrame:
        percentiles_df = compute_exact_percentiles(
            df.select(BATCH_COL, value.alias("value")),
            [BATCH_COL],
            "value",
            percentiles,
        )
        return percentiles_df.select(BATCH_COL, metric.alias(METRIC_COL))

    return query


def share_distance(args: CheckArguments) -> BatchRule:
    """Check that the total variation distance of ``column`` from the expected ``shares`` is between ``min`` and ``max``.

    Only the combined count of values outside ``shares`` matters, so this needs no extra grouping and runs in
    the same scan as the row-level checks.
    """
    value = args.column(StringType)
    bounds = args.bounds()
    share_args = CheckArguments(args.required("shares", dict), args.table)
    expected_shares = {name: share_args.share(name) for name in share_args.kwargs}
    if sum(expected_shares.values()) != 1:
        raise InvalidCheckError("shares must add up to 1")

    def evaluate(counts: Column) -> CheckResult:
        # Both distributions sum to 1, so the positive (expected - observed) differences sum to half the L1 distance.
        diffs = [
            counts[0] * share - counts[index]
            for index, share in enumerate(expected_shares.values(), 1)
        ]
        deficits = F.filter(
            F.array(*[diff.cast(_ROW_COUNT_DECIMAL) for diff in diffs]),
            lambda diff: diff > 0,
        )
        total = F.aggregate(
            deficits,
            F.lit(0).cast(_ROW_COUNT_DECIMAL),
            lambda acc, x: (acc + x).cast(_ROW_COUNT_DECIMAL),
        )
        in_range = (counts[0] > 0) & bounds.times(counts[0]).contain(total)
        return CheckResult(
            in_range, observed=F.try_divide(total.cast("double"), counts[0])
        )

    return BatchRule(
        F.array(
            F.count(value), *[F.count_if(value == name) for name in expected_shares]
        ),
        evaluate,
    )


def _get_column_pair(
    args: CheckArguments, expected_type: type[DataType]
) -> list[Column]:
    return [
        args.named(args.required(name), expected_type)
        for name in ("column_a", "column_b")
    ]


def _build_with_mostly(
    build: Callable[[CheckArguments], RowRule], args: CheckArguments
) -> RowRule:
    return replace(build(args), mostly=args.mostly())


_ROW_LEVEL_CHECKS = {
    **ROW_CHECKS,
    "pair_greater": pair_greater,
    "pair_in_set": pair_in_set,
    "satisfies": satisfies,
}

EXTENDED_CHECKS: CheckRegistry = {
    **BASIC_CHECKS,
    **{
        name: partial(_build_with_mostly, build)
        for name, build in _ROW_LEVEL_CHECKS.items()
    },
    "unique": lambda args: unique_key([args.column()], args.mostly()),
    "compound_unique": compound_unique,
    "quantile_between": quantile_between,
    "share_distance": share_distance,
}
