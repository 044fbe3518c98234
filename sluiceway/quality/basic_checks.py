"""The ten basic data quality checks. Null values fail only ``not_null``; string comparisons are exact."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from sluiceway.functions.numbers import or_zero
from sluiceway.quality.rules import (
    BATCH_COL,
    METRIC_COL,
    CheckArguments,
    BatchRule,
    InvalidCheckError,
    CheckResult,
    QueryRule,
    RowRule,
    SchemaRule,
    CheckRegistry,
    tolerate,
)


def not_null(args: CheckArguments) -> RowRule:
    """Check that ``column`` is not null."""
    return RowRule(F.isnull(args.column()))


def between(args: CheckArguments) -> RowRule:
    """Check that ``column`` is between ``min`` and ``max``."""
    column = args.column()
    return RowRule(args.bounds(args.column_type()).exclude(column), F.isnotnull(column))


def in_set(args: CheckArguments) -> RowRule:
    """Check that ``column`` is one of ``values``."""
    column = args.column()
    return RowRule(F.isnotnull(column) & ~args.is_listed(column), F.isnotnull(column))


def matches(args: CheckArguments) -> RowRule:
    """Check that ``column`` contains a match for ``regex``."""
    return RowRule(~args.finds(args.required("regex", str)), F.isnotnull(args.column()))


def length_between(args: CheckArguments) -> RowRule:
    """Check that the length of ``column``, in code points, is between ``min`` and ``max``."""
    column = args.column(StringType)
    return RowRule(args.bounds().exclude(F.length(column)), F.isnotnull(column))


def unique(args: CheckArguments) -> QueryRule:
    """Check that ``column`` has no duplicate values."""
    return unique_key([args.column()])


def unique_key(
    key_columns: Sequence[Column], mostly: Decimal | int | None = None
) -> QueryRule:
    """Count every row with a duplicated key as unexpected and report the number of such keys as ``observed``.

    Rows in which all key columns are null are ignored.
    """

    def count_duplicates(df: DataFrame) -> DataFrame:
        key_names = [f"_part_{index}" for index in range(len(key_columns))]
        keys_df = (
            df.select(BATCH_COL, *key_columns)
            .toDF(BATCH_COL, *key_names)
            .dropna("all", subset=key_names)
        )
        counts = F.expr(
            "array(sum(IF(count > 1, count, 0)), sum(count), count_if(count > 1))"
        )
        return (
            keys_df.groupBy(BATCH_COL, *key_names)
            .count()
            .groupBy(BATCH_COL)
            .agg(counts.alias(METRIC_COL))
        )

    def evaluate_counts(counts: Column) -> CheckResult:
        return tolerate(counts, mostly)._replace(observed=or_zero(counts[2]))

    return QueryRule(
        count_duplicates, evaluate_counts, measures=f"repeats of {key_columns}"
    )


def row_count_between(args: CheckArguments) -> BatchRule:
    """Check that the batch's row count is between ``min`` and ``max``."""
    bounds = args.bounds()
    return BatchRule(
        F.count("*"),
        lambda count: CheckResult(
            bounds.contain(or_zero(count)), observed=or_zero(count)
        ),
    )


def stat_between(args: CheckArguments) -> BatchRule:
    """Check that the ``stat`` of ``column`` is between ``min`` and ``max``."""
    return statistic(args, args.required("stat"))


def statistic(args: CheckArguments, stat: str) -> BatchRule:
    """Check a column's exact ``min``, ``max``, ``mean`` or ``sum`` against bounds. Fails if empty or all null."""
    column = args.column(NumericType)
    data_type = args.column_type()
    bounds = args.bounds()
    is_float = isinstance(data_type, FloatType | DoubleType)
    total = F.try_sum(
        column
        if is_float
        else column.cast(DecimalType(38, getattr(data_type, "scale", 0)))
    )

    def evaluate_mean(stats: Column) -> CheckResult:
        mean = F.try_divide(stats["total"].cast("double"), stats["count"])
        return CheckResult(
            bounds.times(stats["count"]).contain(stats["total"]), observed=mean
        )

    match stat:
        case "min":
            return BatchRule(F.min(column), bounds.judge)
        case "max":
            return BatchRule(F.max(column), bounds.judge)
        case "sum":
            return BatchRule(total, bounds.judge)
        case "mean":
            return BatchRule(
                F.struct(total.alias("total"), F.count(column).alias("count")),
                evaluate_mean,
            )
    raise InvalidCheckError(f"unknown statistic {stat!r}")


def column_exists(args: CheckArguments) -> SchemaRule:
    """Check that the table has a column named exactly ``column``."""
    return SchemaRule(args.column_type() is not None)


def column_type(args: CheckArguments) -> SchemaRule:
    """Check that ``column`` exists and has the data type ``type``, given as a Spark SQL type string."""
    actual_type = args.column_type()
    expected_type = args.required("type")
    return SchemaRule(
        actual_type is not None and actual_type.simpleString() == expected_type
    )


ROW_CHECKS: CheckRegistry = {
    "not_null": not_null,
    "between": between,
    "in_set": in_set,
    "matches": matches,
    "length_between": length_between,
}
UNIQUE_CHECKS: CheckRegistry = {"unique": unique}
AGGREGATE_CHECKS: CheckRegistry = {
    "row_count_between": row_count_between,
    "stat_between": stat_between,
}
SCHEMA_CHECKS: CheckRegistry = {
    "column_exists": column_exists,
    "column_type": column_type,
}
BASIC_CHECKS: CheckRegistry = {
    **ROW_CHECKS,
    **UNIQUE_CHECKS,
    **AGGREGATE_CHECKS,
    **SCHEMA_CHECKS,
}
