"""The rule types that checks compile to, and helpers for implementing new check types.

A check registry maps check types to functions that build a rule from ``CheckArguments``. Row and batch
rules from all suites share a single scan; a query rule needs its own grouping and runs separately.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.patterns import has_match
from sluiceway.functions.times import timestamp_ntz_literal

BATCH_COL = "_batch"
METRIC_COL = "_measured"
NUMBER_TYPES = (int, Decimal)

_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)
_MAX_DECIMAL_DIGITS = 38


class InvalidCheckError(ValueError):
    """Raised when a check cannot be applied to the table as configured."""


class CheckResult(NamedTuple):
    """The result of a check on one batch. Checks that don't count rows report an unexpected count of 0."""

    success: Column
    unexpected_count: Column | None = None
    observed: Column | None = None


def tolerate(counts: Column, mostly: Decimal | int | None) -> CheckResult:
    """Evaluate a [failed, evaluated] array of row counts. All rows must pass, or at least the fraction ``mostly``."""
    failed_count = or_zero(F.get(counts, 0))
    max_failures = 0 if mostly is None else or_zero(F.get(counts, 1)) * (1 - mostly)
    return CheckResult(failed_count <= max_failures, failed_count)


@dataclass(frozen=True)
class RowRule:
    """A row-level rule that passes if no row matches the ``fails`` condition.

    With ``mostly``, it passes if at least that fraction of the rows matching ``applies`` are valid.
    """

    fails: Column
    applies: Column | None = None
    mostly: Decimal | int | None = None

    @property
    def aggregate(self) -> Column:
        """An array of the failed and evaluated row counts."""
        count_all_rows = self.mostly is None or self.applies is None
        return F.array(
            F.count_if(self.fails),
            F.count("*") if count_all_rows else F.count_if(self.applies),
        )

    def judge(self, metric: Column) -> CheckResult:
        """Return the check result for the computed value of ``aggregate``."""
        return tolerate(metric, self.mostly)


@dataclass(frozen=True)
class BatchRule:
    """A rule on a single batch-level aggregate. ``judge`` receives null for an empty batch."""

    aggregate: Column
    judge: Callable[[Column], CheckResult]


@dataclass(frozen=True)
class QueryRule:
    """A rule that requires its own query.

    ``query`` maps a DataFrame with ``BATCH_COL`` to at most one (``BATCH_COL``, ``METRIC_COL``) row per
    batch. ``judge`` receives that metric, or null if there is no such row. Rules with the same
    ``measures`` key share one query.
    """

    query: Callable[[DataFrame], DataFrame]
    judge: Callable[[Column], CheckResult]
    measures: str | None = None


@dataclass(frozen=True)
class SchemaRule:
    """A rule whose result is determined by the table schema alone."""

    success: bool


Rule = RowRule | BatchRule | QueryRule | SchemaRule


@dataclass(frozen=True)
class Bounds:
    """A range with optional lower and upper bounds."""

    low: Column | None
    high: Column | None
    strict_low: bool = False
    strict_high: bool = False

    def contain(self, value: Column) -> Column:
        """Return whether the value is non-null and within the range. The result is never null."""
        in_range = F.isnotnull(value)
        if self.low is not None:
            in_range &= value > self.low if self.strict_low else value >= self.low
        if self.high is not None:
            in_range &= value < self.high if self.strict_high else value <= self.high
        return in_range

    def exclude(self, value: Column) -> Column:
        """Return whether the value is non-null and outside the range."""
        return F.isnotnull(value) & ~self.contain(value)

    def judge(self, observed: Column) -> CheckResult:
        """Return a check result that succeeds if the observed statistic is within the range."""
        return CheckResult(self.contain(observed), observed=observed)

    def times(self, factor: Column) -> "Bounds":
        """Scale the bounds by a positive factor, so that a ratio can be checked without division."""
        low, high = (
            None if bound is None else bound * factor for bound in (self.low, self.high)
        )
        return Bounds(low, high, self.strict_low, self.strict_high)


class CheckArguments:
    """A check's kwargs, validated against the table schema. Invalid arguments raise ``InvalidCheckError``."""

    VALUES = "values"

    def __init__(self, kwargs: Mapping[str, Any], table: DataFrame):
        self.kwargs = kwargs
        self.table = table

    def required(
        self, name: str, expected_type: type | tuple[type, ...] = object
    ) -> Any:
        """Return a required kwarg, validating its type."""
        value = self.kwargs.get(name)
        if value is None or not isinstance(value, expected_type):
            raise InvalidCheckError(f"{name} is absent or of the wrong kind")
        return value

    def type_of(self, column_name: Any) -> DataType | None:
        """Return the data type of the column with this exact name, or None if it does not exist."""
        return next(
            (
                field.dataType
                for field in self.table.schema
                if field.name == column_name
            ),
            None,
        )

    def named(
        self, column_name: Any, expected_type: type[DataType] = DataType
    ) -> Column:
        """Return the column with this exact name, which must exist and have the expected type."""
        if not isinstance(self.type_of(column_name), expected_type):
            raise InvalidCheckError(
                f"column {column_name!r} is absent or of the wrong type"
            )
        return F.col("`" + column_name.replace("`", "``") + "`")

    def column(self, expected_type: type[DataType] = DataType) -> Column:
        """Return the column named by the ``column`` kwarg."""
        return self.named(self.required("column"), expected_type)

    def column_type(self) -> DataType | None:
        """Return the data type of the column named by the ``column`` kwarg."""
        return self.type_of(self.required("column"))

    def bounds(self, data_type: DataType = DoubleType()) -> Bounds:
        """Return inclusive bounds from the optional ``min`` and ``max`` kwargs."""
        return Bounds(self.bound("min", data_type), self.bound("max", data_type))

    def values(self) -> list:
        """Return the required ``values`` list."""
        return self.required(self.VALUES, list)

    def is_listed(self, value: Column) -> Column:
        """Return whether a value of the checked column is in ``values``. Entries of an incompatible type never match."""
        literals = (literal_for(entry, self.column_type()) for entry in self.values())
        return value.isin([literal for literal in literals if literal is not None])

    def finds(self, regex: str) -> Column:
        """Validate the regex and return whether the checked string column contains a match. Only LF terminates a line."""
        is_match = has_match(self.column(StringType), regex)
        # Fail fast on an invalid regex, so that it breaks only this check rather than the shared scan.
        self.table.sparkSession.sql(
            "SELECT text RLIKE ? FROM VALUES ('') AS probe(text)", [regex]
        ).collect()
        return is_match

    def mostly(self) -> Decimal | int | None:
        """Return the fraction of rows that must pass, or None if unset (all rows must pass)."""
        return None if self.kwargs.get("mostly") is None else self.share("mostly")

    def share(self, name: str) -> Decimal | int:
        """Return a required kwarg that must be a number between 0 and 1, inclusive."""
        if (
            isinstance(value := self.required(name, NUMBER_TYPES), bool)
            or not 0 <= value <= 1
        ):
            raise InvalidCheckError(f"{name} must be from 0 to 1")
        return value

    def bound(self, name: str, data_type: DataType) -> Column | None:
        """Return an optional kwarg as a literal comparable with ``data_type``."""
        if self.kwargs.get(name) is None:
            return None
        literal = literal_for(self.kwargs[name], data_type)
        if literal is None:
            raise InvalidCheckError(
                f"{name} can't be compared with {data_type.simpleString()}"
            )
        return literal


CheckRegistry = Mapping[str, Callable[[CheckArguments], Rule]]


def literal_for(value: Any, data_type: DataType) -> Column | None:
    """Convert a JSON value to a literal comparable with ``data_type``, or return None if it is incompatible."""
    if isinstance(value, bool):
        return F.lit(value) if isinstance(data_type, BooleanType) else None
    if isinstance(value, int | float | Decimal) and isinstance(data_type, NumericType):
        decimal_str = format(Decimal(str(value)), "f")
        fits_decimal = (
            decimal_str[-1].isdigit() and len(decimal_str) <= _MAX_DECIMAL_DIGITS
        )
        return F.expr(decimal_str) if fits_decimal else F.lit(float(decimal_str))
    if isinstance(value, str) and isinstance(data_type, StringType):
        return F.lit(value)
    if isinstance(value, str) and isinstance(data_type, _TIME_TYPES):
        try:
            return timestamp_ntz_literal(datetime.fromisoformat(value))
        except ValueError:
            return None
    return None
