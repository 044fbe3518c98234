"""Exact monetary sums and percentage calculations that handle empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.schemas import MONEY, MONEY_TOTAL

_NUMBER_PARTS = r"(-?)([0-9]*)\.?([0-9]*)[eE]?(.*)"


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def parse_money(text: Column) -> Column:
    """Parse a JSON number string, rounding to cents with ties away from zero. Return null on overflow.

    The magnitude is checked first because a direct cast would expand every digit implied by the exponent.
    """
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(int_part, frac_part), F.lit("0"))
    magnitude = (
        F.length(digits) - F.length(frac_part) + or_zero(exponent.try_cast("double"))
    )
    truncated = F.format_string(
        "%s0.%se%d",
        sign,
        F.left(digits, F.lit(MONEY.precision + 1)),
        magnitude.try_cast("int"),
    )
    return F.when(
        (digits == "") | (magnitude < -MONEY.scale), F.lit(0).cast(MONEY)
    ).when(magnitude <= MONEY.precision - MONEY.scale, truncated.try_cast(MONEY))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum as ``decimal(38,2)``, or 0 if there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return or_zero(F.sum(amount.cast(MONEY_TOTAL)))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or 0 if ``total`` is 0."""
    return or_zero(F.try_divide(part * 100.0, total))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``percent`` for two counts, rounded half-even to two places. Decimal arithmetic keeps ties exact."""
    quotient = F.try_divide(
        (part * 100).cast("decimal(19,0)"), total.cast("decimal(17,0)")
    )
    return or_zero(F.bround(quotient, 2).cast("double"))
