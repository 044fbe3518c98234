"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(
                combine(F.get(acc, i - offset), x)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return let(values, scan)
