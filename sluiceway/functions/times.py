"""Wall-clock timestamp arithmetic that is independent of the session time zone.

These helpers avoid ``date_trunc`` and ``timestamp_diff``, which convert to a timezone-aware timestamp
and so shift times that fall in a daylight-saving gap.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.schemas import DATE, TIMESTAMP_NTZ

MICROS_PER_HOUR = 3_600_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast(DATE)


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp).cast(TIMESTAMP_NTZ) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_HOUR
