"""Deterministic masking functions. Equal inputs give equal outputs, so masked ids work for deduplication and joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.times import day_of
from sluiceway.schemas import TIMESTAMP_NTZ

DATE_UNITS = ("day", "month", "year")


def hash_mask(text: Column | str, salt: str) -> Column:
    """Return the lowercase hex SHA-256 digest of the salt followed by the text. Nulls are preserved."""
    return F.sha2(F.concat(F.lit(salt), text), 256)


def date_mask(timestamp: Column | str, unit: str = "day") -> Column:
    """Truncate a timestamp to the start of its day, month or year. Nulls are preserved."""
    if unit not in DATE_UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    day = day_of(timestamp)
    return (day if unit == "day" else F.trunc(day, unit)).cast(TIMESTAMP_NTZ)


def hash_to_bytes(hex_digest: Column | str) -> Column:
    """Convert a ``hash_mask`` digest to binary to halve its size. Hex digests compress poorly in shuffles."""
    return F.unhex(hex_digest)


def hash_from_bytes(digest: Column | str) -> Column:
    """Convert a binary digest from ``hash_to_bytes`` back to lowercase hex."""
    return F.lower(F.hex(digest))


def looks_hashed(text: Column) -> Column:
    """Check whether the entire string matches the ``hash_mask`` output format."""
    return text.rlike(r"\A[0-9a-f]{64}\z")
