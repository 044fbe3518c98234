"""Label normalization. Only ASCII spaces are trimmed; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_category() -> Column:
    """Trim and lowercase ``product_category``."""
    return F.lower(F.trim("product_category")).alias("product_category")


def normalize_currency() -> Column:
    """Trim and uppercase ``currency``."""
    return F.upper(F.trim("currency")).alias("currency")


def normalize_status() -> Column:
    """Trim and uppercase ``status``."""
    return F.upper(F.trim("status")).alias("status")
