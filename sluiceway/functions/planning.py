"""Column expressions that act as optimizer barriers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that Spark won't inline it into downstream filters and joins.

    The optimizer inlines ordinary columns into the predicates that use them, but stops at a generator.
    """
    return F.explode_outer(F.array(value))


def constant_join_key() -> Column:
    """Return a join key of 0 for all rows. Spark would constant-fold a plain literal and plan a nested loop join."""
    return prevent_inlining(F.lit(0))
