"""Pass input columns through an operator without colliding with its internal column names."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Temporary aliases for input columns. The columns stay separate so Spark can still prune unused ones."""

    def __init__(self, docs: DataFrame):
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(docs.columns)
        }

    def hidden(self) -> list[Column]:
        """Return the aliased input columns, to select alongside the operator's own."""
        return [
            F.col(f"`{name.replace('`', '``')}`").alias(alias)
            for alias, name in self._names.items()
        ]

    def restore(self, df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
        """Restore the original columns and append ``results``, which replace any columns of the same name."""
        retained = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in results
        }
        return df.select(*retained, *results.values()).toDF(
            *retained.values(), *results
        )
