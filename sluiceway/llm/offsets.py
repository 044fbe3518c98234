"""Skew-resistant cumulative offsets per key, computed over a pseudo-random row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.runtime import materialize, shuffle_partitions

_HASH_RANGE = 2.0**64


class ShuffledRows:
    """Rows ordered within each key by the 64-bit hash column ``draw``, with ``ties`` as tie-breakers.

    Each key is split into hash-range blocks, as many as the session has shuffle partitions. A window partition
    holds at most one block's rows or one key's block totals, and the result is independent of block boundaries.
    Keys must not be null; wrap nullable keys in a struct. The ``summed`` columns are aggregated in the same scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        amount: Column,
        ties: Sequence[str],
        summed: Sequence[str] = (),
    ):
        self._keys, self._ties = list(keys), list(ties)
        block_id = F.floor(
            F.col("draw") / _HASH_RANGE * shuffle_partitions(rows.sparkSession)
        )
        self._rows = rows.withColumns({"_block": block_id, "_amount": amount})
        self._sums = [F.sum(name).alias(name) for name in ("_amount", *summed)]
        self._blocks = materialize(self._rows.groupBy(*keys, "_block").agg(*self._sums))

    def totals(self, output_col: str) -> DataFrame:
        """Return one row per key with the totals of ``amount`` and the ``summed`` columns."""
        return (
            self._blocks.groupBy(*self._keys)
            .agg(*self._sums)
            .withColumnRenamed("_amount", output_col)
        )

    def with_offset(self, output_col: str) -> DataFrame:
        """Add each row's offset: the total ``amount`` of the preceding rows with the same key."""
        return self._spread(self._block_starts(), output_col)

    def with_offset_and(self, output_col: str, per_key_df: DataFrame) -> DataFrame:
        """Add offsets as in ``with_offset`` and join ``per_key_df``, which must have one row per key."""
        return self._spread(
            self._block_starts().join(per_key_df, self._keys), output_col
        )

    def _block_starts(self) -> DataFrame:
        block_offset = _exclusive_running_sum(
            Window.partitionBy(*self._keys).orderBy("_block")
        )
        return self._blocks.select(*self._keys, "_block", block_offset.alias("_start"))

    def _spread(self, blocks_df: DataFrame, output_col: str) -> DataFrame:
        block_keys = [*self._keys, "_block"]
        offset = F.col("_start") + _exclusive_running_sum(
            Window.partitionBy(*block_keys).orderBy("draw", *self._ties)
        )
        return (
            self._rows.join(blocks_df, block_keys)
            .withColumn(output_col, offset)
            .drop("_block", "_amount", "_start", "draw")
        )


def _exclusive_running_sum(window: Window) -> Column:
    return F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_amount")
