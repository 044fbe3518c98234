"""Hot key detection and salted joins for skewed data.

A key is hot if it alone would fill a shuffle partition. Its rows are then split into *blocks*, with
``BLOCKS_PER_PARTITION`` blocks per partition. Block size scales with the input, so the block count is
bounded by the session configuration regardless of the data. The sample and the hot key list are
bounded by a fixed multiple of that count, which makes them safe to broadcast. Sampling only affects
partitioning; it never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.keyed import join_null_safe
from sluiceway.runtime import checkpoint, is_small, shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.sluiceway.minBlockRows"
MIN_BLOCK_ROWS = 10_000
BLOCKS_PER_PARTITION = 8
SAMPLES_PER_BLOCK = 8
HOT_KEY_SAMPLE_THRESHOLD = BLOCKS_PER_PARTITION * SAMPLES_PER_BLOCK


def get_max_blocks(spark: SparkSession) -> int:
    """Return the maximum number of blocks an input can be split into."""
    return BLOCKS_PER_PARTITION * shuffle_partitions(spark)


def sample_for_blocks(rows: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_BLOCK`` rows per block. Return None if the input is too small to have hot keys."""
    spark = rows.sparkSession
    min_block_rows = max(
        SAMPLES_PER_BLOCK,
        int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))),
    )
    row_count = rows.count()
    if row_count < BLOCKS_PER_PARTITION * min_block_rows:
        return None
    block_rows = max(min_block_rows, row_count / get_max_blocks(spark))
    return rows.sample(SAMPLES_PER_BLOCK / block_rows, seed=0)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with their estimated block counts in ``_blocks``, or None if there are none."""
    sample = sample_for_blocks(rows.select(*keys))
    if sample is None:
        return None
    counts = (
        sample.groupBy(*keys).count().filter(F.col("count") >= HOT_KEY_SAMPLE_THRESHOLD)
    )
    hot_keys = checkpoint(
        counts.select(
            *keys, F.floor(F.col("count") / SAMPLES_PER_BLOCK).alias("_blocks")
        )
    )
    return None if hot_keys.isEmpty() else hot_keys


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, salting the hot keys.

    ``how`` must be an inner join or any type of left join. ``spread_by`` names columns that distinguish
    rows with the same key; they are hashed into the salt so that task retries are deterministic.
    If ``rows`` is expensive to recompute, pass ``sized_like`` to detect hot keys on that DataFrame instead.
    """
    hot_keys = (
        None
        if is_small(table)
        else find_hot_keys(rows if sized_like is None else sized_like, keys)
    )
    if hot_keys is None:
        return rows.join(table, list(keys), how)
    salted_rows, replicated_table = _salt_hot_keys(
        rows, table, hot_keys, keys, spread_by, "_salt"
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def pair_up(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_left: Sequence[str],
    spread_right: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either or both sides. See ``lookup``."""
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_salt")
        left, right = _salt_hot_keys(
            left, right, left_hot_keys, keys, spread_left, salt_cols[-1]
        )
    if right_hot_keys is not None:
        salt_cols.append("_right_salt")
        right, left = _salt_hot_keys(
            right, left, right_hot_keys, keys, spread_right, salt_cols[-1]
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``skewed_df`` and replicate the matching ``other_df`` rows for each salt value."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, F.broadcast(hot_keys), keys, "left")
            .withColumn(salt_col, salt)
            .drop("_blocks")
        )

    num_blocks = F.coalesce("_blocks", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*spread_by), num_blocks)
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    return with_salt(skewed_df, row_salt), with_salt(other_df, all_salts)
