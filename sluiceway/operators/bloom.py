"""A Bloom filter stored as a DataFrame, so it scales to more ids than fit on a single machine.

Uses a split-block layout (Putze, Sanders and Singler, 2007): each id hashes to one block, a row of
four 64-bit words, and sets two bits in each word. Building is a ``bit_or`` per block and probing is
a join. At 16 bits per id, the false positive rate is about 1 in 700 regardless of the number of ids.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.runtime import SIZE_UNKNOWN, estimated_bytes, materialize
from sluiceway.schemas import LONG, columns

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
IDS_PER_BLOCK = 16

PREFILTER_MIN_BYTES = 2**30
PREFILTER_MIN_RATIO = 10
# A filter for this many ids takes about 150 MB.
PREFILTER_MAX_IDS = 50_000_000

FILTER_SCHEMA = columns(
    block_count=LONG, block=LONG, **dict.fromkeys(WORD_COLUMNS, LONG)
)


def build_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter over the ``key`` column, sized for the row count."""
    block_count = rows.count() // IDS_PER_BLOCK + 1
    return (
        _with_bloom_hashes(rows.select(key), key, block_count)
        .groupBy(F.lit(block_count).cast(LONG).alias("block_count"), "block")
        .agg(
            *[
                F.bit_or(_bits(index)).alias(word)
                for index, word in enumerate(WORD_COLUMNS)
            ]
        )
    )


def probe_filter(
    rows: DataFrame, key: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only if the row's ``key`` is definitely not in the filter.

    Deduplicate keys first. Distinct keys are distributed evenly across blocks, which avoids join skew.
    """
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return rows.withColumn(output_column, F.lit(False))
    has_bits = [
        F.col(word).bitwiseAND(_bits(index)).eqNullSafe(_bits(index))
        for index, word in enumerate(WORD_COLUMNS)
    ]
    return (
        _with_bloom_hashes(rows, key, first_block.block_count)
        .join(bloom_filter, "block", "left")
        .select(*rows.columns, reduce(operator.and_, has_bits).alias(output_column))
    )


def prefilter(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``large_df`` whose join key isn't in ``small_df``, using a map-side Bloom filter.

    This avoids shuffling a huge table for a join. It is applied only when worth the cost and when the row
    count of ``small_df`` shows that its filter can be broadcast; otherwise ``large_df`` is returned unchanged.
    """
    if not PREFILTER_MIN_BYTES <= estimated_bytes(large_df) < SIZE_UNKNOWN:
        return large_df
    if small_df.count() > min(
        PREFILTER_MAX_IDS, large_df.count() // PREFILTER_MIN_RATIO
    ):
        return large_df
    bloom_filter = F.broadcast(materialize(build_filter(small_df, key)))
    return (
        probe_filter(large_df, key, bloom_filter, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )


def _with_bloom_hashes(rows: DataFrame, key: str, block_count: int) -> DataFrame:
    return rows.withColumns(
        {
            "block": F.pmod(F.xxhash64(key), F.lit(block_count)),
            "_bits": F.xxhash64(F.lit("bits"), key),
        }
    )


def _bits(word_index: int) -> Column:
    """Return a mask with one bit set in each half of the word, selected by ten bits of the hash."""
    low, high = (
        f"int(shiftrightunsigned(_bits, {10 * word_index + offset}) & 31)"
        for offset in (0, 5)
    )
    return F.expr(f"shiftleft(1L, {low}) | shiftleft(1L, 32 + {high})")
