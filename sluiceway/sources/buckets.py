"""Hash bucketing by key, so that key lookups benefit from partition pruning.

The bucket count is a power of two that grows with the table. Bucket i of n is stored as n + i, which encodes
both values, so writes with different bucket counts can share a table. Bucketing never affects query results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.runtime import estimated_bytes

BUCKET_COL = "key_bucket"
BUCKET_BYTES_SETTING = "spark.sluiceway.bucketBytes"
BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 2**14


def bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of buckets to use for the given data size."""
    full_buckets = size_bytes // int(
        spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES))
    )
    return min(2 ** full_buckets.bit_length(), MAX_BUCKETS)


def assign_buckets(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add the ``BUCKET_COL`` partition column for a write. Skewed buckets are split across tasks."""
    if num_buckets == 1:
        return df.withColumn(BUCKET_COL, F.lit(1))
    return df.withColumn(
        BUCKET_COL, num_buckets + _hash_bucket(key) % num_buckets
    ).hint("rebalance", BUCKET_COL)


def build_bucket_filter(keys_df: DataFrame) -> Column:
    """Build a ``BUCKET_COL`` predicate matching every bucket that may hold a key in the single-column ``keys_df``."""
    key_hashes = [
        row[0]
        for row in keys_df.select(_hash_bucket(keys_df.columns[0])).distinct().collect()
    ]
    if 2 * len(key_hashes) > MAX_BUCKETS:
        return F.lit(True)
    bucket_counts = [2**power for power in range(MAX_BUCKETS.bit_length())]
    bucket_ids = {
        num_buckets + key_hash % num_buckets
        for num_buckets in bucket_counts
        for key_hash in key_hashes
    }
    return F.expr(
        f"{BUCKET_COL} IN ({', '.join(map(str, bucket_ids))})"
        if bucket_ids
        else "false"
    )


def fits_one_bucket(table_df: DataFrame) -> bool:
    """Return whether a full table scan costs no more than reading one bucket."""
    return bucket_count(table_df.sparkSession, estimated_bytes(table_df)) == 1


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MAX_BUCKETS))
