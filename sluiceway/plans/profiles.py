"""Plans for exact and approximate batch profiling."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.masks import hash_mask
from sluiceway.operators import bloom, profiling, sketches
from sluiceway.operators.drift import compute_distribution_drift
from sluiceway.operators.models import standardize
from sluiceway.operators.publish import KEY
from sluiceway.plans.common import (
    SAMPLE_SALT,
    open_warehouse,
    read_production,
    read_runs,
    read_staged,
)


def audit_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile null counts, distinct counts and value lengths per batch and column."""
    return profiling.profile_columns(read_staged(spark, source))


def audit_distribution_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure category, currency and amount drift in each run's payments against the production baseline."""
    payments = standardize(
        read_staged(spark, source).filter("status = 'COMPLETED' AND amount > 0")
    )
    baseline = standardize(read_production(spark, source))
    return compute_distribution_drift(
        payments, baseline, ["product_category", "currency"], "amount"
    )


def audit_volume_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag batches with unusually low or high row counts, which the quality gate does not block."""
    return profiling.detect_volume_anomalies(
        read_staged(spark, source), read_runs(spark, source)
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each run's arrival delays and the number of transaction days affected."""
    return profiling.profile_late_arrivals(read_staged(spark, source))


def audit_review_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic sample, stratified by batch and status, for manual review."""
    sample = profiling.stratified_sample(read_staged(spark, source))
    return sample.select("src_seq", "run_id", "status", KEY, "amount", "weight")


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct transaction and user counts, per batch and overall."""
    return sketches.estimate_distinct_counts(read_staged(spark, source))


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate amount quantiles per batch and currency."""
    return sketches.estimate_amount_quantiles(read_staged(spark, source))


def approx_heavy_users(spark: SparkSession, source: str) -> DataFrame:
    """Find the heavy-hitter users in each batch, such as shared guest accounts."""
    return sketches.find_heavy_hitter_users(read_staged(spark, source))


def approx_rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate rolling weekly and monthly active users for each day."""
    return sketches.estimate_rolling_active_users(read_production(spark, source))


def approx_known_id_screen(
    spark: SparkSession, source: str, target: str | None = None, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Store a Bloom filter of production IDs, and use it to flag staged IDs that may already be published."""
    filter_table = open_warehouse(spark, target).table(
        "prod/id_filter", bloom.FILTER_SCHEMA
    )
    filter_blocks = filter_table.replace(
        bloom.build_filter(read_production(spark, source), KEY)
    )
    staged_ids = read_staged(spark, source).select(KEY).dropna().distinct()
    masked_ids = staged_ids.select(hash_mask(KEY, salt).alias("masked_id"))
    return bloom.probe_filter(masked_ids, "masked_id", filter_blocks, "maybe_published")
