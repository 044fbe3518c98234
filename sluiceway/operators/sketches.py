"""Approximate statistics for loads too large to profile exactly. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.text import normalize_currency
from sluiceway.functions.times import day_of
from sluiceway.schemas import LONG, MONEY

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# Gives a rank error of about 0.1 percent.
KLL_SIZE = 2_000
# Keeps the count error below 0.05 percent of the batch size.
MAX_TRACKED_USERS = 10_000

PERCENTILES = (1, 25, 50, 75, 99)
HEAVY_HITTER_MIN_SHARE = 0.01


def estimate_distinct_counts(staged: DataFrame) -> DataFrame:
    """Count rows and estimate distinct transaction IDs and users per run.

    Overall totals are returned in an extra row with a null ``run_id``.
    """
    per_run = staged.groupBy("run_id").agg(
        F.count("*").alias("rows"),
        _distinct_sketch("transaction_id").alias("ids"),
        _distinct_sketch("user_id").alias("users"),
    )
    overall = per_run.agg(
        or_zero(F.sum("rows")).alias("rows"),
        F.hll_union_agg("ids").alias("ids"),
        F.hll_union_agg("users").alias("users"),
    )
    return per_run.unionByName(overall, allowMissingColumns=True).select(
        "run_id",
        F.col("rows").alias("row_count"),
        F.hll_sketch_estimate("ids").alias("approx_ids"),
        F.hll_sketch_estimate("users").alias("approx_users"),
    )


def estimate_amount_quantiles(
    staged: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per run and currency. Each estimate is an observed value.

    Amounts are sketched as integer cents. ``percentile_approx`` would convert them to doubles,
    which can't preserve 18 digits of precision.
    """
    cents = (F.col("amount") * 100).cast(LONG)
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint(cents, KLL_SIZE), ranks
    )
    return (
        staged.filter(F.col("amount").isNotNull())
        .groupBy("run_id", normalize_currency())
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", F.posexplode_outer("quantiles").alias("place", "cents"))
        .select(
            "run_id",
            "currency",
            F.get(F.lit(list(percentiles)), "place").alias("percent_point"),
            "value_count",
            (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("amount"),
        )
    )


def find_heavy_hitter_users(
    staged: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find all users who account for at least ``min_share`` of a run's rows.

    False positives are possible, but never for users below half of that share.
    """
    candidates = F.expr(
        f"approx_top_k(user_id, {int(2 / min_share)}, {MAX_TRACKED_USERS})"
    )
    return (
        staged.filter(F.col("user_id").isNotNull())
        .groupBy("run_id")
        .agg(F.count("*").alias("batch_rows"), candidates.alias("candidates"))
        .select(
            "run_id",
            "batch_rows",
            F.inline("candidates").alias("user_id", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= F.col("batch_rows") * (0.75 * min_share))
        .select("run_id", "user_id", "batch_rows", "approx_rows")
    )


def estimate_rolling_active_users(
    production: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return daily transaction counts and approximate distinct users over each trailing window.

    Days with no transactions are omitted.
    """
    daily = (
        production.filter(F.col("transaction_date").isNotNull())
        .groupBy(day_of("transaction_date").alias("day"))
        .agg(F.count("*").alias("rows"), _distinct_sketch("user_id").alias("users"))
    )
    age = F.col("age")

    def estimate_active_users(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("users")))
        )

    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("transaction_day"))
        .agg(
            F.max(F.when(age == 0, F.col("rows"))).alias("txn_count"),
            *[
                estimate_active_users(days).alias(f"approx_users_{days}d")
                for days in window_days
            ],
        )
        .filter(F.col("txn_count").isNotNull())
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_PRECISION
    )
