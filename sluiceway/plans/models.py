"""Plans for building the analytical models and their reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.times import timestamp_ntz_literal
from sluiceway.jobs.models import (
    IncrementalUserHistory,
    IncrementalUserDimension,
    rebuild_models,
)
from sluiceway.operators import marts, models
from sluiceway.plans.common import (
    open_warehouse,
    read_production,
    open_warehouse_with_production,
)
from sluiceway.runtime import union_all
from sluiceway.schemas import HISTORY_VALUES

SAMPLE_INCREMENT_START = datetime(2026, 2, 1)


def model_materialize(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the four models from production, and return control totals for each written table."""
    model_dfs = rebuild_models(open_warehouse_with_production(spark, source, target))
    return union_all(
        df.agg(
            F.lit(name).alias("model_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("user_count"),
            money_sum("amount" if "amount" in df.columns else "total_amount").alias(
                "total_amount"
            ),
        )
        for name, df in model_dfs.items()
    )


def model_staging(spark: SparkSession, source: str) -> DataFrame:
    """Return production rows with standardised labels and a transaction day column."""
    return models.standardize(read_production(spark, source))


def model_user_history(spark: SparkSession, source: str) -> DataFrame:
    """Return production rows enriched with running metrics per user."""
    history = models.with_user_history(model_staging(spark, source))
    return history.select(
        "transaction_id", "user_id", "transaction_day", "amount", *HISTORY_VALUES.names
    )


def model_fact(spark: SparkSession, source: str) -> DataFrame:
    """Build the fact table: standardised transactions that pass the quality filter, with user history."""
    return models.build_fact_table(
        models.with_user_history(model_staging(spark, source))
    )


def model_dim_users(spark: SparkSession, source: str) -> DataFrame:
    """Build the user dimension."""
    return models.dim_users(read_production(spark, source))


def dim_users_incremental_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = SAMPLE_INCREMENT_START,
) -> DataFrame:
    """Build the user dimension from the rows published before ``since``, then merge in the rest."""
    user_dimension = IncrementalUserDimension(
        spark, open_warehouse(spark, target).path("incremental/dim_users")
    )
    return _build_then_merge(user_dimension, read_production(spark, source), since)


def user_history_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = SAMPLE_INCREMENT_START,
) -> DataFrame:
    """Build the user history from the rows published before ``since``, then merge in the rest."""
    history = IncrementalUserHistory(
        spark, open_warehouse(spark, target).path("incremental/user_history")
    )
    return _build_then_merge(history, read_production(spark, source), since).drop(
        "transaction_date", "amount"
    )


def model_dim_fact_gap(spark: SparkSession, source: str) -> DataFrame:
    """Find users whose dimension and fact totals differ because only the fact table is filtered by quality."""
    return marts.find_dim_fact_mismatches(read_production(spark, source))


def fact_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue and distinct users by currency, month and category, with subtotals."""
    return marts.build_revenue_rollup(read_production(spark, source))


def user_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first purchase."""
    return marts.compute_cohort_retention(read_production(spark, source))


def _build_then_merge(
    model: IncrementalUserDimension | IncrementalUserHistory,
    production: DataFrame,
    since: datetime,
) -> DataFrame:
    is_before_increment = F.col("processed_at") < timestamp_ntz_literal(since)
    model.merge(production.filter(is_before_increment), 0)
    model.merge(production.filter(~is_before_increment), 1)
    return model.read()
