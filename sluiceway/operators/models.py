"""Analytical models: standardised rows, user history, the fact table and the user dimension.

Amounts are summed without currency conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.text import (
    normalize_category,
    normalize_currency,
    normalize_status,
)
from sluiceway.functions.times import day_of
from sluiceway.operators.ordered import OrderedRows
from sluiceway.schemas import FACT, MONEY_TOTAL, USERS

MIN_QUALITY = 0.7


def standardize(production: DataFrame) -> DataFrame:
    """Normalize the category, currency and status columns and add ``transaction_day``."""
    return production.withColumns(
        {
            "product_category": normalize_category(),
            "currency": normalize_currency(),
            "status": normalize_status(),
            "transaction_day": day_of("transaction_date"),
        }
    )


def history_order() -> list[Column]:
    """Return the sort keys for a user's transactions: date (nulls last), then id."""
    return [
        F.isnull("transaction_date").alias("is_undated"),
        F.col("transaction_date"),
        F.col("transaction_id"),
    ]


def with_user_history(rows: DataFrame, seed: str | None = None) -> DataFrame:
    """Add the per-user sequence number, running total, previous amount and days since the previous transaction.

    A user's rows are ordered by date (nulls last), then by id. A skewed user, such as a shared account, is
    split across many tasks. To extend a history incrementally, include the last unchanged row with its
    stored values in the struct column named by ``seed``. That column must be null for all other rows.
    """
    day = day_of("transaction_date").alias("day")
    increments = {
        "user_txn_seq": F.lit(1),
        "user_running_amount": F.col("amount").cast(MONEY_TOTAL),
    }
    if seed:
        increments = {
            name: F.coalesce(f"{seed}.{name}", increment)
            for name, increment in increments.items()
        }
    history = OrderedRows(rows, ["user_id"], history_order()).add(
        increments, {"_before": F.struct("amount", day)}
    )
    return history.rows.withColumns(
        {
            "prev_amount": F.col("_before.amount"),
            "days_since_prev": F.datediff(day, "_before.day").cast("long"),
        }
    ).drop("_before")


def meets_quality_threshold(min_quality: float = MIN_QUALITY) -> Column:
    """Return a predicate for scores of at least ``min_quality``. Excludes NaN, which Spark orders above all numbers."""
    score = F.col("data_quality_score")
    return score.isNotNull() & (score >= min_quality) & ~F.isnan(score)


def build_fact_table(
    enriched: DataFrame, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Select the standardised rows that meet the quality threshold. History columns still reflect excluded rows."""
    return enriched.filter(meets_quality_threshold(min_quality)).select(FACT.names)


def aggregate_user_category_totals(rows: DataFrame) -> DataFrame:
    """Aggregate totals per user and category, the minimal state needed to maintain the user dimension exactly."""
    day = day_of("transaction_date")
    return rows.groupBy("user_id", normalize_category()).agg(
        F.count("*").alias("txn_count"),
        money_sum("amount").alias("total_amount"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def merge_category_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial ``aggregate_user_category_totals`` results per user and category, adding any ``extra_aggs``."""
    return totals.groupBy("user_id", "product_category").agg(
        *_merge_totals_exprs(), *extra_aggs
    )


def build_user_dimension_from_totals(
    totals: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Build the user dimension from one row of totals per user and category, adding any named ``extra_aggs``."""
    extra_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    return (
        totals.groupBy("user_id")
        .agg(
            *_merge_totals_exprs(),
            F.count("product_category").alias("n_categories"),
            *extra_exprs,
        )
        .withColumn(
            "avg_amount", F.col("total_amount").cast("double") / F.col("txn_count")
        )
        .select(*USERS.names, *extra_aggs)
    )


def dim_users(rows: DataFrame) -> DataFrame:
    """Build the user dimension (one row per user) from all transactions, regardless of quality score."""
    return build_user_dimension_from_totals(aggregate_user_category_totals(rows))


def _merge_totals_exprs() -> list[Column]:
    return [
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
