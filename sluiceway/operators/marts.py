"""Business reports on the fact table and the user dimension.

The reports don't need user history, so they read production directly and avoid the sort it requires.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.text import normalize_category, normalize_currency
from sluiceway.functions.times import month_of
from sluiceway.operators.models import meets_quality_threshold


def build_revenue_rollup(production: DataFrame) -> DataFrame:
    """Aggregate transactions, distinct users and revenue by currency, month and category, with per-currency subtotals."""
    dimensions = ["currency", "transaction_month", "product_category"]
    month = month_of("transaction_date").alias("transaction_month")
    user_totals = (
        production.filter(meets_quality_threshold())
        .groupBy(normalize_currency(), month, normalize_category(), "user_id")
        .agg(F.count("*").alias("txn_count"), money_sum("amount").alias("total_amount"))
    )
    grain = (
        F.when(F.grouping("transaction_month") == 1, "currency")
        .when(F.grouping("product_category") == 1, "month")
        .otherwise("category")
    )
    return (
        user_totals.groupingSets(
            [dimensions, dimensions[:2], dimensions[:1]], *dimensions
        )
        .agg(
            grain.alias("grain"),
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .select("grain", *dimensions, "txn_count", "user_count", "total_amount")
    )


def find_dim_fact_mismatches(production: DataFrame) -> DataFrame:
    """Return users whose dimension and fact totals differ because some rows fail the quality threshold."""
    return (
        production.groupBy("user_id")
        .agg(
            F.count("*").alias("dim_count"),
            money_sum("amount").alias("dim_amount"),
            F.count_if(meets_quality_threshold()).alias("fact_count"),
            money_sum(F.when(meets_quality_threshold(), F.col("amount"))).alias(
                "fact_amount"
            ),
            F.count_if(F.isnull("data_quality_score")).alias("unscored_count"),
        )
        .filter("fact_count < dim_count")
    )


def compute_cohort_retention(production: DataFrame) -> DataFrame:
    """Compute monthly retention (the share of users with a fact row) for cohorts by month of first purchase.

    Partitions in both windows hold at most one row per calendar month.
    """
    user_months = (
        production.filter(F.col("transaction_date").isNotNull())
        .groupBy("user_id", month_of("transaction_date").alias("month"))
        .agg(F.bool_or(meets_quality_threshold()).alias("is_active"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_activity = user_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("buyers"), F.count_if("is_active").alias("active_users"))
    # Every user in a cohort buys in its first month, so the maximum monthly buyer count is the cohort size.
    return (
        cohort_activity.withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
        )
        .filter("active_users > 0")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )
