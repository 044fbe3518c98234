"""Validation log analysis: trends, failure causes, and audits that passed on stale data.

The log may contain duplicates; rows that are identical in all columns are counted once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import percent
from sluiceway.functions.times import day_of
from sluiceway.operators.ordered import as_of_join

TREND_DAYS = 7
FRESHNESS_CHECK_MAX_AGE = timedelta(hours=24)

# Matches the quality gate's failed-check message, capturing severity, description and row count.
_FAILED_CHECK_PATTERN = r"(?s)\A\[([^\]]*)\] (.*): ([0-9]{1,12}) registros\z"


def compute_daily_trend(validation_log: DataFrame) -> DataFrame:
    """Compute audit counts, blocked counts, and daily and rolling 7-day check pass rates per table and day."""
    daily_stats = (
        validation_log.distinct()
        .groupBy("table_name", day_of("validated_at").alias("validation_day"))
        .agg(
            F.count("*").alias("audit_count"),
            F.count_if("blocking_triggered").alias("blocked_count"),
            F.sum("total_records").alias("checks"),
            (F.sum("total_records") - F.sum("failed_records")).alias("passed"),
        )
    )
    rolling_window = (
        Window.partitionBy("table_name")
        .orderBy(F.unix_date("validation_day"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    return daily_stats.withColumns(
        {
            "pass_percent": percent(F.col("passed"), F.col("checks")),
            "pass_percent_7d": percent(
                F.sum("passed").over(rolling_window),
                F.sum("checks").over(rolling_window),
            ),
        }
    ).drop("checks", "passed")


def summarize_failure_causes(validation_log: DataFrame) -> DataFrame:
    """Count failures, blocking failures, affected tables and unexpected rows for each failed check.

    Messages in any other format, such as a missing-suite error, are reported with a null severity.
    """
    message = F.col("message")
    is_failed_check = message.rlike(_FAILED_CHECK_PATTERN)
    severity, description, row_count = (
        F.regexp_extract(message, _FAILED_CHECK_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        validation_log.distinct()
        .select(
            "table_name",
            "blocking_triggered",
            F.explode("critical_failures").alias("message"),
        )
        .filter(message.isNotNull())
        .groupBy(
            F.when(is_failed_check, severity).alias("severity"),
            F.when(is_failed_check, description)
            .otherwise(message)
            .alias("description"),
        )
        .agg(
            F.count("*").alias("failure_count"),
            F.count_if("blocking_triggered").alias("blocking_count"),
            F.count_distinct("table_name").alias("table_count"),
            F.sum(
                F.when(is_failed_check, row_count.try_cast("long")).otherwise(0)
            ).alias("unexpected_rows"),
        )
    )


def with_freshness(validation_log: DataFrame, freshness_log: DataFrame) -> DataFrame:
    """Join each audit to its table's latest freshness check in the preceding 24 hours, if any."""
    audits = validation_log.groupBy("table_name", "validated_at").agg(
        (F.count_if("blocking_triggered") > 0).alias("blocked")
    )
    checks = freshness_log.groupBy("table_name", "checked_at").agg(
        F.max("status").alias("freshness")
    )
    logs = (validation_log, freshness_log)
    joined = as_of_join(
        audits,
        checks,
        ["table_name"],
        "validated_at",
        "checked_at",
        FRESHNESS_CHECK_MAX_AGE,
        sized_like=logs,
    )
    was_stale = F.col("match.freshness").isin("STALE", "MISSING").eqNullSafe(True)
    return joined.select(
        "table_name",
        "validated_at",
        "blocked",
        "match.*",
        (was_stale & ~F.col("blocked")).alias("passed_on_stale"),
    )


def find_unhealthy_tables(
    validation_log: DataFrame, freshness_log: DataFrame
) -> DataFrame:
    """Return each ``table_name`` whose latest audit blocked or whose latest freshness status is not FRESH."""

    def find_failing_tables(
        log_df: DataFrame, time_col: str, is_failure: Column
    ) -> DataFrame:
        latest_times = log_df.groupBy("table_name").agg(
            F.max(time_col).alias("latest"),
            F.max(F.when(is_failure, F.col(time_col))).alias("latest_bad"),
        )
        return latest_times.filter("latest = latest_bad").select("table_name")

    blocked = find_failing_tables(
        validation_log, "validated_at", F.col("blocking_triggered")
    )
    stale = find_failing_tables(freshness_log, "checked_at", F.col("status") != "FRESH")
    return blocked.union(stale).distinct()
