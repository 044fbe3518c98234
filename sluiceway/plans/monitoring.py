"""Plans for freshness checks and for reports on the freshness and validation logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.text import normalize_category, normalize_currency
from sluiceway.functions.times import timestamp_ntz_literal
from sluiceway.jobs.monitor import monitor_freshness, watch_freshness
from sluiceway.operators import freshness, validation
from sluiceway.plans.common import (
    SAMPLE_NOW,
    open_warehouse,
    read_freshness_log,
    read_runs,
    read_staged,
    read_validation_log,
)

SAMPLE_CHECK_TIME = datetime(2026, 3, 30, 4)
SAMPLE_WATCH_START = datetime(2026, 3, 3)


def freshness_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Classify each run's latest arrival as FRESH, STALE or MISSING, and log the results."""
    results = monitor_freshness(
        read_staged(spark, source),
        read_runs(spark, source),
        open_warehouse(spark, target),
    )
    return results.drop("checked_at")


def freshness_watchdog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = SAMPLE_WATCH_START,
    now: datetime = SAMPLE_NOW,
) -> DataFrame:
    """Check and log staging freshness for every hour from ``since`` to ``now``, whether or not any load ran."""
    results = watch_freshness(
        read_staged(spark, source),
        freshness.Schedule(since, now),
        open_warehouse(spark, target),
    )
    return results.selectExpr("checked_at", "* EXCEPT (run_id, checked_at)")


def freshness_last_arrival(
    spark: SparkSession, source: str, now: datetime = SAMPLE_CHECK_TIME
) -> DataFrame:
    """Compute freshness per category and currency to detect stale slices in an otherwise fresh table."""
    group_columns = [normalize_category(), normalize_currency()]
    return freshness.compute_group_freshness(
        read_staged(spark, source), group_columns, timestamp_ntz_literal(now)
    )


def freshness_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Return the incidents in the freshness log, each with its start, end and severity."""
    return freshness.find_incidents(read_freshness_log(spark, source))


def freshness_weekly_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the on-time rate and arrival lag per table and week."""
    return freshness.build_weekly_report(read_freshness_log(spark, source))


def validation_daily_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each table's daily and rolling 7-day validation pass rates."""
    return validation.compute_daily_trend(read_validation_log(spark, source))


def validation_failure_causes(spark: SparkSession, source: str) -> DataFrame:
    """Count failures, affected tables and unexpected rows for each failing check."""
    return validation.summarize_failure_causes(read_validation_log(spark, source))


def validation_with_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Return each table's freshness status as of each audit, flagging audits that passed on stale data."""
    return validation.with_freshness(
        read_validation_log(spark, source), read_freshness_log(spark, source)
    )
