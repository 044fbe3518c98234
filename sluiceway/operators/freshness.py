"""Data freshness checks on the latest arrival time, and reports built from the freshness log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import percent
from sluiceway.functions.times import (
    day_of,
    interval_literal,
    hour_start,
    hours_between,
    micros_between,
    timestamp_ntz_literal,
)
from sluiceway.operators.ordered import compute_exact_percentiles, stretches
from sluiceway.runtime import materialize


@dataclass(frozen=True)
class FreshnessPolicy:
    """Lag thresholds: below ``fresh`` is FRESH, below ``stale`` is STALE, and anything else is MISSING.

    Arrivals older than ``lookback`` are ignored.
    """

    fresh: timedelta = timedelta(hours=2)
    stale: timedelta = timedelta(hours=6)
    lookback: timedelta = timedelta(hours=24)

    def rate(self, latest_arrivals: DataFrame, now: Column) -> DataFrame:
        """Add ``lag_hours`` and ``status`` based on each row's ``last_arrival``."""
        arrival = F.col("last_arrival")
        lag = now - arrival
        status = F.when(lag < interval_literal(self.fresh), "FRESH").when(
            lag < interval_literal(self.stale), "STALE"
        )
        return latest_arrivals.withColumn(
            "last_arrival", F.when(lag <= interval_literal(self.lookback), arrival)
        ).withColumns(
            {
                "lag_hours": hours_between(arrival, now),
                "status": status.otherwise("MISSING"),
            }
        )


@dataclass(frozen=True)
class Schedule:
    """A fixed-interval check schedule from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime
    every: timedelta = timedelta(hours=1)


def compute_group_freshness(
    df: DataFrame,
    group_by: Sequence[Column | str],
    now: Column,
    policy: FreshnessPolicy = FreshnessPolicy(),
) -> DataFrame:
    """Compute freshness per group, or for the whole table if ``group_by`` is empty."""
    return policy.rate(_get_latest_arrivals(df, group_by), now)


def compute_run_freshness(
    staged: DataFrame,
    runs: DataFrame,
    table_name: str,
    policy: FreshnessPolicy = FreshnessPolicy(),
) -> DataFrame:
    """Return one freshness log row per run, evaluating its batch at the run's ``as_of`` time."""
    return _build_log_rows(
        runs.join(_get_latest_arrivals(staged, ["run_id"]), "run_id", "left"),
        table_name,
        policy,
    )


def compute_scheduled_freshness(
    staged: DataFrame,
    schedule: Schedule,
    table_name: str,
    policy: FreshnessPolicy = FreshnessPolicy(),
) -> DataFrame:
    """Return one freshness log row per scheduled check, based on the data ingested by then. ``run_id`` is null.

    Rows are pre-aggregated to one arrival per check before any shuffle. Each arrival is then exploded to the
    checks whose lookback window can include it.
    """
    first_check = timestamp_ntz_literal(schedule.first)
    step_micros = schedule.every // timedelta(microseconds=1)
    ingested_at = F.col("ingested_at")
    lookback_steps = policy.lookback // schedule.every
    in_range = staged.filter(
        ingested_at.between(
            first_check - interval_literal(policy.lookback),
            timestamp_ntz_literal(schedule.last),
        )
    )
    next_check = F.expr(
        f"(elapsed + pmod(-elapsed, {step_micros})) DIV {step_micros} AS next_check"
    )
    latest_arrivals = (
        _get_latest_arrivals(
            in_range.withColumn("elapsed", micros_between(first_check, ingested_at)),
            [next_check],
        )
        .selectExpr(
            f"explode(sequence(next_check, next_check + {lookback_steps})) AS id",
            "last_arrival",
        )
        .groupBy("id")
        .agg(F.max("last_arrival").alias("last_arrival"))
    )
    checks = staged.sparkSession.range(
        (schedule.last - schedule.first) // schedule.every + 1
    ).withColumns(
        {
            "run_id": F.lit(None).cast("long"),
            "as_of": first_check + interval_literal(schedule.every) * F.col("id"),
        }
    )
    return _build_log_rows(
        checks.join(latest_arrivals, "id", "left"), table_name, policy
    )


def _build_log_rows(
    latest_arrivals: DataFrame, table_name: str, policy: FreshnessPolicy
) -> DataFrame:
    return policy.rate(latest_arrivals, F.col("as_of")).select(
        "run_id",
        F.lit(table_name).alias("table_name"),
        (F.col("as_of") - interval_literal(policy.fresh)).alias(
            "expected_arrival_time"
        ),
        F.col("last_arrival").alias("actual_arrival_time"),
        "lag_hours",
        "status",
        F.lit(policy.fresh // timedelta(minutes=1)).alias("threshold_minutes"),
        F.col("as_of").alias("checked_at"),
    )


def find_incidents(freshness_log: DataFrame) -> DataFrame:
    """Return one row per incident: a streak of consecutive non-FRESH checks for a table."""
    checks = freshness_log.groupBy("table_name", "checked_at").agg(
        F.bool_or(F.col("status") != "FRESH").alias("is_bad"),
        F.bool_or(F.col("status") == "MISSING").alias("went_missing"),
    )
    streaks = stretches(
        checks,
        ["table_name"],
        ["checked_at"],
        "is_bad",
        ["went_missing"],
        freshness_log,
    )
    return streaks.filter("is_bad").select(
        "table_name",
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("last_bad_at"),
        F.col("next_at").alias("recovered_at"),
        F.col("row_count").alias("bad_checks"),
        "went_missing",
    )


def build_weekly_report(freshness_log: DataFrame) -> DataFrame:
    """Report check count, percent FRESH, checks with no arrival and p95 lag per table and week (starting Monday).

    Lag is recomputed from the arrival and check timestamps because older loads logged a lag of 0 as null.
    """
    group_keys = ["table_name", "week_start"]
    checks = materialize(
        freshness_log.distinct().select(
            "table_name",
            F.trunc(day_of("checked_at"), "week").alias("week_start"),
            (F.col("status") == "FRESH").alias("is_fresh"),
            hours_between(F.col("actual_arrival_time"), F.col("checked_at")).alias(
                "lag"
            ),
        )
    )
    totals = checks.groupBy(group_keys).agg(
        F.count("*").alias("check_count"),
        percent(F.count_if("is_fresh"), F.count("*")).alias("fresh_percent"),
        F.count_if(F.isnull("lag")).alias("silent_checks"),
    )
    lag_percentiles = compute_exact_percentiles(
        checks, group_keys, "lag", {"p95_lag_hours": 95}
    ).drop("value_count")
    return totals.join(lag_percentiles, group_keys, "left")


def aggregate_hourly_arrivals(staged: DataFrame) -> DataFrame:
    """Compute first arrival, last arrival and row count per run and ingestion hour. Supports streaming input."""
    return staged.groupBy("run_id", hour_start("ingested_at").alias("hour")).agg(
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
        F.count("*").alias("row_count"),
    )


def sessionize_arrivals(
    hourly_arrivals: DataFrame, session_gap: timedelta = FreshnessPolicy().fresh
) -> DataFrame:
    """Split each run's ``aggregate_hourly_arrivals`` output into sessions at gaps of ``session_gap`` or longer.

    A gap of an hour or more cannot fall within one hourly bucket, so the result matches sessionizing the raw rows.
    """
    if session_gap < timedelta(hours=1):
        raise ValueError("a stall must last at least an hour")
    run_window = Window.partitionBy("run_id").orderBy("hour")
    first_arrival = F.col("first_arrival")
    prev_arrival = F.lag("last_arrival").over(run_window)
    stall_hours = F.when(
        first_arrival - prev_arrival >= interval_literal(session_gap),
        hours_between(prev_arrival, first_arrival),
    )
    return (
        hourly_arrivals.withColumn("stall_hours", stall_hours)
        .withColumn("burst", F.count("stall_hours").over(run_window))
        .groupBy("run_id", "burst")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("row_count").alias("row_count"),
            F.max("stall_hours").alias("stall_hours"),
        )
        .drop("burst")
    )


def _get_latest_arrivals(df: DataFrame, group_by: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*group_by).agg(F.max("ingested_at").alias("last_arrival"))
