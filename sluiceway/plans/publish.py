"""Plans for publishing to production: individual steps, end-to-end jobs and reconciliation reports."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.times import timestamp_ntz_literal
from sluiceway.jobs.daily import run_daily_load
from sluiceway.jobs.maintenance import apply_corrections
from sluiceway.jobs.publish import audit_runs, publish_batch, publish_runs
from sluiceway.operators import publish, reconcile
from sluiceway.operators.masking import Masker
from sluiceway.plans.common import (
    SAMPLE_NOW,
    SAMPLE_SALT,
    read_audit_inputs,
    create_masker,
    read_production,
    read_responses,
    read_runs,
    read_staged,
    read_suites,
    open_warehouse_with_production,
)
from sluiceway.quality.gate import get_audit_status
from sluiceway.runtime import union_all
from sluiceway.schemas import LONG, PUBLISHED, MONEY_TOTAL
from sluiceway.sources.inputs import read_input
from sluiceway.sources.jdbc import Database, JdbcTable, create_embedded_database

log = logging.getLogger(__name__)


def daily_load_end_to_end(
    spark: SparkSession, source: str, target: str | None = None, salt: str | None = None
) -> DataFrame:
    """Run the full daily load for every run with recorded responses and return one report row per run."""
    masker = create_masker(target, salt)
    warehouse = open_warehouse_with_production(spark, source, target)
    responses_df = read_responses(spark, source)
    runs_df = read_runs(spark, source)
    return run_daily_load(
        responses_df, runs_df, read_suites(spark, source), warehouse, masker
    )


def write_audit_publish(
    spark: SparkSession, source: str, target: str | None = None, salt: str | None = None
) -> DataFrame:
    """Audit every staged batch, publish the passing batches in run order, and return metrics per run."""
    masker = create_masker(target, salt)
    warehouse = open_warehouse_with_production(spark, source, target)
    staged_df, runs_df, suites = read_audit_inputs(spark, source)
    audit = audit_runs(staged_df, runs_df, suites, warehouse)
    return publish_runs(staged_df, audit, warehouse.production, masker).metrics


def publish_to_production(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    salt: str | None = None,
    now: datetime = SAMPLE_NOW,
) -> DataFrame:
    """Publish all staged rows as one approved batch, log the metrics, and return the appended rows."""
    masker = create_masker(target, salt)
    production_table = open_warehouse_with_production(spark, source, target).production
    result = publish_batch(
        read_staged(spark, source), True, production_table, masker, now
    )
    log.info("published: %s", result.metrics.first().asDict())
    return result.appended.select(PUBLISHED.names)


def publish_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    salt: str | None = None,
    now: datetime = SAMPLE_NOW,
) -> DataFrame:
    """Publish all staged rows as one approved batch and return the full updated production table."""
    masker = create_masker(target, salt)
    production_table = open_warehouse_with_production(spark, source, target).production
    publish_batch(read_staged(spark, source), True, production_table, masker, now)
    return production_table.read().select(PUBLISHED.names)


def publish_append_jdbc(
    spark: SparkSession,
    source: str,
    database: Database | None = None,
    salt: str | None = None,
    now: datetime = SAMPLE_NOW,
) -> DataFrame:
    """Copy production into a JDBC table and publish the staged rows to it twice.

    The second publish demonstrates idempotency: a retry appends nothing. Returns one report row per publish.
    """
    masker = create_masker(database, salt)
    production_table = JdbcTable(
        spark,
        database or create_embedded_database(spark),
        "prod_transactions",
        PUBLISHED,
        publish.KEY,
    )
    production_table.append(
        publish.filter_unpublished(
            read_production(spark, source), production_table.read()
        )
    )

    def publish_and_report(attempt: int) -> DataFrame:
        metrics_df = publish_batch(
            read_staged(spark, source), True, production_table, masker, now
        ).metrics
        row_count, total_amount = (
            production_table.read().agg(F.count("*"), money_sum("amount")).first()
        )
        return metrics_df.select(
            F.lit(attempt).alias("publish_no"),
            "records_published",
            "duplicate_records",
            "records_filtered",
            F.lit(row_count).cast(LONG).alias("production_rows"),
            F.lit(total_amount).cast(MONEY_TOTAL).alias("production_amount"),
        )

    return union_all([publish_and_report(1), publish_and_report(2)])


def publish_upsert_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    salt: str | None = None,
    now: datetime = SAMPLE_NOW,
) -> DataFrame:
    """Upsert the staged rows into production, keeping the latest version of each transaction."""
    masker = create_masker(target, salt)
    production_table = open_warehouse_with_production(spark, source, target).production
    merged_df = apply_corrections(
        read_staged(spark, source), production_table, masker, now
    )
    return merged_df.select(
        publish.KEY, *publish.PAYLOAD, "processed_at", "merge_action"
    )


def publish_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the staged rows that are eligible for production."""
    return publish.filter_eligible(read_staged(spark, source))


def publish_enrich(
    spark: SparkSession, source: str, now: datetime = SAMPLE_NOW
) -> DataFrame:
    """Add the data quality score and processing timestamp to the eligible rows."""
    return publish.enrich(publish_filter(spark, source), timestamp_ntz_literal(now))


def publish_anti_join(
    spark: SparkSession,
    source: str,
    salt: str = SAMPLE_SALT,
    now: datetime = SAMPLE_NOW,
) -> DataFrame:
    """Return the rows that publishing all staged rows would append (dry run, nothing is written)."""
    return publish.get_rows_to_append(
        read_staged(spark, source),
        read_production(spark, source),
        Masker(salt),
        timestamp_ntz_literal(now),
    )


def publish_metrics(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Return the metrics that publishing all staged rows would report (dry run, nothing is written)."""
    counts_df = publish.compute_publish_counts(
        read_staged(spark, source), publish_anti_join(spark, source, salt)
    )
    return publish.compute_publish_metrics(counts_df, reason=F.lit(None)).drop("reason")


def publish_dedup(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Deduplicate the eligible rows by ID and report the number of copies and distinct versions of each."""
    return reconcile.build_duplicate_report(read_staged(spark, source), Masker(salt))


def publish_row_outcomes(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Report whether each staged row would be published after the audit, or why it would be excluded."""
    staged_df, runs_df, suites = read_audit_inputs(spark, source)
    audit_status_df = get_audit_status(staged_df, runs_df, suites)
    return reconcile.classify_row_outcomes(
        staged_df, audit_status_df, read_production(spark, source), Masker(salt)
    )


def publish_held_back(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Summarize the unpublished payments in each blocked run to help prioritize batch repairs."""
    staged_df, runs_df, suites = read_audit_inputs(spark, source)
    audit_status_df = get_audit_status(staged_df, runs_df, suites)
    return reconcile.summarize_blocked_payments(
        staged_df, audit_status_df, read_production(spark, source), Masker(salt)
    )


def publish_double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find likely double charges: matching payments minutes apart that deduplication misses as their IDs differ."""
    return reconcile.detect_double_charges(read_staged(spark, source))


def checkout_double_charges(spark: SparkSession, source: str) -> DataFrame:
    """Find likely double charges in the staged checkouts, pairing each with the preceding charge."""
    return reconcile.detect_double_charges(
        read_input(spark, source, "staged_checkouts")
    )


def publish_ignored_changes(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Find corrections and reversals of published transactions, which the insert-only publish ignores."""
    return reconcile.find_ignored_changes(
        read_staged(spark, source), read_production(spark, source), Masker(salt)
    )


def reconcile_run_totals(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Compute control totals per run and currency to reconcile all staged row counts and amounts."""
    return reconcile.compute_control_totals(
        read_staged(spark, source), read_production(spark, source), Masker(salt)
    )


def transaction_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild each transaction's status history from its repeated deliveries."""
    return reconcile.build_status_history(read_staged(spark, source))
