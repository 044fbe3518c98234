"""Plans that replay stored tables through the streaming jobs, each in its own scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.masking import Masker
from sluiceway.plans.common import SAMPLE_SALT, open_warehouse_with_production
from sluiceway.runtime import new_scratch_path
from sluiceway.schemas import TRANSACTION_FIELDS
from sluiceway.sources.inputs import input_path
from sluiceway.streaming.load import PageStream, PublishStream, UserStream
from sluiceway.streaming.monitors import (
    ArrivalBursts,
    AuditCounters,
    HourlyTotals,
    PendingSettlements,
)


def stream_ingest_pages(spark: SparkSession, source: str) -> DataFrame:
    """Stage records from API responses as they arrive, ingesting each page only once."""
    job = PageStream(spark, new_scratch_path(spark, "stream"))
    return job.replay(input_path(source, "api_responses")).drop("ingested_at")


def stream_publish_new_ids(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Append eligible, unpublished transactions to production as they arrive and return the appended rows."""
    warehouse = open_warehouse_with_production(spark, source, None)
    job = PublishStream(
        spark, warehouse.path("streams/publish"), warehouse.production, Masker(salt)
    )
    appended_df = job.replay(input_path(source, "staged_transactions")).filter(
        "src_seq IS NOT NULL"
    )
    return appended_df.select(
        "transaction_id", "src_seq", *TRANSACTION_FIELDS[1:], "data_quality_score"
    )


def stream_dim_users(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update the user dimension from the stream of published rows."""
    return UserStream(spark, new_scratch_path(spark, "stream")).replay(
        input_path(source, "prod_transactions")
    )


def stream_audit_counters(spark: SparkSession, source: str) -> DataFrame:
    """Maintain data quality counters for each run while its batch is loading."""
    return AuditCounters(spark, new_scratch_path(spark, "stream")).replay(
        input_path(source, "staged_transactions")
    )


def stream_hourly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Maintain totals per hour and currency, including late-arriving data and ignoring duplicates."""
    return HourlyTotals(spark, new_scratch_path(spark, "stream")).replay(
        input_path(source, "staged_transactions")
    )


def stream_arrival_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each run's arrivals to detect loads that stalled for two hours or more."""
    return ArrivalBursts(spark, new_scratch_path(spark, "stream")).replay(
        input_path(source, "staged_transactions")
    )


def stream_pending_settlement(spark: SparkSession, source: str) -> DataFrame:
    """Track pending transactions and report whether each settles within three days."""
    return PendingSettlements(spark, new_scratch_path(spark, "stream")).replay(
        input_path(source, "staged_transactions")
    )
