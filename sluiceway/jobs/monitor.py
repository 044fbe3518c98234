"""Record freshness and lineage for every run, regardless of its outcome."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators.freshness import (
    FreshnessPolicy,
    Schedule,
    compute_run_freshness,
    compute_scheduled_freshness,
)
from sluiceway.operators.lineage import Edge, Node, build_lineage_records
from sluiceway.quality.gate import STAGING_TABLE
from sluiceway.runtime import checkpoint, collect_configuration

log = logging.getLogger(__name__)

LOAD_NAME = "daily_transactions"

# Lineage nodes for this load's tables and models. Other loads' lineage references them by these names.
_API_NODE = Node("API Transacciones", "source", "Paged feed of payments")
_STAGING_NODE = Node(
    STAGING_TABLE, "table", "Each run's batch, unaudited", "audit", "raw_transactions"
)
_PRODUCTION_NODE = Node(
    "prod.raw_transactions",
    "table",
    "Audited, masked payments",
    "prod",
    "raw_transactions",
)
_STANDARDISED_NODE = Node.model(
    "staging", "stg_raw_transactions", "Payments with standard labels"
)
_ENRICHED_NODE = Node.model(
    "intermediate", "int_transactions_enriched", "Payments with user history"
)
_FACT_NODE = Node.model("analytics", "fct_transactions", "Payments of good quality")
_USERS_NODE = Node.model("analytics", "dim_users", "One row per user")

LOAD_LINEAGE = (
    Edge(_API_NODE, _STAGING_NODE, "Fetch all pages and type their records"),
    Edge(_STAGING_NODE, _PRODUCTION_NODE, "Audit, filter, mask and append unseen ids"),
    Edge(_PRODUCTION_NODE, _STANDARDISED_NODE, "Trim labels and unify their case"),
    Edge(_STANDARDISED_NODE, _ENRICHED_NODE, "Add running totals per user"),
    Edge(_ENRICHED_NODE, _FACT_NODE, "Keep rows that reach the quality threshold"),
    Edge(_ENRICHED_NODE, _USERS_NODE, "Sum up each user"),
)


def monitor_freshness(
    staged: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    policy: FreshnessPolicy = FreshnessPolicy(),
) -> DataFrame:
    """Check and log the freshness of each run's latest arrival. Late data logs a warning but never fails the job."""
    freshness_df = checkpoint(
        compute_run_freshness(staged, runs, STAGING_TABLE, policy)
    )
    warehouse.freshness_log.append_missing(freshness_df)
    for late_run in collect_configuration(
        freshness_df.filter("status != 'FRESH'"), "runs"
    ):
        log.warning(
            "run %d is %s: last arrival %s",
            late_run.run_id,
            late_run.status,
            late_run.actual_arrival_time,
        )
    return freshness_df


def watch_freshness(
    staged: DataFrame,
    schedule: Schedule,
    warehouse: Warehouse,
    policy: FreshnessPolicy = FreshnessPolicy(),
) -> DataFrame:
    """Check and log staging freshness on an independent schedule, so that missed loads are also detected.

    Late data logs one warning per status but never fails the job.
    """
    freshness_df = checkpoint(
        compute_scheduled_freshness(staged, schedule, STAGING_TABLE, policy)
    )
    warehouse.freshness_log.append_missing(freshness_df)
    late_counts = (
        freshness_df.filter("status != 'FRESH'")
        .groupBy("status")
        .agg(F.count("*"), F.max("checked_at"))
    )
    for status, check_count, last_checked_at in late_counts.collect():
        log.warning(
            "%s is %s at %d checks, last at %s",
            STAGING_TABLE,
            status,
            check_count,
            last_checked_at,
        )
    return freshness_df


def record_lineage(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the load's lineage graph for each run not yet recorded, and return the new rows.

    Each run's rows are exploded from a single row after the last shuffle, so they are written to the
    same file and become visible atomically.
    """
    unrecorded_runs = runs.join(
        warehouse.lineage_log.read(), ["run_id", "dag_execution_id"], "left_anti"
    )
    return warehouse.lineage_log.append(
        build_lineage_records(unrecorded_runs, LOAD_NAME, LOAD_LINEAGE)
    )
