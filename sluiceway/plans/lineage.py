"""Record lineage and analyse dependencies across the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs.monitor import record_lineage
from sluiceway.operators import lineage
from sluiceway.operators.validation import find_unhealthy_tables
from sluiceway.plans.common import (
    open_warehouse,
    read_freshness_log,
    read_lineage_log,
    read_runs,
    read_validation_log,
)


def lineage_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the load's declared nodes and edges for every run, and return the new rows."""
    return record_lineage(read_runs(spark, source), open_warehouse(spark, target)).drop(
        "dag_id", "recorded_at"
    )


def lineage_resolve_edges(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the endpoints of recorded edges to node IDs, flagging any that can't be resolved."""
    return lineage.resolve_edges(read_lineage_log(spark, source))


def lineage_graph_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the dependencies added or removed between consecutive executions of each load."""
    return lineage.detect_graph_changes(read_lineage_log(spark, source))


def lineage_downstream_impact(spark: SparkSession, source: str) -> DataFrame:
    """Return all downstream dependents of each table and model, across loads."""
    return lineage.compute_downstream_impact(_read_current_edges(spark, source))


def lineage_rebuild_levels(spark: SparkSession, source: str) -> DataFrame:
    """Sort tables and models into topological levels so that a backfill rebuilds each after its inputs."""
    return lineage.compute_rebuild_levels(_read_current_edges(spark, source))


def lineage_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Find circular dependencies among tables and models."""
    return lineage.find_cycles(_read_current_edges(spark, source))


def lineage_independent_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group tables and models into connected components that can be migrated or rebuilt independently."""
    return lineage.find_connected_components(_read_current_edges(spark, source))


def lineage_stale_propagation(spark: SparkSession, source: str) -> DataFrame:
    """Find tables and models downstream of a stale or blocked table, along with the nearest upstream cause."""
    unhealthy_tables = find_unhealthy_tables(
        read_validation_log(spark, source), read_freshness_log(spark, source)
    )
    return lineage.find_impacted_nodes(
        _read_current_edges(spark, source), unhealthy_tables
    )


def _read_current_edges(spark: SparkSession, source: str) -> DataFrame:
    return lineage.get_current_edges(read_lineage_log(spark, source))
