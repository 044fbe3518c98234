"""Plans for running the load against a SQL database, repairing blocked batches and rolling back published runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.jobs.execution import Run, execute_run
from sluiceway.jobs.publish import audit_runs, publish_runs
from sluiceway.jobs.recovery import repair_runs, rollback_run
from sluiceway.jobs.warehouse import DatabaseWarehouse, Warehouse
from sluiceway.operators.publish import KEY, filter_unpublished
from sluiceway.plans.common import (
    read_audit_inputs,
    create_masker,
    read_production,
    read_responses,
    read_runs,
    read_suites,
    open_warehouse_with_production,
)
from sluiceway.runtime import (
    collect_configuration,
    create_literal_df,
    new_scratch_path,
    run_concurrently,
)
from sluiceway.schemas import LONG, STRING, MONEY_TOTAL, columns
from sluiceway.sources.jdbc import Database, JdbcTable, create_embedded_database

# The sample run to roll back when no run_id is given.
SAMPLE_BAD_RUN = 1205

_DATABASE_STATE_SCHEMA = columns(
    run_id=LONG,
    staging_rows=LONG,
    staging_amount=MONEY_TOTAL,
    production_rows=LONG,
    production_amount=MONEY_TOTAL,
    validation_rows=LONG,
    freshness_rows=LONG,
    lineage_rows=LONG,
    logged_suite=STRING,
    logged_failures=STRING,
    logged_freshness=STRING,
)


def daily_load_in_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: Database | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Replay the recorded runs, storing the staging, production and log tables in a SQL database.

    Models and rejected records are written to the ``target`` directory. Returns the database state after each run.
    """
    masker = create_masker(database or target, salt)
    suites = read_suites(spark, source)
    root = target or new_scratch_path(spark, "warehouse")
    warehouse = DatabaseWarehouse(
        spark, root, database or create_embedded_database(spark)
    )
    warehouse.production.append(
        filter_unpublished(read_production(spark, source), warehouse.production.read())
    )

    responses = read_responses(spark, source)
    states = []
    recorded_runs = read_runs(spark, source).join(
        responses.select("run_id").distinct(), "run_id"
    )
    for row in sorted(collect_configuration(recorded_runs, "runs")):
        run = Run(row.run_id, row.critical_suite, row.warning_suite, row.as_of)
        execute_run(
            run,
            partial(responses.where, F.col("run_id") == run.run_id),
            suites,
            warehouse,
            masker,
        )
        states.append(_get_database_state(warehouse, run.run_id))
    return create_literal_df(spark, states, _DATABASE_STATE_SCHEMA)


def repair_blocked_batches(
    spark: SparkSession, source: str, target: str | None = None, salt: str | None = None
) -> DataFrame:
    """Publish batches that pass the audit, then quarantine the failing rows of blocked batches and retry the rest."""
    masker = create_masker(target, salt)
    warehouse = open_warehouse_with_production(spark, source, target)
    staged, runs, suites = read_audit_inputs(spark, source)
    audit = audit_runs(staged, runs, suites, warehouse)
    publish_runs(
        _filter_unfinished_runs(staged, warehouse), audit, warehouse.production, masker
    )
    return repair_runs(staged, audit, suites, warehouse, masker)


def publish_rollback_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    salt: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Publish batches that pass the audit, roll back one run, and report the rollback action per published ID."""
    if run_id is None and target is not None:
        raise ValueError("name the run to withdraw")
    masker = create_masker(target, salt)
    warehouse = open_warehouse_with_production(spark, source, target)
    staged, runs, suites = read_audit_inputs(spark, source)
    audit = audit_runs(staged, runs, suites, warehouse)
    publish_runs(
        _filter_unfinished_runs(staged, warehouse), audit, warehouse.production, masker
    )

    actions = rollback_run(
        SAMPLE_BAD_RUN if run_id is None else run_id, staged, audit, warehouse, masker
    )
    remaining = (
        warehouse.production.read()
        .join(actions, KEY, "left")
        .fillna({"rollback_action": "kept"})
    )
    report = remaining[
        KEY,
        "rollback_action",
        "user_id",
        "amount",
        "currency",
        "transaction_date",
        "processed_at",
    ]
    return report.unionByName(
        actions.filter("rollback_action = 'removed'"), allowMissingColumns=True
    )


def _filter_unfinished_runs(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    return staged.join(warehouse.finished_runs.read(), "run_id", "left_anti")


def _get_database_state(warehouse: DatabaseWarehouse, run_id: int) -> tuple:
    def compute_totals(table: JdbcTable) -> DataFrame:
        return table.read().agg(F.count("*"), money_sum("amount"))

    def read_log_entry(table: JdbcTable, *exprs: str) -> DataFrame:
        return (
            table.read()
            .filter(F.col("run_id") == run_id)
            .selectExpr(*[f"first({expr})" for expr in exprs])
        )

    staging_totals, production_totals, validation, freshness = run_concurrently(
        warehouse.spark,
        compute_totals(warehouse.staging).first,
        compute_totals(warehouse.production).first,
        read_log_entry(
            warehouse.validation_log,
            "expectation_suite_name",
            r"array_join(critical_failures, '\n')",
        ).first,
        read_log_entry(warehouse.freshness_log, "status").first,
    )
    logs = (warehouse.validation_log, warehouse.freshness_log, warehouse.lineage_log)
    return (
        run_id,
        *staging_totals,
        *production_totals,
        *[log.count() for log in logs],
        *validation,
        *freshness,
    )
