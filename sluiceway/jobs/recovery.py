"""Recovery jobs that repair runs blocked by the quality gate and roll back published runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum, or_zero
from sluiceway.jobs.publish import get_approved_rows, check_id_mask, publish_runs
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators.masking import Masker
from sluiceway.operators.publish import KEY, get_first_eligible_rows
from sluiceway.quality.gate import Audit
from sluiceway.quality.rows import with_failed_checks
from sluiceway.quality.suites import Suites
from sluiceway.runtime import checkpoint, collect_run_ids, create_literal_df
from sluiceway.schemas import RUNS


def repair_runs(
    staged_df: DataFrame,
    audit: Audit,
    suites: Suites,
    warehouse: Warehouse,
    masker: Masker,
) -> DataFrame:
    """Quarantine the invalid rows of blocked runs, re-audit the remaining rows, and publish the runs that pass.

    A row is quarantined if its user id or key is null, or if it fails a row-level check in its run's critical suite.
    Runs that still fail batch-level checks stay blocked. Returns one report row per blocked run.
    """
    blocked_df = checkpoint(
        audit.decisions.filter("NOT audit_passed").select(
            *RUNS.names, "blocked_by", "row_count"
        )
    )
    runs_df = blocked_df.select(RUNS.names)
    checked_df = with_failed_checks(
        staged_df.filter(F.col("run_id").isin(collect_run_ids(runs_df))),
        runs_df,
        suites,
    )
    is_invalid = F.isnull("user_id") | F.isnull(KEY) | (F.col("critical_checks") != "")
    invalid_df = checked_df.filter(is_invalid).drop("warning_checks")
    warehouse.table("audit/repair_quarantine", invalid_df.schema).append_missing(
        invalid_df
    )

    valid_df = checked_df.filter(~is_invalid).select(staged_df.columns)
    repair_audit = Audit(valid_df, runs_df, suites, gate_only=True)
    warehouse.validation_log.append(repair_audit.log_rows())
    appended_df = publish_runs(
        valid_df, repair_audit, warehouse.production, masker
    ).appended

    decisions_df = repair_audit.decisions.selectExpr(
        "run_id", "row_count AS remaining_rows", "blocked_by AS still_blocked_by"
    )
    totals_df = appended_df.groupBy("run_id").agg(
        F.count("*").alias("rows"), money_sum("amount").alias("amount")
    )
    return (
        blocked_df.join(decisions_df, "run_id")
        .join(totals_df, "run_id", "left")
        .select(
            "run_id",
            "blocked_by",
            F.expr("row_count - remaining_rows AS quarantined_rows"),
            "remaining_rows",
            "still_blocked_by",
            or_zero("rows").alias("records_published"),
            or_zero("amount").alias("published_amount"),
        )
    )


def rollback_run(
    run_id: int,
    staged_df: DataFrame,
    audit: Audit,
    warehouse: Warehouse,
    masker: Masker,
) -> DataFrame:
    """Roll back a published run as if it had been blocked. ``audit`` must cover the runs published after it.

    Each row the run appended is ``replaced`` by the first eligible row with the same id in a later passing run,
    or ``removed`` if there is none. All changes are applied atomically in a single patch.
    The run is marked finished so that a backfill does not republish it. Returns the affected ids with their
    ``rollback_action``; the result is empty if the run was already rolled back.
    """
    production = warehouse.production
    check_id_mask(production, masker)
    warehouse.finished_runs.append_missing(
        create_literal_df(warehouse.spark, [(run_id,)], warehouse.finished_runs.schema)
    )

    rollback_keys_df = production.read().filter(F.col("run_id") == run_id).select(KEY)
    later_rows_df = get_approved_rows(staged_df.filter(F.col("run_id") > run_id), audit)
    changes_df = rollback_keys_df.join(
        get_first_eligible_rows(
            later_rows_df, masker, F.col("as_of"), ["run_id", "src_seq"]
        ),
        KEY,
        "left",
    )
    has_no_replacement = F.isnull("run_id")
    action = F.when(has_no_replacement, "removed").otherwise("replaced")
    return production.patch(changes_df, is_removal=has_no_replacement).select(
        KEY, action.alias("rollback_action")
    )
