"""Audit and publish phases of write-audit-publish. Only batches that pass the audit are written to production."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import timestamp_ntz_literal
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators.masking import Masker, MaskingError
from sluiceway.operators.publish import (
    get_rows_to_append,
    compute_publish_counts,
    compute_publish_metrics,
    publish_block_reason,
)
from sluiceway.quality.evaluate import CHECK_REGISTRY
from sluiceway.quality.gate import Audit
from sluiceway.quality.rules import CheckRegistry
from sluiceway.quality.suites import Suites
from sluiceway.runtime import collect_configuration, collect_run_ids, create_literal_df
from sluiceway.schemas import BOOLEAN, RUNS, select_fields
from sluiceway.sources.jdbc import JdbcTable
from sluiceway.sources.tables import Table

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """The rows appended to production and the publish metrics."""

    appended: DataFrame
    metrics: DataFrame


def audit_runs(
    staged_df: DataFrame,
    runs_df: DataFrame,
    suites: Suites,
    warehouse: Warehouse,
    registry: CheckRegistry = CHECK_REGISTRY,
) -> Audit:
    """Audit each run's batch and append the results to the validation log, skipping any already logged."""
    audit = Audit(staged_df, runs_df, suites, registry, gate_only=True)
    warehouse.validation_log.append_missing(audit.log_rows())
    return audit


def check_id_mask(
    production: Table | JdbcTable, masker: Masker
) -> Callable[[], None] | None:
    """Raise if production's ids were masked with a different salt or rules, as all existing ids would look new.

    If production has no masking fingerprint yet, return a ``before_commit`` callback that writes it.
    """
    if (stored_fingerprint := production.read_seal()) is None:
        return partial(production.write_seal, masker.id_fingerprint())
    if stored_fingerprint != masker.id_fingerprint():
        raise MaskingError(
            "production's ids were masked with another salt or other rules"
        )
    return None


def publish_batch(
    batch: DataFrame,
    audit_passed: bool | None,
    production: Table | JdbcTable,
    masker: Masker,
    now: datetime,
) -> PublishResult:
    """Append a batch's new rows to production if its audit passed.

    Rows are deduplicated against production itself, so a retry after any failure appends only
    the rows that are still missing. Invalid masking rules raise before anything is written.
    """
    if audit_passed:
        new_rows_df = get_rows_to_append(
            batch, production.read(), masker, timestamp_ntz_literal(now)
        )
        appended_df = production.append(new_rows_df, check_id_mask(production, masker))
    else:
        appended_df = create_literal_df(production.spark, [], production.schema)
    block_reason = publish_block_reason(F.lit(audit_passed).cast(BOOLEAN))
    return PublishResult(
        appended_df,
        compute_publish_metrics(
            compute_publish_counts(batch, appended_df), block_reason
        ),
    )


def publish_runs(
    staged_df: DataFrame,
    audit: Audit,
    production: Table | JdbcTable,
    masker: Masker,
    source_order: Sequence[str] = ("src_seq",),
) -> PublishResult:
    """Append the new rows of every run that passed its audit, and compute metrics for each audited run.

    Publishing runs sequentially would take each id from the first passing run that contains it. Deduplicating
    by run and source order gives the same result with one scan of production instead of one per run.
    """
    approved_df = get_approved_rows(staged_df, audit)
    new_rows_df = get_rows_to_append(
        approved_df,
        production.read(),
        masker,
        F.col("as_of"),
        ["run_id", *source_order],
    )
    appended_df = production.append(new_rows_df, check_id_mask(production, masker))
    decisions_df = audit.decisions.selectExpr(
        "run_id", "audit_passed", "row_count AS records_staged"
    )
    counts_df = decisions_df.join(
        compute_publish_counts(approved_df, appended_df, ["run_id"]).drop(
            "records_staged"
        ),
        "run_id",
        "left",
    )
    return PublishResult(
        appended_df,
        compute_publish_metrics(
            counts_df, publish_block_reason(F.col("audit_passed")), ["run_id"]
        ),
    )


def get_approved_rows(staged_df: DataFrame, audit: Audit) -> DataFrame:
    """Return the staged rows of runs that passed the audit, each with its run's ``as_of`` timestamp."""
    as_of_by_run = {}
    for run_id, as_of, blocked_by in collect_configuration(
        audit.decisions["run_id", "as_of", "blocked_by"], "runs"
    ):
        if blocked_by:
            log.warning("run %d is blocked by %s", run_id, blocked_by)
        else:
            as_of_by_run[run_id] = as_of
    passed_runs_df = create_literal_df(
        staged_df.sparkSession,
        as_of_by_run.items(),
        select_fields(RUNS, "run_id", "as_of"),
    )
    return staged_df.filter(F.col("run_id").isin(list(as_of_by_run))).join(
        F.broadcast(passed_runs_df), "run_id"
    )


def backfill(
    staged_df: DataFrame,
    runs_df: DataFrame,
    suites: Suites,
    warehouse: Warehouse,
    masker: Masker,
    runs_per_step: int = 31,
) -> None:
    """Audit and publish all unfinished runs in order, ``runs_per_step`` at a time.

    A step is marked finished only after its append. If the job fails in between, the next call
    retries that step, logging and appending only what is missing.
    """
    run_ids = collect_run_ids(
        runs_df.join(warehouse.finished_runs.read(), "run_id", "left_anti")
    )
    for start in range(0, len(run_ids), runs_per_step):
        step_runs_df = runs_df.filter(
            F.col("run_id").isin(run_ids[start : start + runs_per_step])
        )
        publish_runs(
            staged_df,
            audit_runs(staged_df, step_runs_df, suites, warehouse),
            warehouse.production,
            masker,
        )
        warehouse.finished_runs.append(step_runs_df)
