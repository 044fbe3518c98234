"""End-to-end daily load, from recorded API responses to rebuilt models."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum, or_zero
from sluiceway.jobs.ingest import ingest_responses
from sluiceway.jobs.models import rebuild_models
from sluiceway.jobs.monitor import monitor_freshness, record_lineage
from sluiceway.jobs.publish import audit_runs, publish_runs
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators.masking import Masker
from sluiceway.operators.ordered import OrderedRows
from sluiceway.quality.suites import Suites
from sluiceway.runtime import broadcast_runs, checkpoint, run_concurrently

SOURCE_ORDER = ("feed_id", "page", "record_index")


def run_daily_load(
    responses: DataFrame,
    runs: DataFrame,
    suites: Suites,
    warehouse: Warehouse,
    masker: Masker,
) -> DataFrame:
    """Stage, audit, publish and model each run in ``runs`` that has responses. Return one report row per run.

    A blocked run leaves production unchanged and doesn't block later runs. Freshness and lineage are
    recorded even if a phase raises; if ingestion raises, they are recorded for all of ``runs``. Every
    phase is idempotent, so this is safe to rerun after an interruption.
    """
    try:
        ingest_result = ingest_responses(
            responses.join(broadcast_runs(runs), "run_id", "left_semi"), warehouse
        )
    except Exception:
        monitor_freshness(warehouse.staged(), runs, warehouse)
        record_lineage(runs, warehouse)
        raise
    runs = checkpoint(runs.join(ingest_result.metrics, "run_id"))

    def audit_publish_and_model() -> DataFrame:
        audit = audit_runs(ingest_result.staged, runs, suites, warehouse)
        publish_runs(
            ingest_result.staged, audit, warehouse.production, masker, SOURCE_ORDER
        )
        rebuild_models(warehouse)
        return audit.verdicts()

    audit_results, freshness_df, _ = run_concurrently(
        warehouse.spark,
        audit_publish_and_model,
        partial(monitor_freshness, ingest_result.staged, runs, warehouse),
        partial(record_lineage, runs, warehouse),
    )
    return (
        runs.select("run_id", "records_inserted", "errors", "pages_processed")
        .join(audit_results.select("run_id", "blocked_by"), "run_id")
        .join(compute_production_growth(warehouse.production.read(), runs), "run_id")
        .join(freshness_df.selectExpr("run_id", "status AS freshness"), "run_id")
    )


def compute_production_growth(production_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's published row count and amount, plus cumulative production row and user counts.

    Rows with a null ``run_id`` are treated as predating all runs.
    """
    # Pre-aggregate to one row per user and run, regardless of how many transactions the user has.
    user_runs = production_df.groupBy("user_id", "run_id").agg(
        F.count("*").alias("rows"), money_sum("amount").alias("amount")
    )
    is_first_run = (
        F.row_number().over(Window.partitionBy("user_id").orderBy("run_id")) == 1
    )
    user_runs = user_runs.withColumn("users", is_first_run.cast("long"))
    changes = runs.select("run_id").unionByName(user_runs, allowMissingColumns=True)
    run_metrics = changes.groupBy("run_id").agg(
        or_zero(F.sum("rows")).alias("records_published"),
        money_sum("amount").alias("published_amount"),
        or_zero(F.sum("users")).alias("new_users"),
    )
    running_totals = {
        "production_rows": F.col("records_published"),
        "production_users": F.col("new_users"),
    }
    return (
        OrderedRows(run_metrics, [], ["run_id"], sized_like=runs)
        .add(running_totals)
        .rows.drop("new_users")
    )
