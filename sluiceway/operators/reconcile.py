"""Reconcile staged rows against production and explain why each is or isn't published."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.text import normalize_currency
from sluiceway.functions.times import day_of, interval_literal
from sluiceway.operators.keyed import first_per_key
from sluiceway.operators.masking import Masker
from sluiceway.operators.ordered import OrderedRows, as_of_join, stretches
from sluiceway.operators.publish import (
    KEY,
    PAYLOAD,
    filter_eligible,
    is_eligible,
    publish_block_reason,
    filter_unpublished,
)
from sluiceway.operators.skew import lookup
from sluiceway.runtime import broadcast_runs, materialize

DOUBLE_CHARGE_WINDOW = timedelta(minutes=30)
SETTLEMENT_WINDOW = timedelta(hours=72)
SETTLED_STATUSES = ("COMPLETED", "FAILED")


def build_duplicate_report(batch: DataFrame, masker: Masker) -> DataFrame:
    """Return each id's first eligible row, with its counts of occurrences, runs and distinct payloads."""
    eligible_df = filter_eligible(batch).withColumn("version", F.struct(*PAYLOAD))
    return (
        eligible_df.groupBy(KEY)
        .agg(
            F.min("src_seq").alias("src_seq"),
            F.min_by("user_id", "src_seq").alias("user_id"),
            F.min_by("amount", "src_seq").alias("amount"),
            F.count("*").alias("copy_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("version").alias("version_count"),
        )
        .withColumn(KEY, masker.masked_id(batch))
        .withColumnRenamed(KEY, "masked_id")
    )


def classify_row_outcomes(
    staged_df: DataFrame,
    audit_results_df: DataFrame,
    production_df: DataFrame,
    masker: Masker,
) -> DataFrame:
    """Assign each staged row an ``outcome``: ``published``, or the first reason the audit-gated publish drops it."""
    rejection_reason = (
        publish_block_reason(F.col("audit_passed"))
        .when(~F.col("status").eqNullSafe("COMPLETED"), "not_completed")
        .when(~(F.col("amount") > 0).eqNullSafe(True), "bad_amount")
    )
    outcomes_df = staged_df.join(
        broadcast_runs(audit_results_df.select("run_id", "audit_passed")),
        "run_id",
        "left",
    ).select("src_seq", "run_id", KEY, rejection_reason.alias("outcome"))
    # Most ids are new and unique. Looking up only duplicate or existing ids usually avoids shuffling the rows.
    conflicts_df = materialize(
        outcomes_df.filter(F.col("outcome").isNull())
        .groupBy(masker.masked_id(staged_df).alias("masked_id"))
        .agg(
            F.min(F.struct("run_id", "src_seq", KEY)).alias("winner"),
            F.count("*").alias("contenders"),
        )
        .join(
            production_df.selectExpr(f"{KEY} AS masked_id", "true AS is_known"),
            "masked_id",
            "left",
        )
        .filter("is_known OR contenders > 1")
        .selectExpr(
            f"winner.{KEY}",
            "is_known",
            "winner.run_id AS first_run",
            "winner.src_seq AS first_seq",
        )
    )
    dedup_outcome = (
        F.when(F.col("is_known"), "in_production")
        .when(F.col("first_run") != F.col("run_id"), "published_earlier")
        .when(F.col("first_seq") != F.col("src_seq"), "repeat_in_batch")
        .otherwise("published")
    )
    joined_df = lookup(
        outcomes_df,
        conflicts_df,
        [KEY],
        "left",
        spread_by=["src_seq"],
        sized_like=staged_df,
    )
    return joined_df.withColumn("outcome", F.coalesce("outcome", dedup_outcome)).select(
        outcomes_df.columns
    )


def summarize_blocked_payments(
    staged_df: DataFrame,
    audit_results_df: DataFrame,
    production_df: DataFrame,
    masker: Masker,
) -> DataFrame:
    """Count and sum the payments found in neither production nor a passing run, per blocked run and currency.

    A payment that appears in several blocked runs is attributed to the first.
    """
    audited_df = filter_eligible(staged_df).join(
        broadcast_runs(audit_results_df.select("run_id", "audit_passed")), "run_id"
    )
    is_blocked = ~F.col("audit_passed")
    deduplicated_df = first_per_key(
        audited_df.withColumn(KEY, masker.masked_id(staged_df)),
        [KEY],
        [is_blocked, "run_id", "src_seq"],
    )
    return (
        filter_unpublished(deduplicated_df.filter(is_blocked), production_df)
        .groupBy("run_id", normalize_currency())
        .agg(F.count("*").alias("held_rows"), money_sum("amount").alias("held_amount"))
    )


def detect_double_charges(
    staged_df: DataFrame, within: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Find payments that closely follow another with the same user, amount and currency but a different id.

    Deduplicating by id publishes both. Each payment is compared only with its immediate predecessor.
    """
    payments_df = first_per_key(filter_eligible(staged_df), [KEY], ["src_seq"]).dropna(
        subset="transaction_date"
    )
    charge_keys = ["user_id", "amount", "currency"]
    payments_df = materialize(
        payments_df.select(
            KEY, "user_id", "amount", normalize_currency(), "transaction_date"
        )
    )
    ordered_rows = OrderedRows(payments_df, charge_keys, ["transaction_date", KEY])
    lagged_df = ordered_rows.add(
        previous={"earlier_id": F.col(KEY), "earlier_date": F.col("transaction_date")}
    ).rows
    return lagged_df.filter(
        F.col("transaction_date") - F.col("earlier_date") <= interval_literal(within)
    )


def find_ignored_changes(
    staged_df: DataFrame, production_df: DataFrame, masker: Masker
) -> DataFrame:
    """Find staged rows that differ from their published version. An insert-only publish ignores these changes."""
    compare_cols = (*PAYLOAD, "status")
    values = F.struct(
        *[
            day_of(name).alias(name) if name == "transaction_date" else name
            for name in compare_cols
        ]
    )
    incoming_df = staged_df.filter(F.col(KEY).isNotNull()).select(
        "src_seq",
        masker.masked_id(staged_df).alias("masked_id"),
        values.alias("staged"),
    )
    published_df = production_df.select(
        F.col(KEY).alias("masked_id"), values.alias("published")
    )
    changed_fields = [
        F.expr(f"IF(staged.{name} <=> published.{name}, NULL, '{name}')")
        for name in compare_cols
    ]
    return (
        lookup(incoming_df, published_df, ["masked_id"], "inner", spread_by=["src_seq"])
        .select(
            "src_seq",
            "masked_id",
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.col("staged.amount").alias("staged_amount"),
            F.col("published.amount").alias("published_amount"),
        )
        .filter(F.col("changed_fields") != "")
    )


def compute_control_totals(
    staged_df: DataFrame, production_df: DataFrame, masker: Masker
) -> DataFrame:
    """Break down the staged amount per run and currency into ineligible, already published, duplicate and new."""
    group_cols = ["run_id", "currency"]
    normalized_df = staged_df.withColumn("currency", normalize_currency())
    ineligible_df = normalized_df.filter(~is_eligible().eqNullSafe(True)).selectExpr(
        *group_cols, "1 AS row_count", "amount AS total", "'ineligible' AS kind"
    )
    # Each id has at most one row per run and currency here, so the window partitions below stay small.
    id_totals_df = (
        filter_eligible(normalized_df)
        .groupBy(KEY, *group_cols)
        .agg(
            F.count("*").alias("row_count"),
            money_sum("amount").alias("total"),
            F.min("src_seq").alias("first_seq"),
            F.min_by("amount", "src_seq").alias("first_amount"),
        )
        .withColumn(KEY, masker.masked_id(staged_df))
        .join(production_df.select(KEY, F.lit(True).alias("is_known")), KEY, "left")
    )
    is_first = F.col("first_seq") == F.min("first_seq").over(Window.partitionBy(KEY))
    id_totals_df = id_totals_df.withColumn(
        "kind", F.when(F.col("is_known"), "known").when(is_first, "new")
    )

    def sum_for_kind(kind: str, amount_col: str) -> Column:
        return money_sum(F.when(F.col("kind") == kind, F.col(amount_col)))

    subtotals = {
        "ineligible_amount": sum_for_kind("ineligible", "total"),
        "known_amount": sum_for_kind("known", "total"),
        "new_amount": sum_for_kind("new", "first_amount"),
    }
    return (
        id_totals_df.unionByName(ineligible_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("staged_rows"),
            F.count_if(F.col("kind") == "new").alias("new_rows"),
            money_sum("total").alias("staged_amount"),
            *[amount.alias(name) for name, amount in subtotals.items()],
        )
        .selectExpr(
            "* EXCEPT (new_amount)",
            "staged_amount - ineligible_amount - known_amount - new_amount AS repeated_amount",
            "new_amount",
        )
    )


def build_status_history(staged_df: DataFrame) -> DataFrame:
    """Build each transaction's status history as numbered versions with validity intervals (SCD Type 2)."""
    events_df = staged_df.select(KEY, "status", "ingested_at", "src_seq").filter(
        F.col(KEY).isNotNull() & F.col("status").isNotNull()
    )
    return stretches(events_df, [KEY], ["ingested_at", "src_seq"], "status").select(
        KEY,
        F.col("stretch_no").alias("version_no"),
        "status",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("row_count").alias("delivery_count"),
    )


def select_settlement_events(staged_df: DataFrame) -> DataFrame:
    """Select the rows and columns required by ``match_pending_settlements``."""
    is_event = F.col(KEY).isNotNull() & F.col("status").isin(
        "PENDING", *SETTLED_STATUSES
    )
    return staged_df.filter(is_event).select("src_seq", KEY, "status", "ingested_at")


def match_pending_settlements(
    events_df: DataFrame,
    window: timedelta = SETTLEMENT_WINDOW,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Match each pending row to its id's first settled status within ``window``, or mark it ``UNSETTLED``."""

    def split_pending_and_settled(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.filter("status = 'PENDING'").drop("status"), df.filter(
            F.col("status").isin(*SETTLED_STATUSES)
        )

    matched_df = as_of_join(
        *split_pending_and_settled(events_df),
        keys=[KEY],
        row_time="ingested_at",
        event_time="ingested_at",
        within=window,
        forward=True,
        tie_breaker="src_seq",
        sized_like=(
            None if sized_like is None else split_pending_and_settled(sized_like)
        ),
    )
    return matched_df.select(
        "src_seq",
        KEY,
        F.col("ingested_at").alias("pending_at"),
        F.coalesce("match.status", F.lit("UNSETTLED")).alias("outcome"),
        F.col("match.ingested_at").alias("settled_at"),
    )
