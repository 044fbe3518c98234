"""Maintenance jobs that modify existing production rows. Readers see the old table until the change is committed."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.times import month_of, timestamp_ntz_literal
from sluiceway.jobs.publish import check_id_mask
from sluiceway.operators.masking import Masker
from sluiceway.operators.privacy import mask_leaks
from sluiceway.operators.publish import KEY, get_rows_to_upsert, get_eligible_ids
from sluiceway.runtime import run_concurrently
from sluiceway.schemas import PRODUCTION
from sluiceway.sources.tables import Table


class RewriteMismatchError(RuntimeError):
    """Raised when a rewritten table's contents differ from the original."""


def compact_by_month(production: Table) -> DataFrame:
    """Compact small files into a few files per monthly partition, and return the rewritten table.

    The rebalance hint splits large months across tasks and coalesces small months into one task.
    """
    original_df = production.read()

    def verify(compacted_df: DataFrame) -> None:
        before, after = run_concurrently(
            production.spark,
            lambda: _compute_table_fingerprint(original_df),
            lambda: _compute_table_fingerprint(compacted_df),
        )
        if before != after:
            raise RewriteMismatchError(f"compaction turned {before} into {after}")

    with_month_df = original_df.withColumn(
        "transaction_month", month_of("transaction_date")
    )
    return production.replace(
        with_month_df.hint("rebalance", "transaction_month"),
        ["transaction_month"],
        verify,
    )


def repair_masking(production: Table, salt: str) -> DataFrame:
    """Mask values that were published unmasked, drop any resulting duplicates, and return the rewritten table."""
    check_id_mask(production, Masker(salt))
    return production.replace(mask_leaks(production.read(), salt))


def apply_corrections(
    batch: DataFrame, production: Table, masker: Masker, now: datetime
) -> DataFrame:
    """Upsert a batch, keeping the latest version of each transaction.

    A small batch reads only the files that contain its ids, and only changed rows are written. Returns
    the updated production table, with the ``merge_action`` applied to each row.
    """
    pre_commit_hook = check_id_mask(production, masker)
    upserts = get_rows_to_upsert(
        batch,
        production.read_near(get_eligible_ids(batch, masker)),
        masker,
        timestamp_ntz_literal(now),
    )
    existing_df = production.read()
    changed_df = production.patch(upserts, before_commit=pre_commit_hook)
    # Only updates supersede existing rows, so inserts are excluded from the anti join.
    unchanged_df = existing_df.join(
        changed_df.filter("merge_action = 'updated'"), KEY, "left_anti"
    )
    return unchanged_df.withColumn("merge_action", F.lit("kept")).unionByName(
        changed_df
    )


def _compute_table_fingerprint(df: DataFrame) -> Row:
    checksum = F.bit_xor(F.xxhash64(*PRODUCTION.names))
    return df.agg(
        F.count("*").alias("rows"),
        money_sum("amount").alias("amount"),
        checksum.alias("checksum"),
    ).first()
