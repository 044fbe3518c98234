from sluiceway.jobs.publish import audit_runs, backfill, publish_runs
from sluiceway.jobs.recovery import repair_runs, rollback_run
from sluiceway.operators.masking import Masker
from tests.support import (
    SALT,
    assert_rows,
    list_parquet_files,
    salted_hash,
    make_runs_df,
    make_staged_df,
)

MASKER = Masker(SALT)
NO_CHECKS = {"critical": [], "warning": []}


def publish_batch(spark, warehouse, ids_by_run):
    staged_df = make_staged_df(
        spark,
        *[
            {"run_id": run_id, "transaction_id": txn_id}
            for run_id in ids_by_run
            for txn_id in ids_by_run[run_id]
        ]
    )
    audit = audit_runs(
        staged_df, make_runs_df(spark, *ids_by_run), NO_CHECKS, warehouse
    )
    publish_runs(staged_df, audit, warehouse.production, MASKER)
    return staged_df, audit


def test_rollback_is_idempotent_and_not_undone_by_backfill(spark, warehouse):
    staged_df, audit = publish_batch(
        spark, warehouse, {1: "a", 2: "abc", 3: ["c", None], 4: "b"}
    )
    actions_df = rollback_run(2, staged_df, audit, warehouse, MASKER)
    assert_rows(
        actions_df, [(salted_hash("b"), "replaced"), (salted_hash("c"), "removed")]
    )

    files_before = list_parquet_files(warehouse.path("prod"))
    assert rollback_run(2, staged_df, audit, warehouse, MASKER).isEmpty()
    backfill(staged_df, make_runs_df(spark, 2), NO_CHECKS, warehouse, MASKER)
    assert list_parquet_files(warehouse.path("prod")) == files_before
    assert_rows(
        warehouse.production.read().select("transaction_id", "run_id"),
        [(salted_hash("a"), 1), (salted_hash("b"), 4)],
    )


def test_repair_runs_is_idempotent(spark, warehouse):
    staged_df, audit = publish_batch(
        spark, warehouse, {1: ["a", "b", None], 2: [None], 3: "a"}
    )
    for published_count in (1, 0):
        assert_rows(
            repair_runs(staged_df, audit, NO_CHECKS, warehouse, MASKER),
            [
                (1, "null_ids", 1, 2, None, published_count, 10 * published_count),
                (2, "null_ids", 1, 0, "critical_suite", 0, 0),
            ],
        )
    quarantine_table = warehouse.table("audit/repair_quarantine", staged_df.schema)
    assert_rows(quarantine_table.read(), staged_df.filter("transaction_id IS NULL"))
