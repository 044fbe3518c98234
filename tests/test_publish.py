import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.functions.numbers import rounded_percent
from sluiceway.jobs import maintenance
from sluiceway.jobs.publish import audit_runs, backfill, publish_batch, publish_runs
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators import bloom
from sluiceway.operators.masking import (
    Masker,
    MaskingError,
    MaskRule,
    mask_by_rule_sets,
)
from sluiceway.operators.publish import get_rows_to_upsert, get_rows_to_append
from sluiceway.operators.reconcile import detect_double_charges
from sluiceway.plans import publish
from sluiceway.runtime import materialize
from tests.support import (
    NOON,
    SALT,
    assert_rows,
    list_parquet_files,
    make_df,
    salted_hash,
    physical_plan,
    production_rows,
    make_runs_df,
    make_staged_df,
)

MASKER = Masker(SALT)
NO_CHECKS = {"critical": [], "warning": []}
MIDNIGHT = NOON.replace(hour=0)
EVENING = NOON.replace(hour=20)


@pytest.fixture
def batch(spark):
    return make_staged_df(
        spark,
        {"transaction_id": "a", "status": "PENDING"},
        {"transaction_id": "a", "amount": "0.01"},
        {"transaction_id": "a", "amount": "99.00"},
        {"transaction_id": "A", "transaction_date": None},
        {"status": "completed"},
        {"status": None},
        {"amount": "0.00"},
        {"user_id": None},
    )


def test_publish_idempotently_appends_first_eligible_row_per_id(
    warehouse, batch, tmp_path
):
    first_result = publish_batch(batch, True, warehouse.production, MASKER, EVENING)
    assert_rows(
        first_result.appended.select(
            "transaction_id",
            "amount",
            "transaction_date",
            "data_quality_score",
            "processed_at",
        ),
        [
            (salted_hash("a"), Decimal("0.01"), MIDNIGHT, 1.0, EVENING),
            (salted_hash("A"), Decimal(10), None, 1.0, EVENING),
        ],
    )
    assert_rows(first_result.metrics, [(None, 8, 2, 6, 0, 25.0)])

    files_before = list_parquet_files(tmp_path)
    assert_rows(
        publish_batch(batch, True, warehouse.production, MASKER, EVENING).metrics,
        [(None, 8, 0, 8, 2, 0.0)],
    )
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("verdict", "reason"), [(False, "audit_failed"), (None, "audit_result_missing")]
)
def test_publish_is_skipped_unless_audit_passed(
    warehouse, batch, tmp_path, verdict, reason
):
    result = publish_batch(batch, verdict, warehouse.production, MASKER, EVENING)
    assert_rows(result.metrics, [(reason, 8, 0, None, None, None)])
    assert not list_parquet_files(tmp_path)


@pytest.mark.parametrize(
    "masker",
    [
        Masker(""),
        Masker(SALT, [MaskRule("transaction_date", "truncate")]),
        Masker(SALT, [MaskRule("transaction_id", "hash"), MaskRule("card", "hash")]),
    ],
)
def test_masking_error_aborts_publish_before_any_write(
    warehouse, batch, tmp_path, masker
):
    with pytest.raises(MaskingError):
        publish_batch(batch, True, warehouse.production, masker, EVENING)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "other", [Masker("pepper"), Masker(SALT, [MaskRule("transaction_id", "hash")] * 2)]
)
def test_rejects_changed_id_masking_before_any_write(warehouse, batch, tmp_path, other):
    publish_batch(batch, True, warehouse.production, MASKER, EVENING)
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(MaskingError, match="another salt"):
        publish_batch(batch, True, warehouse.production, other, EVENING)
    with pytest.raises(MaskingError, match="another salt"):
        maintenance.apply_corrections(batch, warehouse.production, other, EVENING)
    assert set(tmp_path.rglob("*")) == paths_before


def test_publish_to_explicit_target_requires_salt(spark, odd_source, tmp_path):
    with pytest.raises(MaskingError, match="needs its salt"):
        publish.write_audit_publish(spark, odd_source, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_detects_matching_payments_within_30_minutes_as_double_charges(spark):
    def make_charge(txn_id, user_id, minutes=0, microseconds=0, **overrides):
        timestamp = NOON + timedelta(minutes=minutes, microseconds=microseconds)
        return {
            "transaction_id": txn_id,
            "user_id": user_id,
            "transaction_date": timestamp,
            **overrides,
        }

    staged_df = make_staged_df(
        spark,
        *[make_charge("exact 1", 1), make_charge("exact 2", 1, 30)],
        *[make_charge("late 1", 2), make_charge("late 2", 2, 30, 1)],
        *[make_charge("resent", 3), make_charge("resent", 3, 1)],
        *[make_charge(f"chain {i}", 4, 20 * i) for i in (3, 1, 2)],
        *[
            make_charge("bare 1", 5, currency=None),
            make_charge("bare 2", 5, currency=None),
            make_charge("in dollars", 5),
        ],
        *[
            make_charge("cent 1", 6),
            make_charge("cent 2", 6, amount="10.01"),
            make_charge("failed", 6, status="FAILED"),
        ],
    )
    assert_rows(
        detect_double_charges(staged_df).select("earlier_id", "transaction_id"),
        [
            ("exact 1", "exact 2"),
            ("chain 1", "chain 2"),
            ("chain 2", "chain 3"),
            ("bare 1", "bare 2"),
        ],
    )


def test_reports_invalid_rule_sets(batch):
    masked_df, errors = mask_by_rule_sets(
        batch, {"cut": "[", "odd": '[{"column": "status", "method": "blur"}]'}, SALT
    )
    assert (masked_df.count(), masked_df.columns) == (0, ["rule_set", *batch.columns])
    assert "not JSON" in errors["cut"]
    assert "blur" in errors["odd"]


def test_retry_completes_partial_append(warehouse, batch):
    publish_batch(
        batch.filter("transaction_id = 'A'"),
        True,
        warehouse.production,
        MASKER,
        EVENING,
    )
    retry_result = publish_batch(batch, True, warehouse.production, MASKER, EVENING)
    assert_rows(retry_result.appended.select("transaction_id"), [(salted_hash("a"),)])
    assert warehouse.production.read().count() == 2


def test_rates_are_rounded_half_even_on_exact_quotient(spark):
    counts = [(1, 32), (3, 32), (107, 4000), (2, 3), (0, 0), (10**13, 32 * 10**13 - 1)]
    rates_df = make_df(spark, "part long, whole long", counts).select(
        rounded_percent(F.col("part"), F.col("whole"))
    )
    assert [row[0] for row in rates_df.collect()] == [
        3.12,
        9.38,
        2.68,
        66.67,
        0.0,
        3.13,
    ]


def test_publish_uses_predicate_pushdown_and_shuffles_each_side_once(
    spark, odd_source, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(publish.publish_anti_join(spark, odd_source))
    assert "EqualTo(status,COMPLETED)" in plan
    assert "ReadSchema: struct<transaction_id:string>" in plan
    assert plan.count("Exchange") == 2


def test_bloom_filter_prunes_production_before_shuffle_for_small_batch(
    spark, batch, monkeypatch
):
    monkeypatch.setattr(bloom, "PREFILTER_MIN_BYTES", 0)
    ids_df = spark.range(50_000).selectExpr(
        "IF(id = 0, 'a', string(id)) AS transaction_id"
    )
    production_df = MASKER.apply(
        ids_df.withColumn("transaction_date", F.localtimestamp())
    )
    assert (
        bloom.prefilter(production_df, MASKER.apply(batch), "transaction_id").count()
        < 50
    )
    assert_rows(
        get_rows_to_append(batch, production_df, MASKER, F.lit(None)).select(
            "transaction_id"
        ),
        [(salted_hash("A"),)],
    )

    monkeypatch.setattr(bloom, "PREFILTER_MAX_IDS", 2)
    assert (
        bloom.prefilter(production_df, MASKER.apply(batch), "transaction_id")
        is production_df
    )


@pytest.fixture
def four_runs(spark):
    """Return staged rows for four runs. Run 2 fails its audit, so run 3 publishes the ID they share."""
    ids_by_run = {1: ["a"], 2: ["b", "x", None], 3: ["a", "b"], 4: ["b", "c"]}
    return make_staged_df(
        spark,
        *[
            {"run_id": run_id, "transaction_id": txn_id}
            for run_id in (4, 3, 2, 1)
            for txn_id in ids_by_run[run_id]
        ],
    )


PUBLISHED_BY_RUN = [(salted_hash("a"), 1), (salted_hash("b"), 3), (salted_hash("c"), 4)]


def test_audit_and_publish_are_idempotent(spark, warehouse, four_runs, tmp_path):
    def audit_and_publish():
        audit = audit_runs(
            four_runs, make_runs_df(spark, 1, 2, 3, 4), NO_CHECKS, warehouse
        )
        return publish_runs(four_runs, audit, warehouse.production, MASKER)

    assert_rows(
        audit_and_publish().appended.select("transaction_id", "run_id"),
        PUBLISHED_BY_RUN,
    )
    files_before = list_parquet_files(tmp_path)
    assert_rows(
        audit_and_publish().metrics.select("records_published", "duplicate_records"),
        [(0, 1), (0, None), (0, 2), (0, 2)],
    )
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize("dying_table", ["production", "finished_runs"])
def test_resumed_backfill_has_same_result_regardless_of_failure_point(
    spark, warehouse, four_runs, monkeypatch, dying_table
):
    runs_df = make_runs_df(spark, 1, 2, 3, 4)
    table = getattr(warehouse, dying_table)
    appends = iter([table.append])
    monkeypatch.setattr(table, "append", lambda *args: next(appends)(*args))
    with pytest.raises(StopIteration):
        backfill(four_runs, runs_df, NO_CHECKS, warehouse, MASKER, runs_per_step=2)

    restarted_warehouse = Warehouse(spark, warehouse.root)
    late_arriving_df = make_staged_df(spark, {"run_id": 1, "transaction_id": "late"})
    backfill(
        four_runs.union(late_arriving_df),
        runs_df,
        NO_CHECKS,
        restarted_warehouse,
        MASKER,
    )
    assert_rows(
        restarted_warehouse.production.read().select("transaction_id", "run_id"),
        PUBLISHED_BY_RUN,
    )
    assert_rows(
        restarted_warehouse.validation_log.read().select("run_id"), [(1,), (3,), (4,)]
    )
    assert_rows(restarted_warehouse.finished_runs.read(), runs_df.select("run_id"))


def test_apply_corrections_is_idempotent(spark, warehouse, batch):
    warehouse.production.append(
        production_rows(spark, {"transaction_id": salted_hash("a")}, {})
    )
    merged_df = maintenance.apply_corrections(
        batch, warehouse.production, MASKER, EVENING
    )
    assert_rows(
        merged_df.select("transaction_id", "amount", "processed_at", "merge_action"),
        [
            (salted_hash("a"), 99, EVENING, "updated"),
            (salted_hash("A"), 10, EVENING, "inserted"),
            ("TX-2", 10, NOON, "kept"),
        ],
    )
    rerun_df = maintenance.apply_corrections(
        batch, warehouse.production, MASKER, datetime(2027, 1, 1)
    )
    assert_rows(rerun_df, merged_df.withColumn("merge_action", F.lit("kept")))


@pytest.fixture
def large_batches(as_if_large, monkeypatch):
    monkeypatch.setattr("sluiceway.operators.publish.LARGE_BATCH_BYTES", 0)


def assert_shuffles_unsorted_bytes(df):
    """Assert that batch and production are each shuffled once on binary IDs, with no sort before the shuffle."""
    plan = physical_plan(df)
    assert (
        re.findall(r"\b(Sort|Exchange|FileScan) ", plan)
        == ["Sort", "Exchange", "FileScan"] * 2
    )
    assert len(re.findall(r"Project .*unhex\(.* AS transaction_id", plan)) == 2


@pytest.mark.usefixtures("large_batches")
def test_upsert_shuffles_batch_only_once(spark, warehouse, batch):
    warehouse.production.append(
        production_rows(spark, {"transaction_id": salted_hash("a")}, {})
    )
    assert_shuffles_unsorted_bytes(
        get_rows_to_upsert(
            materialize(batch), warehouse.production.read(), MASKER, F.lit(None)
        )
    )
    plan = physical_plan(
        maintenance.apply_corrections(batch, warehouse.production, MASKER, EVENING)
    )
    assert re.findall(r"\b(Union|\w+Join)\b", plan) == ["Union", "SortMergeJoin"]


@pytest.mark.usefixtures("large_batches")
def test_upsert_keeps_last_row_for_hot_key_and_matches_ids_exactly(spark, warehouse):
    near_match_ids = [salted_hash("b").upper(), salted_hash("b") + "\n", "b", None]
    warehouse.production.append(
        production_rows(
            spark,
            *[
                {"transaction_id": txn_id}
                for txn_id in [salted_hash("a"), *near_match_ids]
            ],
        )
    )
    duplicates = [
        {"transaction_id": "a", "amount": str(amount)} for amount in range(1, 501)
    ]
    batch_df = make_staged_df(
        spark,
        *duplicates,
        {"transaction_id": "b"},
        {"transaction_id": "b", "amount": "2"},
    )
    merged_df = maintenance.apply_corrections(
        batch_df, warehouse.production, MASKER, EVENING
    )
    assert_rows(
        merged_df.select("transaction_id", "amount", "merge_action"),
        [
            (salted_hash("a"), 500, "updated"),
            (salted_hash("b"), 2, "inserted"),
            *[(txn_id, 10, "kept") for txn_id in near_match_ids],
        ],
    )
    assert_rows(merged_df.drop("merge_action"), warehouse.production.read())


@pytest.mark.usefixtures("large_batches")
def test_large_publish_shuffles_binary_ids_and_keeps_first_row_for_hot_key(
    spark, batch
):
    existing_ids = [salted_hash("known"), salted_hash("b").upper(), None]
    production_df = materialize(
        production_rows(spark, *[{"transaction_id": txn_id} for txn_id in existing_ids])
    )
    assert_shuffles_unsorted_bytes(
        get_rows_to_append(materialize(batch), production_df, MASKER, F.lit(None))
    )

    skewed_df = make_staged_df(
        spark,
        *[
            {"transaction_id": txn_id}
            for txn_id in ["a"] * 500 + ["b", "b"] + ["known"] * 500
        ],
    )
    appended_df = get_rows_to_append(skewed_df, production_df, MASKER, F.lit(None))
    assert_rows(
        appended_df.select("transaction_id", "src_seq"),
        [(salted_hash("a"), 1), (salted_hash("b"), 501)],
    )


def test_repair_masking_is_idempotent(spark, warehouse):
    duplicates = [{"transaction_id": "a"}, {"transaction_id": salted_hash("a")}]
    duplicates += [
        {"transaction_id": "b", "processed_at": EVENING},
        {"transaction_id": salted_hash("b")},
    ]
    warehouse.production.append(production_rows(spark, *duplicates))
    repaired_df = maintenance.repair_masking(warehouse.production, SALT)
    assert_rows(
        repaired_df.select("transaction_id", "src_seq"),
        [(salted_hash("a"), 1), (salted_hash("b"), 4)],
    )
    assert_rows(maintenance.repair_masking(warehouse.production, SALT), repaired_df)


def test_compaction_partitions_by_month_and_preserves_rows(spark, warehouse):
    original_df = production_rows(
        spark,
        {},
        {},
        {"transaction_date": None},
        {"transaction_date": datetime(1970, 1, 31)},
    )
    warehouse.production.append(original_df)
    maintenance.compact_by_month(warehouse.production)
    compacted_df = warehouse.production.read()
    assert_rows(compacted_df, original_df)
    months = sorted(
        path.split("/")[-2].partition("=")[2] for path in compacted_df.inputFiles()
    )
    assert months == ["1970-01-01", "2026-03-01", "__HIVE_DEFAULT_PARTITION__"]
    assert compacted_df.schema == schemas.PRODUCTION


def test_compaction_is_not_committed_when_rows_are_lost(spark, warehouse, monkeypatch):
    original_df = production_rows(spark, {}, {})
    original_replace = warehouse.production.replace
    warehouse.production.append(original_df)
    monkeypatch.setattr(
        warehouse.production,
        "replace",
        lambda df, *args: original_replace(df.limit(1), *args),
    )
    with pytest.raises(maintenance.RewriteMismatchError):
        maintenance.compact_by_month(warehouse.production)
    assert_rows(warehouse.production.read(), original_df)
