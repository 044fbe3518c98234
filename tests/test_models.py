from datetime import timedelta

import pytest

from sluiceway.jobs.models import (
    IncrementalUserHistory,
    IncrementalUserDimension,
    rebuild_models,
)
from sluiceway.operators import models
from sluiceway.plans.common import read_production
from sluiceway.sources.tables import KeyedTable
from tests.support import NOON, assert_rows, list_parquet_files, production_rows


def test_rebuild_overwrites_existing_models(spark, warehouse):
    warehouse.production.append(
        production_rows(spark, {}, {"data_quality_score": float("nan")}, {"user_id": 8})
    )
    rebuild_models(warehouse)
    rebuild_models(warehouse)
    assert [table.read().count() for table in warehouse.models.values()] == [3, 3, 2, 2]


def test_rebuild_propagates_model_failure(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse.models["dim_users"], "replace", lambda df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        rebuild_models(warehouse)


@pytest.mark.parametrize(
    ("kind", "rebuild"),
    [
        (IncrementalUserDimension, models.dim_users),
        (IncrementalUserHistory, models.with_user_history),
    ],
)
def test_incremental_merges_are_idempotent_and_match_full_rebuild(
    spark, odd_source, tmp_path, kind, rebuild
):
    production_df = read_production(spark, odd_source)
    for batch_id, condition in enumerate(
        ["amount < 1", "amount BETWEEN 1 AND 20", "amount > 20"]
    ):
        kind(spark, str(tmp_path)).merge(production_df.filter(condition), batch_id)
        files_before = list_parquet_files(tmp_path)
        kind(spark, str(tmp_path)).merge(production_df.filter(condition), batch_id)
        assert list_parquet_files(tmp_path) == files_before
    merged_df = kind(spark, str(tmp_path)).read().drop("merge_action")
    assert_rows(merged_df, rebuild(production_df).select(merged_df.columns))


def test_merge_retry_after_failure_between_upserts_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    user_dimension = IncrementalUserDimension(spark, str(tmp_path))
    batch_df = production_rows(spark, {}, {})
    upserts = iter([KeyedTable.upsert])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(KeyedTable, "upsert", lambda *args: next(upserts)(*args))
        user_dimension.merge(batch_df, 0)
    user_dimension.merge(batch_df, 0)
    assert_rows(user_dimension.read().drop("merge_action"), models.dim_users(batch_df))


def test_late_arriving_transaction_updates_only_subsequent_rows(spark, tmp_path):
    day = timedelta(days=1)
    history = IncrementalUserHistory(spark, str(tmp_path))
    history.merge(
        production_rows(
            spark, {}, {"transaction_date": NOON + 5 * day}, {"user_id": 8}
        ),
        0,
    )
    history.merge(
        production_rows(
            spark, {"transaction_id": "late", "transaction_date": NOON + day}
        ),
        1,
    )
    assert_rows(
        history.read().select(
            "transaction_id", "user_txn_seq", "days_since_prev", "merge_action"
        ),
        [
            ("TX-1", 1, None, "kept"),
            ("late", 2, 1, "inserted"),
            ("TX-2", 3, 4, "updated"),
            ("TX-3", 1, None, "kept"),
        ],
    )
