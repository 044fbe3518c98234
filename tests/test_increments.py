"""Check that a small incremental batch reads and rewrites only a fraction of a large existing state."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluiceway.jobs.maintenance import apply_corrections
from sluiceway.jobs.models import IncrementalUserHistory, IncrementalUserDimension
from sluiceway.operators import models
from sluiceway.operators.masking import Masker
from sluiceway.runtime import materialize
from sluiceway.sources.buckets import BUCKET_BYTES_SETTING
from sluiceway.streaming.load import PublishStream
from sluiceway.streaming.monitors import PendingSettlements
from tests.support import (
    NOON,
    SALT,
    assert_rows,
    list_parquet_files,
    salted_hash,
    production_rows,
    make_staged_df,
)

MASKER = Masker(SALT)


@pytest.fixture
def many_rows(spark, configure):
    """Return 4,000 transactions for 200 users in eight files, with a bucket size far below the data size."""
    configure(BUCKET_BYTES_SETTING, 8_000)
    defaults = production_rows(spark, {}).first()
    df = spark.range(0, 4000, numPartitions=8).withColumns(
        {name: F.lit(defaults[name]) for name in defaults.asDict()}
    )
    keyed_df = df.withColumns(
        {"transaction_id": F.expr("concat('TX-', id)"), "user_id": F.expr("id % 200")}
    )
    return materialize(
        keyed_df.select(
            [F.col(name).cast(dtype) for name, dtype in production_rows(spark).dtypes]
        )
    )


@contextmanager
def touching_only(folder, column, wanted, most_rows_written):
    """Assert that the block reads only files with a `wanted` value in `column` and writes at most `most_rows_written` rows.

    All other files are temporarily corrupted so that reading one fails.
    """
    tables = {file: pq.ParquetFile(file).read() for file in list_parquet_files(folder)}
    backups = {
        file: file.read_bytes()
        for file, table in tables.items()
        if wanted.isdisjoint(table[column].to_pylist())
    }
    assert len(backups) > len(tables) / 2
    for file, contents in backups.items():
        file.write_bytes(bytes(len(contents)))
    yield
    for file, contents in backups.items():
        file.write_bytes(contents)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(folder) - tables.keys()
        )
        <= most_rows_written
    )


@pytest.mark.parametrize(
    ("kind", "rebuild"),
    [
        (IncrementalUserDimension, models.dim_users),
        (IncrementalUserHistory, models.with_user_history),
    ],
)
def test_incremental_models_read_and_write_only_affected_users(
    spark, many_rows, tmp_path, kind, rebuild
):
    model = kind(spark, str(tmp_path))
    increment_df = production_rows(spark, {"transaction_id": "TX-5 late"})
    model.merge(many_rows, 0)
    with touching_only(tmp_path, "user_id", {7}, most_rows_written=4):
        model.merge(increment_df, 1)
    merged_df = model.read().drop("merge_action")
    assert_rows(
        merged_df, rebuild(many_rows.union(increment_df)).select(merged_df.columns)
    )


def test_streams_and_corrections_skip_files_without_matching_ids(
    spark, many_rows, warehouse, tmp_path
):
    warehouse.production.append(MASKER.apply(many_rows))
    stream = PublishStream(
        spark, str(tmp_path / "stream"), warehouse.production, MASKER
    )
    stream.write_batch(make_staged_df(spark, {"transaction_id": "new"}), 0)
    with touching_only(
        warehouse.root,
        "transaction_id",
        {salted_hash("TX-1"), salted_hash("new")},
        most_rows_written=1,
    ):
        stream.write_batch(make_staged_df(spark, {}), 1)
        merged_df = apply_corrections(
            make_staged_df(spark, {"amount": "11.00"}),
            warehouse.production,
            MASKER,
            NOON,
        )
    stream.write_batch(
        make_staged_df(
            spark, {"transaction_id": "new"}, {}, {"transaction_id": "newer"}
        ),
        2,
    )
    assert_rows(
        merged_df.groupBy("merge_action", "amount").count(),
        [("kept", 10, 4000), ("updated", 11, 1)],
    )
    assert_rows(
        stream.read().selectExpr("count(*)", "count(DISTINCT transaction_id)"),
        [(4002, 4002)],
    )


def test_bulk_corrections_do_not_build_index(spark, many_rows, warehouse, tmp_path):
    warehouse.production.append(MASKER.apply(many_rows))
    corrections_df = many_rows.filter("user_id < 100").withColumn(
        "currency", F.lit("EUR")
    )
    merged_df = apply_corrections(corrections_df, warehouse.production, MASKER, NOON)
    assert_rows(
        merged_df.groupBy("merge_action", "currency").count(),
        [("kept", "USD", 2000), ("updated", "EUR", 2000)],
    )
    assert_rows(merged_df.drop("merge_action"), warehouse.production.read())
    assert not list(tmp_path.rglob("index=*"))


def test_late_event_recomputes_only_affected_period(spark, tmp_path):
    def make_event(txn_id, status, ingested_at):
        return {"transaction_id": txn_id, "status": status, "ingested_at": ingested_at}

    job = PendingSettlements(spark, str(tmp_path))
    timestamps = [NOON + timedelta(days=10 * n) for n in range(20)]
    max_timestamp = datetime(9999, 12, 31)
    job.write_batch(
        make_staged_df(
            spark,
            *[make_event("a", "PENDING", ts) for ts in (*timestamps, max_timestamp)],
        ),
        0,
    )
    late_df = make_staged_df(
        spark,
        make_event("a", "FAILED", timestamps[0]),
        make_event("a", "COMPLETED", max_timestamp),
    )
    job.write_batch(late_df.withColumn("src_seq", -F.col("src_seq")), 1)
    assert_rows(
        job.read().groupBy("outcome").count(),
        [("FAILED", 1), ("COMPLETED", 1), ("UNSETTLED", 19)],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("outcomes/*/revision=1/*/*.parquet")
        )
        == 2
    )
