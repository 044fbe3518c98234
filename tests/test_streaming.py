"""Test that streaming jobs match their batch equivalents regardless of arrival order or failure point."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sluiceway.operators.masking import Masker
from sluiceway.plans import models_sql, publish_sql, streams, streams_sql
from sluiceway.plans.common import (
    SAMPLE_SALT,
    read_production,
    read_responses,
    read_staged,
)
from sluiceway.sources.inputs import input_path
from sluiceway.streaming.job import LARGE_STATE_SETTINGS
from sluiceway.streaming.load import PageStream, PublishStream, UserStream
from sluiceway.streaming.monitors import (
    ArrivalBursts,
    AuditCounters,
    HourlyTotals,
    PendingSettlements,
)
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_parquet_files,
    salted_hash,
    open_duckdb,
)


def run_stream_with_crash(job_factory, input_df, landing_dir):
    """Run a job over three out-of-order micro-batches, inject a failure, and return the restarted job.

    The failure occurs after the second batch is written but before Spark commits it to the checkpoint.
    """
    input_df.repartition(3, input_df.columns[0]).write.parquet(str(landing_dir))
    failing_job = job_factory()
    write_batch = failing_job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        assert batch_id == 0, "killed"

    failing_job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="killed"):
        failing_job.catch_up(str(landing_dir), maxFilesPerTrigger=1)
    restarted_job = job_factory()
    restarted_job.catch_up(str(landing_dir), maxFilesPerTrigger=1)
    return restarted_job


@pytest.mark.parametrize(
    ("kind", "read", "statement"),
    [
        (AuditCounters, read_staged, streams_sql.AUDIT_COUNTERS),
        (HourlyTotals, read_staged, streams_sql.HOURLY_TOTALS),
        (ArrivalBursts, read_staged, streams_sql.ARRIVAL_BURSTS),
        (PendingSettlements, read_staged, streams_sql.PENDING_SETTLEMENTS),
        (UserStream, read_production, models_sql.USER_DIMENSION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stream_matches_batch_despite_crash_and_out_of_order_data(
    spark, odd_source, tmp_path, kind, read, statement
):
    job = run_stream_with_crash(
        lambda: kind(spark, str(tmp_path / "job")),
        read(spark, odd_source),
        tmp_path / "landing",
    )
    assert_matches_sql(job.read(), statement, odd_source)
    assert not any(spark.conf.get(name, None) for name in LARGE_STATE_SETTINGS)


@pytest.mark.parametrize("is_folder", [False, True])
def test_replay_commits_two_batches_and_includes_old_files(
    spark, odd_source, tmp_path, is_folder
):
    table_path = input_path(odd_source, "staged_transactions")
    if is_folder:
        table_path = str(tmp_path / "staged")
        read_staged(spark, odd_source).repartition(2).write.partitionBy(
            "run_id"
        ).parquet(table_path)
        for file in list_parquet_files(table_path):
            if file.name.startswith("part-00001"):
                os.utime(file, (1e9, 1e9))
    assert_matches_sql(
        AuditCounters(spark, str(tmp_path)).replay(table_path),
        streams_sql.AUDIT_COUNTERS,
        odd_source,
    )
    assert sorted(
        commit.name for commit in tmp_path.glob("progress/commits/[0-9]")
    ) == ["0", "1"]


def records_of_chosen_responses(responses_df):
    best_by_page = brute_force.chosen_responses(responses_df.collect())
    return [
        (*page, *record)
        for page, response in best_by_page.items()
        for record in brute_force.get_accepted_records(response)
    ]


def test_each_page_is_staged_once_from_its_best_response(spark, odd_source, tmp_path):
    responses_df = read_responses(spark, odd_source)
    job = run_stream_with_crash(
        lambda: PageStream(spark, str(tmp_path / "job")),
        responses_df,
        tmp_path / "landing",
    )
    assert_rows(
        job.read().drop("ingested_at"), records_of_chosen_responses(responses_df)
    )
    element_count = sum(
        len(brute_force.get_data_elements(r))
        for r in brute_force.chosen_responses(responses_df.collect()).values()
    )
    assert job.read().count() + job.rejected().count() == element_count


def test_replay_ingests_accepted_records_from_best_responses(spark, source):
    assert_rows(
        streams.stream_ingest_pages(spark, source),
        records_of_chosen_responses(read_responses(spark, source)),
    )


def test_each_id_is_published_once_despite_a_crash(
    spark, odd_source, tmp_path, warehouse
):
    def create_job():
        return PublishStream(
            spark, str(tmp_path / "job"), warehouse.production, Masker(SAMPLE_SALT)
        )

    job = run_stream_with_crash(
        create_job, read_staged(spark, odd_source), tmp_path / "landing"
    )
    ids_df = job.read().select(F.col("transaction_id").alias("masked_id"))
    assert_matches_sql(
        ids_df, f"SELECT masked_id FROM ({publish_sql.DUPLICATE_REPORT})", odd_source
    )


def test_replay_publishes_one_complete_eligible_row_per_new_id(spark, source):
    appended_df = streams.stream_publish_new_ids(spark, source)
    new_ids_sql = f"SELECT transaction_id FROM ({publish_sql.NEW_ROWS})"
    assert_matches_sql(appended_df.select("transaction_id"), new_ids_sql, source)
    candidates = {
        (
            salted_hash(name, SAMPLE_SALT),
            number,
            *payload,
            date and date.replace(hour=0, minute=0, second=0, microsecond=0),
        )
        for number, _, name, *payload, date, _, _ in open_duckdb(source)
        .execute(publish_sql.ELIGIBLE_ROWS)
        .fetchall()
    }
    assert {row[:7] for row in appended_df.collect()} <= candidates
    assert_rows(
        appended_df.select("status", "data_quality_score").distinct(),
        [("COMPLETED", 1.0)],
    )
