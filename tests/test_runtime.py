from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from sluiceway import runtime
from sluiceway.plans import profiles, profiles_sql
from tests.support import assert_matches_sql, physical_plan


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_is_under_configured_checkpoint_dir():
    assert runtime.new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "step"
    ).startswith("hdfs:///shared/sluiceway/")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        runtime.shared_folder(make_stub_session("yarn"))


def test_oversized_configuration_is_rejected_and_not_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(runtime, "MAX_CONFIGURATION_ROWS", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert len(runtime.collect_configuration(spark.range(3), "runs")) == 3
    with pytest.raises(ValueError, match="more than 3 runs"):
        runtime.collect_configuration(spark.range(4), "runs")
    for row_count, is_broadcast in [(3, True), (4, False)]:
        joined_df = spark.range(9).join(
            runtime.broadcast_runs(spark.range(row_count)), "id"
        )
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_drift_audit_supports_more_runs_than_configuration_row_limit(
    spark, odd_source, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_CONFIGURATION_ROWS", 3)
    drift_df = profiles.audit_distribution_drift(spark, odd_source)
    assert_matches_sql(drift_df, profiles_sql.DISTRIBUTION_DRIFT, odd_source)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(unscoped_df)
        )
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3
