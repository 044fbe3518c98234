"""End-to-end CLI tests. All secrets are dummy values."""

import sys

import pytest
from pyspark import cloudpickle

from sluiceway import cli
from sluiceway.plans import masking_sql, publish_sql
from sluiceway.plans.common import SAMPLE_SALT
from sluiceway.sources.http import HttpResponse, ApiClient
from tests.odd_tables import make_page_json, make_record_json, make_suite_json
from tests.support import assert_matches_sql, assert_rows, salted_hash

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture(autouse=True)
def secrets(spark, monkeypatch):
    monkeypatch.setenv("SLUICEWAY_SALT", SAMPLE_SALT)
    monkeypatch.setenv("SLUICEWAY_API_KEY", "made-up-key")


class EchoClient(ApiClient):
    """Stub client that returns the feed URL as the response body."""

    def send(self, request, attempt):
        return HttpResponse(200, request["url"])


def test_list_describes_every_plan(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.PLANS
    )


def test_run_writes_full_result(spark, odd_source, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "mask_identifier",
                "--source",
                odd_source,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), masking_sql.MASKED_IDS, odd_source
    )


def test_run_does_not_fall_back_to_sample_salt(odd_source, monkeypatch):
    monkeypatch.delenv("SLUICEWAY_SALT")
    with pytest.raises(SystemExit, match="SLUICEWAY_SALT"):
        cli.main(["run", "mask_identifier", "--source", odd_source])


def test_run_rejects_option_unsupported_by_plan(odd_source):
    with pytest.raises(SystemExit, match="takes no --target"):
        cli.main(["run", "model_fact", "--source", odd_source, "--target", "somewhere"])


def test_blocked_load_refetches_on_retry_and_output_is_readable_by_plans(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "ApiClient", EchoClient)
    (tmp_path / "rules").write_text('[{"column": "transaction_id", "method": "hash"}]')
    command = [
        "load",
        "--target",
        warehouse.root,
        "--suites",
        str(tmp_path),
        "--critical-suite",
        "strict",
    ]
    command += ["--masking-rules", f"{tmp_path}/rules", "--run-id", "5", "--feed"]
    assert (
        cli.main([*command, make_page_json(1, make_record_json(amount="null"))])
        == cli.EXIT_BLOCKED
    )
    assert warehouse.production.read().isEmpty()

    (tmp_path / "strict.json").write_text(
        make_suite_json(("not_null", {"column": "amount"}))
    )
    assert cli.main([*command, make_page_json(1, make_record_json())]) == 0
    published_df = warehouse.production.read().selectExpr(
        "transaction_id", "hour(transaction_date)", "run_id"
    )
    assert_rows(published_df, [(salted_hash("TX-1", SAMPLE_SALT), 2, 5)])
    assert_rows(
        cli.PLANS["mask_identifier"](spark, warehouse.root),
        [(1, salted_hash("TX-1", SAMPLE_SALT))],
    )
    assert cli.PLANS["lineage_resolve_edges"](spark, warehouse.root).count() == 2 * 6


def test_watch_reports_missing_when_no_load_has_run(warehouse, capsys):
    assert cli.main(["watch", "--target", warehouse.root]) == 0
    assert capsys.readouterr().out == "MISSING\n"


def test_backfill_then_compact(odd_source, warehouse):
    assert (
        cli.main(["backfill", "--source", odd_source, "--target", warehouse.root]) == 0
    )
    assert cli.main(["compact", "--target", warehouse.root]) == 0
    published_df = warehouse.production.read().select("src_seq").dropna()
    expected_sql = (
        f"SELECT src_seq FROM ({publish_sql.ROW_OUTCOMES}) WHERE outcome = 'published'"
    )
    assert_matches_sql(published_df, expected_sql, odd_source)
