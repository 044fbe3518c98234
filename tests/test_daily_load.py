from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from sluiceway import schemas
from sluiceway.jobs.daily import run_daily_load
from sluiceway.jobs.ingest import ingest_responses
from sluiceway.jobs.monitor import monitor_freshness, record_lineage, watch_freshness
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators import records
from sluiceway.operators.freshness import Schedule
from sluiceway.operators.masking import Masker, MaskingError
from sluiceway.plans import audit_sql, lineage, monitoring_sql, operations, publish
from sluiceway.plans.common import SAMPLE_SALT, read_responses, read_runs, read_suites
from sluiceway.runtime import materialize
from sluiceway.sources.inputs import read_input
from tests import brute_force
from tests.odd_tables import write_three_run_inputs, write_tables
from tests.support import (
    NOON,
    assert_rows,
    salted_hash,
    open_duckdb,
    make_runs_df,
    make_staged_df,
)


def run_reference_load(spark, source, work_dir):
    """Yield the expected load report run by run and row by row, using SQL for the quality gate and freshness."""
    tables = {
        name: read_input(spark, source, name).collect()
        for name in ("load_runs", "check_suites")
    }
    responses = read_responses(spark, source).collect()
    staged_rows = [
        (src_seq, row[0], *row[4:])
        for src_seq, row in enumerate(brute_force.staging(responses))
    ]
    conn = open_duckdb(
        write_tables(work_dir, tables | {"staged_transactions": staged_rows})
    )
    block_reasons = dict(
        conn.execute(
            f"SELECT run_id, blocked_by FROM ({audit_sql.AUDIT_RESULTS})"
        ).fetchall()
    )
    freshness = dict(
        conn.execute(
            f"SELECT run_id, status FROM ({monitoring_sql.RUN_FRESHNESS})"
        ).fetchall()
    )

    user_by_txn_id = dict(
        read_input(spark, source, "prod_transactions")
        .select("transaction_id", "user_id")
        .collect()
    )
    for run_id, *counts, _, _ in brute_force.metrics(responses):
        if run_id not in block_reasons:
            continue
        amounts = []
        for _, row_run_id, txn_id, user_id, _, amount, _, _, status, _ in staged_rows:
            is_eligible = (
                row_run_id == run_id
                and not block_reasons[run_id]
                and status == "COMPLETED"
                and (amount or 0) > 0
            )
            if is_eligible and salted_hash(txn_id, SAMPLE_SALT) not in user_by_txn_id:
                user_by_txn_id[salted_hash(txn_id, SAMPLE_SALT)] = user_id
                amounts.append(amount)
        production_counts = (len(user_by_txn_id), len(set(user_by_txn_id.values())))
        yield run_id, *counts, block_reasons[run_id], len(amounts), sum(
            amounts
        ), *production_counts, freshness[run_id]


def test_daily_load_matches_sequential_reference(spark, source, tmp_path):
    assert_rows(
        publish.daily_load_end_to_end(spark, source),
        run_reference_load(spark, source, tmp_path),
    )


def test_daily_load_is_idempotent_after_failure(spark, odd_source, tmp_path):
    def run_load(salt):
        inputs = (
            read_responses(spark, odd_source),
            read_runs(spark, odd_source),
            read_suites(spark, odd_source),
        )
        return run_daily_load(
            *inputs, Warehouse(spark, str(tmp_path)), Masker(salt)
        ).collect()

    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(MaskingError):
        run_load(salt="")
    logs = (warehouse.freshness_log, warehouse.lineage_log, warehouse.validation_log)
    log_counts = [log.read().count() for log in logs]
    assert warehouse.production.read().isEmpty()

    report = run_load(SAMPLE_SALT)
    assert_rows(run_load(SAMPLE_SALT), report)
    assert [log.read().count() for log in logs] == log_counts
    assert log_counts[:2] == [len(report), 13 * len(report)]

    prod_df = warehouse.production.read()
    last_run = max(report)
    assert (
        prod_df.count()
        == prod_df.select("transaction_id").distinct().count()
        == last_run.production_rows
        > 0
    )
    assert (
        warehouse.models["fct_transactions"].read().count() == last_run.production_rows
    )
    assert warehouse.models["dim_users"].read().count() == last_run.production_users


def test_freshness_at_thresholds_warns_without_failing(spark, warehouse, caplog):
    lags = [timedelta(hours=hours) for hours in (-1, 0, 2, 6, 24)] + [
        timedelta(hours=24, microseconds=1)
    ]
    staged_df = make_staged_df(
        spark,
        *[
            {"run_id": run_id, "ingested_at": NOON - lag}
            for run_id, lag in enumerate(lags)
        ],
    )
    monitor_freshness(staged_df, make_runs_df(spark, *range(7)), warehouse)
    expected_with_lag = [
        (-1.0, "FRESH"),
        (0.0, "FRESH"),
        (2.0, "STALE"),
        (6.0, "MISSING"),
        (24.0, "MISSING"),
    ]
    assert_rows(
        warehouse.freshness_log.read().select("lag_hours", "status"),
        expected_with_lag + [(None, "MISSING")] * 2,
    )
    assert (
        len([record for record in caplog.records if record.levelname == "WARNING"]) == 5
    )


def test_lineage_records_match_declared_nodes_and_edges(spark, odd_source):
    rows = [
        row
        for row in lineage.lineage_records(spark, odd_source).collect()
        if row.run_id == 1
    ]
    names = [
        "API Transacciones",
        "audit.raw_transactions",
        "prod.raw_transactions",
        "stg_raw_transactions",
    ]
    names += ["int_transactions_enriched", "fct_transactions", "dim_users"]
    layers = ["staging", "intermediate", "analytics", "analytics"]
    nodes = [(names[0], names[0], "source", None, None)]
    nodes += [(name, name, "table", *name.split(".")) for name in names[1:3]]
    nodes += [
        (f"{layer}.{name}", name, "model", layer, name)
        for layer, name in zip(layers, names[3:], strict=True)
    ]
    edges = [*zip(names[:5], names[1:6], strict=True), (names[4], names[6])]

    assert_rows(
        [row[3:8] for row in rows if row.lineage_type == "node" and row.description],
        nodes,
    )
    assert_rows(
        [
            row[9:11]
            for row in rows
            if row.lineage_type == "edge" and row.transformation
        ],
        edges,
    )
    assert len(rows) == 13


def test_lineage_rows_for_each_run_share_one_file(spark, warehouse):
    lineage_df = record_lineage(make_runs_df(spark, *range(20)), warehouse)
    assert lineage_df.selectExpr("run_id", "input_file_name()").distinct().count() == 20


def test_watch_freshness_detects_stale_data_without_new_loads(
    spark, warehouse, tmp_path
):
    ingest_responses(read_responses(spark, write_three_run_inputs(tmp_path)), warehouse)
    watch_freshness(
        warehouse.staged(),
        Schedule(NOON, NOON + timedelta(hours=7), timedelta(hours=3)),
        warehouse,
    )
    freshness_df = warehouse.freshness_log.read().select("lag_hours", "status")
    assert_rows(freshness_df, [(0.0, "FRESH"), (3.0, "STALE"), (6.0, "MISSING")])


def test_daily_load_in_database(spark, tmp_path):
    warnings = "[?] not_null: 1 registros\n[?] unique: 2 registros"
    assert_rows(
        operations.daily_load_in_database(spark, write_three_run_inputs(tmp_path)),
        [
            (
                0,
                3,
                Decimal("15.50"),
                2,
                13,
                1,
                1,
                13,
                "COMBINED_SUITES",
                warnings,
                "FRESH",
            ),
            (1, 1, Decimal("12.50"), 2, 13, 1, 2, 26, None, None, "STALE"),
            (2, 0, 0, 2, 13, 2, 3, 39, "critical", "Sin datos", "MISSING"),
        ],
    )


def test_daily_load_in_database_accepts_checkpoint_dir_uri(
    spark, tmp_path, checkpoint_in
):
    checkpoint_in((tmp_path / "scratch").as_uri())
    states_df = operations.daily_load_in_database(
        spark, write_three_run_inputs(tmp_path)
    )
    counts_df = states_df.select(
        "run_id", "staging_rows", "production_rows", "lineage_rows"
    )
    assert_rows(counts_df, [(0, 3, 2, 13), (1, 1, 2, 26), (2, 0, 2, 39)])
