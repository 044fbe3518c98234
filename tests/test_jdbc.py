import math
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sluiceway.jobs.publish import backfill, publish_batch
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators.masking import Masker, MaskingError
from sluiceway.plans.publish import publish_append_jdbc
from sluiceway.schemas import PRODUCTION, PUBLISHED, STAGED
from sluiceway.sources.jdbc import Database, JdbcTable, create_embedded_database
from tests.odd_tables import write_tables
from tests.support import (
    NOON,
    SALT,
    assert_rows,
    salted_hash,
    physical_plan,
    production_rows,
    make_runs_df,
    make_staged_df,
)


@pytest.fixture
def table(spark):
    return JdbcTable(
        spark, create_embedded_database(spark), "staged", STAGED, "src_seq"
    )


def table_names(table):
    query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    return [
        row[0] for row in table.spark.read.jdbc(table.database.url, query).collect()
    ]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_embedded_database_uses_checkpoint_dir_given_as_path_or_file_uri(
    spark, tmp_path, checkpoint_in, prefix
):
    checkpoint_in(f"{prefix}{tmp_path}/scratch space")
    assert (
        JdbcTable(spark, create_embedded_database(spark), "staged", STAGED).count() == 0
    )
    assert len(list(tmp_path.glob("scratch space/sluiceway/database-*/data"))) == 1


def test_embedded_database_uses_local_disk_when_checkpoint_dir_is_remote(
    spark, checkpoint_in
):
    # Dummy address; the test never connects to it.
    checkpoint_in("hdfs://localhost/scratch")
    df = make_staged_df(spark, {}, {})
    assert_rows(
        JdbcTable(
            spark, create_embedded_database(spark), "staged", STAGED, "src_seq"
        ).replace(df),
        df,
    )


def test_publish_accepts_checkpoint_dir_uri(spark, tmp_path, checkpoint_in):
    checkpoint_in((tmp_path / "scratch").as_uri())
    source = write_tables(
        tmp_path,
        {
            "staged_transactions": make_staged_df(
                spark, {}, {}, {"status": "FAILED"}
            ).collect()
        },
    )
    assert_rows(
        publish_append_jdbc(spark, source), [(1, 2, 0, 1, 2, 20), (2, 0, 2, 3, 2, 20)]
    )


def test_edge_case_values_round_trip_in_non_utc_time_zone(spark, table, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    df = make_staged_df(
        spark,
        {
            "src_seq": -(2**63),
            "product_category": "雑貨 🎲" * 20_000,
            "amount": "-9999999999999999.99",
        },
        {
            "src_seq": 2**63 - 1,
            "currency": "",
            "status": "COMPLETED  ",
            "transaction_id": None,
        },
        {
            "src_seq": None,
            "transaction_date": datetime(2026, 3, 8, 2, 30, 0, 999_999),
            "amount": None,
        },
    )
    assert_rows(table.replace(df), df)


def test_write_never_silently_alters_values(spark, table):
    production_table = JdbcTable(
        spark,
        replace(table.database, max_key_length=5),
        "prod",
        PRODUCTION,
        "transaction_id",
    )
    df = production_rows(
        spark,
        *[
            {"data_quality_score": score}
            for score in (math.nan, math.inf, -math.inf, None, 0.5)
        ],
    )
    assert_rows(production_table.replace(df), df)
    for overrides, message in [
        ({"transaction_id": "TX-1  "}, "over 5"),
        ({"data_quality_score": 1.79e308}, "reserved"),
    ]:
        with pytest.raises(ValueError, match=f"2 rows .* {message}"):
            production_table.append(production_rows(spark, overrides, overrides, {}))


def test_existing_ten_column_table_accepts_publish_and_rejects_salt_change(
    spark, table
):
    production_table = JdbcTable(
        spark, table.database, "payments", PUBLISHED, "transaction_id"
    )
    sql_types = {"string": "VARCHAR(64)", "timestamp_ntz": "TIMESTAMP"}
    column_defs = [
        f"{name.upper()} {sql_types.get(dtype, dtype)}"
        for name, dtype in production_table.read().dtypes
    ]
    production_table._execute(
        f"CREATE TABLE payments ({', '.join(reversed(column_defs))})"
    )
    publish_batch(make_staged_df(spark, {}), True, production_table, Masker(SALT), NOON)
    with pytest.raises(MaskingError, match="another salt"):
        publish_batch(
            make_staged_df(spark, {}), True, production_table, Masker("pepper"), NOON
        )
    assert_rows(
        production_table.read().select("transaction_id", "processed_at"),
        [(salted_hash("TX-1"), NOON)],
    )


def test_read_partitions_are_balanced_despite_key_gaps(spark, table):
    keys = [*range(0, 40_000, 100), *range(900_000, 940_000, 100)]
    result_df = table.replace(
        make_staged_df(spark, *[{"src_seq": key} for key in keys])
    )
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 800)
    assert max(partition_sizes) <= 115


def test_replace_and_append(spark, table):
    assert table.read().isEmpty()
    table.append(make_staged_df(spark))
    assert table_names(table) == []

    table.replace(make_staged_df(spark, {}, {}))
    table.replace(make_staged_df(spark, {"src_seq": 5}))
    table.append(make_staged_df(spark, {"src_seq": 6}))
    assert_rows(table.read().select("src_seq"), [(5,), (6,)])
    assert table_names(table) == ["STAGED"]


def test_warehouse_publishes_to_jdbc_table(spark, table, tmp_path):
    production_table = JdbcTable(
        spark, table.database, "app.payments", PRODUCTION, "transaction_id"
    )
    staged_df = make_staged_df(
        spark, {}, {"run_id": 2, "transaction_id": "TX-1"}, {"run_id": 2}
    )
    warehouse = Warehouse(spark, str(tmp_path), production_table)
    suites = {"critical": []}
    backfill(
        staged_df,
        make_runs_df(spark, 1, 2),
        suites,
        warehouse,
        Masker(SALT),
        runs_per_step=1,
    )
    assert_rows(
        production_table.read().select("transaction_id", "run_id"),
        [(salted_hash("TX-1"), 1), (salted_hash("TX-3"), 2)],
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    df = table.replace(make_staged_df(spark, {}, {}))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            df.withColumn("status", F.expr("IF(src_seq = 2, raise_error('stop'), 'x')"))
        )
    assert_rows(table.read(), make_staged_df(spark, {}, {}))
    assert table_names(table) == ["STAGED"]


def test_repeated_task_commit_does_not_duplicate_rows(spark, table, monkeypatch):
    original_write = table._write
    duplicate_writes = []

    def write_with_duplicate_on_first_call(df, table_name):
        original_write(df, table_name)
        if not duplicate_writes:
            duplicate_writes.append(original_write(df.limit(1), table_name))

    monkeypatch.setattr(table, "_write", write_with_duplicate_on_first_call)
    table.append(make_staged_df(spark, {}, {}))
    assert duplicate_writes
    assert_rows(table.read(), make_staged_df(spark, {}, {}))


def test_read_raises_when_database_is_unreachable(spark, table):
    missing_database = Database(table.database.url.replace(";create=true", "-absent"))
    with pytest.raises(Py4JJavaError):
        JdbcTable(spark, missing_database, "staged", STAGED, "src_seq").read()


def test_credentials_are_not_exposed_in_repr_or_query_plan(spark, table):
    # Dummy credentials for this test.
    database = Database(
        table.database.url, {"user": "app", "password": "not-a-real-password"}
    )
    result_df = JdbcTable(spark, database, "staged", STAGED, "src_seq").replace(
        make_staged_df(spark, {})
    )
    assert "not-a-real-password" not in repr(database) + physical_plan(result_df)
