"""Test helpers for locating sample data, building small DataFrames and comparing results."""

import hashlib
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway import schemas
from sluiceway.operators.skew import MIN_BLOCK_ROWS_SETTING
from sluiceway.runtime import create_literal_df
from sluiceway.sources.inputs import INPUT_SCHEMAS

# Dummy values used only in tests.
SALT = "pinch-of-salt"
NOON = datetime(2026, 3, 3, 12)

# Exercise large-input code paths on small data: split hot keys and disable automatic broadcast joins.
LARGE_INPUT_SETTINGS = {
    MIN_BLOCK_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EDGE_CASE_SETTINGS = {
    **LARGE_INPUT_SETTINGS,
    "spark.sql.session.timeZone": "America/New_York",
}

_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def open_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(actual: DataFrame, query: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    result = open_duckdb(input_dir).execute(query)
    expected_columns = [
        (name, str(dtype).lower()) for name, dtype, *_ in result.description
    ]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in actual.dtypes
    ] == expected_columns
    assert_rows(actual, result.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or all(
            _is_close(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        float_values = [
            -math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]
        return [value is None for value in row], exact_values, float_values

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        [*map(row.get, schema.names)] if isinstance(row, dict) else row for row in rows
    ]
    return create_literal_df(spark, rows, schema)


def make_transaction(number: int, **overrides: object) -> dict:
    """Build a staging or production row from valid defaults and the given field overrides."""
    row = {
        "src_seq": number,
        "run_id": 1,
        "transaction_id": f"TX-{number}",
        "user_id": 7,
        "product_category": "books",
        "amount": "10.00",
        "currency": "USD",
        "transaction_date": NOON,
        "status": "COMPLETED",
        "ingested_at": NOON,
        "data_quality_score": 1.0,
        "processed_at": NOON,
    } | overrides
    return row | {"amount": None if row["amount"] is None else Decimal(row["amount"])}


def make_staged_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a staging DataFrame with one row per dict of overrides, numbered from 1."""
    return make_df(
        spark,
        schemas.STAGED,
        [make_transaction(number, **row) for number, row in enumerate(overrides, 1)],
    )


def production_rows(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a production DataFrame with one row per dict of overrides, numbered from 1."""
    return make_df(
        spark,
        schemas.PRODUCTION,
        [make_transaction(number, **row) for number, row in enumerate(overrides, 1)],
    )


def make_runs_df(
    spark: SparkSession,
    *run_ids: int,
    critical: str = "critical",
    warning: str = "warning",
) -> DataFrame:
    return make_df(
        spark,
        schemas.RUNS,
        [(run_id, f"{run_id:08}", NOON, critical, warning) for run_id in run_ids],
    )


def salted_hash(text: str, salt: str = SALT) -> str:
    return hashlib.sha256((salt + text).encode()).hexdigest()


def list_parquet_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
