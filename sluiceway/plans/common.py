"""Defaults, input readers and warehouse helpers shared by the plans.

A source is a folder of input tables. If it is a warehouse, missing inputs fall back to the warehouse's own tables.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.jobs.daily import SOURCE_ORDER
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators.masking import Masker, MaskingError
from sluiceway.operators.ordered import OrderedRows
from sluiceway.quality.suites import Suites, load_suites
from sluiceway.runtime import new_scratch_path, repartition_small_input
from sluiceway.schemas import conform_to_schema
from sluiceway.sources.folders import HadoopFolder
from sluiceway.sources.inputs import INPUT_SCHEMAS, read_as_stored, read_input

# Masking salt and reference time for the sample tables. Production loads pass their own.
SAMPLE_SALT = "fixture-salt"
SAMPLE_NOW = datetime(2026, 4, 7)

_WAREHOUSE_TABLE_BY_INPUT = {
    "api_responses": "responses",
    "prod_transactions": "production",
}


def read_runs(spark: SparkSession, source: str) -> DataFrame:
    """Read the daily load runs."""
    return read_input(spark, source, "load_runs")


def read_responses(spark: SparkSession, source: str) -> DataFrame:
    """Read the recorded API responses.

    Small inputs are repartitioned: responses compress well, so even a small file is expensive to parse.
    """
    return repartition_small_input(
        _read_input(spark, source, "api_responses"), "response_id"
    )


def read_staged(spark: SparkSession, source: str) -> DataFrame:
    """Read all staged batches."""
    return _read_input(spark, source, "staged_transactions")


def read_staged_for_audit(spark: SparkSession, source: str) -> DataFrame:
    """Read all staged batches, preserving their stored schema."""
    return _read_input(spark, source, "staged_transactions", read_as_stored)


def read_production(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's production table."""
    return _read_input(spark, source, "prod_transactions")


def read_suites(spark: SparkSession, source: str) -> Suites:
    """Read and parse the check suites."""
    return load_suites(read_input(spark, source, "check_suites"))


def read_validation_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the audit results for all warehouse loads."""
    return _read_input(spark, source, "validation_log")


def read_freshness_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the freshness check results for all warehouse tables."""
    return _read_input(spark, source, "freshness_log")


def read_lineage_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the recorded lineage graphs for all warehouse loads."""
    return _read_input(spark, source, "lineage_log")


def read_audit_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, Suites]:
    """Read the staged rows, load runs and check suites."""
    return (
        read_staged_for_audit(spark, source),
        read_runs(spark, source),
        read_suites(spark, source),
    )


def create_masker(destination: object, salt: str | None) -> Masker:
    """Create a masker with the default rules. Only trial runs (no destination) may default to the sample salt."""
    if salt is None and destination is not None:
        raise MaskingError("publishing into a real warehouse needs its salt")
    return Masker(SAMPLE_SALT if salt is None else salt)


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, or a new scratch warehouse if no target is given."""
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse"))


def open_warehouse_with_production(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    """Like ``open_warehouse``, but seed a new production table from the source's, if it has one."""
    warehouse = open_warehouse(spark, target)
    folder = HadoopFolder(spark, source)
    filename = "prod_transactions.parquet"
    if folder.has(filename):
        warehouse.production.adopt(folder / filename)
    return warehouse


def _read_input(
    spark: SparkSession,
    source: str,
    name: str,
    reader: Callable[..., DataFrame] = read_input,
) -> DataFrame:
    folder = HadoopFolder(spark, source)
    if folder.has(f"{name}.parquet") or not any(
        map(folder.has, ("staging", "prod", "logs"))
    ):
        return reader(spark, source, name)
    warehouse = Warehouse(spark, source)
    if name == "staged_transactions":
        df = (
            OrderedRows(warehouse.staged(), [], ["run_id", *SOURCE_ORDER])
            .add(totals={"src_seq": F.lit(1)})
            .rows
        )
    else:
        df = getattr(warehouse, _WAREHOUSE_TABLE_BY_INPUT.get(name, name)).read()
    return conform_to_schema(df, INPUT_SCHEMAS[name])
