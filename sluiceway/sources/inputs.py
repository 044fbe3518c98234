"""Readers for input tables, stored as one Parquet file or directory per table under a source directory."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway import schemas

INPUT_SCHEMAS = {
    "load_runs": schemas.RUNS,
    "api_responses": schemas.RESPONSES,
    "staged_transactions": schemas.STAGED,
    "staged_checkouts": schemas.STAGED,
    "prod_transactions": schemas.PUBLISHED,
    "check_suites": schemas.SUITES,
    "extended_suites": schemas.SUITES,
    "masking_rules": schemas.MASKING_RULES,
    "validation_log": schemas.VALIDATION_LOG,
    "freshness_log": schemas.FRESHNESS_LOG,
    "lineage_log": schemas.LINEAGE_LOG,
}


def input_path(source: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{source}/{name}.parquet"


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(source, name))


def read_as_stored(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, so audits see the actual columns."""
    return spark.read.parquet(input_path(source, name))


def read_json_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each ``NAME.json`` under the directory as one row, with its ``name`` and its raw text as ``body``."""
    files_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.json$', '') AS name", "value AS body"
    )
