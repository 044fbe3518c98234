"""The pipeline's warehouse tables, stored under one root directory or with the main tables in a SQL database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway import schemas
from sluiceway.operators.publish import KEY
from sluiceway.runtime import create_literal_df, materialize
from sluiceway.schemas import LONG, columns
from sluiceway.sources.folders import HadoopFolder
from sluiceway.sources.jdbc import Database, JdbcTable
from sluiceway.sources.tables import RunTableGroup, Table

LOAD_SCHEMAS = {
    "staged": schemas.LOADED_RECORDS,
    "rejected_records": schemas.REJECTED_RECORDS,
    "failed_pages": schemas.PAGE_RANGES,
    "metrics": schemas.INGEST_METRICS,
}
MODEL_SCHEMAS = {
    "stg_raw_transactions": schemas.STANDARDISED,
    "int_transactions_enriched": schemas.ENRICHED,
    "fct_transactions": schemas.FACT,
    "dim_users": schemas.USERS,
}

_RUN_ID_SCHEMA = columns(run_id=LONG)


class Warehouse:
    """A file-based warehouse. The constructor writes nothing; each table is created when rows are first written.

    Pass ``production`` to publish to a SQL database instead of the warehouse directory.
    """

    def __init__(
        self, spark: SparkSession, root: str, production: JdbcTable | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")

        self.responses = self.table("landing/api_responses", schemas.RESPONSES)
        self.loads = RunTableGroup(
            spark, self.path("staging"), LOAD_SCHEMAS, listing="metrics"
        )

        self.production = production or Table(
            spark, self.path("prod/raw_transactions"), schemas.PRODUCTION, KEY
        )
        self.models = {
            name: self.table(f"models/{name}", schema)
            for name, schema in MODEL_SCHEMAS.items()
        }

        self.validation_log = self.table(
            "logs/validation", columns(_RUN_ID_SCHEMA, schemas.VALIDATION_LOG)
        )
        self.freshness_log = self.table(
            "logs/freshness", columns(_RUN_ID_SCHEMA, schemas.FRESHNESS_LOG)
        )
        self.lineage_log = self.table(
            "logs/lineage", columns(_RUN_ID_SCHEMA, schemas.LINEAGE_LOG)
        )
        self.finished_runs = self.table("logs/finished_runs", _RUN_ID_SCHEMA)

    def staged(self) -> DataFrame:
        """Read the staged rows. File-based staging retains the batch of every loaded run."""
        return self.loads.read("staged")

    def empty_staging(self, run_id: int) -> None:
        """Reset staging for a run before its batch is loaded."""
        self.loads.put(
            metrics=create_literal_df(
                self.spark, [(run_id, 0, 0, 0, 0, 0)], schemas.INGEST_METRICS
            )
        )

    def stage(self, loaded_df: DataFrame) -> DataFrame:
        """Return a newly loaded batch as it is stored in staging."""
        return loaded_df

    def path(self, name: str) -> str:
        """Return the path of a table or model in this warehouse."""
        return f"{self.root}/{name}"

    def new_model_path(self, name: str) -> str:
        """Return the path for a model's next version, so that saving never overwrites the previous one."""
        latest_version = HadoopFolder(self.spark, self.path(name)).highest("version=*")
        return self.path(f"{name}/version={latest_version + 1}")

    def table(self, name: str, schema: StructType) -> Table:
        """Return a handle to the named table under the warehouse root."""
        return Table(self.spark, self.path(name), schema)


class DatabaseWarehouse(Warehouse):
    """A warehouse with staging, production and the three logs in a SQL database, and other tables under ``root``.

    Staging holds only the current batch. Production needs only the ten published columns, and none are added to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: Database,
        production_table: str = "prod_transactions",
    ):
        super().__init__(
            spark,
            root,
            JdbcTable(spark, database, production_table, schemas.PUBLISHED, KEY),
        )
        self.staging = JdbcTable(
            spark,
            database,
            "staged_transactions",
            schemas.LOADED_RECORDS,
            "record_index",
        )
        self.validation_log = JdbcTable(
            spark, database, "validation_log", self.validation_log.schema
        )
        self.freshness_log = JdbcTable(
            spark, database, "freshness_log", self.freshness_log.schema
        )
        self.lineage_log = JdbcTable(
            spark, database, "lineage_log", self.lineage_log.schema
        )

    def staged(self) -> DataFrame:
        # Materialize so that downstream steps don't each re-read the whole batch from the database.
        return materialize(self.staging.read())

    def empty_staging(self, run_id: int) -> None:
        self.staging.clear()

    def stage(self, loaded_df: DataFrame) -> DataFrame:
        return materialize(self.staging.replace(loaded_df))
