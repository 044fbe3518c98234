"""Streaming load jobs: API pages to staging, staged rows to production, published rows to the user dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.jobs.models import IncrementalUserDimension
from sluiceway.jobs.publish import check_id_mask
from sluiceway.operators import records
from sluiceway.operators.masking import Masker
from sluiceway.operators.pages import PAGE_KEYS, select_page_responses
from sluiceway.operators.publish import get_eligible_ids, get_rows_to_append
from sluiceway.runtime import materialize, run_concurrently, repartition_small_input
from sluiceway.schemas import INT, LONG, columns, select_fields
from sluiceway.sources.jdbc import JdbcTable
from sluiceway.sources.tables import BatchTable, KeyedTable, Table
from sluiceway.streaming.job import StreamJob


class PageStream(StreamJob):
    """Stages records from API responses as they arrive, deduplicated by page.

    The earliest usable response for each page is selected. If it arrives out of order, it replaces the later one.
    """

    schema = schemas.RESPONSES

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        staging_schema = columns(schemas.LOADED_RECORDS, response_id=LONG, batch=LONG)
        quarantine_schema = columns(schemas.REJECTED_RECORDS, batch=LONG)
        self._staging = BatchTable(spark, f"{path}/staging", staging_schema, "batch")
        self._quarantine = BatchTable(
            spark, f"{path}/quarantine", quarantine_schema, "batch"
        )
        self._chosen = KeyedTable(
            spark,
            f"{path}/pages",
            columns(schemas.PAGE_KEY, attempt=INT, response_id=LONG),
            PAGE_KEYS,
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        if batch <= self._chosen.last_revision():
            return
        validated_df = materialize(
            records.validate_responses(repartition_small_input(batch_df, "response_id"))
        )
        sort_key = F.struct("attempt", "response_id")
        page_updates_df = materialize(
            select_page_responses(validated_df.filter("coalesce(record_index, 0) = 0"))
            .filter("fetched")
            .join(
                self._chosen.read().select(*PAGE_KEYS, sort_key.alias("stored")),
                list(PAGE_KEYS),
                "left",
            )
            .filter(F.col("stored").isNull() | (sort_key < F.col("stored")))
        )
        records_df = validated_df.join(
            page_updates_df.select("response_id"), "response_id", "left_semi"
        )
        run_concurrently(
            self.spark,
            partial(
                self._staging.put,
                records.filter_accepted(records_df).withColumnRenamed(
                    "fetched_at", "ingested_at"
                ),
                batch,
            ),
            partial(self._quarantine.put, records.rejected(records_df), batch),
        )
        self._chosen.upsert(page_updates_df, batch)

    def read(self) -> DataFrame:
        return self._of_chosen_responses(self._staging).select(
            schemas.LOADED_RECORDS.names
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined records from the selected responses."""
        return self._of_chosen_responses(self._quarantine).select(
            schemas.REJECTED_RECORDS.names
        )

    def _of_chosen_responses(self, table: BatchTable) -> DataFrame:
        return table.read().join(
            self._chosen.read().select("response_id"), "response_id", "left_semi"
        )


class PublishStream(StreamJob):
    """Appends each new, eligible transaction to production exactly once, without an audit.

    The production table is the only deduplication state, so duplicates are caught however late they arrive.
    If that table is large, a micro-batch reads only the files that contain its IDs and those not yet indexed.
    """

    schema = schemas.STAGED

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        production: Table | JdbcTable,
        masker: Masker,
    ):
        super().__init__(spark, path)
        self._production = production
        self._masker = masker

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        before_commit = check_id_mask(self._production, self._masker)
        existing_df = self._production.read_near(
            get_eligible_ids(batch_df, self._masker)
        )
        self._production.append(
            get_rows_to_append(batch_df, existing_df, self._masker, F.localtimestamp()),
            before_commit,
        )

    def read(self) -> DataFrame:
        return self._production.read()


class UserStream(StreamJob):
    """Incrementally updates the user dimension from the stream of published rows."""

    schema = select_fields(
        schemas.PUBLISHED, "user_id", "product_category", "amount", "transaction_date"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._users = IncrementalUserDimension(spark, path)

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        self._users.merge(batch_df, batch)

    def read(self) -> DataFrame:
        return self._users.read().drop("merge_action")
