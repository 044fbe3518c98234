"""Write phase: load the staging table. Failed pages and invalid records are reported without failing the load."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from sluiceway.functions.times import timestamp_ntz_literal
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators import pages, records
from sluiceway.runtime import is_small, materialize, scratch_scope
from sluiceway.sources.jdbc import JdbcTable
from sluiceway.sources.tables import Table


class IngestResult(NamedTuple):
    """The outputs of a load, read back from storage."""

    staged: DataFrame
    rejected_records: DataFrame
    failed_pages: DataFrame
    metrics: DataFrame


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> IngestResult:
    """Stage the records of every run in ``responses``, replacing any earlier load of those runs.

    Each response body is parsed once, on read, and only typed columns are passed downstream. Few
    responses are skipped, so excluding them doesn't require shuffling the records.
    """
    with scratch_scope(warehouse.spark):
        validated_df = materialize(records.validate_responses(responses))
        steps = materialize(pages.build_steps_with_counts(validated_df))
        non_empty_responses = validated_df.filter("record_index = 0").select(
            "response_id"
        )
        skipped_df = non_empty_responses.join(
            steps.filter("is_loaded"), "response_id", "left_anti"
        )
        loaded_df = validated_df.join(
            skipped_df if is_small(skipped_df) else materialize(skipped_df),
            "response_id",
            "anti",
        )
        outputs = warehouse.loads.put(
            staged=records.filter_accepted(loaded_df).withColumnRenamed(
                "fetched_at", "ingested_at"
            ),
            rejected_records=records.rejected(loaded_df).hint("rebalance"),
            failed_pages=pages.get_failed_page_ranges(steps),
            metrics=pages.compute_load_metrics(steps),
        )
        return IngestResult(**outputs)


def replace_staging(
    batch: DataFrame, staging: Table | JdbcTable, now: datetime
) -> DataFrame:
    """Overwrite the staging table with a batch of typed rows, setting ``ingested_at`` to ``now``."""
    return staging.replace(batch.withColumn("ingested_at", timestamp_ntz_literal(now)))
