"""Streaming monitors over the staged rows. Their results are independent of arrival order."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.numbers import money_sum
from sluiceway.functions.text import normalize_currency
from sluiceway.functions.times import (
    day_of,
    interval_literal,
    hour_start,
    timestamp_ntz_literal,
)
from sluiceway.operators.freshness import sessionize_arrivals, aggregate_hourly_arrivals
from sluiceway.operators.keyed import join_null_safe
from sluiceway.operators.publish import KEY, filter_eligible, is_eligible
from sluiceway.operators.reconcile import (
    SETTLEMENT_WINDOW,
    match_pending_settlements,
    select_settlement_events,
)
from sluiceway.operators.skew import lookup
from sluiceway.quality.gate import null_key_block_reason, null_key_counts
from sluiceway.runtime import materialize
from sluiceway.schemas import (
    LONG,
    STAGED,
    STRING,
    TIMESTAMP_NTZ,
    MONEY_TOTAL,
    columns,
    select_fields,
)
from sluiceway.sources.tables import BatchTable, KeyedTable
from sluiceway.streaming.job import LARGE_STATE_SETTINGS, StreamJob

# A micro-batch with arrivals on more days than this scans one overall time range instead of one range per day.
_MAX_PERIODS = 32


class _RunningAggregate(StreamJob):
    """A streaming aggregate whose changed groups are upserted into a table."""

    result_schema: ClassVar[StructType]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = KeyedTable(spark, f"{path}/table", self.result_schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        self._table.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self._table.read().drop("changed_in")


class AuditCounters(_RunningAggregate):
    """Data quality counters per run, to detect a blocking null-key failure while the batch is still loading."""

    schema = select_fields(
        STAGED, "run_id", KEY, "user_id", "amount", "status", "ingested_at"
    )
    keys = ("run_id",)
    result_schema = columns(
        run_id=LONG,
        row_count=LONG,
        null_users=LONG,
        null_ids=LONG,
        eligible_rows=LONG,
        blocked_by=STRING,
        last_arrival=TIMESTAMP_NTZ,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        counters_df = stream_df.groupBy("run_id").agg(
            F.count("*").alias("row_count"),
            *[count.alias(name) for name, count in null_key_counts().items()],
            F.count_if(is_eligible()).alias("eligible_rows"),
            F.max("ingested_at").alias("last_arrival"),
        )
        return counters_df.withColumn("blocked_by", null_key_block_reason())


class HourlyTotals(_RunningAggregate):
    """Deduplicated transaction totals per event-time hour and currency. Late rows update earlier hours.

    ``dropDuplicates`` would send all duplicates of a payment to one task. An aggregation combines them before
    the shuffle, and a payment is considered new as long as it has appeared in only one micro-batch.
    """

    schema = select_fields(
        STAGED, KEY, "user_id", "amount", "currency", "transaction_date", "status"
    )
    keys = ("hour_start", "currency")
    result_schema = columns(
        hour_start=TIMESTAMP_NTZ,
        currency=STRING,
        txn_count=LONG,
        total_amount=MONEY_TOTAL,
    )
    settings = LARGE_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_eligible(stream_df)
            .filter(F.col("transaction_date").isNotNull())
            .select(KEY, "amount", normalize_currency(), "transaction_date")
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(KEY, "amount", "currency", "transaction_date")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        # Spark commits state only when the rows are consumed, so even a redelivered batch is materialized first.
        increments_df = materialize(
            batch_df.filter("is_new")
            .groupBy(hour_start("transaction_date").alias("hour_start"), "currency")
            .agg(
                F.count("*").alias("txn_count"),
                money_sum("amount").alias("total_amount"),
            )
        )
        if batch > self._table.last_revision():
            subtotals_df = increments_df.unionByName(
                join_null_safe(self.read(), increments_df, self.keys, "left_semi")
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in ("txn_count", "total_amount")
            ]
            self._table.upsert(subtotals_df.groupBy(*self.keys).agg(*sum_exprs), batch)


class ArrivalBursts(_RunningAggregate):
    """Sessionizes each run's arrivals into bursts to detect stalled loads.

    The state is one row per run and hour, so a late row can still close a gap between two bursts.
    """

    schema = select_fields(STAGED, "run_id", "ingested_at")
    keys = ("run_id", "hour")
    result_schema = columns(
        run_id=LONG,
        hour=TIMESTAMP_NTZ,
        first_arrival=TIMESTAMP_NTZ,
        last_arrival=TIMESTAMP_NTZ,
        row_count=LONG,
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_hourly_arrivals(stream_df)

    def read(self) -> DataFrame:
        return sessionize_arrivals(super().read())


class PendingSettlements(StreamJob):
    """Tracks pending transactions and reports whether each settles within the settlement window.

    A stream-stream join would pair every pending row of an ID with every settlement, in one task.
    Instead the events are stored, and each micro-batch re-evaluates only the IDs it contains, each
    within the time range that its new events can affect. Only the days around those events are read.
    """

    schema = select_fields(STAGED, "src_seq", KEY, "status", "ingested_at")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        outcome_schema = columns(
            src_seq=LONG,
            transaction_id=STRING,
            pending_at=TIMESTAMP_NTZ,
            outcome=STRING,
            settled_at=TIMESTAMP_NTZ,
        )
        self._events = BatchTable(
            spark, f"{path}/events", columns(self.schema, batch=LONG), "batch"
        )
        self._outcomes = KeyedTable(
            spark, f"{path}/outcomes", outcome_schema, ["src_seq"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_settlement_events(stream_df)

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        new_events_df = self._events.put(batch_df, batch)
        time_bounds = [
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        ]
        periods = (
            new_events_df.groupBy(day_of("ingested_at"))
            .agg(*time_bounds)
            .limit(_MAX_PERIODS + 1)
            .collect()
        )
        if not periods:
            return
        if len(periods) > _MAX_PERIODS:
            periods = new_events_df.agg(*time_bounds).collect()
        period_filters = [
            _is_relevant_event(
                timestamp_ntz_literal(period["first"]),
                timestamp_ntz_literal(period["last"]),
            )
            for period in periods
        ]
        candidates_df = self._events.read().filter(reduce(operator.or_, period_filters))
        affected_ids_df = (
            candidates_df.filter("status = 'PENDING'")
            .select(KEY)
            .distinct()
            .join(new_events_df.groupBy(KEY).agg(*time_bounds), KEY)
        )
        relevant_df = lookup(
            candidates_df, affected_ids_df, [KEY], "inner", spread_by=["src_seq"]
        )
        relevant_df = relevant_df.filter(
            _is_relevant_event(F.col("first"), F.col("last"))
        ).select(candidates_df.columns)
        self._outcomes.upsert(
            match_pending_settlements(relevant_df, sized_like=candidates_df), batch
        )

    def read(self) -> DataFrame:
        return self._outcomes.read().drop("changed_in")


def _is_relevant_event(first_arrival: Column, last_arrival: Column) -> Column:
    """Return a predicate for pending rows affected by arrivals in the given range, and events that may settle them."""
    ingested_at = F.col("ingested_at")
    window = interval_literal(SETTLEMENT_WINDOW)
    return ingested_at.between(first_arrival - window, last_arrival + window) & (
        (F.col("status") != "PENDING") | (ingested_at <= last_arrival)
    )
