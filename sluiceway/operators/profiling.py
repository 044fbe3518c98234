"""Exact profiling of staged batches, for designing data quality checks and finding issues they miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.times import day_of
from sluiceway.operators.keyed import join_null_safe
from sluiceway.operators.ordered import OrderedRows
from sluiceway.schemas import TRANSACTION_FIELDS, LONG, STRING

BASELINE_RUNS = 7
VOLUME_TOLERANCE = 0.5
SAMPLE_SIZE = 20


def compute_batch_counts(
    staged_df: DataFrame, runs_df: DataFrame, **counts: Column
) -> DataFrame:
    """Compute ``row_count`` and the named ``counts`` for each run in ``runs_df``. Empty runs get zeros."""
    counts = {"row_count": F.count("*"), **counts}
    counts_df = staged_df.groupBy("run_id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return (
        runs_df.select("run_id")
        .join(counts_df, "run_id", "left")
        .fillna(0, list(counts))
    )


def profile_columns(
    staged_df: DataFrame, columns: tuple[str, ...] = TRANSACTION_FIELDS
) -> DataFrame:
    """Compute row, null and distinct counts, top value frequency and max string length per run and column."""
    string_columns = [
        name for name in columns if staged_df.schema[name].dataType == STRING
    ]
    frequencies_df = (
        staged_df.select("run_id", *[F.col(name).cast(STRING) for name in columns])
        .unpivot("run_id", list(columns), "column_name", "value")
        .groupBy("run_id", "column_name", "value")
        .count()
    )
    is_null = F.col("value").isNull()
    frequency = F.col("count")
    length = F.when(F.col("column_name").isin(string_columns), F.length("value"))
    return frequencies_df.groupBy("run_id", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        or_zero(F.sum(F.when(is_null, frequency))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        or_zero(F.max(F.when(~is_null, frequency))).alias("top_count"),
        F.max(length).cast(LONG).alias("max_length"),
    )


def detect_volume_anomalies(staged_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Classify each run's row count as ``low``, ``usual`` or ``high`` against the rolling median of prior runs."""
    numbered_df = (
        OrderedRows(compute_batch_counts(staged_df, runs_df), [], ["run_id"], runs_df)
        .add(totals={"number": F.lit(1)})
        .rows
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    volume_status = (
        F.when(row_count < baseline * (1 - VOLUME_TOLERANCE), "low")
        .when(row_count > baseline * (1 + VOLUME_TOLERANCE), "high")
        .when(baseline.isNotNull(), "usual")
    )
    return (
        numbered_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_RUNS)))
        )
        .groupBy(F.col("number") + F.col("age"))
        .agg(
            F.expr("max(run_id) FILTER (WHERE age = 0) AS run_id"),
            F.expr("max(row_count) FILTER (WHERE age = 0) AS row_count"),
            F.expr("median(row_count) FILTER (WHERE age > 0) AS baseline"),
        )
        .filter(F.col("run_id").isNotNull())
        .select("run_id", "row_count", "baseline", volume_status.alias("verdict"))
    )


def profile_late_arrivals(staged_df: DataFrame) -> DataFrame:
    """Compute the row count, distinct transaction days and max delay in days per run and lateness bucket."""
    delay = F.col("delay")
    lateness = (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay <= 1, "on_time")
        .when(delay <= 7, "late")
        .otherwise("very_late")
    )
    return (
        staged_df.withColumn("day", day_of("transaction_date"))
        .withColumn("delay", F.datediff(day_of("ingested_at"), "day").cast(LONG))
        .groupBy("run_id", lateness.alias("lateness"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("day").alias("days_touched"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def stratified_sample(
    staged_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows per run and status, with sampling weights.

    Rows are ranked by the hash of their ``src_seq``. Spark applies the rank limit inside each map
    task, so a large stratum shuffles only ``sample_size`` rows per task.
    """
    strata_cols = ["run_id", "status"]
    sort_key = F.sha2(F.col("src_seq").cast(STRING), 256)
    ranked_df = staged_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(strata_cols).orderBy(sort_key))
    )
    weights_df = staged_df.groupBy(strata_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    return join_null_safe(
        ranked_df.filter(F.col("rank") <= sample_size), weights_df, strata_cols, "inner"
    ).drop("rank")
