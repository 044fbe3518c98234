"""Measure distribution drift between each batch and a baseline.

Both distance metrics are evaluated only at values present in the batch. Other baseline values are never
joined to it, so the cost scales with the sum of the two histogram sizes rather than their product.
In these histograms, a null ``run_id`` identifies the baseline.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.operators.keyed import join_null_safe
from sluiceway.operators.ordered import OrderedRows
from sluiceway.operators.skew import lookup
from sluiceway.runtime import materialize, run_concurrently


def compute_distribution_drift(
    batches: DataFrame,
    baseline: DataFrame,
    category_columns: Sequence[str],
    numeric_column: str,
) -> DataFrame:
    """Return a ``distance`` between 0 and 1 per run and column, or null if the baseline is empty.

    ``category_columns`` use total variation distance, treating null as its own category.
    ``numeric_column`` uses Kolmogorov-Smirnov distance and must not contain nulls.
    """
    combined = batches.select("run_id", *category_columns, numeric_column).union(
        baseline.select(F.lit(None), *category_columns, numeric_column)
    )
    category_counts, numeric_counts = run_concurrently(
        batches.sparkSession,
        partial(materialize, combined.groupBy("run_id", *category_columns).count()),
        partial(materialize, combined.groupBy("run_id", numeric_column).count()),
    )
    (baseline_rows,) = (
        category_counts.filter("run_id IS NULL").agg(or_zero(F.sum("count"))).first()
    )
    batch_sizes = materialize(
        category_counts.groupBy("run_id").agg(F.sum("count").alias("batch_rows"))
    )

    def proportion_diff(batch_count: Column, baseline_count: Column) -> Column:
        return batch_count / F.col("batch_rows") - F.try_divide(
            baseline_count, F.lit(baseline_rows)
        )

    # Proportions sum to 1 on both sides, so the positive differences add up to half the L1 distance.
    diff = proportion_diff(F.col("in_batch"), or_zero("in_baseline"))
    total_variation = F.sum((diff + F.abs(diff)) / 2)
    category_distances = (
        lookup(
            _align_category_counts(category_counts, category_columns),
            batch_sizes,
            ["run_id"],
            "inner",
            ["value"],
            category_counts,
        )
        .groupBy("run_id", "column_name", "batch_rows")
        .agg(
            F.when(total_variation > 1, 1.0)
            .otherwise(total_variation)
            .alias("distance")
        )
    )

    # The difference between the empirical CDFs peaks at, or just before, one of the batch's steps.
    diff_at_step = proportion_diff(F.col("batch_so_far"), F.col("baseline_so_far"))
    diff_before_step = proportion_diff(
        F.expr("batch_so_far - in_batch"), F.expr("baseline_so_far - in_baseline")
    )
    numeric_distances = (
        lookup(
            _align_cumulative_counts(numeric_counts, numeric_column),
            batch_sizes,
            ["run_id"],
            "inner",
            [numeric_column],
            numeric_counts,
        )
        .groupBy("run_id", F.lit(numeric_column).alias("column_name"), "batch_rows")
        .agg(
            F.max(F.greatest(F.abs(diff_at_step), F.abs(diff_before_step))).alias(
                "distance"
            )
        )
    )
    return category_distances.unionByName(numeric_distances)


def _align_category_counts(
    counts: DataFrame, category_columns: Sequence[str]
) -> DataFrame:
    """Return the batch and baseline row counts for each category value in each run."""
    join_keys = ["column_name", "value"]
    unpivoted = counts.unpivot(["run_id", "count"], list(category_columns), *join_keys)
    batch_counts = (
        unpivoted.filter("run_id IS NOT NULL")
        .groupBy("run_id", *join_keys)
        .agg(F.sum("count").alias("in_batch"))
    )
    baseline_counts = (
        unpivoted.filter("run_id IS NULL")
        .groupBy(join_keys)
        .agg(F.sum("count").alias("in_baseline"))
    )
    return join_null_safe(batch_counts, baseline_counts, join_keys, "left")


def _align_cumulative_counts(counts: DataFrame, numeric_column: str) -> DataFrame:
    """Return the batch and baseline row counts and cumulative counts for each distinct numeric value in each run."""
    baseline_counts = counts.groupBy(numeric_column).agg(
        F.expr("sum(IF(run_id IS NULL, count, 0)) AS in_baseline")
    )
    baseline = OrderedRows(baseline_counts, [], [numeric_column], counts).add(
        totals={"baseline_so_far": F.col("in_baseline")}
    )
    batch_counts = counts.filter("run_id IS NOT NULL").withColumnRenamed(
        "count", "in_batch"
    )
    batches = OrderedRows(batch_counts, ["run_id"], [numeric_column]).add(
        totals={"batch_so_far": F.col("in_batch")}
    )
    return batches.rows.join(baseline.rows, numeric_column)
