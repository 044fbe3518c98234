"""Curriculum data mixing with source weights that vary over training.

A source's *schedule* lists its weights at evenly spaced positions from the start of training (0) to the end
(1), with linear interpolation in between. The area under the schedule determines the source's share of the
word budget. Its documents are shuffled and concatenated, over multiple epochs if needed, and each is
scheduled at the position where the source's cumulative demand reaches the document's midpoint.

Everything uses the DataFrame API. Sources are also stored in a DataFrame, so their number is not limited.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let, prefix_scan
from sluiceway.llm.expressions import text_or_empty, word_count
from sluiceway.llm.offsets import ShuffledRows
from sluiceway.llm.rows import PassthroughColumns
from sluiceway.operators.ordered import OrderedRows
from sluiceway.runtime import materialize

# Adds a ``schedule`` column to a DataFrame of (``source``, ``source_size``) with one row per source.
Scheduler = Callable[[DataFrame], DataFrame]


def schedule_by_name(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0, 0)
) -> Scheduler:
    """Assign schedules by source name. Unlisted sources are excluded from the mix unless ``default`` is set."""
    schedule = _schedule_literal(default)
    for source, weights in schedules.items():
        schedule = F.when(
            F.col("source").eqNullSafe(source), _schedule_literal(weights)
        ).otherwise(schedule)
    return lambda sources: sources.withColumn("schedule", schedule)


def schedule_round_robin(*schedules: Sequence[float]) -> Scheduler:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    schedule_array = F.array(*map(_schedule_literal, schedules))

    def assign_schedules(sources: DataFrame) -> DataFrame:
        numbered_df = (
            OrderedRows(sources, [], [F.isnull("source"), "source"])
            .add(totals={"number": F.lit(1)})
            .rows
        )
        schedule_index = ((F.col("number") - 1) % len(schedules)).cast("int")
        return numbered_df.withColumn(
            "schedule", F.get(schedule_array, schedule_index)
        ).drop("number")

    return assign_schedules


def plan_mix(
    docs: DataFrame,
    scheduler: Scheduler,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times each document is sampled, and at which training positions.

    The word budget is ``budget_ratio`` times the corpus word count. Each source is capped at ``max_epochs``
    times its size, and any shortfall is redistributed to the other sources by weight. Each source ends up
    within half a document of its target. Adds these columns:

    - ``size``, ``source_size``: word counts of the document and its source;
    - ``target``: target word count for its source;
    - ``positions``: training positions from 0 to 1, one per occurrence of the document;
    - ``taken``: number of words it contributes to the mix, including repeats.

    Null is treated as a separate source. Documents with no words are never sampled. Duplicate rows count as
    separate documents. The result is deterministic for given rows and seed, regardless of partitioning.
    """
    passthrough = PassthroughColumns(docs)
    keyed_df = docs.select(
        *passthrough.hidden(),
        F.struct("source").alias("key"),
        "doc_id",
        word_count(text_or_empty()).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    shuffled = ShuffledRows(keyed_df, ["key"], F.col("size"), ties=["doc_id", "size"])
    sources = materialize(
        shuffled.totals("source_size")
        .select("key.source", "source_size")
        .hint("rebalance")
    )
    demand_df = _with_targets(
        _with_demand(scheduler(sources)), budget_ratio, max_epochs
    )
    per_source_df = demand_df.select(
        F.struct("source").alias("key"), "source_size", "target", "schedule", "demand"
    )

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("offset")
        + F.col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    output_columns = {
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "positions": F.transform(
            sampled,
            lambda midpoint: _inverse_cumulative_demand(midpoint / F.col("target")),
        ),
        "taken": F.size(sampled) * F.col("size"),
    }
    return passthrough.restore(
        shuffled.with_offset_and("offset", per_source_df), output_columns
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode ``plan_mix`` output to a row per occurrence, with ``epoch`` and ``position``, range-sorted by position."""
    exploded_df = plan.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    return exploded_df.drop("positions").orderBy("position", "source", "doc_id")


def _schedule_literal(weights: Sequence[float]) -> Column:
    if len(weights) < 2 or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "a schedule needs two or more finite weights, none of them negative"
        )
    return F.lit([float(weight) for weight in weights])


def _with_demand(sources: DataFrame) -> DataFrame:
    """Integrate each schedule, adding ``demand`` (cumulative area at each point) and ``weight`` (total area)."""
    schedule = F.col("schedule")
    num_segments = F.size(schedule) - 1
    areas = F.transform(
        schedule,
        lambda weight, i: F.coalesce(
            (F.get(schedule, i - 1) + weight) / 2 / num_segments, F.lit(0)
        ),
    )
    return sources.withColumn("demand", prefix_scan(areas, operator.add)).withColumn(
        "weight", F.element_at("demand", -1)
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: ``target = min(limit, weight * level)``, with one level for all sources.

    Sources saturate in ascending order of limit / weight. Assuming that all sources before a given one are
    saturated yields a lower bound on the level, and the true level is the maximum of these bounds.
    """
    limit = F.col("source_size") * max_epochs
    weight = F.col("weight")
    weighted_df = sources.filter(weight > 0)
    # Sort in reverse saturation order so that both running totals cover the unsaturated sources.
    unsaturated = OrderedRows(weighted_df, [], [-limit / weight, "source"]).add(
        totals={"limits": limit, "weights": weight}
    )
    total_words, total_limit = sources.agg(
        F.sum("source_size"), F.sum(F.when(weight > 0, limit))
    ).first()
    remaining_budget = F.lit(total_words) * budget_ratio - (
        F.lit(total_limit) - F.col("limits")
    )
    (level,) = unsaturated.rows.agg(F.max(remaining_budget / F.col("weights"))).first()
    return materialize(
        sources.withColumn(
            "target", F.least(limit.cast("double"), weight * (level or 0.0))
        )
    )


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the position where cumulative demand reaches ``fraction`` of its total, for 0 < ``fraction`` < 1."""

    def solve_in_segment(area: Column, segment: Column) -> Column:
        num_segments = F.size("schedule") - 1
        w0 = F.get("schedule", segment)
        w1 = F.get("schedule", segment + 1)
        remaining_area = (area - F.get("demand", segment)) * num_segments
        # Solve w0 * x + (w1 - w0) * x^2 / 2 = remaining_area in a form that is stable when the weight is constant.
        sqrt_discriminant = F.sqrt(
            F.greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, F.lit(0.0))
        )
        return (segment + 2 * remaining_area / (w0 + sqrt_discriminant)) / num_segments

    def invert(area: Column) -> Column:
        segment = (
            F.size(F.filter("demand", lambda cumulative_area: cumulative_area < area))
            - 1
        )
        return let(segment, lambda bound_segment: solve_in_segment(area, bound_segment))

    return let(fraction * F.element_at("demand", -1), invert)
