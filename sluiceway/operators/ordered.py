"""Skew-resistant running aggregates over rows ordered within each key.

A standard window sorts all rows of a key in one task. Here, hot keys are split into consecutive
blocks at sampled boundaries. Each block is its own window partition, and the state of the preceding
blocks is joined in as one small carry-over row. Without hot keys, the plan is a standard window.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.planning import prevent_inlining, constant_join_key
from sluiceway.functions.times import interval_literal, timestamp_ntz_literal
from sluiceway.operators.keyed import join_null_safe
from sluiceway.operators.skew import (
    HOT_KEY_SAMPLE_THRESHOLD,
    SAMPLES_PER_BLOCK,
    sample_for_blocks,
)
from sluiceway.runtime import checkpoint, materialize

BLOCK = "_block"
IS_HOT = "_is_hot"
ALL_ROWS = "_all_rows"


class OrderedRows:
    """Rows ordered within each key, ascending with nulls first. ``order_by`` should leave no ties.

    If ``keys`` is empty, all rows are ordered globally. Pass ``sized_like`` to detect hot keys on a
    proxy DataFrame when ``rows`` is expensive to compute twice.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        sized_like: DataFrame | None = None,
    ):
        sized_like = rows if sized_like is None else sized_like
        if not keys:
            rows, sized_like = (
                df.withColumn(ALL_ROWS, constant_join_key())
                for df in (rows, sized_like)
            )
        self._keys = list(keys) or [ALL_ROWS]
        self._order = list(order_by)
        self._position = F.struct(*order_by)
        self._rows = self._split_hot_keys(rows, sized_like)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all running columns added so far."""
        return self._rows.drop(BLOCK, IS_HOT, ALL_ROWS)

    def add(
        self,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> "OrderedRows":
        """Return a copy with additional running columns, keyed by output column name.

        ``totals`` adds cumulative sums that include the current row; their inputs must not be null.
        ``previous`` adds the last non-null value before the current row.
        """
        totals, previous = totals or {}, previous or {}
        is_split = BLOCK in self._rows.columns
        window = Window.partitionBy(self._keys + [BLOCK] * is_split).orderBy(
            *self._order
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        df = self._rows.withColumns(
            {
                name: F.sum(value).over(cumulative_window)
                for name, value in totals.items()
            }
            | {
                name: F.last(value, ignorenulls=True).over(preceding_window)
                for name, value in previous.items()
            }
        )
        if is_split:
            carry_over_df = F.broadcast(self._carried_into_blocks(totals, previous))
            df = join_null_safe(
                df, carry_over_df, [*self._keys, BLOCK], "left"
            ).withColumns(
                {name: F.col(name) + or_zero(f"_carried.{name}") for name in totals}
                | {name: F.coalesce(name, f"_carried.{name}") for name in previous}
            )
        result = copy(self)
        result._rows = df.drop("_carried")
        return result

    def _split_hot_keys(self, rows: DataFrame, sized_like: DataFrame) -> DataFrame:
        """Split hot keys into blocks numbered from 0. Every other key stays in a single block."""
        sample_df = sample_for_blocks(
            sized_like.select(*self._keys, self._position.alias("_position"))
        )
        if sample_df is None:
            return rows
        key_window = Window.partitionBy(*self._keys)
        is_hot = F.count("*").over(key_window) >= HOT_KEY_SAMPLE_THRESHOLD
        is_boundary = (
            F.row_number().over(key_window.orderBy("_position")) % SAMPLES_PER_BLOCK
            == 0
        )
        boundaries_df = checkpoint(
            sample_df.withColumn("_is_cut", is_hot & is_boundary)
            .filter("_is_cut")
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        )
        max_boundaries = boundaries_df.agg(F.max(F.size("_cuts"))).first()[0]
        if not max_boundaries:
            return rows
        rows = join_null_safe(rows, F.broadcast(boundaries_df), self._keys, "left")
        rows = rows.withColumns({IS_HOT: F.isnotnull("_cuts"), BLOCK: F.lit(0)})
        # Binary search for the number of boundaries at or before the row, one step per projection.
        # Inlining the steps into each other would make the expression grow exponentially.
        for power in reversed(range(max_boundaries.bit_length())):
            candidate_block = F.col(BLOCK) + 2**power
            reaches_boundary = F.get("_cuts", candidate_block - 1) <= self._position
            rows = rows.withColumn(
                BLOCK, F.when(reaches_boundary, candidate_block).otherwise(F.col(BLOCK))
            )
        return rows.drop("_cuts").withColumn(BLOCK, prevent_inlining(F.col(BLOCK)))

    def _carried_into_blocks(
        self, totals: Mapping[str, Column], previous: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per hot-key block with the running values at the start of that block."""
        blocks_df = (
            self._rows.filter(IS_HOT)
            .groupBy(*self._keys, BLOCK)
            .agg(
                *[F.sum(value).alias(name) for name, value in totals.items()],
                *[
                    F.max_by(value, F.when(value.isNotNull(), self._position)).alias(
                        name
                    )
                    for name, value in previous.items()
                ],
            )
        )
        preceding_window = (
            Window.partitionBy(*self._keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = F.struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in totals],
            *[
                F.last(name, ignorenulls=True).over(preceding_window).alias(name)
                for name in previous
            ],
        )
        return blocks_df.select(*self._keys, BLOCK, carry_over.alias("_carried"))


def stretches(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
    flag_cols: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null state into one row (gaps and islands).

    Returns the keys, ``state_col``, a 1-based ``stretch_no`` and ``row_count``, plus ``first_at``,
    ``last_at`` and ``next_at`` (the start of the next island), taken from the first ``order_by``
    column. Each of ``flag_cols`` is true if it is true for any row in the island.
    """
    position = F.col(order_by[0])
    is_start = ~F.col(state_col).eqNullSafe(F.col("_state_before"))
    numbered_df = (
        OrderedRows(rows, keys, order_by, sized_like)
        .add(previous={"_state_before": F.col(state_col)})
        .add(totals={"_number": is_start.cast("long")})
        .rows
    )
    # Duplicate each island's first row into the previous island to supply its next_at.
    memberships = F.when(
        is_start & (F.col("_number") > 1), F.lit([True, False])
    ).otherwise(F.lit([True]))
    is_member = F.col("_own")
    return (
        numbered_df.withColumn("_own", F.explode(memberships))
        .groupBy(
            *keys,
            (F.col("_number") - (~is_member).cast("long")).alias("stretch_no"),
            F.when(is_member, F.col(state_col))
            .otherwise(F.col("_state_before"))
            .alias(state_col),
        )
        .agg(
            F.count_if(is_member).alias("row_count"),
            F.min(position).alias("first_at"),
            F.max(F.when(is_member, position)).alias("last_at"),
            F.max(F.when(~is_member, position)).alias("next_at"),
            *[F.bool_or(is_member & F.col(flag)).alias(flag) for flag in flag_cols],
        )
    )


def as_of_join(
    rows: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    within: timedelta,
    forward: bool = False,
    tie_breaker: str | None = None,
    sized_like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join each row to its key's nearest event at or before ``row_time``, as the struct ``match``.

    With ``forward``, match the nearest event at or after it instead. ``match`` is null if no event
    falls inside the ``within`` tolerance. ``tie_breaker`` is a numeric column on both sides that
    orders rows with equal timestamps; the event with the lowest value is selected. Both sides are
    unioned into one ordered sequence, so no candidate pairs are generated. ``sized_like`` supplies
    cheaper proxies of the two sides for hot key detection.
    """

    def to_timeline(
        df: DataFrame, time_col: str, is_row: bool, payload_col: str
    ) -> DataFrame:
        since_epoch = F.col(time_col) - timestamp_ntz_literal(datetime(1970, 1, 1))
        return df.select(
            *keys,
            (-since_epoch if forward else since_epoch).alias("_time"),
            F.lit(is_row).alias("_is_row"),
            (F.bitwise_not(tie_breaker) if tie_breaker else F.lit(0)).alias("_tie"),
            F.struct(*[name for name in df.columns if name not in keys]).alias(
                payload_col
            ),
        )

    def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
        left = to_timeline(left, row_time, True, "_row")
        right = to_timeline(right, event_time, False, "_event")
        return left.unionByName(right, allowMissingColumns=True)

    proxy_df = union_sides(*sized_like) if sized_like else None
    ordered_rows = OrderedRows(
        union_sides(rows, events_df), keys, ["_time", "_is_row", "_tie"], proxy_df
    )
    matched_df = ordered_rows.add(previous={"match": F.col("_event")}).rows.filter(
        "_is_row"
    )
    within_tolerance = F.abs(
        F.col(f"match.{event_time}") - F.col(f"_row.{row_time}")
    ) <= interval_literal(within)
    return matched_df.select(
        *keys, "_row.*", F.when(within_tolerance, F.col("match")).alias("match")
    )


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int | Decimal],
) -> DataFrame:
    """Compute exact nearest-rank percentiles (0-100) of each key's non-null values.

    Returns the keys, ``value_count`` and one column per entry in ``percentiles``. Unlike Spark's
    built-in exact percentile, this does not hold all of a key's distinct values in one task's memory.
    """
    counts_df = materialize(
        rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    # Nulls sort first, so each key's total row precedes its values and can be forward-filled.
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("count").alias("_size"), F.lit(0).alias("count")
    )
    ordered_rows = OrderedRows(
        counts_df.unionByName(totals_df, allowMissingColumns=True),
        keys,
        [value_col],
        counts_df,
    )
    ranked_df = ordered_rows.add(
        totals={"_rank": F.col("count")}, previous={"value_count": F.col("_size")}
    ).rows

    def compute_percentile(percent: int | Decimal) -> Column:
        return F.min(
            F.when(
                F.col("_rank") * 100 >= F.col("value_count") * percent, F.col(value_col)
            )
        )

    return ranked_df.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"),
        *[
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ],
    )
