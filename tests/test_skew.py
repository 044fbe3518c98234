"""Test that skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

import random
import time
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.ordered import (
    OrderedRows,
    as_of_join,
    compute_exact_percentiles,
    stretches,
)
from sluiceway.operators.skew import find_hot_keys, lookup, get_max_blocks, pair_up
from tests.support import NOON, assert_rows, make_df, physical_plan

SCHEMA = "key string, place long, value long"


@pytest.fixture
def skewed():
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None] * 3 + list("abc")
    return [
        (rng.choice(keys), position, rng.choice([None, 1, 1, 1, 5, position]))
        for position in range(1500)
    ]


def group_by_key(rows):
    return [
        (key, list(group))
        for key, group in groupby(sorted(rows, key=lambda r: str(r[0])), lambda r: r[0])
    ]


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_and_previous_values_match_sequential_scan(spark, skewed):
    ordered = OrderedRows(make_df(spark, SCHEMA, skewed), ["key"], ["place"]).add(
        totals={"total": F.col("place")},
        previous={
            "before": F.col("value"),
            "rare": F.when(F.col("place") < 9, F.col("place")),
        },
    )
    expected = []
    for _, rows in group_by_key(skewed):
        prev_value = prev_sparse_value = None
        for row, total in zip(rows, accumulate(row[1] for row in rows), strict=True):
            expected.append((*row, total, prev_value, prev_sparse_value))
            prev_value = prev_value if row[2] is None else row[2]
            prev_sparse_value = row[1] if row[1] < 9 else prev_sparse_value
    assert_rows(ordered.rows, expected)


@pytest.mark.usefixtures("as_if_large")
def test_single_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000).selectExpr("int(id < 0) AS key", "id AS place")
    numbered_df = (
        OrderedRows(df, ["key"], ["place"]).add(totals={"number": F.lit(1)}).rows
    )
    assert largest_partition_fraction(numbered_df.filter("number = place + 1")) < 0.3
    assert (
        largest_partition_fraction(
            lookup(df, spark.range(2).toDF("key"), ["key"], "inner", ["place"])
        )
        < 0.3
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_count_is_bounded_with_many_frequent_keys(spark):
    df = spark.range(200_000).selectExpr("IF(id < 70000, 0, id DIV 100) AS key")
    ((key, num_blocks),) = find_hot_keys(df, ["key"]).collect()
    assert key == 0
    assert 2 <= num_blocks <= get_max_blocks(spark)


@pytest.mark.usefixtures("as_if_large")
def test_query_planning_is_fast_with_thousands_of_blocks(spark, configure):
    configure("spark.sql.shuffle.partitions", 1000)
    df = spark.range(100_000).selectExpr(
        "int(id < 0) AS key", "id AS place", "id DIV 7 AS state"
    )
    islands_df = stretches(df, ["key"], ["place"], "state")
    start_time = time.monotonic()
    assert len(physical_plan(islands_df)) < 60_000
    assert time.monotonic() - start_time < 20
    assert (
        islands_df.filter("stretch_no = state + 1 AND next_at = first_at + 7").count()
        == 100_000 // 7
    )


def test_plan_has_one_shuffle_and_no_joins_without_hot_keys(spark):
    df = spark.range(300_000).selectExpr("id DIV 3 AS key", "id AS place")
    plan = physical_plan(
        OrderedRows(df, ["key"], ["place"]).add(totals={"number": F.lit(1)}).rows
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, skewed, how):
    df = make_df(spark, SCHEMA, skewed)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("a", 2), (None, 3)]
    )
    assert_rows(
        lookup(df, lookup_df, ["key"], how, ["place"]), df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_standard_join_when_both_sides_are_skewed(spark, skewed):
    left_df = make_df(spark, SCHEMA, skewed[:400])
    right_df = make_df(spark, SCHEMA, skewed[-400:]).toDF("key", "at", "other")
    joined_df = pair_up(left_df, right_df, ["key"], ["place"], ["at"])
    assert "_left_salt" in physical_plan(joined_df) and "_right_salt" in physical_plan(
        joined_df
    )
    assert_rows(joined_df, left_df.join(right_df, "key"))


def test_stretches_match_sequential_gaps_and_islands_grouping(spark, skewed):
    states = [
        (key, position, int(position < 900 or value == 1))
        for key, position, value in skewed
    ]
    expected = []
    for key, rows in group_by_key(states):
        islands = [
            [row[1:] for row in island]
            for _, island in groupby(rows, lambda row: row[2])
        ]
        starts = [island[0][0] for island in islands] + [None]
        for island_no, island in enumerate(islands, 1):
            expected.append(
                (
                    key,
                    island_no,
                    island[0][1],
                    len(island),
                    island[0][0],
                    island[-1][0],
                    starts[island_no],
                )
            )
    assert_rows(
        stretches(make_df(spark, SCHEMA, states), ["key"], ["place"], "value"), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_percentiles_match_nearest_rank_method(spark, skewed):
    percentiles = {"p0": 0, "p1": 1, "p95": 95, "p100": 100}
    expected = []
    for key, rows in group_by_key(skewed):
        values = sorted(row[2] for row in rows if row[2] is not None)
        indices = [
            max(0, -(-percentile * len(values) // 100) - 1)
            for percentile in percentiles.values()
        ]
        expected.append((key, len(values), *[values[index] for index in indices]))
    assert_rows(
        compute_exact_percentiles(
            make_df(spark, SCHEMA, skewed), ["key"], "value", percentiles
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, forward):
    rng = random.Random(5)
    tolerance = timedelta(hours=2)
    schema = "key string, at timestamp_ntz, id long"
    rows, events = (
        [
            (
                rng.choice("aaaab"),
                NOON + timedelta(hours=rng.choice([0, rng.randrange(400)])),
                n,
            )
            for n in range(400)
        ]
        for _ in range(2)
    )

    def find_nearest_event_id(key, ts):
        gaps = [
            ((event_ts - ts) * (1 if forward else -1), event_id)
            for k, event_ts, event_id in events
            if k == key
        ]
        return min(
            (gap for gap in gaps if timedelta() <= gap[0] <= tolerance),
            default=(None, None),
        )[1]

    left_df = make_df(spark, schema, rows)
    right_df = make_df(spark, schema, events)
    matched_df = as_of_join(
        left_df, right_df, ["key"], "at", "at", tolerance, forward, tie_breaker="id"
    )
    assert_rows(
        matched_df.select("id", "match.id"),
        [(row_id, find_nearest_event_id(key, ts)) for key, ts, row_id in rows],
    )
