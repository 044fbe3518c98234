"""Check that estimates stay within their error bounds, using inputs too large for the sketches to be exact."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sluiceway.functions.text import normalize_currency
from sluiceway.operators import bloom, sketches
from sluiceway.plans import profiles
from sluiceway.plans.common import SAMPLE_SALT, read_production, read_staged
from tests.support import assert_rows, salted_hash, open_duckdb

ROW_COUNT = 600_000


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_profile_is_within_tolerance(spark, source):
    query = "SELECT run_id, count(*), count(DISTINCT transaction_id), count(DISTINCT user_id) FROM staged_transactions"
    expected = {
        row[0]: row
        for row in open_duckdb(source)
        .execute(f"{query} GROUP BY ROLLUP (run_id)")
        .fetchall()
    }
    actual = profiles.approx_distinct_profile(spark, source).collect()
    assert_rows([row[:2] for row in actual], [row[:2] for row in expected.values()])
    assert all(
        is_within_tolerance(row[index], expected[row.run_id][index])
        for row in actual
        for index in (2, 3)
    )


def test_distinct_profile_handles_high_cardinality_and_empty_input(spark, empty_source):
    df = spark.range(ROW_COUNT).selectExpr(
        "id % 2 AS run_id", "string(id DIV 2) AS transaction_id", "NULL AS user_id"
    )
    actual = sketches.estimate_distinct_counts(df).collect()
    assert [
        (is_within_tolerance(row.approx_ids, ROW_COUNT / 2), row.approx_users)
        for row in actual
    ] == [(True, 0)] * 3
    assert_rows(
        profiles.approx_distinct_profile(spark, empty_source), [(None, 0, 0, 0)]
    )


def test_quantiles_are_input_values_within_rank_error_bounds(spark, source):
    amounts_by_group = defaultdict(list)
    amounts_df = (
        read_staged(spark, source)
        .select("run_id", normalize_currency(), "amount")
        .dropna(subset="amount")
    )
    for *group_key, amount in amounts_df.orderBy("amount").collect():
        amounts_by_group[tuple(group_key)].append(amount)
    actual = profiles.approx_amount_quantiles(spark, source).collect()
    assert len(actual) == 5 * len(amounts_by_group)
    for run_id, currency, percentile, count, amount in actual:
        values = amounts_by_group[run_id, currency]
        assert (count, amount in values) == (len(values), True)
        assert bisect_right(values, amount) >= (percentile / 100 - 0.005) * count
        assert bisect_left(values, amount) <= (percentile / 100 + 0.005) * count


def test_quantiles_are_within_tolerance_on_large_input(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        "1 AS run_id", "'USD' AS currency", "CAST(id AS DECIMAL(18, 2)) AS amount"
    )
    errors = [
        int(row.amount) / ROW_COUNT - row.percent_point / 100
        for row in sketches.estimate_amount_quantiles(df).collect()
    ]
    assert errors == pytest.approx([0] * 5, abs=0.005)


def test_heavy_hitters_are_within_error_bounds(spark, source):
    query = """SELECT run_id, user_id, sum(count(*)) OVER (PARTITION BY run_id), count(*)
               FROM staged_transactions WHERE user_id IS NOT NULL GROUP BY run_id, user_id"""
    exact_counts = {
        row[:3]: row[3] for row in open_duckdb(source).execute(query).fetchall()
    }
    estimates = {
        row[:3]: row[3] for row in profiles.approx_heavy_users(spark, source).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * key[2]
    } <= estimates.keys()
    assert all(
        abs(estimates[key] - exact_counts[key]) <= 0.005 * key[2] <= exact_counts[key]
        for key in estimates
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 14 THEN -2 ELSE id END AS user_id"
    (actual,) = sketches.find_heavy_hitter_users(
        spark.range(ROW_COUNT).selectExpr("1 AS run_id", user_expr)
    ).collect()
    assert actual.user_id == -1
    assert abs(actual.approx_rows - 0.01 * ROW_COUNT) <= 0.005 * ROW_COUNT


def test_rolling_active_users(spark, source):
    users_by_day = defaultdict(list)
    for user_id, timestamp in (
        read_production(spark, source)
        .select("user_id", "transaction_date")
        .dropna()
        .collect()
    ):
        users_by_day[timestamp.date()].append(user_id)
    actual = profiles.approx_rolling_active_users(spark, source).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(day, len(user_ids)) for day, user_ids in users_by_day.items()],
    )
    for day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (7, 30), strict=True):
            active_users = {
                user_id
                for d in users_by_day
                if 0 <= (day - d).days < window_days
                for user_id in users_by_day[d]
            }
            assert is_within_tolerance(estimate, len(active_users))


def test_known_id_screen_has_no_false_negatives(spark, source):
    published_ids = {
        row[0]
        for row in read_production(spark, source).select("transaction_id").collect()
    }
    staged_rows = read_staged(spark, source).select("transaction_id").dropna().collect()
    staged_ids = {salted_hash(txn_id, SAMPLE_SALT) for (txn_id,) in staged_rows}
    actual = profiles.approx_known_id_screen(spark, source).collect()
    candidate_ids = {txn_id for txn_id, is_hit in actual if is_hit}
    assert sorted(txn_id for txn_id, is_hit in actual if is_hit is not None) == sorted(
        staged_ids
    )
    assert staged_ids & published_ids <= candidate_ids
    assert (
        len(candidate_ids - published_ids) <= 0.01 * len(staged_ids - published_ids) + 5
    )


@pytest.mark.parametrize("known", [0, 15, ROW_COUNT // 2])
def test_bloom_filter_false_positive_rate_is_bounded_across_sizes(spark, known):
    ids_df = spark.range(ROW_COUNT).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("key")
    )
    blocks_df = bloom.build_filter(ids_df.filter(F.col("id") < known), "key")
    hits_df = bloom.probe_filter(ids_df, "key", blocks_df, "hit").filter("hit")
    true_positives, false_positives = hits_df.agg(
        F.count_if(F.col("id") < known), F.count_if(F.col("id") >= known)
    ).first()
    assert true_positives == known
    assert false_positives <= 0.003 * (ROW_COUNT - known)
    assert blocks_df.count() <= known / 16 + 1
