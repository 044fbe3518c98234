import json
import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.quality.evaluate import CHECK_REGISTRY, check_table
from sluiceway.quality.expectations import EXPECTATIONS
from sluiceway.quality.extended_checks import EXTENDED_CHECKS
from sluiceway.quality.gate import Audit
from sluiceway.quality.rows import get_failing_rows, score_rows
from sluiceway.quality.rules import BATCH_COL, RowRule
from sluiceway.quality.suites import load_suites, parse_suite
from tests.odd_tables import make_suite_json
from tests.support import NOON, assert_rows, make_df, make_runs_df, make_staged_df

INVALID_CHECK_RESULT = (False, None)
AMOUNT, CURRENCY, USER = (
    {"column": name} for name in ("amount", "currency", "user_id")
)
TIMESTAMP_PAIR = {"column_A": "ingested_at", "column_B": "transaction_date"}
EVEN_SPLIT = {"values": ["USD", "EUR"], "weights": [0.5, 0.5]}

# (check type, kwargs, expected (success, unexpected_count)), evaluated on the five-row `rows` fixture.
CASES = [
    ("between", AMOUNT | {"min": "cheap"}, INVALID_CHECK_RESULT),
    ("between", AMOUNT | {"max": 1e100}, (True, 0)),
    ("not_null", AMOUNT | {"mostly": 0.5}, (False, 1)),
    ("in_set", CURRENCY | {"values": ["USD", 5, None]}, (False, 1)),
    ("in_set", CURRENCY | {"values": "USD"}, INVALID_CHECK_RESULT),
    ("stat_between", AMOUNT | {"stat": "mean", "min": 4.15, "max": 4.15}, (True, 0)),
    ("expect_column_values_to_not_be_null", AMOUNT | {"mostly": 0.8}, (True, 1)),
    (
        "expect_column_values_to_not_be_null",
        AMOUNT | {"mostly": 80},
        INVALID_CHECK_RESULT,
    ),
    ("expect_column_values_to_be_null", AMOUNT, (False, 4)),
    (
        "expect_column_values_to_be_between",
        AMOUNT | {"min_value": 1.1, "strict_min": True},
        (False, 1),
    ),
    (
        "expect_column_values_to_be_in_set",
        CURRENCY | {"value_set": ["USD"], "mostly": 0.75},
        (True, 1),
    ),
    (
        "expect_column_values_to_be_in_set",
        CURRENCY | {"value_set": ["USD"], "mostly": 0.76},
        (False, 1),
    ),
    (
        "expect_column_values_to_not_be_in_set",
        CURRENCY | {"value_set": ["USD"]},
        (False, 3),
    ),
    ("expect_column_values_to_match_regex", CURRENCY | {"regex": "U"}, (True, 0)),
    (
        "expect_column_values_to_match_regex_list",
        CURRENCY | {"regex_list": ["D", "R"]},
        (True, 0),
    ),
    (
        "expect_column_values_to_match_regex_list",
        CURRENCY | {"regex_list": ["U", "R"], "match_on": "all"},
        (False, 3),
    ),
    ("expect_column_values_to_not_match_regex", CURRENCY | {"regex": "^E"}, (False, 1)),
    (
        "expect_column_values_to_not_match_regex_list",
        CURRENCY | {"regex_list": ["D", "("]},
        INVALID_CHECK_RESULT,
    ),
    (
        "expect_column_value_lengths_to_be_between",
        CURRENCY | {"max_value": 2},
        (False, 4),
    ),
    ("expect_column_value_lengths_to_equal", CURRENCY | {"value": 3}, (True, 0)),
    ("expect_column_value_lengths_to_equal", CURRENCY, INVALID_CHECK_RESULT),
    ("expect_rows_to_satisfy", {"condition": "amount < 3"}, (False, 2)),
    (
        "expect_rows_to_satisfy",
        {"condition": "no_such_column < 3"},
        INVALID_CHECK_RESULT,
    ),
    ("expect_column_pair_values_to_be_equal", TIMESTAMP_PAIR, (False, 2)),
    (
        "expect_column_pair_values_A_to_be_greater_than_B",
        TIMESTAMP_PAIR | {"or_equal": True},
        (False, 1),
    ),
    (
        "expect_column_pair_values_to_be_in_set",
        {
            "column_A": "user_id",
            "column_B": "currency",
            "value_pairs_set": [[7, "USD"], [9, None]],
        },
        (False, 2),
    ),
    (
        "expect_multicolumn_sum_to_equal",
        {"column_list": ["user_id", "run_id"], "sum_total": 8},
        (False, 2),
    ),
    ("expect_column_values_to_be_unique", USER | {"mostly": 0.4}, (True, 3)),
    (
        "expect_compound_columns_to_be_unique",
        {"column_list": ["user_id", "currency"]},
        (False, 2),
    ),
    ("expect_column_values_to_be_increasing", USER, (True, 0)),
    ("expect_column_values_to_be_increasing", USER | {"strictly": True}, (False, 2)),
    ("expect_column_values_to_be_decreasing", AMOUNT, (False, 3)),
    ("expect_table_row_count_to_be_between", {"max_value": 4}, (False, 0)),
    ("expect_table_row_count_to_equal", {"value": 5}, (True, 0)),
    ("expect_column_min_to_be_between", AMOUNT | {"min_value": 1.1}, (True, 0)),
    (
        "expect_column_max_to_be_between",
        AMOUNT | {"max_value": 10, "strict_max": True},
        (False, 0),
    ),
    ("expect_column_mean_to_be_between", AMOUNT | {"min_value": 4.16}, (False, 0)),
    (
        "expect_column_sum_to_be_between",
        AMOUNT | {"min_value": 16.6, "max_value": 16.6},
        (True, 0),
    ),
    (
        "expect_column_stdev_to_be_between",
        AMOUNT | {"min_value": 4, "max_value": 4.01},
        (True, 0),
    ),
    (
        "expect_column_median_to_be_between",
        AMOUNT | {"min_value": 2.75, "max_value": 2.75},
        (True, 0),
    ),
    (
        "expect_column_quantile_values_to_be_between",
        AMOUNT
        | {
            "quantile_ranges": {
                "quantiles": [0.25, 0.9],
                "value_ranges": [[1, 2], [10, None]],
            }
        },
        (True, 0),
    ),
    (
        "expect_column_unique_value_count_to_be_between",
        CURRENCY | {"min_value": 2, "max_value": 2},
        (True, 0),
    ),
    (
        "expect_column_proportion_of_unique_values_to_be_between",
        CURRENCY | {"min_value": 0.51},
        (False, 0),
    ),
    (
        "expect_column_distinct_values_to_be_in_set",
        CURRENCY | {"value_set": ["USD", "EUR", "PEN"]},
        (True, 0),
    ),
    (
        "expect_column_distinct_values_to_contain_set",
        CURRENCY | {"value_set": ["EUR"]},
        (True, 0),
    ),
    (
        "expect_column_distinct_values_to_equal_set",
        CURRENCY | {"value_set": ["EUR"]},
        (False, 0),
    ),
    (
        "expect_column_most_common_value_to_be_in_set",
        CURRENCY | {"value_set": ["EUR"]},
        (False, 0),
    ),
    (
        "expect_column_most_common_value_to_be_in_set",
        AMOUNT | {"value_set": [10], "ties_okay": True},
        (True, 0),
    ),
    (
        "expect_column_kl_divergence_to_be_less_than",
        CURRENCY | {"partition_object": EVEN_SPLIT, "threshold": 0.13},
        (False, 0),
    ),
    (
        "expect_column_kl_divergence_to_be_less_than",
        AMOUNT
        | {
            "partition_object": {"bins": [0, 3.3, 10], "weights": [1, 1]},
            "threshold": 0.001,
        },
        (True, 0),
    ),
    ("expect_column_to_exist", AMOUNT, (True, 0)),
    ("expect_column_values_to_be_of_type", USER | {"type_": "LongType"}, (True, 0)),
    (
        "expect_column_values_to_be_in_type_list",
        USER | {"type_list": ["string", "int"]},
        (False, 0),
    ),
    (
        "expect_table_columns_to_match_ordered_list",
        {"column_list": schemas.STAGED.names},
        (True, 0),
    ),
    (
        "expect_table_columns_to_match_set",
        {"column_set": ["amount"], "exact_match": False},
        (True, 0),
    ),
    ("expect_table_column_count_to_be_between", {"max_value": 9}, (False, 0)),
    ("expect_table_column_count_to_equal", {"value": 10}, (True, 0)),
]


def make_suite(*checks):
    return parse_suite("suite", make_suite_json(*checks))


def run(rows, *checks, vocabulary=CHECK_REGISTRY):
    return (
        check_table(rows, {"suite": make_suite(*checks)}, vocabulary)
        .orderBy("check_index")
        .collect()
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_staged_df(
        spark,
        {"amount": "1.10"},
        {"amount": "2.20", "transaction_date": NOON - timedelta(days=1)},
        {"amount": "3.30", "currency": "EUR"},
        {"amount": "10.00", "user_id": 8},
        {"amount": None, "user_id": 9, "currency": None, "transaction_date": None},
    )


@pytest.fixture(scope="module")
def results(rows):
    return run(rows, *[case[:2] for case in CASES])


@pytest.mark.parametrize("index", range(len(CASES)), ids=[case[0] for case in CASES])
def test_check_returns_expected_result(results, index):
    assert (results[index].success, results[index].unexpected_count) == CASES[index][2]
    assert results[index].is_error == (CASES[index][2] == INVALID_CHECK_RESULT)


def test_every_expectation_has_a_test_case():
    assert EXPECTATIONS.keys() <= {case[0] for case in CASES}


def test_kl_divergence_is_reported_and_infinite_for_unweighted_value(rows):
    distributions = [EVEN_SPLIT, {"values": ["USD"], "weights": [1]}]
    check_type = "expect_column_kl_divergence_to_be_less_than"
    actual = run(
        rows,
        *[
            (check_type, CURRENCY | {"partition_object": dist, "threshold": 1})
            for dist in distributions
        ],
    )
    assert [row.observed for row in actual] == pytest.approx(
        [0.75 * math.log(1.5) + 0.25 * math.log(0.5), math.inf]
    )


def test_custom_checks_run_and_runtime_errors_are_isolated(rows):
    registry = {
        **CHECK_REGISTRY,
        "is_even": lambda args: RowRule(args.column() % 2 == 1),
        "raises": lambda args: RowRule(1 / (args.column() - 8) > 0),
    }
    actual = run(
        rows,
        ("is_even", USER),
        ("raises", USER),
        ("not_null", AMOUNT),
        vocabulary=registry,
    )
    assert [(row.unexpected_count, row.is_error) for row in actual] == [
        (4, False),
        (None, True),
        (1, False),
    ]


def test_all_row_and_batch_checks_share_one_scan(spark, rows):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    run(
        rows.filter(count_reads_udf()),
        ("not_null", AMOUNT),
        ("between", USER),
        ("stat_between", AMOUNT | {"stat": "sum"}),
    )
    assert rows_read.value == 5


def test_evaluates_suite_with_hundreds_of_checks(rows):
    checks = [("between", USER | {"max": limit}) for limit in range(300)]
    assert [row.unexpected_count for row in run(rows, *checks)] == [5] * 7 + [2, 1] + [
        0
    ] * 291
    assert_rows(
        score_rows(rows, make_suite(*checks)).select("failed_checks"),
        rows.select("user_id"),
    )


def test_load_suites_handles_malformed_files(spark):
    bad_checks = [
        7,
        {"expectation_type": "not_null", "meta": None},
        {"meta": {"description": "", "severity": 3}},
    ]
    files = [
        ("odd", json.dumps({"expectations": bad_checks})),
        ("list", "[]"),
        ("cut", '{"expectations": ['),
    ]
    suites = load_suites(make_df(spark, schemas.SUITES, files))
    assert [(c.type, c.description, c.severity) for c in suites["odd"]] == [
        (None, None, "?"),
        ("not_null", "not_null", "?"),
        (None, "", "3"),
    ]
    assert (suites["list"], "cut" in suites) == ([], False)


def test_audit_verdicts_and_validation_log(spark):
    suites = {
        "critical": parse_suite("critical", make_suite_json(("not_null", AMOUNT))),
        "warning": parse_suite(
            "warning",
            make_suite_json(
                ("retired", {}), ("not_null", USER), ("not_null", CURRENCY)
            ),
        ),
    }
    staged_df = make_staged_df(
        spark,
        {"run_id": 1, "currency": None},
        {"run_id": 2, "user_id": None, "transaction_id": None},
        {"run_id": 3, "transaction_id": None, "amount": None},
        {"run_id": 4, "amount": None},
        {"run_id": 6},
    )
    audit = Audit(
        staged_df,
        make_runs_df(spark, 1, 2, 3, 4, 5).union(
            make_runs_df(spark, 6, critical="lost")
        ),
        suites,
    )
    assert_rows(
        audit.verdicts(),
        [
            (1, True, None, True, False, 4, 2, 50.0),
            (2, False, "null_users", None, None, 0, 0, 0.0),
            (3, False, "null_ids", None, None, 0, 0, 0.0),
            (4, False, "critical_suite", False, None, 1, 1, 0.0),
            (5, False, "critical_suite", False, None, 1, 1, 0.0),
            (6, False, "critical_suite", False, None, 0, 0, 0.0),
        ],
    )
    assert_rows(
        audit.log_rows().select(
            "run_id",
            "expectation_suite_name",
            "critical_failures",
            "blocking_triggered",
        ),
        [
            (
                1,
                "COMBINED_SUITES",
                ["retired (error)", "[?] not_null: 1 registros"],
                False,
            ),
            (4, "critical", ["[?] not_null: 1 registros"], True),
            (5, "critical", ["Sin datos"], True),
            (6, "lost", ["Suite no encontrado: lost"], True),
        ],
    )


def test_score_exactly_at_threshold_passes(rows):
    checks = make_suite(
        *[("between", AMOUNT | {"max": limit}) for limit in range(1, 11)]
    )
    scores_df = score_rows(rows, checks).select(
        "failed_checks", "data_quality_score", "meets_threshold"
    )
    assert_rows(
        scores_df,
        [
            (1, 0.9, True),
            (2, 0.8, True),
            (3, 0.7, True),
            (9, 0.1, False),
            (0, 1.0, True),
        ],
    )


def test_quarantine_and_scoring_use_only_basic_row_checks(spark, rows):
    checks = make_suite(
        ("expect_column_values_to_not_be_null", AMOUNT | {"mostly": 0.5}),
        ("expect_rows_to_satisfy", {"condition": "1 / (user_id - 8) > 0"}),
        ("between", USER | {"max": 8}),
    )
    failing_df = get_failing_rows(rows, make_runs_df(spark, 1), {"critical": checks})
    assert_rows(failing_df.select("src_seq", "critical_checks"), [(5, "2")])
    assert_rows(
        score_rows(rows, checks).select("data_quality_score"), [(1.0,)] * 4 + [(0.0,)]
    )


def test_regex_with_repeated_group_handles_long_strings(spark):
    texts = [
        "ab " * 3_000,
        "ab " * 300_000 + "\n",
        "ab " * 3_000 + "!",
        "ab",
        "!",
        "",
        None,
    ]
    df = make_staged_df(spark, *[{"currency": text} for text in texts])
    actual = run(
        df,
        *[
            ("matches", CURRENCY | {"regex": regex})
            for regex in ("^([a-z]| )+$", "^(?!x)([a-z]| )+$")
        ],
    )
    assert [(row.unexpected_count, row.is_error) for row in actual] == [(3, False)] * 2


def test_gate_only_audit_shuffles_once_per_column_and_skips_blocked_runs(
    spark, as_if_large
):
    queried_batches = []

    def spy_unique_check(args):
        def record_query(df):
            queried_batches.append(sorted({row[BATCH_COL] for row in df.collect()}))
            return rule.query(df)

        rule = CHECK_REGISTRY["unique"](args)
        return replace(rule, query=record_query)

    suites = {
        "critical": parse_suite(
            "critical",
            make_suite_json(("not_null", AMOUNT), ("unique", {"column": "src_seq"})),
        ),
        "warning": parse_suite(
            "warning",
            make_suite_json(("unique", {"column": "src_seq"}), ("unique", USER)),
        ),
    }
    staged_df = make_staged_df(
        spark, {}, {}, {"run_id": 2, "user_id": None}, {"run_id": 3, "amount": None}
    )
    runs_df = make_runs_df(spark, 1, 2, 3)
    audit = Audit(
        staged_df,
        runs_df,
        suites,
        {**CHECK_REGISTRY, "unique": spy_unique_check},
        gate_only=True,
    )
    assert queried_batches == [[1, 3], [1]]
    assert_rows(audit.log_rows(), Audit(staged_df, runs_df, suites).log_rows())


def test_extended_checks(rows):
    timestamp_args = {"column_a": "ingested_at", "column_b": "transaction_date"}
    pair_args = {
        "column_a": "status",
        "column_b": "currency",
        "pairs": [["COMPLETED", "USD"]],
    }
    cases = [
        ("not_null", AMOUNT | {"mostly": 0.8}, (True, 1)),
        ("not_null", AMOUNT | {"mostly": 95}, INVALID_CHECK_RESULT),
        ("unique", USER | {"mostly": 0.4}, (True, 3)),
        ("unique", USER | {"mostly": 0.41}, (False, 3)),
        ("pair_greater", timestamp_args, (False, 4)),
        ("pair_greater", timestamp_args | {"or_equal": True, "mostly": 0.8}, (True, 1)),
        ("pair_greater", timestamp_args | {"column_b": "amount"}, INVALID_CHECK_RESULT),
        ("pair_in_set", pair_args, (False, 2)),
        ("pair_in_set", pair_args | {"pairs": []}, (False, 5)),
        ("pair_in_set", pair_args | {"pairs": [["USD"]]}, INVALID_CHECK_RESULT),
        ("compound_unique", {"columns": ["user_id", "currency"]}, (False, 2)),
        ("compound_unique", {"columns": []}, INVALID_CHECK_RESULT),
        ("satisfies", {"condition": "amount < 3 OR user_id = 8"}, (False, 1)),
        ("satisfies", {"condition": "(amount > 0 AND"}, INVALID_CHECK_RESULT),
        ("satisfies", {"condition": "amount"}, INVALID_CHECK_RESULT),
        (
            "quantile_between",
            AMOUNT | {"quantile": 0.5, "min": 2.2, "max": 2.2},
            (True, 0),
        ),
        ("quantile_between", AMOUNT | {"quantile": 50}, INVALID_CHECK_RESULT),
        (
            "share_distance",
            CURRENCY | {"shares": {"USD": 0.7, "PEN": 0.3}, "min": 0.3, "max": 0.3},
            (True, 0),
        ),
        ("share_distance", CURRENCY | {"shares": {"USD": 1}, "max": 0.24}, (False, 0)),
        ("share_distance", CURRENCY | {"shares": {"USD": 0.5}}, INVALID_CHECK_RESULT),
    ]
    actual = run(rows, *[case[:2] for case in cases], vocabulary=EXTENDED_CHECKS)
    assert [(row.success, row.unexpected_count) for row in actual] == [
        case[2] for case in cases
    ]
