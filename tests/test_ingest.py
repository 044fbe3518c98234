from decimal import Decimal

import pytest

from sluiceway import runtime, schemas
from sluiceway.jobs.ingest import ingest_responses, replace_staging
from sluiceway.operators import pages, records
from sluiceway.streaming.load import PageStream
from tests import brute_force
from tests.odd_tables import make_page_json, make_record_json
from tests.support import NOON, assert_rows, make_df, make_staged_df


def make_responses_df(spark, *bodies, run_id=1):
    """Build one first-attempt response per body, as consecutive pages of a single feed starting at page 1."""
    rows = [
        (100 * run_id + page, run_id, 1, page, 1, 200, NOON, body)
        for page, body in enumerate(bodies, 1)
    ]
    return make_df(spark, schemas.RESPONSES, rows)


def test_reload_overwrites_only_that_run_regardless_of_run_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_CONFIGURATION_ROWS", 1)
    one_record_page = make_page_json(1, make_record_json())
    two_record_page = make_page_json(1, make_record_json(), make_record_json())
    ingest_responses(
        make_responses_df(spark, two_record_page).union(
            make_responses_df(spark, two_record_page, run_id=2)
        ),
        warehouse,
    )

    ingest_responses(make_responses_df(spark, one_record_page), warehouse)
    assert_rows(warehouse.staged().groupBy("run_id").count(), [(1, 1), (2, 2)])

    ingest_responses(make_responses_df(spark, None, run_id=2), warehouse)
    assert_rows(warehouse.staged().groupBy("run_id").count(), [(1, 1)])
    assert_rows(
        warehouse.loads.read("metrics"), [(1, 1, 0, 1, 0, 0), (2, 0, 1, 1, 1, 0)]
    )
    assert {path.rpartition("/")[2] for path in warehouse.loads.superseded()} == {
        "load=1"
    }


def test_duplicate_json_key_uses_last_value(spark):
    record = make_record_json().replace("{", '{"amount": "free", ', 1)
    validated_df = records.validate_responses(
        make_responses_df(spark, make_page_json(1, record))
    )
    assert_rows(
        records.filter_accepted(validated_df).select("amount"), [(Decimal("12.50"),)]
    )


# Deliberately malformed JSON that lenient parsers accept.
@pytest.mark.parametrize(
    "body",
    ['{"a": NaN}', '{"a": 1,}', "{'a': 1}", '{"a": 1}]', '{"a": 1.e5}', '{"a": "\t"}'],
)
def test_rejects_malformed_json_body(spark, body):
    assert not records.parse_envelopes(make_responses_df(spark, body)).first().is_ok


def test_preserves_long_string_in_record_with_scientific_notation(spark):
    long_text = '\\":1e5,' * 50_000
    body = make_page_json(
        1, make_record_json(product_category=f'"{long_text}"', amount="1.5e1")
    )
    (row,) = records.filter_accepted(
        records.validate_responses(make_responses_df(spark, body))
    ).collect()
    assert (row.product_category, row.amount) == (
        long_text.replace("\\", ""),
        Decimal("15.00"),
    )


LONG_KEY = "k" * 50_001
DEEP_VALUE = '[1e400, {"a\\"]":\n' * 700 + f'{{"{LONG_KEY}": "\\\\"}}' + "}]" * 700
# Synthetic records that exercise parser limits, each paired with its expected amount (None if rejected).
PARSER_LIMIT_RECORDS = [
    (make_record_json(**{LONG_KEY: "[1]", f"{LONG_KEY}2": "null"}), "12.50"),
    (make_record_json(extra=DEEP_VALUE), "12.50"),
    (make_record_json(amount=DEEP_VALUE), None),
    (make_record_json(sluiceway_wide_number='"5"'), "12.50"),
    (make_record_json(amount='{"sluiceway_wide_number": "5"}'), None),
    *[
        (make_record_json(amount=tiny), "0")
        for tiny in ("1e-999999999", "1e-10000000", "-1e-9999999999", "4.9e-3")
    ],
    *[
        (make_record_json(amount=huge), None)
        for huge in ("1e999999999", "1e9999999999", "1e16")
    ],
    (make_record_json(amount="-0.0005e1"), "-0.01"),
    (make_record_json(amount="0." + "0" * 5_000 + "7e5001"), "7"),
]


def make_parser_limit_responses(spark):
    return make_responses_df(
        spark,
        make_page_json(2, *dict(PARSER_LIMIT_RECORDS)),
        make_page_json(2, make_record_json()),
    )


def test_parser_limit_records_do_not_affect_other_records_or_later_pages(
    spark, warehouse
):
    expected = [
        (1, index, Decimal(amount))
        for index, (_, amount) in enumerate(PARSER_LIMIT_RECORDS)
        if amount
    ]
    stream = PageStream(spark, warehouse.path("stream"))
    stream.write_batch(make_parser_limit_responses(spark), 0)
    for staged_df in (
        ingest_responses(make_parser_limit_responses(spark), warehouse).staged,
        stream.read(),
    ):
        assert_rows(
            staged_df.select("page", "record_index", "amount"),
            [*expected, (2, 0, Decimal("12.50"))],
        )


def test_preserves_long_keys_and_deeply_nested_values(spark):
    raw_rows = (
        records.extract_raw_records(make_parser_limit_responses(spark))
        .filter("page = 1")
        .orderBy("record_index")
        .collect()
    )
    expected = [brute_force.parse_json(record) for record, _ in PARSER_LIMIT_RECORDS]
    assert [brute_force.parse_json(row.record) for row in raw_rows] == expected
    long_keys_df = records.detect_schema_drift(
        make_parser_limit_responses(spark)
    ).filter("length(field_name) > 30")
    assert_rows(
        long_keys_df.select("field_name", "json_type"),
        [(LONG_KEY, "array"), (f"{LONG_KEY}2", "null")],
    )


def test_detects_syntax_errors_near_long_keys_and_in_deeply_nested_values(spark):
    # Deliberately malformed JSON.
    extras = [
        "[" * 1_200 + inner + "]" * 1_200
        for inner in ("1 2", "{]", '"', "[", "1[]", f'"{LONG_KEY}": 1')
    ]
    extras += [f'{{"{LONG_KEY}"\f: 1}}', f'{{"{LONG_KEY}\\x": 1}}', f"{DEEP_VALUE} 1"]
    bodies = [make_page_json(1, make_record_json(extra=extra)) for extra in extras] + [
        '{},"sluiceway:end-of-document"] junk'
    ]
    assert_rows(
        records.parse_envelopes(make_responses_df(spark, *bodies)).select("is_ok"),
        [(False,)] * len(bodies),
    )


def test_counts_huge_page_total_without_enumerating_pages(spark):
    steps_df = pages.build_steps_with_counts(
        records.validate_responses(
            make_responses_df(spark, make_page_json(10**15, make_record_json()))
        )
    )
    assert_rows(
        pages.compute_load_metrics(steps_df),
        [(1, 1, 10**15 - 1, 10**15, 10**15 - 1, 0)],
    )


def test_large_range_expands_to_one_row_per_page(spark):
    ranges_df = make_df(
        spark,
        "run_id long, feed_id long, first_page long, last_page long",
        [(1, 1, 2, 250_001)],
    )
    page_stats_df = pages.expand_ranges(ranges_df).selectExpr(
        "count(*)", "count(DISTINCT page)", "min(page)", "max(page)"
    )
    assert_rows(page_stats_df, [(250_000, 250_000, 2, 250_001)])


def test_staging_contains_only_latest_batch(spark, warehouse):
    staging_table = warehouse.table("staging", schemas.STAGED)
    ingested_at = NOON.replace(hour=18)
    replace_staging(make_staged_df(spark, {}, {}, {}), staging_table, NOON)

    replace_staging(
        make_staged_df(spark, {"transaction_id": None}), staging_table, ingested_at
    )
    assert_rows(
        staging_table.read(),
        make_staged_df(spark, {"transaction_id": None, "ingested_at": ingested_at}),
    )

    replace_staging(make_staged_df(spark), staging_table, ingested_at)
    assert (staging_table.read().count(), staging_table.read().schema) == (
        0,
        schemas.STAGED,
    )
