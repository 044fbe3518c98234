"""Small input tables covering nulls, ties, duplicates, boundary values and hot keys.

All data is synthetic, including the malformed response bodies and messages. Timestamps straddle
2026-03-08 02:00, the hour skipped by the daylight saving time transition in New York.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.plans.common import SAMPLE_SALT
from sluiceway.sources.inputs import INPUT_SCHEMAS
from tests.support import NOON, salted_hash, make_transaction

START = datetime(2026, 3, 8)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

CATEGORIES = (
    ["books"] * 6
    + ["fuel"] * 3
    + [" Books ", "CAFÉ", "café", "fuel\t", "", "  ", "toys 🎲", "\uff5a", None]
)
CURRENCIES = ["USD"] * 8 + ["EUR", " usd ", "€", "", None]
TABLE_NAMES = ["hot"] * 4 + ["n1", "n5", "n9", "Hot", "hot ", "é"]

# Raw JSON literals for each field. The first is the default.
RECORD_VALUES = {
    "transaction_id": [
        '"TX-1"',
        '""',
        '"a\\"b\\\\ :1e5 \\u00e9"',
        "5",
        '{"a": 1}',
        "1e2",
    ],
    "user_id": [
        *(
            "7",
            "-7",
            '"007"',
            '"-7"',
            '" 7"',
            '"7\\n"',
            '"\u0667"',
            "7.0",
            "7e0",
            "true",
            '""',
        ),
        *("9223372036854775807", "9223372036854775808", '"9223372036854775808"'),
    ],
    "product_category": ['"books"', "null", '" 雑貨 "', "[]", "false"],
    "amount": [
        *(
            "12.5",
            "null",
            "75",
            "1.005",
            "-1.005",
            '"1.005"',
            '"-0.004"',
            '"1."',
            '".5"',
            '"1e2"',
            '"NaN"',
            '"+1"',
        ),
        *(
            "1.25e2",
            "4E1",
            "1005e-3",
            "0e999",
            "1e999",
            "1e-999",
            "1.23456789012345678e15",
            "true",
            "[1]",
        ),
        *(
            "9999999999999999.99",
            "9999999999999999.995",
            "0.00" + "4" + "9" * 45,
            "1" * 45,
            '"0.' + "9" * 50 + '"',
        ),
    ],
    "currency": ['"USD"', "null", '""', "840"],
    "transaction_date": [
        *(
            '"2026-03-08T02:30:00"',
            "null",
            '"2026-03-08"',
            '"2026-03-08 02:30:00.5Z"',
            '"2024-02-29T23:59:59.999999"',
        ),
        *(
            '"2026-02-29"',
            '"2026-03-08T24:00:00"',
            '"2026-03-08T02:30:60"',
            '"2026-03-08T02:30"',
            '"2026-03-08Z"',
        ),
        *(
            '"2026-3-8"',
            '"0000-01-01"',
            '"2026-03-08T02:30:00.1234567"',
            '"2026-03-08T02:30:00+01:00"',
            "1775000000",
        ),
        *('"2026-03-08\\n"', '"0001-01-01"', '"9999-12-31 23:59:59"'),
    ],
    "status": ['"COMPLETED"', '"PENDING"', "null", "0"],
}
NON_RECORDS = ["null", "0", "1.5e3", '"{}"', "[]", "[1e3, 2.5E-1]", "true", "{}"]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "1e5",
    '{"data": [',
    '{"data": []} x',
    "{}{}",
    "{},{}",
    '{"a": 01e5}',
]
BODIES_WITHOUT_RECORDS = [" {}\n", '{"meta": 3, "data": {"a": 1}}']
PAGE_TOTALS = ["3", "4", "6", "9", "9", "9", "0", "-2", "3.0", '"3"', "3e0", "null"]


def make_record_json(**values: str | None) -> str:
    """Build a JSON record, overriding the defaults with raw JSON literals. None omits the key."""
    fields = {name: literals[0] for name, literals in RECORD_VALUES.items()} | values
    return (
        "{"
        + ", ".join(
            f'"{name}": {literal}'
            for name, literal in fields.items()
            if literal is not None
        )
        + "}"
    )


def make_page_json(total_pages: object, *records: str) -> str:
    return (
        f'{{"meta": {{"total_pages": {total_pages}}}, "data": [{", ".join(records)}]}}'
    )


def make_suite_json(*checks: tuple[str, dict | None]) -> str:
    return json.dumps(
        {
            "expectations": [
                {"expectation_type": name, "kwargs": kwargs} for name, kwargs in checks
            ]
        }
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "load_runs": _generate_runs(rng),
        "api_responses": _generate_responses(rng),
        "staged_transactions": _generate_staged_rows(rng) + _generate_double_charges(),
        "prod_transactions": _production(rng),
        "check_suites": list(_SUITES.items()),
        "masking_rules": list(_RULE_FILES.items()),
        "validation_log": _generate_validation_log(rng),
        "freshness_log": _generate_freshness_log(rng),
        "lineage_log": _generate_lineage_log(rng),
        "staged_checkouts": _generate_staged_rows(rng) + _generate_double_charges(),
    }


def write_three_run_inputs(output_dir: Path) -> str:
    """Write inputs for three API runs: one with existing, new and duplicate IDs, one with a null user, and one empty."""
    valid_records = [
        make_record_json(),
        *[
            make_record_json(transaction_id='"TX-2"', amount=amount)
            for amount in ("3", "null")
        ],
    ]
    bodies = [
        make_page_json(1, *valid_records),
        make_page_json(1, make_record_json(user_id="null")),
        make_page_json(1),
    ]
    existing_transaction = make_transaction(
        1, transaction_id=salted_hash("TX-1", SAMPLE_SALT)
    )
    warning_suite = make_suite_json(
        ("not_null", {"column": "amount"}), ("unique", {"column": "transaction_id"})
    )
    tables = {
        "load_runs": [
            (run_id, f"{run_id:08}", NOON, "critical", "warning") for run_id in range(3)
        ],
        "api_responses": [
            (run_id, run_id, 1, 1, 1, 200, NOON - 3 * run_id * HOUR, body)
            for run_id, body in enumerate(bodies)
        ],
        "prod_transactions": [
            tuple(
                map(existing_transaction.get, INPUT_SCHEMAS["prod_transactions"].names)
            )
        ],
        "check_suites": [("critical", "{}"), ("warning", warning_suite)],
    }
    return write_tables(output_dir, tables)


_SUITES = {
    "lenient": make_suite_json(
        ("not_null", {"column": "user_id"}), ("row_count_between", {"min": 1})
    ),
    "transactions_warning_suite": make_suite_json(
        ("not_null", {"column": "amount", "unknown": 1}),
        ("between", {"column": "amount", "min": 0.01, "max": 20}),
        ("between", {"column": "transaction_date", "min": "2026-03-08 02:30:00"}),
        ("between", {"column": "currency", "max": "M"}),
        ("between", {"column": "user_id"}),
        ("in_set", {"column": "currency", "values": ["USD", "€"]}),
        ("in_set", {"column": "user_id", "values": [1, 2]}),
        ("in_set", {"column": "status", "values": []}),
        ("matches", {"column": "product_category", "regex": "o+k"}),
        ("length_between", {"column": "product_category", "min": 1, "max": 6}),
        ("unique", {"column": "transaction_id"}),
        ("unique", {"column": "src_seq"}),
        ("stat_between", {"column": "amount", "stat": "mean", "max": 50}),
        ("stat_between", {"column": "user_id", "stat": "sum", "min": 100}),
        ("stat_between", {"column": "amount", "stat": "min", "min": -3.5}),
    ),
    "broken": make_suite_json(
        ("no_such_check", {"column": "amount"}),
        ("not_null", None),
        ("not_null", {"column": "AMOUNT"}),
        ("matches", {"column": "status", "regex": "(["}),
        ("matches", {"column": "amount", "regex": "1"}),
        ("length_between", {"column": "user_id", "min": 1}),
        ("stat_between", {"column": "status", "stat": "max"}),
        ("stat_between", {"column": "amount", "stat": "spread"}),
        ("unique", {}),
        ("column_exists", {"column": "Amount"}),
        ("column_exists", {}),
        ("column_type", {"column": "amount"}),
        ("column_type", {"column": "ingested_at", "type": "timestamp_ntz"}),
        ("row_count_between", None),
    ),
    "empty": "{}",
}

_RULE_FILES = {
    name: json.dumps(rules)
    for name, rules in {
        "none": [],
        "twice": [{"column": "status", "method": "hash"}] * 2,
        "dates": [
            {
                "column": "transaction_date",
                "method": "truncate",
                "options": {"unit": "month"},
            },
            {"column": "ingested_at", "method": "truncate", "options": None},
        ],
        "bare_unit": [
            {"column": "transaction_date", "method": "truncate", "options": "year"}
        ],
        "wrong_type": [{"column": "user_id", "method": "hash"}],
        "wrong_case": [{"column": "Status", "method": "hash"}],
        "not_rules": ["hash"],
        "not_a_list": {"column": "status", "method": "hash"},
    }.items()
} | {"cut_off": "[{"}


def _generate_runs(rng: random.Random) -> list[tuple]:
    critical_suite_by_run = {4: "broken", 5: "absent", 6: "empty"}
    warning_suite_by_run = {1: "broken", 7: "absent", 8: "empty"}
    lags = [
        -HOUR,
        0 * HOUR,
        2 * HOUR - TICK,
        2 * HOUR,
        6 * HOUR,
        24 * HOUR,
        24 * HOUR + TICK,
    ]
    return [
        (
            run_id,
            f"{run_id:08}",
            _arrival_times(run_id)[-1] + rng.choice(lags),
            critical_suite_by_run.get(run_id, "lenient"),
            warning_suite_by_run.get(run_id, "transactions_warning_suite"),
        )
        for run_id in range(1, 13)
    ]


def _arrival_times(run_id: int) -> list[datetime]:
    day = START + (22 if run_id == 99 else run_id - 1) * DAY
    return [
        day + offset
        for offset in (HOUR / 2, 2.5 * HOUR - TICK, 4.5 * HOUR - TICK, 9 * HOUR)
    ]


def _generate_payload(rng: random.Random) -> tuple:
    amounts = [
        "0.01",
        "20.00",
        "20.00",
        "-3.50",
        "0.00",
        f"{rng.randrange(1, 9000) / 100:.2f}",
    ]
    amount = (
        "9999999999999999.99"
        if rng.random() < 0.01
        else rng.choice(amounts + amounts[-1:] * 6)
    )
    dates = [
        None,
        datetime(1970, 1, 1),
        START,
        START + 2.5 * HOUR,
        START + rng.randrange(-70, 12) * DAY,
    ]
    user_id = rng.choice([1, rng.randrange(2, 30), rng.randrange(2, 300)])
    return (
        user_id,
        rng.choice(CATEGORIES),
        Decimal(amount),
        rng.choice(CURRENCIES),
        rng.choice(dates + dates[-1:] * 3),
    )


def _generate_staged_rows(rng: random.Random) -> list[tuple]:
    """Generate staged rows. Run 2 has null users, run 3 has null IDs, run 9 is empty, and run 99 is not in load_runs."""
    rows, shared_payload = [], _generate_payload(rng)
    for src_seq in rng.sample(range(-50, 10**6), 900):
        run_id = rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 10, 10, 10, 10, 11, 99])
        transaction_id = rng.choice(
            [
                "TX-hot",
                f"TX-{rng.randrange(300)}",
                rng.choice(["", "tx-1", "TX-1 ", "TX-1"]),
            ]
        )
        user_id, category, amount, currency, date = (
            shared_payload if rng.random() < 0.2 else _generate_payload(rng)
        )
        status = rng.choice(
            ["COMPLETED"] * 7 + ["PENDING", "PENDING", "FAILED", "completed", None]
        )
        if rng.random() < 0.1:
            user_id = None if run_id in (2, 99) else user_id
            transaction_id = None if run_id in (2, 3, 99) else transaction_id
        amount = None if rng.random() < 0.05 else amount
        rows.append(
            (
                src_seq,
                run_id,
                transaction_id,
                user_id,
                category,
                amount,
                currency,
                date,
                status,
                rng.choice(_arrival_times(run_id)),
            )
        )
    return rows


def _generate_double_charges() -> list[tuple]:
    dates = [
        START + 1.75 * HOUR,
        START + 2.25 * HOUR,
        START + 2.25 * HOUR,
        START + 2.75 * HOUR + TICK,
    ]
    rows = [
        make_transaction(2 * 10**6 + i, transaction_date=date, ingested_at=START)
        for i, date in enumerate(dates)
    ]
    return [
        tuple(map(row.get, INPUT_SCHEMAS["staged_transactions"].names)) for row in rows
    ]


def _production(rng: random.Random) -> list[tuple]:
    transaction_ids = [salted_hash(f"TX-{i}", SAMPLE_SALT) for i in range(1, 2000, 3)]
    transaction_ids += [f"TX-{i}" for i in range(30)] + [
        transaction_ids[0].upper(),
        transaction_ids[0] + "\n",
        "",
    ]
    rows = []
    for transaction_id in transaction_ids:
        quality_score = rng.choice([1.0, 1.0, 1.0, 0.7, 0.6999999, None, float("nan")])
        processed_at = (
            datetime(2026, 2, 1) + rng.choice([0, 0, rng.randrange(-9, 9)]) * DAY
        )
        rows.append(
            (
                transaction_id,
                *_generate_payload(rng),
                rng.choice(["COMPLETED", " completed"]),
                processed_at,
                quality_score,
                processed_at,
            )
        )
    return rows


def _generate_responses(rng: random.Random) -> list[tuple]:
    edge_case_records = [
        make_record_json(**{name: literal})
        for name, literals in RECORD_VALUES.items()
        for literal in [*literals, None]
    ]
    edge_case_records += [
        *NON_RECORDS,
        make_record_json(status=None, Status='"COMPLETED"'),
        make_record_json(extra='{"amount": 1e40}'),
    ]

    def generate_records() -> list[str]:
        return [
            make_record_json(
                transaction_id=f'"TX-{i}"',
                user_id=str(rng.randrange(500)),
                amount=rng.choice("0159"),
            )
            for i in rng.choices(range(90), k=rng.randrange(4))
        ]

    attempts = [
        (1, 0, 1, 1, 200, make_page_json(1, *edge_case_records)),
        (2, 0, 1, 1, 200, make_page_json(1, make_record_json(user_id="null"))),
        (9, 0, 1, 1, 500, None),
    ]
    attempts += [
        (10, 0, page, 1, 200, make_page_json(190, *generate_records()))
        for page in [1, *rng.sample(range(2, 200), 180)]
    ]
    for _ in range(400):
        valid_body = make_page_json(rng.choice(PAGE_TOTALS), *generate_records())
        body = rng.choice(
            [valid_body] * 6
            + [rng.choice(BAD_BODIES), rng.choice(BODIES_WITHOUT_RECORDS)]
        )
        page_key = (
            rng.choice([1, 2, 4, 7, 99]),
            rng.randrange(1, 4),
            rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 5, 7, 10]),
        )
        attempts.append(
            (
                *page_key,
                rng.randrange(7),
                rng.choice([200] * 12 + [401, 429, 500, 503, None]),
                body,
            )
        )
    rng.shuffle(attempts)
    return [
        (response_id, *row[:5], START + rng.randrange(50) * HOUR, row[5])
        for response_id, row in enumerate(attempts)
    ]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 80


def _generate_validation_log(rng: random.Random) -> list[tuple]:
    messages = [
        *(
            "[high] id: present: 12 registros",
            "[] [old] id: 1 registros: 007 registros",
            "[?] two\nlines: 3 registros",
        ),
        *(
            "[low] : 0 registros",
            "[low] big: 1234567890123 registros",
            "[low] x: 1 registros\n",
            "Sin datos",
            "",
            None,
        ),
    ]
    rows = []
    for _ in range(400):
        total_checks = rng.choice([0, 5, 9])
        validated_at = START + rng.randrange(-100, 100) * 3 * HOUR
        failures = rng.choices(messages, k=rng.randrange(4))
        blocked = rng.choice([True, False, False, None])
        rows.append(
            (
                rng.choice(TABLE_NAMES),
                "suite",
                total_checks,
                rng.randint(0, total_checks),
                50.0,
                failures,
                blocked,
                validated_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_freshness_log(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        checked_at = (
            START + rng.randrange(-100, 100) * 3 * HOUR - rng.choice([0, 0, 1]) * TICK
        )
        arrived_at = rng.choice(
            [
                None,
                checked_at,
                checked_at + HOUR,
                checked_at - rng.random() * DAY,
                checked_at - rng.random() * DAY,
            ]
        )
        status = rng.choice(["FRESH"] * 4 + ["STALE", "MISSING", "fresh"])
        rows.append(
            (
                rng.choice(TABLE_NAMES),
                checked_at - 2 * HOUR,
                arrived_at,
                None,
                status,
                120,
                checked_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_lineage_log(rng: random.Random) -> list[tuple]:
    node_names = [f"n{i}" for i in range(45)] + ["é", "\uff5a", "🎲", "", None]
    rows = []
    for load_name, snapshot_count in {
        "hot": 70,
        "a": 3,
        "b": 2,
        "c": 1,
        "d": 4,
        "e": 2,
        "f": 2,
    }.items():
        for snapshot_index in range(snapshot_count):
            row_prefix = (f"{load_name}-{snapshot_index // 35}", load_name)
            recorded_at = START + snapshot_index * HOUR
            for _ in range(rng.randrange(1, 6)):
                node_id = rng.choice(["x", "x", "y", None])
                rows.append(
                    (
                        *row_prefix,
                        "node",
                        node_id,
                        rng.choice([*node_names, "hot"]),
                        *[None] * 7,
                        recorded_at,
                    )
                )
            for _ in range(rng.choice([0, 3, 6]) if load_name == "hot" else 9):
                edge = rng.choice([*node_names, *["hot"] * 20]), rng.choice(node_names)
                rows.append(
                    (*row_prefix, "edge", *[None] * 6, *edge, "step", recorded_at)
                )
    cycle_edges = [
        ("n1", "n2"),
        ("n2", "n1"),
        ("n2", "r1"),
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r2"),
        ("alone", "alone"),
    ]
    rows += [
        ("loops-0", "loops", "edge", *[None] * 6, *edge, "step", START)
        for edge in cycle_edges
    ]
    return _add_duplicates(rng, rows)
