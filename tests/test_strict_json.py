"""Fuzz test JSON parsing against Python's strict parser, with half of the documents deliberately corrupted."""

import random
import re

from pyspark.sql import functions as F

from sluiceway.functions import strict_json
from tests.brute_force import parse_json
from tests.support import make_df

SCALARS = [
    *("0", "-0", "7", "1.50", "-1e5", "2E-3", "0.1e+2"),
    *("9" * 38, "-" + "9" * 39, "0." + "0" * 36 + "1", "1." + "5" * 40),
    *(
        "true",
        "false",
        "null",
        '""',
        '":1e5"',
        '"\\\\"',
        '"\\":2e2,"',
        '"\\u00e9\\n"',
        '"🎲"',
    ),
]


def random_json(rng, depth=0):
    type_selector = rng.random() if depth else 0
    if type_selector > 0.5 or depth > 3:
        return rng.choice(SCALARS)
    values = [
        rng.choice(["", " ", "\n"]) + random_json(rng, depth + 1)
        for _ in range(rng.randrange(4))
    ]
    if type_selector > 0.25:
        return f"[{','.join(values)}]"
    return "{" + ",".join(f'"{rng.choice("abc1")}":{value}' for value in values) + "}"


def corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *'{}[]",:.-+e0 \\\t\x0c '])
        + text[position + rng.randrange(2) :]
    )


def parse_strict_object(text):
    try:
        value = parse_json(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_validation_and_parsing_match_strict_parser(spark):
    rng = random.Random(4)
    texts = [random_json(rng) for _ in range(10_000)]
    texts += [corrupt_text(rng, text) for text in texts]
    # Python's Decimal cannot represent exponents this large.
    texts = [text for text in texts if not re.search(r"e[0-9]{18}", text)]

    strict_json.allow_duplicate_keys(spark)
    document = strict_json.parse_document(F.col("text"))
    round_trip_col = F.when(
        strict_json.is_object(document),
        strict_json.to_json_text(F.variant_get(document, "$[0]", "variant")),
    )
    for text, serialized in (
        make_df(spark, "text string", zip(texts))
        .select("text", round_trip_col)
        .collect()
    ):
        assert (serialized and parse_json(serialized)) == parse_strict_object(
            text
        ), text
