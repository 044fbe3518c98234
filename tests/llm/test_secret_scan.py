"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import math
import random
import re
from collections import Counter
from itertools import groupby, pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from sluiceway.llm import reports
from sluiceway.llm.randomness import ENCODINGS, Encoding, score_randomness
from sluiceway.llm.secret_scan import SECRET_KINDS, find_secrets, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    uses_python_worker,
    load_sample_texts,
    sha256,
)
from tests.support import physical_plan, sample_folder

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "".join(random.Random(0).choices(ENCODINGS[5].alphabet, k=32))
REGULAR_TOKENS = [
    "AbstractSingletonProxyFactoryBeanInitializer",
    "getElementsByTagNameAndNamespace",
    "usr/share/doc/Packages/introduction/installation",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "0000000000000000000000AB",
    "internationalizationlocalization",
    "12345678901234567890123456",
    "Donaudampfschifffahrtsgesellschaft",
]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def combined_p_value(token: str, encoding: Encoding) -> float:
    n = len(token)
    k = len(encoding.alphabet)
    upper_tail = lambda z: NormalDist().cdf(-z)
    counts = Counter(token)
    chi_squared = sum(
        (counts[symbol] - n / k) ** 2 / (n / k) for symbol in encoding.alphabet
    )
    cube_root_variance = 2 / (9 * (k - 1))
    runs = len(
        list(
            groupby(
                token,
                lambda symbol: [symbol in members for members in encoding.classes],
            )
        )
    )
    p_pair = encoding.chance_of_one_class(2)
    p_triple = encoding.chance_of_one_class(3)
    runs_variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
        p_triple - p_pair**2
    )
    values = [encoding.alphabet.index(symbol) - (k - 1) / 2 for symbol in token]
    product = (
        upper_tail(
            ((chi_squared / (k - 1)) ** (1 / 3) - 1 + cube_root_variance)
            / math.sqrt(cube_root_variance)
        )
        * (
            2
            * upper_tail(
                abs(runs - 1 - (n - 1) * (1 - p_pair)) / math.sqrt(runs_variance)
            )
        )
        * (
            2
            * upper_tail(
                abs(sum(a * b for a, b in pairwise(values)))
                / ((k * k - 1) / 12)
                / math.sqrt(n - 1)
            )
        )
    )
    return product * (1 - math.log(product) + math.log(product) ** 2 / 2)


def test_patterns_match_reference_scan_on_adversarial_texts(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "PassWD",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀é",
        "x.",
    ]
    parts += ["AKIA", "Z9" * 6, "0a" * 8]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret : abcdefghij",
        "AKIA" + "B" * 11,
        "f" * 31 + " " + "f" * 32,
    ]
    texts += ["".join(rng.choices(parts, k=150)) for _ in range(300)]
    texts.append("é token=abcdefgh " * 20_000 + "a1" * 100_000)
    actual = collect_by_doc_id(find_secrets(make_documents_df(spark, texts)), "secrets")
    assert [
        [tuple(span) for span in spans if span.kind != "random"] for spans in actual
    ] == list(map(base_spans, texts))
    assert {span.kind for spans in actual for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_p_values_match_reference_formulas(spark):
    rng = random.Random(2)
    tokens = [
        ("".join(rng.choices(encoding.alphabet, k=300)), encoding)
        for encoding in ENCODINGS
        for _ in range(5)
    ]
    scored = make_documents_df(spark, [token for token, _ in tokens]).withColumn(
        "tested", score_randomness(F.col("text"))
    )
    for (token, encoding), actual in zip(
        tokens, collect_by_doc_id(scored, "tested"), strict=True
    ):
        assert tuple(actual) == (
            encoding.name,
            pytest.approx(combined_p_value(token, encoding), abs=1e-4),
        )


def test_detects_random_keys_in_all_encodings_and_ignores_regular_tokens(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=length))
        for encoding in ENCODINGS
        for length in (24, 40, 90) * 30
    ]
    texts = [f"see {token} here" for token in [*REGULAR_TOKENS, *keys]]
    actual = collect_by_doc_id(find_secrets(make_documents_df(spark, texts)), "secrets")
    assert actual[: len(REGULAR_TOKENS)] == [[]] * len(REGULAR_TOKENS)
    assert sum(map(bool, actual)) >= 0.98 * len(keys)


def test_borderline_token_is_ignored_only_among_regular_tokens_of_similar_length(spark):
    borderline_token = "qzpLXVbkdtMWC83rfnhYSGja"

    def is_flagged_among(other_tokens: list[str]) -> bool:
        return bool(
            collect_by_doc_id(
                find_secrets(
                    make_documents_df(spark, [borderline_token, *other_tokens]), 0.2
                ),
                "secrets",
            )[0]
        )

    rng = random.Random(4)
    keys = ["".join(rng.choices(ENCODINGS[5].alphabet, k=24)) for _ in range(50)]
    identifiers = [f"getValueOfElementNumber{i}" for i in range(500)]
    assert not is_flagged_among(keys + identifiers)
    assert is_flagged_among(keys + [identifier * 3 for identifier in identifiers])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret = f'\ufeff😀 token = "{"3f" * 20}" é {RANDOM_KEY}\ufeff AKIA{"Q7" * 8}'
    scanned = find_secrets(make_documents_df(spark, [secret, *EDGE_CASE_TEXTS]))
    result = scanned.withColumn("text", redact(F.col("text"), F.col("secrets")))
    assert collect_by_doc_id(result, "text") == [
        '\ufeff😀 [REDACTED]" é [REDACTED]\ufeff [REDACTED]',
        *EDGE_CASE_TEXTS,
    ]
    assert not uses_python_worker(result) and "Exchange" not in physical_plan(result)


def test_report_matches_reference_scan_without_false_positives(spark):
    def build_expected_row(text: str) -> tuple:
        spans = base_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(formatted_spans),
            formatted_spans,
        )

    report = reports.secret_spans(spark, sample_folder("sf0.01"))
    actual = collect_by_doc_id(
        report, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert actual == [build_expected_row(text) for text in load_sample_texts().values()]
    assert any(row[-1] for row in actual)
