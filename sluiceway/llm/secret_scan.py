"""Detect and redact credentials using only DataFrame functions.

Three regexes match known secret formats. In addition, every long token is tested with ``score_randomness``
and treated as a secret unless it is significantly too regular to be a generated key. The Benjamini-Hochberg
procedure decides which tokens are cleared, bounding the share of real keys among them. It runs over the
whole corpus, separately for each encoding and power-of-two length bucket: the tests have far more power
on long tokens than on short ones, so the two should not share a threshold.

Texts are scanned twice and never shuffled.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let, prefix_scan
from sluiceway.functions.planning import prevent_inlining
from sluiceway.llm.expressions import gaps_between, merge_spans, text_or_empty
from sluiceway.llm.randomness import score_randomness

SECRET_KINDS = ("assign", "access", "hex", "random")
REDACTED = "[REDACTED]"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"

# P-values are bucketed on a log scale and rounded up, which can only make the procedure more conservative.
_GRID_STEPS_PER_HALVING = 8


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_token_length: int = 20
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) sorted by start, then in ``SECRET_KINDS`` order.

    Offsets are zero-based code points with an exclusive end. Matches of the same kind never overlap, but
    those of different kinds may. Random tokens contained in a pattern-matched secret are omitted.
    """
    if min_token_length < 8:
        raise ValueError("tokens of fewer than 8 symbols are too short to test")
    text = text_or_empty()
    token_pattern = f"[A-Za-z0-9+/_-]{{{min_token_length},}}"
    thresholds = _compute_fdr_thresholds(docs, token_pattern, false_discovery_rate)

    def looks_random(match: Column) -> Column:
        def is_below_threshold(graded: Column) -> Column:
            threshold = F.coalesce(
                F.try_element_at(thresholds, graded["family"]), graded["grade"] + 1
            )
            return graded["grade"] < threshold

        return let(_grade_token(match), is_below_threshold)

    spans = F.concat(
        _find_match_spans(text, "assign", ASSIGNMENT_PATTERN, _has_long_value),
        _find_match_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_match_spans(text, "hex", HEX_STRING_PATTERN),
        _find_match_spans(text, "random", token_pattern, looks_random),
    )
    return docs.withColumn(
        "secrets", prevent_inlining(let(F.sort_array(spans), _drop_known_tokens))
    )


def redact(text: Column, secrets: Column, marker: str = REDACTED) -> Column:
    """Replace each merged span of ``secrets`` with ``marker``. Text without secrets, including null, is unchanged."""
    # UTF-32 is fixed-width, so each substring avoids rescanning the text from the start.
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def replace_spans(encoded: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                encoded, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.decode(F.concat(byte_order_mark, gap_bytes), "UTF-32")

        return F.array_join(
            F.transform(
                gaps_between(merge_spans(secrets), F.length(text)), extract_gap
            ),
            marker,
        )

    return F.when(
        F.size(secrets) > 0, let(F.encode(text, "UTF-32"), replace_spans)
    ).otherwise(text)


def _has_long_value(assignment: Column) -> Column:
    return (
        F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_LENGTH
    )


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``.

    Spark doesn't expose match offsets, so they are derived from a running sum of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            sort_fields = (
                (end - F.length(match)).alias("start"),
                F.lit(SECRET_KINDS.index(kind)).alias("order"),
                end.alias("end"),
            )
            return F.when(
                predicate(match), F.struct(*sort_fields, F.lit(kind).alias("kind"))
            )

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        spans = F.zip_with(
            matches, F.when(F.size(matches) > 0, ends).otherwise(F.array()), build_span
        )
        return F.filter(spans, lambda span: span.isNotNull())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_known_tokens(ordered: Column) -> Column:
    def drop_contained(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span["kind"] != "random") | (
                span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            )

        return F.filter(ordered, should_keep)

    filtered = let(prefix_scan(ordered["end"], F.greatest), drop_contained)
    return F.transform(
        filtered,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def _grade_token(token: Column) -> Column:
    """Return the token's test ``family`` and its ``grade``, a bucketed -log p-value (higher is less random)."""

    def to_grade(score: Column) -> Column:
        family = F.concat(
            score["encoding"],
            F.lit("/"),
            F.length(F.bin(F.length(token))).cast("string"),
        )
        bucket = F.floor(-F.log2(score["p_value"]) * _GRID_STEPS_PER_HALVING)
        return F.struct(family.alias("family"), bucket.alias("grade"))

    return let(score_randomness(token), to_grade)


def _compute_fdr_thresholds(
    docs: DataFrame, token_pattern: str, false_discovery_rate: float
) -> Column:
    """Map each family to the lowest grade considered non-random, counting each distinct token once.

    The map has at most one entry per encoding and length bucket, regardless of corpus size.
    """
    tokens = docs.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(token_pattern), 0)).alias(
            "token"
        )
    ).distinct()
    counts = (
        tokens.select(F.inline(F.array(_grade_token(F.col("token")))))
        .dropna()
        .groupBy("family", "grade")
        .count()
    )
    family_window = Window.partitionBy("family")
    tail_fraction = F.sum("count").over(family_window.orderBy(F.desc("grade"))) / F.sum(
        "count"
    ).over(family_window)
    p_value = F.pow(0.5, F.col("grade") / _GRID_STEPS_PER_HALVING)
    significant = counts.withColumn(
        "is_cleared", p_value <= false_discovery_rate * tail_fraction
    ).filter("is_cleared")
    thresholds = significant.groupBy("family").agg(F.min("grade")).collect()
    return F.create_map(*[F.lit(value) for row in thresholds for value in row]).cast(
        "map<string, bigint>"
    )
