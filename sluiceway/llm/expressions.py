"""Column expressions for text, arrays and spans. All are evaluated per row in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let, prefix_scan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a non-null join key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    # Use nullable fields to match Parquet reads. Otherwise a join would cast the key and lose its partitioning.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, variant: long>"
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text, as defined by ``split_words``."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(ordered: Column, max_ends: Column) -> Column:
        starts = F.filter(
            ordered["start"],
            lambda start, i: F.coalesce(start > F.get(max_ends, i - 1), F.lit(True)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(
                F.get(ordered, i + 1)["start"] > end, F.lit(True)
            ),
        )
        return F.zip_with(starts, ends, span)

    sorted_spans = F.sort_array(
        F.transform(spans, lambda s: span(s["start"], s["end"]))
    )
    return let(
        sorted_spans,
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda ends: merge_sorted(ordered, ends),
        ),
    )


def gaps_between(merged_spans: Column, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n merged spans. Gaps may be empty."""

    def build_gaps(spans: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], length),
            span,
        )

    return let(merged_spans, build_gaps)


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of ``merged_spans``."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
