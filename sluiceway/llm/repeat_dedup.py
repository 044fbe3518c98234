"""Exact substring deduplication: find long repeated byte strings and remove every occurrence.

An enhanced suffix array is built for each shard from ``passage_shards``; its LCP interval tree yields the
maximal repeats.

Texts are compared as UTF-8 bytes, and a repeat never crosses a document boundary. Occurrences may overlap or
share a document. Each row is a separate document regardless of its ID, so duplicate rows count as repeats.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let
from sluiceway.llm.anchors import ByteSequences
from sluiceway.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from sluiceway.llm.expressions import (
    covered_length,
    document_key,
    gaps_between,
    text_or_empty,
)
from sluiceway.llm.lcp_intervals import EnhancedSuffixArray
from sluiceway.llm.passage_shards import (
    MAX_CHUNKS_PER_ANCHOR,
    SpanMatches,
    ShardedSearch,
    with_merged_spans,
)
from sluiceway.llm.rows import PassthroughColumns
from sluiceway.llm.suffix_sort import ConcatenatedTexts
from sluiceway.operators.skew import lookup
from sluiceway.runtime import materialize


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 200,
    max_pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per occurrence (``doc_id``, ``start``) of each repeat of at least ``min_bytes``.

    A group is keyed by its first occurrence (``first_id``, ``first_start``) and ``length``, and includes all of
    its ``occurrences`` in the corpus. Long repeats are found chunk by chunk, and fragments with the same
    occurrences are merged. A repeat is therefore returned whole unless other documents share a substring of it.
    That substring then forms its own group, and the repeat may be split into overlapping fragments on either side.
    """
    matches_df = ShardedSearch(
        ByteSequences, min_bytes, _find_repeat_occurrences, max_pieces_per_anchor
    ).run(docs)
    occurrences_df = materialize(
        matches_df.selectExpr("source", "end - start AS length", "doc", "start")
    )
    # Fragments of one repeat occur in the same documents, at the same offsets from their first occurrence.
    occurrence_hash = F.sum(
        F.xxhash64("doc", F.col("start") - F.col("source.start")).cast("decimal(38, 0)")
    )
    fragments_df = occurrences_df.groupBy("source", "length").agg(
        occurrence_hash.alias("pattern"), F.count("*").alias("occurrences")
    )

    window = Window.partitionBy("source.doc", "pattern").orderBy(
        "source.start", "length"
    )
    end = F.col("source.start") + F.col("length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    repeats_df = (
        fragments_df.withColumn(
            "is_head", F.coalesce(F.col("source.start") > prev_max_end, F.lit(True))
        )
        .withColumn("chain", F.count_if("is_head").over(window))
        .groupBy("source.doc", "pattern", "chain", "occurrences")
        .agg(F.min(F.struct("source", "length")).alias("head"), F.max(end).alias("end"))
        .select("head.*", "end", "occurrences")
    )
    return lookup(
        occurrences_df,
        repeats_df,
        ["source", "length"],
        "inner",
        spread_by=["doc", "start"],
    ).selectExpr(
        "source.doc.doc_id AS first_id",
        "source.start AS first_start",
        "end - source.start AS length",
        "occurrences",
        "doc.doc_id",
        "start",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    max_pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR,
) -> DataFrame:
    """Remove every occurrence, including the first, of each repeat of at least ``min_bytes``.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed`` spans, and ``kept_bytes``, which is binary because
    a span boundary may split a multi-byte character.
    """
    passthrough = PassthroughColumns(docs)
    spans_df = ShardedSearch(
        ByteSequences, min_bytes, _find_covered_spans, max_pieces_per_anchor
    ).run(docs)
    annotated_df = with_merged_spans(
        docs.select(*passthrough.hidden(), document_key().alias("doc"), "text"),
        spans_df,
    )

    def remove_spans(text_bytes: Column) -> Column:
        gaps = gaps_between(F.col("runs"), F.length(text_bytes))
        segments = F.transform(
            gaps,
            lambda gap: F.substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ),
        )
        # array_join only accepts strings. Both casts preserve the raw bytes.
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    output_cols = {
        "n_bytes": F.octet_length(text_or_empty()).cast("long"),
        "n_removed": covered_length(F.col("runs")),
        "removed": F.col("runs"),
        "kept_bytes": let(text_or_empty().cast("binary"), remove_spans),
    }
    return passthrough.restore(annotated_df, output_cols)


def _find_repeat_occurrences(
    pieces: ConcatenatedTexts, copies: np.ndarray, min_bytes: int
) -> SpanMatches:
    """Return all occurrences of each maximal repeat, with its first occurrence as their source."""
    index = EnhancedSuffixArray(pieces, copies, min_bytes)
    start_rows, end_rows, lengths = (
        np.array(list(index.maximal_repeats()), np.int64).reshape(-1, 3).T
    )
    interval_sizes = end_rows - start_rows
    repeat_ids = lengths_to_parent_indices(interval_sizes)
    positions = index.suffixes[concat_ranges(start_rows, interval_sizes)]
    first_positions = np.minimum.reduceat(
        positions, lengths_to_offsets(interval_sizes)[:-1]
    )
    is_duplicate = (np.diff(positions, prepend=-1) == 0) & (
        np.diff(repeat_ids, prepend=-1) == 0
    )
    repeat_ids = repeat_ids[~is_duplicate]
    positions = positions[~is_duplicate]
    chunk_ids, starts = pieces.locate(positions)
    return SpanMatches(
        chunk_ids,
        starts,
        starts + lengths[repeat_ids],
        *pieces.locate(first_positions[repeat_ids])
    )


def _find_covered_spans(
    pieces: ConcatenatedTexts, copies: np.ndarray, min_bytes: int
) -> SpanMatches:
    """Return each chunk's merged spans covered by maximal repeats, without listing nested repeats' occurrences."""
    index = EnhancedSuffixArray(pieces, copies, min_bytes)
    max_lengths = np.zeros(len(index.suffixes), np.int64)
    for start_row, end_row, length in reversed(list(index.maximal_repeats())):
        max_lengths[start_row:end_row] = length
    rows = np.flatnonzero(max_lengths)
    rows = rows[np.argsort(index.suffixes[rows])]
    positions = index.suffixes[rows]
    running_max_end = np.maximum.accumulate(positions + max_lengths[rows])
    is_span_start = positions > np.concatenate([[-1], running_max_end])[:-1]
    chunk_ids, starts = pieces.locate(positions[is_span_start])
    return SpanMatches(
        chunk_ids,
        starts,
        running_max_end[np.roll(is_span_start, -1)] - pieces.starts[chunk_ids],
        chunk_ids,
        starts,
    )
