"""Deduplicate passages across a corpus, keeping the first occurrence.

An FM-index is built for each shard from ``passage_shards`` and queried with that shard's document chunks.
Backward search computes their matching statistics against earlier text, and intervals that meet the
minimum length are reported.

Text is ordered by ``doc_id`` (nulls first), then by start offset within the document. Different texts with
the same id are ordered by hash. Duplicate rows are treated as one document and get the same result.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.anchors import WordSequences
from sluiceway.llm.batches import (
    lengths_to_parent_indices,
    iter_batch_slices,
    concat_ranges,
    encode_utf8,
)
from sluiceway.llm.expressions import covered_length, document_key
from sluiceway.llm.fm_index import FmIndex
from sluiceway.llm.passage_shards import (
    MAX_CHUNKS_PER_ANCHOR,
    SpanMatches,
    ShardedSearch,
    with_merged_spans,
)
from sluiceway.llm.rows import PassthroughColumns
from sluiceway.llm.suffix_sort import ConcatenatedTexts


def find_duplicate_passages(
    docs: DataFrame,
    min_words: int = 20,
    max_pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR,
) -> DataFrame:
    """Return (``doc_id``, ``start``, ``end``, ``source_id``) for word intervals that occur earlier in ``source_id``.

    Each interval has at least ``min_words`` words. Long passages are reported as overlapping intervals.
    """
    intervals = _find_duplicate_intervals(docs, min_words, max_pieces_per_anchor)
    return intervals.select(
        "doc.doc_id", "start", "end", F.col("source.doc.doc_id").alias("source_id")
    )


def remove_seen_passages(
    docs: DataFrame,
    min_words: int = 20,
    max_pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also starts earlier in the input.

    Adds ``n_words``, ``n_removed``, ``removed`` (the maximal removed word spans) and ``kept_text`` (the
    remaining words joined by single spaces).
    """
    passthrough = PassthroughColumns(docs)
    keyed_docs = docs.select(*passthrough.hidden(), document_key().alias("doc"), "text")
    intervals = _find_duplicate_intervals(docs, min_words, max_pieces_per_anchor)
    remove_spans = F.arrow_udf(
        _remove_word_spans, "struct<n_words: long, kept: binary>"
    )
    cleaned = with_merged_spans(keyed_docs, intervals).withColumn(
        "cut", remove_spans("text", "runs.start", "runs.end")
    )
    results = {
        "n_words": F.col("cut.n_words"),
        "n_removed": covered_length(F.col("runs")),
        "removed": F.col("runs"),
        "kept_text": F.col("cut.kept").cast("string"),
    }
    return passthrough.restore(cleaned, results)


def _remove_word_spans(
    texts: pa.Array, run_starts: pa.Array, run_ends: pa.Array
) -> pa.Array:
    """Return each text's original word count and the words outside the given spans."""
    counts, cleaned = [], []
    for batch_slice in iter_batch_slices(texts):
        columns = (
            encode_utf8(texts[batch_slice]),
            run_starts[batch_slice].to_pylist(),
            run_ends[batch_slice].to_pylist(),
        )
        for text, starts, ends in zip(*columns, strict=True):
            words = text.split()
            gaps = zip([0, *ends], [*starts, len(words)], strict=True)
            counts.append(len(words))
            cleaned.append(
                b" ".join(chain.from_iterable(words[start:end] for start, end in gaps))
            )
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(cleaned, pa.binary())],
        ["n_words", "kept"],
    )


def _find_duplicate_intervals(
    docs: DataFrame, min_words: int, max_pieces_per_anchor: int
) -> DataFrame:
    matches = ShardedSearch(
        WordSequences, min_words, _match_earlier_text, max_pieces_per_anchor
    ).run(docs)
    return matches.filter(F.col("source") < F.struct("doc", "start"))


def _match_earlier_text(
    pieces: ConcatenatedTexts, copies: np.ndarray, min_words: int
) -> SpanMatches:
    """Find matches with earlier text by querying the chunks against their own FM-index.

    A chunk's first copy is matched against preceding chunks at the end of each sliding window. Later copies
    also match the chunk itself, so they only need the matching statistic at their last word.
    """
    window_counts = pieces.lengths - min_words + 1
    duplicated = np.flatnonzero(copies > 1)
    chunk_ids = np.concatenate([lengths_to_parent_indices(window_counts), duplicated])
    ends = np.concatenate(
        [
            concat_ranges(np.full(len(window_counts), min_words), window_counts),
            pieces.lengths[duplicated],
        ]
    )
    upper_bounds = np.concatenate(
        [lengths_to_parent_indices(window_counts), duplicated + 1]
    )
    lengths, sources = FmIndex(pieces).matching_statistics(
        pieces.symbols, pieces.starts[chunk_ids] + ends, upper_bounds
    )

    starts = ends - lengths
    is_extended = ~np.diff([chunk_ids, upper_bounds, starts], append=-1).any(axis=0)
    maximal = np.flatnonzero((lengths >= min_words) & ~is_extended)
    return SpanMatches(
        chunk_ids[maximal],
        starts[maximal],
        ends[maximal],
        sources[maximal],
        np.zeros_like(maximal),
    )
