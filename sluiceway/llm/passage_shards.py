"""Shard a corpus so that per-shard indexes find every window repeated anywhere in the corpus.

Sharding whole documents would require comparing every pair of shards. Instead, documents are split into
chunks (see ``anchors``) and partitioned by anchor, which co-locates identical windows:

1. Shuffle only hashes to find anchors that occur more than once. Text with a unique anchor is not moved.
2. Deduplicate the chunks, keeping each one's occurrence count and first location in the corpus.
3. Within each task, read chunks in anchor order and search one bounded-size shard at a time.
4. Join each chunk's matches back to all of its occurrences.

A hot anchor has too many distinct chunks for one shard, such as the end of a licence quoted by a third of
the corpus. Its chunks go through the same steps again with every window as its own anchor, so nothing is
dropped. Chunks are treated as identical when both of their 64-bit hashes match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.anchors import ByteSequences, split_into_chunks
from sluiceway.llm.batches import (
    lengths_to_offsets,
    list_lengths,
    lengths_to_parent_indices,
    iter_batch_slices,
    encode_utf8,
)
from sluiceway.llm.expressions import document_key, merge_spans, span
from sluiceway.llm.suffix_sort import ConcatenatedTexts
from sluiceway.operators.skew import lookup
from sluiceway.runtime import dropping_shuffles, materialize, release

SHARD_UNITS = 2**18
MAX_CHUNKS_PER_ANCHOR = 8192

_CHUNK_KEYS = ["anchor", "digest"]
_LOCATION_TYPE = "struct<doc: struct<doc_id: long, variant: long>, start: int>"


class SpanMatches(NamedTuple):
    """Matched spans in a shard's chunks, each with its source chunk and its offset in that chunk."""

    piece: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source: np.ndarray
    source_start: np.ndarray


@dataclass(frozen=True)
class ShardedSearch:
    """A distributed search for repeats of length ``window`` or more, measured in ``units``.

    ``find`` receives a shard's chunks ordered by first occurrence, their occurrence counts, and the window size.
    """

    units: type[ByteSequences]
    window: int
    find: Callable[[ConcatenatedTexts, np.ndarray, int], SpanMatches]
    max_pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR

    def run(self, docs: DataFrame) -> DataFrame:
        """Return all matches as ``doc`` key, ``start``, ``end`` and ``source``, a struct of ``doc`` and ``start``."""
        if self.window < 1:
            raise ValueError("a window needs at least one unit")
        texts_df = docs.select(document_key().alias("owner"), "text")
        with dropping_shuffles(docs.sparkSession):
            occurrences_df, chunks_df = self._shared_pieces(
                texts_df, F.lit(1), _location_struct(F.col("owner"), F.col("start"))
            )
            anchors_df = chunks_df.groupBy("anchor").agg(
                (F.count("*") > self.max_pieces_per_anchor).alias("is_crowded")
            )
            hot_anchors_df = materialize(anchors_df.filter("is_crowded"))
            matches_df = materialize(
                self._search(chunks_df)
                if hot_anchors_df.isEmpty()
                else self._search_around(hot_anchors_df, chunks_df)
            )
        release(chunks_df, hot_anchors_df)
        return _expand_to_occurrences(matches_df, occurrences_df).withColumnRenamed(
            "owner", "doc"
        )

    def _shared_pieces(
        self,
        texts_df: DataFrame,
        copy_count: Column,
        location: Column,
        single_windows: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """Split (``owner``, ``text``) rows into chunks and keep those with a repeated anchor.

        Return all chunk occurrences, and the distinct chunks with their ``text``.
        """
        sequence_cls = self.units
        window_size = self.window
        owner_type = texts_df.schema["owner"].dataType.simpleString()

        def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, sequences in _iter_unit_sequences(batches, sequence_cls):
                for chunks in split_into_chunks(sequences, window_size, single_windows):
                    owners = batch["owner"].take(chunks.text)
                    yield pa.record_batch(chunks._asdict()).set_column(
                        0, "owner", owners
                    )

        def extract_chunk_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sequences in _iter_unit_sequences(batches, sequence_cls):
                requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
                starts = (
                    sequences.bounds[
                        lengths_to_parent_indices(list_lengths(batch["wanted"]))
                    ]
                    + requests["start"].to_numpy()
                )
                contents = sequences.stretches(
                    starts, starts + requests["length"].to_numpy()
                )
                yield requests.drop_columns("start").append_column(
                    "text", pa.array(contents, pa.binary())
                )

        chunk_hashes_df = texts_df.mapInArrow(
            chunk_texts,
            f"owner {owner_type}, start int, length int, anchor long, digest long",
        )
        all_occurrences_df = materialize(chunk_hashes_df)
        anchor_counts_df = all_occurrences_df.groupBy("anchor").agg(
            F.sum(copy_count).alias("copies")
        )
        repeated_anchors_df = materialize(
            anchor_counts_df.filter("copies > 1").select("anchor")
        )
        occurrences_df = materialize(
            lookup(
                all_occurrences_df,
                repeated_anchors_df,
                ["anchor"],
                "left_semi",
                spread_by=["owner", "start"],
            )
        )
        release(all_occurrences_df, repeated_anchors_df)

        first_occurrence = F.min(
            F.struct(location.alias("origin"), "owner", "start", "length")
        )
        request = F.struct(
            *_CHUNK_KEYS, "copies", "first.origin", "first.length", "first.start"
        )
        requests_df = (
            occurrences_df.groupBy(*_CHUNK_KEYS)
            .agg(F.sum(copy_count).alias("copies"), first_occurrence.alias("first"))
            .groupBy("first.owner")
            .agg(F.collect_list(request).alias("wanted"))
        )
        chunks_df = _join_owner_text(texts_df, requests_df).mapInArrow(
            extract_chunk_texts,
            f"anchor long, digest long, copies long, origin {_LOCATION_TYPE}, length int, text binary",
        )
        return occurrences_df, materialize(chunks_df)

    def _search(self, chunks_df: DataFrame) -> DataFrame:
        """Return (``anchor``, ``digest``, ``start``, ``end``, ``source``) for every match in the chunks."""
        sequence_cls = self.units
        window_size = self.window
        find_matches = self.find

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in map(_sort_by_corpus_order, _iter_shards(batches)):
                sequences = sequence_cls(encode_utf8(shard["text"]))
                matches = find_matches(
                    ConcatenatedTexts(sequences.symbols(), sequences.bounds),
                    shard["copies"].to_numpy(),
                    window_size,
                )
                yield _matches_to_record_batch(matches, shard)

        partitioned_df = chunks_df.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned_df.mapInArrow(
            search_shards,
            f"anchor long, digest long, start int, end int, source {_LOCATION_TYPE}",
        )

    def _search_around(
        self, hot_anchors_df: DataFrame, chunks_df: DataFrame
    ) -> DataFrame:
        """Search like ``_search``, but split the chunks of hot anchors into single windows to handle skew."""
        flagged_df = lookup(
            chunks_df, hot_anchors_df, ["anchor"], "left", spread_by=["digest"]
        )
        hot_texts_df = flagged_df.filter("is_crowded").select(
            F.struct(*_CHUNK_KEYS, "copies", "origin").alias("owner"), "text"
        )
        location = _location_struct(
            F.col("owner.origin.doc"), F.col("owner.origin.start") + F.col("start")
        )
        occurrences_df, windows_df = self._shared_pieces(
            hot_texts_df, F.col("owner.copies"), location, single_windows=True
        )
        window_matches_df = _expand_to_occurrences(
            materialize(self._search(windows_df)), occurrences_df
        )
        chunk_matches_df = self._search(
            flagged_df.filter("is_crowded IS NULL").drop("is_crowded")
        )
        return chunk_matches_df.unionByName(
            window_matches_df.select(
                "owner.anchor", "owner.digest", "start", "end", "source"
            )
        )


def with_merged_spans(rows: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add ``runs``: the merged spans for each row's ``doc`` key, or an empty array if there are none."""
    doc_spans_df = spans_df.groupBy("doc").agg(
        F.collect_list(span(F.col("start"), F.col("end"))).alias("spans")
    )
    return rows.join(doc_spans_df, "doc", "left").withColumn(
        "runs", merge_spans(F.coalesce("spans", F.array()))
    )


def _location_struct(doc: Column, start: Column) -> Column:
    return F.struct(doc.alias("doc"), start.alias("start"))


def _join_owner_text(texts_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Join chunk requests to their source text, deduplicating by ``owner`` in case input rows repeat."""
    row_number = F.row_number().over(Window.partitionBy("owner").orderBy("owner"))
    return (
        texts_df.join(requests_df, "owner")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("text", "wanted")
    )


def _expand_to_occurrences(found: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    joined_df = lookup(
        occurrences_df.withColumnRenamed("start", "at"),
        found,
        _CHUNK_KEYS,
        "inner",
        spread_by=["owner", "at"],
    )
    return joined_df.selectExpr(
        "owner", "at + start AS start", "at + end AS end", "source"
    )


def _iter_unit_sequences(
    batches: Iterator[pa.RecordBatch], sequence_cls: type[ByteSequences]
) -> Iterator[tuple[pa.RecordBatch, ByteSequences]]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            yield batch[row_slice], sequence_cls(encode_utf8(batch["text"][row_slice]))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by anchor into shards of about ``SHARD_UNITS``, never splitting an anchor."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        anchors = chunks["anchor"].to_numpy()
        offsets = lengths_to_offsets(chunks["length"].to_numpy())
        start = 0
        while start < len(chunks):
            last = (
                min(np.searchsorted(offsets, offsets[start] + SHARD_UNITS), len(chunks))
                - 1
            )
            if (stop := np.searchsorted(anchors, anchors[last], side="right")) == len(
                chunks
            ):
                break
            yield chunks[start:stop]
            start = stop
        pending = [chunks[start:]]
    yield from filter(len, pending)


def _sort_by_corpus_order(shard: pa.RecordBatch) -> pa.RecordBatch:
    doc_keys, starts = shard["origin"].flatten()
    sort_keys = pa.record_batch(
        [*doc_keys.flatten(), starts], ["doc_id", "variant", "start"]
    )
    sort_order = [(name, "ascending") for name in sort_keys.column_names]
    return shard.take(pc.sort_indices(sort_keys, sort_order, null_placement="at_start"))


def _matches_to_record_batch(
    found: SpanMatches, shard: pa.RecordBatch
) -> pa.RecordBatch:
    doc_keys, starts = shard["origin"].take(found.source).flatten()
    source_starts = pa.array(starts.to_numpy() + found.source_start, pa.int32())
    return pa.record_batch(
        {
            "anchor": shard["anchor"].take(found.piece),
            "digest": shard["digest"].take(found.piece),
            "start": found.start.astype(np.int32),
            "end": found.end.astype(np.int32),
            "source": pa.StructArray.from_arrays(
                [doc_keys, source_starts], ["doc", "start"]
            ),
        }
    )
