"""Split texts into overlapping, content-defined chunks so that identical windows fall in chunks with the same anchor.

A *window* is a fixed number of consecutive *units* (bytes or words). Each window's *anchor* is a substring just
over half its length, selected using only the window's content (the mod-minimizer of Groot Koerkamp and Pibiri,
2024). Adjacent windows usually select the same anchor position; a run of such windows forms a *chunk*.
Each window belongs to exactly one chunk, and no chunk contains duplicate windows.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sluiceway.llm.batches import lengths_to_offsets

# Number of bytes hashed from the start of each unit. The minimum hash determines the anchor.
_SEED_BYTES = 6
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_SIZE = 2**15


class ByteSequences:
    """Texts concatenated in ``data``, with one byte per unit. Text i starts at unit ``bounds[i]``."""

    MIN_UNIT_BYTES = 1

    def __init__(self, texts: Sequence[bytes]):
        self.data = b"".join(texts)
        self.bounds = lengths_to_offsets([len(text) for text in texts])

    def offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the given units in ``data``."""
        return unit_indices

    def symbols(self) -> np.ndarray:
        """Encode each unit as a positive integer. Two units share a code if and only if they are equal."""
        return np.frombuffer(self.data, np.uint8).astype(np.int16) + 1

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each unit range ``[start, end)``."""
        byte_ranges = zip(
            self.offsets(starts).tolist(), self.offsets(ends).tolist(), strict=True
        )
        return [self.data[start:end] for start, end in byte_ranges]


class WordSequences(ByteSequences):
    """Like ``ByteSequences``, but whitespace is normalized and each unit is a word plus one trailing space."""

    MIN_UNIT_BYTES = 2

    def __init__(self, texts: Sequence[bytes]):
        words_per_text = [text.split() for text in texts]
        self.data = b" ".join(chain(*words_per_text, [b""]))
        self.bounds = lengths_to_offsets([len(words) for words in words_per_text])
        self._offsets = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" ")) + 1]
        )

    def offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        return self._offsets[unit_indices]

    def symbols(self) -> np.ndarray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        return words.dictionary_encode().indices.to_numpy() + 1


class Chunks(NamedTuple):
    """Parallel arrays of each chunk's text index, start within the text, length, anchor hash and content hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def split_into_chunks(
    texts: ByteSequences, window_size: int, single_windows: bool = False
) -> Iterator[Chunks]:
    """Yield all chunks of the texts in batches. If ``single_windows`` is set, each window is its own anchor."""
    seeds_per_window = window_size - _SEED_BYTES // texts.MIN_UNIT_BYTES + 1
    num_candidates = 1 if single_windows else max(1, seeds_per_window // 2)
    num_windows = int(texts.bounds[-1]) - window_size + 1
    if num_windows < 1:
        return
    run_starts, run_anchors = _find_anchor_runs(texts, num_windows, num_candidates)
    boundaries = np.unique(
        np.concatenate([run_starts, texts.bounds, texts.bounds - window_size + 1]).clip(
            0, num_windows
        )
    )
    for batch_start in range(0, len(boundaries) - 1, _BATCH_SIZE):
        batch_boundaries = boundaries[batch_start : batch_start + _BATCH_SIZE + 1]
        starts = batch_boundaries[:-1]
        ends = batch_boundaries[1:] + window_size - 1
        text_indices = np.searchsorted(texts.bounds, starts, side="right") - 1
        is_within_text = ends <= texts.bounds[text_indices + 1]
        starts = starts[is_within_text]
        ends = ends[is_within_text]
        text_indices = text_indices[is_within_text]
        anchor_starts = run_anchors[
            np.searchsorted(run_starts, starts, side="right") - 1
        ]
        yield Chunks(
            text_indices,
            (starts - texts.bounds[text_indices]).astype(np.int32),
            (ends - starts).astype(np.int32),
            _hash_segments(
                texts.stretches(
                    anchor_starts, anchor_starts + window_size - num_candidates + 1
                ),
                seed=1,
            ),
            _hash_segments(texts.stretches(starts, ends), seed=2),
        )


def _find_anchor_runs(
    texts: ByteSequences, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window index and the anchor position of each run of windows that share an anchor."""
    if num_candidates == 1:
        return np.arange(num_windows), np.arange(num_windows)
    uint64_view = np.ndarray(len(texts.data), "<u8", texts.data + bytes(8), strides=1)
    run_starts = []
    run_anchors = []
    previous_anchor = -1
    for batch_start in range(0, num_windows, _BATCH_SIZE):
        unit_indices = np.arange(
            batch_start,
            min(batch_start + _BATCH_SIZE, num_windows) + 2 * num_candidates - 1,
        )
        seeds = uint64_view[texts.offsets(unit_indices)] & np.uint64(
            256**_SEED_BYTES - 1
        )
        packed_keys = (seeds * _HASH_MULTIPLIER).view(
            np.int64
        ) >> 32 << 32 | unit_indices
        min_positions = _sliding_minimum(packed_keys, 2 * num_candidates) & (2**32 - 1)
        anchor_starts = min_positions - num_candidates * (
            min_positions - unit_indices[: len(min_positions)] >= num_candidates
        )
        change_indices = np.flatnonzero(np.diff(anchor_starts, prepend=previous_anchor))
        run_starts.append(batch_start + change_indices)
        run_anchors.append(anchor_starts[change_indices])
        previous_anchor = anchor_starts[-1]
    return np.concatenate(run_starts), np.concatenate(run_anchors)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_segments(segments: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, segments, repeat(seed)), np.uint64, len(segments)
    ).view(np.int64)
