"""Test the per-shard text indexes against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from sluiceway.llm.anchors import ByteSequences, WordSequences, split_into_chunks
from sluiceway.llm.fm_index import FmIndex
from sluiceway.llm.lcp_intervals import EnhancedSuffixArray
from sluiceway.llm.suffix_sort import ConcatenatedTexts, build_suffix_array
from tests.llm.corpus import generate_prose


def make_joined_texts(texts: list[bytes]) -> ConcatenatedTexts:
    sequences = ByteSequences(texts)
    return ConcatenatedTexts(sequences.symbols(), sequences.bounds)


def generate_small_shards():
    rng = random.Random(0)
    for _ in range(150):
        alphabet = rng.choice([b"a", b"ab", b"\x00\x01\xff"])
        yield [
            bytes(rng.choices(alphabet, k=rng.randint(3, 45)))
            for _ in range(rng.randint(1, 4))
        ], rng


def test_suffixes_are_sorted():
    for texts, _ in generate_small_shards():
        symbols = make_joined_texts(texts).symbols
        assert build_suffix_array(symbols).tolist() == sorted(
            range(len(symbols)), key=lambda offset: symbols[offset:].tolist()
        )


def test_matching_statistics_for_unindexed_text():
    for texts, rng in generate_small_shards():
        query, source_limit = bytes(rng.choices(texts[0] + b"z", k=30)), rng.randint(
            0, len(texts)
        )
        actual = FmIndex(make_joined_texts(texts)).matching_statistics(
            make_joined_texts([query]).symbols, np.arange(31), np.full(31, source_limit)
        )
        for end, (length, source) in enumerate(zip(*actual, strict=True)):
            matches = [
                (end - start, i)
                for start in range(end)
                for i in range(source_limit)
                if query[start:end] in texts[i]
            ]
            assert (length, source) == (matches[0] if matches else (0, -1))


def test_lcp_interval_tree_finds_exactly_the_maximal_repeats_with_all_occurrences():
    for texts, rng in generate_small_shards():
        copy_counts, occurrences_by_substring = [
            rng.choice([1, 1, 2]) for _ in texts
        ], defaultdict(list)
        for text_index, text in enumerate(texts):
            for copy_index in range(copy_counts[text_index]):
                padded = [(text_index, copy_index), *text, (text_index, copy_index)]
                for start in range(len(text)):
                    for end in range(start + 3, len(text) + 1):
                        occurrences_by_substring[text[start:end]].append(
                            ((text_index, start), padded[start], padded[end + 1])
                        )
        expected = [
            (len(substring), sorted({position for position, _, _ in occurrences}))
            for substring, occurrences in occurrences_by_substring.items()
            if len({left for _, left, _ in occurrences}) > 1
            and len({right for *_, right in occurrences}) > 1
        ]
        shard = make_joined_texts(texts)
        index = EnhancedSuffixArray(shard, np.array(copy_counts), 3)
        actual = [
            (
                length,
                sorted(set(zip(*shard.locate(index.suffixes[first:end]), strict=True))),
            )
            for first, end, length in index.maximal_repeats()
        ]
        assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("units", "window"),
    [
        (WordSequences, 20),
        (WordSequences, 7),
        (WordSequences, 1),
        (ByteSequences, 200),
        (ByteSequences, 9),
        (ByteSequences, 4),
    ],
)
def test_each_window_is_in_one_chunk_and_equal_windows_share_an_anchor(units, window):
    passage = generate_prose("shared", 90) + " a b c d e f g h"
    texts = [
        "",
        passage,
        f"{generate_prose(1, 40_000)} {passage}\n{passage}",
        "a " * 300,
        "short",
        f"x {passage} y",
    ]
    sequences = units([text.encode() for text in texts])
    anchor_by_ngram = {}
    covered_starts = []
    for chunks in split_into_chunks(sequences, window):
        for text_index, start, length, anchor, _ in zip(*chunks, strict=True):
            starts = (
                sequences.bounds[text_index] + start + np.arange(length - window + 1)
            )
            assert all(
                anchor_by_ngram.setdefault(ngram, anchor) == anchor
                for ngram in sequences.stretches(starts, starts + window)
            )
            covered_starts += starts.tolist()
    bounds = sequences.bounds.tolist()
    assert covered_starts == [
        offset
        for first, end in zip(bounds, bounds[1:], strict=False)
        for offset in range(first, end - window + 1)
    ]
