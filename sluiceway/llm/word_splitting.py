"""Batched pre-tokenization for byte-level vocabularies.

A word is a run of letters, digits or other symbols with an optional leading space; an English contraction
suffix such as ``'ll``; or a run of whitespace, excluding its last character when more text follows. Word
boundaries depend only on neighbouring characters, so detection is vectorised over the whole batch.
"""

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from sluiceway.llm.batches import lengths_to_offsets, concat_ranges

# Suffixes that byte-level tokenizers split off after an apostrophe.
CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_SIGN, _LETTER, _DIGIT, _WHITE = range(4)
_LOOK_AHEAD = 3


class WordSplitter:
    """A pre-tokenizer backed by a lookup table of every code point's character class (about 1 MB)."""

    def __init__(self):
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        self._classes = np.full(len(all_chars), _SIGN, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_DIGIT, r"\p{N}+"),
            (_WHITE, r"\s+"),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class
        self._classes[
            _find_unsupported_code_points(np.flatnonzero(self._classes).tolist())
        ] = _SIGN

    def split(
        self, texts: Sequence[str], is_one_word: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 words and each text's offset into it, ending with the total word count."""
        joined = "".join(texts)
        bounds = lengths_to_offsets([len(text) for text in texts])
        code_points = np.pad(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), (0, _LOOK_AHEAD)
        )
        is_start = self._word_starts(code_points, bounds)
        is_start[
            concat_ranges(
                bounds[:-1][is_one_word] + 1, np.diff(bounds)[is_one_word] - 1
            )
        ] = False

        starts = np.flatnonzero(is_start[: len(joined) + 1])
        data = joined.encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10
        )[starts]
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ), np.searchsorted(starts, bounds)

    def _word_starts(
        self, code_points: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        classes = self._classes[code_points]
        continues_text = np.ones(len(code_points), bool)
        continues_text[text_bounds] = False
        is_start = ~continues_text | (classes != np.roll(classes, 1))

        is_whitespace = classes == _WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & continues_text[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & continues_text[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
        return is_start


def _find_unsupported_code_points(code_points: list[int]) -> list[int]:
    """Find letters and digits newer than the Unicode version of ``tokenizers``, which treats them as symbols."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        cp
        for cp in code_points
        if unicodedata.category(chr(cp)) == "Cn" and len(split(f"?{chr(cp)}")) == 1
    ]
