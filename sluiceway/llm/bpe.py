"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is pre-tokenized into words, and each word starts as a sequence of bytes. The lowest-ranked adjacent pair
is merged, leftmost first on ties, until no merge applies (see ``merges``). The vocabulary has a fixed size
and is broadcast, so encoding does not require a shuffle.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_bytes,
    list_lengths,
    list_values,
    iter_batch_slices,
)
from sluiceway.llm.merges import MergeTable
from sluiceway.llm.shipping import broadcast_model
from sluiceway.llm.word_splitting import WordSplitter

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
# Merges run once per distinct word in a batch slice, so larger slices avoid repeated work.
_SLICE_SCALE = 4


class Vocabulary:
    """A byte-level BPE vocabulary and its merges, loaded from the ``tokenizers`` library's JSON format.

    Truncation, padding and post-processing settings are ignored. Options that would change
    pre-tokenization or merging raise ``ValueError``.
    """

    def __init__(self, config: dict):
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        byte_chars = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}

        merged_ids = {
            (token_to_id[left], token_to_id[right]): token_to_id[left + right]
            for left, right in pairs
        }
        self._merges = MergeTable(
            [token_to_id[char] for char in byte_chars], merged_ids
        )
        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in self._added_ids
                else bytes(map(char_to_byte.__getitem__, token))
            )
            for token, token_id in (token_to_id | self._added_ids).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self._splitter = WordSplitter()
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a local vocabulary file. Defaults to ``DEFAULT_VOCABULARY_FILE`` under ``$TOKENIZER_DIR``."""
        return cls(
            json.loads(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
                ).read_bytes()
            )
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Added tokens in the text, such as an end-of-text marker, map to their own ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode a batch of texts. This is much faster than calling ``encode`` on each one."""
        # Prepend the added tokens so that they become the first entries of the dictionary encoding.
        segments, text_offsets = list(self._added_ids), [len(self._added_ids)]
        for text in texts:
            segments += self._added.split(text)
            text_offsets.append(len(segments))
        words, word_offsets = self._splitter.split(
            segments,
            np.array([segment in self._added_ids for segment in segments], bool),
        )
        dict_encoded = words.dictionary_encode()
        added_ids = pa.array(
            [[token_id] for token_id in self._added_ids.values()], pa.list_(pa.int32())
        )
        merged_ids = self._merges.apply(dict_encoded.dictionary[len(added_ids) :])
        ids_by_word = pa.concat_arrays([added_ids, merged_ids]).take(
            dict_encoded.indices
        )
        ids = list_values(ids_by_word)
        token_offsets = lengths_to_offsets(list_lengths(ids_by_word))
        return [
            ids[start:end]
            for start, end in pairwise(token_offsets[word_offsets[text_offsets]])
        ]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        return str(concat_bytes(token_bytes), "utf-8", errors="replace")


class Tokenizer:
    """Encodes and decodes Spark columns using a broadcast vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = broadcast_model(spark, vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids. Null input yields an empty array."""
        return self._from_ids(
            text, "array<int>", lambda _, encoded: _to_id_lists(encoded)
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text. Both are empty for null input.

        This encodes once, whereas selecting both ``encode`` and ``decode(encode)`` makes Spark encode twice.
        With ``packed``, the ids use the binary training file format: little-endian uint32.
        """

        def build_round_trip_struct(
            vocabulary: Vocabulary, encoded: list[np.ndarray]
        ) -> pa.Array:
            ids = _pack_ids(encoded) if packed else _to_id_lists(encoded)
            decoded = pa.array(map(vocabulary.decode, encoded), pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        id_type = "binary" if packed else "array<int>"
        return self._from_ids(
            text,
            f"struct<token_ids: {id_type}, decoded: string>",
            build_round_trip_struct,
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token id arrays to text. Null input yields an empty string."""
        broadcast_vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(list_lengths(id_lists))
            texts = (
                broadcast_vocabulary.value.decode(ids[start:end])
                for start, end in pairwise(offsets)
            )
            return pa.array(texts, pa.string(), size=len(id_lists))

        return decode(token_ids)

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Add the ``token_ids`` column and the token count, ``n_tokens``."""
        encoded_df = docs.withColumn("token_ids", self.encode("text"))
        return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))

    def _from_ids(
        self,
        text: Column | str,
        data_type: str,
        build_result: Callable[[Vocabulary, list[np.ndarray]], pa.Array],
    ) -> Column:
        """Encode and apply ``build_result`` slice by slice, so a task never holds a whole batch's ids in memory."""
        broadcast_vocabulary = self._vocabulary

        @F.arrow_udf(data_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = broadcast_vocabulary.value
            for texts in batches:
                for row_slice in iter_batch_slices(texts, _SLICE_SCALE):
                    yield build_result(
                        vocabulary,
                        vocabulary.encode_all(
                            texts[row_slice].fill_null("").to_pylist()
                        ),
                    )

        return encode(text)


def _to_id_lists(encoded: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(encoded), [len(ids) for ids in encoded])


def _pack_ids(encoded: list[np.ndarray]) -> pa.Array:
    return pa.array([ids.astype("<u4").tobytes() for ids in encoded], pa.binary())


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 is unchanged, the rest are assigned in order from U+0100."""
    substitute_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitute_chars)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
