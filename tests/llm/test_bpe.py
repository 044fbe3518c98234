import json
import os
import random
import struct
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import reports
from sluiceway.llm.bpe import DEFAULT_VOCABULARY_FILE, Tokenizer, Vocabulary
from sluiceway.llm.merges import RankTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    load_sample_texts,
    sha256,
)
from tests.support import make_df, physical_plan, sample_folder

TOKENIZER_EDGE_CASES = [
    "it's I'LL we've 'd '' don't",
    "a  b   c \n\n d\t\t",
    "<|endoftext|>",
    "before <|endoftext|><|endoftext|> after <|endoftext",
    "a" * 30_001,
    generate_prose("glued", 8_000).replace(" ", ""),
    " " * 5_000 + "!?" * 3_000 + "0" * 999,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 33])
def test_rank_tree_returns_leftmost_minimum_after_updates(size):
    rng = random.Random(size)
    ranks = [rng.randrange(4) for _ in range(size)]
    tree = RankTree(ranks)
    for _ in range(200):
        assert tree.lowest() == (min(ranks), ranks.index(min(ranks)))
        index = rng.randrange(size)
        ranks[index] = rng.randrange(6)
        tree.update(index, ranks[index])


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.text())
def test_encode_matches_reference_and_round_trips(vocabulary, library, text):
    ids = vocabulary.encode(text).tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == text


def test_encode_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 31),
        *range(0xE000, 0x34000, 7),
    ]
    text = "".join(
        f"{chr(code_point)}'s 1{chr(code_point)}  {chr(code_point)}"
        for code_point in code_points
    )
    assert (
        vocabulary.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_batch_encoding_keeps_texts_independent(vocabulary, library):
    rng = random.Random(0)
    fragments = [
        *"'''   \n\t\xa0\x1c\0aaastmdé1!",
        "re",
        "ve",
        "ll",
        "<|endoftext|>",
        "an" * 20,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in vocabulary.encode_all(texts)] == expected


def test_decode_matches_reference_for_partial_characters_and_unknown_ids(
    vocabulary, library
):
    rng = random.Random(0)
    for _ in range(500):
        ids = [
            rng.choice([rng.randrange(300), rng.randrange(50_300)]) for _ in range(8)
        ]
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_edge_cases_and_long_words_round_trip_without_shuffle(spark, library):
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]
    tokenizer = Tokenizer(spark, Vocabulary.from_file())
    result = tokenizer.tokenize(make_documents_df(spark, texts)).withColumn(
        "decoded", tokenizer.decode("token_ids")
    )
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    assert collect_by_doc_id(result, "token_ids", "decoded") == expected
    assert "Exchange" not in physical_plan(result)


def test_round_trip_encodes_each_text_once(spark, library):
    texts = [*EDGE_CASE_TEXTS, "a  b \n c \xa0d \x1ce 's  "]
    round_trip_col = Tokenizer(spark, Vocabulary.from_file()).round_trip("text")
    result = (
        make_documents_df(spark, texts)
        .select("doc_id", round_trip_col.alias("trip"))
        .select("doc_id", "trip.*")
    )
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, text or "")
        for text in texts
    ]
    assert collect_by_doc_id(result, "token_ids", "decoded") == expected
    assert physical_plan(result).count("encode(") == 1


def test_decode_treats_null_arrays_and_null_ids_as_empty(spark):
    ids_df = make_df(
        spark, "doc_id long, ids array<int>", [(0, None), (1, []), (2, [64, None, 65])]
    )
    decoded = ids_df.withColumn(
        "text", Tokenizer(spark, Vocabulary.from_file()).decode("ids")
    )
    assert collect_by_doc_id(decoded, "text") == ["", "", "ab"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
            )
        )


def test_report_matches_reference_tokenizer(spark, library):
    texts = list(load_sample_texts().values())
    encoded = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    expected = [
        (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for ids, text in zip(encoded, texts, strict=True)
    ]
    report = reports.token_round_trip(spark, sample_folder("sf0.01"))
    assert (
        collect_by_doc_id(report, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
