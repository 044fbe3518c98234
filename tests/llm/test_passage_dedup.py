import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from sluiceway.llm import passage_shards, reports
from sluiceway.llm.repeat_dedup import remove_repeats, find_repeat_groups
from sluiceway.llm.substring_dedup import remove_seen_passages, find_duplicate_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    load_sample_texts,
    sha256,
    split,
)
from tests.support import assert_rows, sample_folder


def remove_seen_windows(
    texts: list[str | None], window: int
) -> list[tuple[int, int, str]]:
    seen, results = set(), []
    for words in map(split, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def remove_repeated_substrings(
    texts: list[str | None], window: int
) -> list[tuple[int, int, int, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    results = []
    counts = Counter(
        hash(data[start : start + window])
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                len(data),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def make_overlapping_corpus() -> list[str | None]:
    """Build texts with exact and near duplicates, variable-length excerpts, repetition, and boilerplate in a third of them."""
    rng = random.Random(0)
    base = split(generate_prose("base", 150))
    boilerplate = generate_prose("notice", 45)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(base),
        " ".join(base),
        "\t\n".join(base),
        "a " * 500,
        "é" * 700,
        "ab cd ef " * 90,
    ]
    texts += [
        " ".join(word if rng.random() > 0.03 else "édit" for word in base)
        for _ in range(15)
    ]
    texts += [
        f"{generate_prose(size, 9)} {' '.join(base[size : 2 * size])} {generate_prose(-size, 9)}"
        for size in range(1, 45)
    ]
    texts += [
        f"{generate_prose(n, rng.randrange(30))} {boilerplate} {generate_prose(-n, rng.randrange(30))}"
        for n in range(100, 140)
    ]
    texts += [
        f"{prefix}{generate_prose('cut inside a character', 60)}{suffix}"
        for prefix, suffix in ("éé", "ĩè")
    ]
    texts += [" ".join(rng.choices("01", k=400)) for _ in range(3)]
    texts.append(
        f"{generate_prose('long', 20_000)} {boilerplate} {generate_prose('long', 3_000)}"
    )
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_shards(monkeypatch, configure):
    monkeypatch.setattr(passage_shards, "SHARD_UNITS", 2_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 70)


@pytest.mark.parametrize(
    ("window", "per_anchor"), [(20, 8192), (20, 2), (7, 3), (1, 8192)]
)
def test_remove_seen_passages_matches_brute_force(
    spark, small_shards, window, per_anchor
):
    texts = make_overlapping_corpus()
    cleaned = remove_seen_passages(make_documents_df(spark, texts), window, per_anchor)
    assert collect_by_doc_id(
        cleaned, "n_words", "n_removed", "kept_text"
    ) == remove_seen_windows(texts, window)


@pytest.mark.parametrize(("window", "per_anchor"), [(200, 8192), (200, 2), (31, 3)])
def test_remove_repeats_matches_brute_force(spark, small_shards, window, per_anchor):
    texts = make_overlapping_corpus()
    cleaned = remove_repeats(
        make_documents_df(spark, texts), window, per_anchor
    ).selectExpr("*", "size(removed) AS n_spans")
    assert collect_by_doc_id(
        cleaned, "n_bytes", "n_removed", "n_spans", "kept_bytes"
    ) == remove_repeated_substrings(texts, window)


def test_duplicate_passages_occur_in_source_when_hot_keys_are_salted(
    spark, as_if_large
):
    texts = [*make_overlapping_corpus()[:20], *[generate_prose("hot", 22)] * 2_000]
    intervals = find_duplicate_passages(make_documents_df(spark, texts)).collect()
    assert {row.doc_id for row in intervals} == {
        n for n, row in enumerate(remove_seen_windows(texts, 20)) if row[1]
    }
    words = list(map(split, texts))
    for doc_id, start, end, source_id in intervals:
        source_words = words[source_id][: end - 1 if source_id == doc_id else None]
        assert (
            end - start >= 20
            and source_id <= doc_id
            and " ".join(words[doc_id][start:end]) in " ".join(source_words)
        )


@pytest.mark.parametrize("per_anchor", [8192, 1])
def test_long_passage_forms_single_group_with_all_occurrences(spark, per_anchor):
    passage, other = (
        generate_prose(seed, 300).replace("é", "e") for seed in ("passage", "other")
    )
    texts = [
        f"A{other}B",
        f"CC{passage}D",
        f"EEE{passage}F{passage}",
        f"{other}G",
        generate_prose("alone", 99),
    ]
    size = len(passage)
    expected = [(0, 1, len(other), 2, *occurrence) for occurrence in [(0, 1), (3, 0)]]
    expected += [
        (1, 2, size, 3, *occurrence) for occurrence in [(1, 2), (2, 3), (2, size + 4)]
    ]
    assert_rows(
        find_repeat_groups(
            make_documents_df(spark, texts), max_pieces_per_anchor=per_anchor
        ),
        expected,
    )


def test_repeat_groups_list_all_occurrences(spark):
    texts = [text for text in make_overlapping_corpus() if len(text or "") < 900]
    encoded = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    for first_id, first_start, length, _, *occurrence in find_repeat_groups(
        make_documents_df(spark, texts)
    ).collect():
        groups[encoded[first_id][first_start : first_start + length]].append(
            tuple(occurrence)
        )
    assert len(groups) > 20
    for repeat, occurrences in groups.items():
        matching_docs = [
            (doc_id, data) for doc_id, data in enumerate(encoded) if repeat in data
        ]
        expected = [
            (doc_id, start)
            for doc_id, data in matching_docs
            for start in range(len(data))
            if data.startswith(repeat, start)
        ]
        assert sorted(occurrences) == expected


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_prose(seed, 60) for seed in "abc")
    docs = make_documents_df(spark, [(1, a), (None, a), (2, b), (2, b), (2, c)])
    assert_rows(
        remove_seen_passages(docs).select("doc_id", "kept_text"),
        [(1, ""), (None, a), (2, b), (2, b), (2, c)],
    )
    cleaned = remove_repeats(docs).selectExpr("doc_id", "string(kept_bytes)")
    assert_rows(cleaned, [(1, ""), (None, ""), (2, ""), (2, ""), (2, c)])


def test_seen_passages_report_matches_brute_force(spark):
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in remove_seen_windows(load_sample_texts().values(), 20)
    ]
    report = reports.without_seen_passages(spark, sample_folder("sf0.01"))
    assert collect_by_doc_id(report, "n_words", "n_removed", "kept_sha256") == expected


def test_repeats_report_matches_brute_force(spark):
    expected = [
        (*counts, sha256(kept_bytes))
        for *counts, kept_bytes in remove_repeated_substrings(
            load_sample_texts().values(), 200
        )
    ]
    report = reports.without_repeats(spark, sample_folder("sf0.01"))
    assert (
        collect_by_doc_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
