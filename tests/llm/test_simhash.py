import random
import string

import numpy as np
import pytest
import xxhash

from sluiceway.llm import reports, simhash
from sluiceway.llm.bk_tree import Forest
from sluiceway.operators.graph import connected_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    load_sample_texts,
    split,
)
from tests.support import make_df, physical_plan, physical_plan, sample_folder


def plain_fingerprint(text: str | None) -> int:
    words = split(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits, strict=True)
        ),
        2,
    )


def brute_force_components(fingerprints: list[int], radius: int = 2) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    component_ids = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        queue = [root] if component_ids[root] is None else []
        for node in queue:
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    component_ids[candidate] is None
                    and ((fingerprint ^ fingerprints[node]) % 2**64).bit_count()
                    <= radius
                ):
                    component_ids[candidate] = root
                    queue.append(candidate)
    return component_ids


def generate_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints, most at Hamming distance 1 to 4 from an earlier one."""
    rng, fingerprints = random.Random(0), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[-3:] + fingerprints[:1]) ^ flip_mask
        )
    return list(dict.fromkeys(fp - 2**63 for fp in fingerprints))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_near_duplicate_fingerprints(300)
    tree_sizes = np.array([1, 199, len(fingerprints) - 200])
    actual = Forest.grow(np.array(fingerprints), tree_sizes).search(
        np.array(fingerprints), np.ones(len(fingerprints), int), radius
    )
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints[1:200]
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert sorted(map(tuple, actual.T.tolist())) == sorted(expected)


@pytest.mark.parametrize(
    ("radius", "max_tree_size", "broadcast_bytes"),
    [(2, 1024, 2**20), (2, 16, 0), (3, 50, 0)],
)
def test_shard_splitting_preserves_connected_components(
    spark, as_if_large, monkeypatch, radius, max_tree_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = sorted(generate_near_duplicate_fingerprints(600))
    edges_df = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), radius, max_tree_size
    )
    component_ids = dict(connected_groups(edges_df).collect())
    assert [component_ids.get(fp, fp) for fp in fingerprints] == [
        fingerprints[root] for root in brute_force_components(fingerprints, radius)
    ]
    assert ("BroadcastHashJoin" in physical_plan(edges_df)) == bool(broadcast_bytes)


def test_components_match_brute_force_with_chains_and_skew(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 20)
    words = split(generate_prose("drifting", 1_000))
    sliding_windows = [
        " ".join(words[start : start + 800]) for start in range(0, 200, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *sliding_windows,
        *[generate_prose("hot", 30)] * 80,
        generate_prose("hot", 30).title(),
        generate_prose(1, 30_000),
    ]
    random.Random(1).shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = brute_force_components(fingerprints)
    actual = collect_by_doc_id(
        simhash.near_duplicate_groups(make_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [(fp % 2**64, component_id) for fp, component_id in actual] == list(
        zip(fingerprints, component_ids, strict=True)
    )
    assert len(set(component_ids)) < len(set(fingerprints)) - 20


def test_deduplication_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    a, b, c = (generate_prose(seed, 40) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (9, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (7, " "),
    ]
    deduplicated_rows = (
        simhash.drop_near_duplicates(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, deduplicated_rows), key=str) == sorted(
        [(5, a), (5, b), (None, c), (7, " ")], key=str
    )


def test_deduplication_shuffles_texts_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(
        simhash.drop_near_duplicates(make_documents_df(spark, ["a", "a", "b"]))
    )
    assert "Exchange" not in plan[: plan.index("LeftSemi")]


def test_report_matches_brute_force(spark):
    texts = load_sample_texts()
    fingerprints = list(map(plain_fingerprint, texts.values()))
    doc_ids = list(texts)
    component_ids = brute_force_components(fingerprints)
    expected = [
        (f"{fp:016x}", doc_ids[root])
        for fp, root in zip(fingerprints, component_ids, strict=True)
    ]
    assert (
        collect_by_doc_id(
            reports.near_duplicates(spark, sample_folder("sf0.01")),
            "fingerprint",
            "component_id",
        )
        == expected
    )
