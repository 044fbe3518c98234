import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import reports
from sluiceway.llm.sharding import ShardLoadHeap, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    load_sample_texts,
)
from tests.support import sample_folder


def assign_shards_greedily(sizes: list[int], num_shards: int) -> list[list[int]]:
    """Assign each group to the least-loaded shard, largest first, and return the group sizes per shard."""
    sizes_by_shard = [[] for _ in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        min(sizes_by_shard, key=sum).append(size)
    return sizes_by_shard


def assert_matches_greedy_assignment(
    assigned, group_keys: list, num_shards: int
) -> None:
    rows_by_group = defaultdict(list)
    slots = defaultdict(list)
    sizes_by_shard = [[] for _ in range(num_shards)]
    for group_key, (size, shard, slot) in zip(
        group_keys, collect_by_doc_id(assigned, "size", "shard", "slot"), strict=True
    ):
        rows_by_group[group_key].append((shard, slot, size))
        slots[shard].append(slot)
    for rows in rows_by_group.values():
        (shard, first_slot, _), (last_shard, last_slot, _) = min(rows), max(rows)
        assert (last_shard, last_slot) == (shard, first_slot + len(rows) - 1)
        sizes_by_shard[shard].append(sum(size for *_, size in rows))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert [
        sorted(sizes, reverse=True) for sizes in sizes_by_shard
    ] == assign_shards_greedily(sum(sizes_by_shard, []), num_shards)


def test_bulk_assignment_of_equal_size_groups_matches_greedy():
    rng = random.Random(0)
    for _ in range(200):
        num_shards, sizes = rng.randint(1, 6), [
            rng.choice([1, 2, 3, 5, 8, 8, 90]) for _ in range(rng.randrange(80))
        ]
        loads = ShardLoadHeap(num_shards)
        sizes_by_shard = [[] for _ in range(num_shards)]
        for size, count in sorted(Counter(sizes).items(), reverse=True):
            for shard, num_assigned in loads.place(size, count).items():
                sizes_by_shard[shard] += [size] * num_assigned
        assert sizes_by_shard == assign_shards_greedily(sizes, num_shards)


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_assignment_matches_greedy_with_skewed_groups(spark, shards):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["é"] * 300,
        *[str(rng.randrange(99)) * rng.randint(1, 4) for _ in range(600)],
        "x" * 900,
    ]
    assert_matches_greedy_assignment(
        assign_shards(make_documents_df(spark, texts), shards),
        [text or "" for text in texts],
        shards,
    )


def test_groups_by_custom_column_and_writes_shards_in_slot_order(spark, tmp_path):
    rows = [
        (doc_id, "x" * doc_id, [None, *"abcdef"][doc_id % 7]) for doc_id in range(70)
    ]
    assigned = assign_shards(
        make_documents_df(spark, rows), 3, together=F.col("source")
    )
    assert_matches_greedy_assignment(assigned, [source for *_, source in rows], 3)
    write_shards(assigned, str(tmp_path / "out"))
    shard_files = [
        sorted(folder.glob("*.parquet"))
        for folder in (tmp_path / "out").glob("shard=*")
    ]
    slots = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in shard_files
    ]
    assert sum(map(len, slots)) == 70 and all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    )


def test_report_is_balanced(spark):
    texts = list(load_sample_texts().values())
    report = reports.balanced_shards(spark, sample_folder("sf0.01"))
    expected = [
        (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for text in texts
    ]
    assert (
        collect_by_doc_id(report, "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_matches_greedy_assignment(report, texts, 8)
