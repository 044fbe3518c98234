"""Partition a corpus into shards of similar byte size without splitting groups.

Uses longest-processing-time scheduling (Graham, 1969): the largest unassigned group goes to the
least-loaded shard. Groups with the same *shape* (byte and row counts) are interchangeable, so the heap only
needs the group count per shape to produce per-shard quotas. The result matches the sequential algorithm
without collecting documents or groups in a single task: a corpus of B bytes has fewer than sqrt(2B)
distinct sizes, which are streamed through a heap with one entry per shard.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway.llm.expressions import text_or_empty
from sluiceway.llm.offsets import ShuffledRows
from sluiceway.llm.rows import PassthroughColumns

_GROUP_SIZE_COLUMNS = ["group_bytes", "group_rows"]
_QUOTA_TYPE = pa.struct(
    [("shard", pa.int32()), ("first_group", pa.int64()), ("first_slot", pa.int64())]
)
_QUOTAS_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in _GROUP_SIZE_COLUMNS],
        ("quotas", pa.list_(_QUOTA_TYPE)),
    ]
)


def assign_shards(
    docs: DataFrame, shards: int, together: Column | None = None
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard``, and contiguous zero-based ``slot`` within the shard.

    The size is the text's UTF-8 length plus one separator byte. ``together`` is the grouping key: rows with
    the same value, including null, get consecutive slots in one shard. By default rows are grouped by text,
    treating null as empty. Shard loads differ by at most the size of the largest group. Ties go to the lower
    shard, and groups of the same shape are assigned in hash order, so the result is deterministic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughColumns(docs)
    together = F.unhex(F.sha2(text_or_empty(), 256)) if together is None else together
    keyed_docs = docs.select(
        *passthrough.hidden(),
        F.struct(together.alias("value")).alias("group"),
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.xxhash64("doc_id").alias("draw"),
    )
    members = ShuffledRows(
        keyed_docs, ["group"], F.lit(1), ties=["doc_id", "size"], summed=["size"]
    )
    groups = members.totals("group_rows").withColumnRenamed("size", "group_bytes")
    by_shape = ShuffledRows(
        groups.withColumn("draw", F.xxhash64("group")),
        _GROUP_SIZE_COLUMNS,
        F.lit(1),
        ties=["group"],
    )
    quotas = (
        by_shape.totals("groups")
        .repartition(1)
        .sortWithinPartitions(_GROUP_SIZE_COLUMNS, ascending=False)
        .mapInArrow(
            partial(_allocate_quotas, shards), from_arrow_schema(_QUOTAS_SCHEMA)
        )
    )

    quota = F.element_at(
        F.filter("quotas", lambda entry: entry["first_group"] <= F.col("number")), -1
    )
    first_slot = quota["first_slot"] + (F.col("number") - quota["first_group"]) * F.col(
        "group_rows"
    )
    assignments = by_shape.with_offset_and("number", quotas).select(
        "group", quota["shard"].alias("shard"), first_slot.alias("first_slot")
    )
    results = {
        "size": F.col("size"),
        "shard": F.col("shard"),
        "slot": F.col("first_slot") + F.col("member"),
    }
    return passthrough.restore(members.with_offset_and("member", assignments), results)


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard with files in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


class ShardLoadHeap:
    """A min-heap of shards keyed by load."""

    def __init__(self, shards: int):
        self._heap = [(0, shard) for shard in range(shards)]
        self._fullest = self._heap[-1]

    def place(self, size: int, count: int) -> Counter[int]:
        """Assign ``count`` equal-sized groups, each to the least-loaded shard, and return the count per shard."""
        shard_counts = Counter()
        while count:
            load, shard = self._heap[0]
            rounds = count // len(self._heap)
            if rounds and (load + size, shard) > self._fullest:
                # One group makes the least-loaded shard the most loaded, so assignment is round-robin from here.
                self._heap = [
                    (load + rounds * size, shard) for load, shard in self._heap
                ]
                self._fullest = max(self._heap)
                shard_counts.update(dict.fromkeys(range(len(self._heap)), rounds))
                count %= len(self._heap)
            else:
                heapq.heapreplace(self._heap, (load + size, shard))
                self._fullest = max(self._fullest, (load + size, shard))
                shard_counts[shard] += 1
                count -= 1
        return shard_counts


def _allocate_quotas(
    shards: int, shapes: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each shape, largest first, compute the first group index and first slot assigned to each shard."""
    load_heap = ShardLoadHeap(shards)
    next_slot = [0] * shards
    for batch in shapes:
        records = batch.to_pylist()
        for shape in records:
            shape["quotas"], first_group = [], 0
            for shard, count in load_heap.place(
                shape["group_bytes"], shape["groups"]
            ).items():
                shape["quotas"].append((shard, first_group, next_slot[shard]))
                first_group += count
                next_slot[shard] += count * shape["group_rows"]
        yield pa.RecordBatch.from_pylist(records, _QUOTAS_SCHEMA)
