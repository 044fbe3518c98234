"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated before the search. Their bits are split into radius + 2 blocks, so fingerprints
within the radius must match on at least two. Each pair of blocks is hashed to a shard, so a fingerprint is
indexed in a few small trees and probes only those, keeping the work linear in corpus size. An oversized
shard is split into several trees, all of which are probed, so no edge is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    to_list_array,
    list_lengths,
    list_values,
    lengths_to_parent_indices,
    iter_batch_slices,
    encode_utf8,
)
from sluiceway.llm.bk_tree import Forest
from sluiceway.llm.expressions import document_key
from sluiceway.operators.graph import connected_groups
from sluiceway.operators.skew import lookup
from sluiceway.runtime import estimated_bytes, materialize, release

SEED = 42
TYPICAL_TREE_SIZE = 128
MAX_TREE_SIZE = 1024
# Above this total size, trees are joined to their probes with a shuffle instead of a broadcast.
MAX_BROADCAST_BYTES = 8 * 2**20
LINKS_PER_TASK = 1_000_000

_TREES_PER_BATCH = 32
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased and repeated shingles count each time. Text shorter than a shingle is
    treated as one shingle. Null text and text without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded_texts = (
            text
            for batch_slice in iter_batch_slices(texts)
            for text in encode_utf8(texts[batch_slice])
        )
        return pa.array(
            [_simhash(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are connected, transitively, when their fingerprints are within Hamming distance ``radius``.
    Rows with a null id are matched like any other; a component with only null ids has a null ``component_id``.
    """
    return _assign_duplicate_groups(docs, radius, shingle_words, max_tree_size).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Keep exactly one row with the lowest id from each of the ``near_duplicate_groups``, preserving all columns."""
    canonical = (
        _assign_duplicate_groups(docs, radius, shingle_words, max_tree_size)
        .filter("doc = keeper")
        .select("doc")
    )
    retained = docs.select(
        document_key().alias("doc"), F.struct("*").alias("row")
    ).join(canonical, "doc", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy(F.lit(0)))
    return retained.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_tree_size: int = MAX_TREE_SIZE
) -> DataFrame:
    """Return (``source``, ``target``) edges between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius <= 14:
        raise ValueError("the radius must be from 0 to 14 bits")
    masks = _block_pair_masks(radius + 2)
    n_shards = max(1, fingerprints.count() * len(masks) // TYPICAL_TREE_SIZE)
    shard_ids = [
        F.pmod(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)),
            F.lit(n_shards),
        )
        for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array_distinct(F.array(*shard_ids))).alias("shard")
    )
    oversized = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / max_tree_size).alias("parts"))
        .filter("parts > 1")
    )

    buckets = (
        lookup(
            entries,
            materialize(oversized),
            ["shard"],
            "left",
            spread_by=["fingerprint"],
        )
        .fillna({"parts": 1})
        .groupBy(
            "shard", "parts", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
    )
    trees = materialize(
        buckets.withColumn(
            "parents", F.arrow_udf(_build_bk_trees, "array<int>")("fingerprints")
        )
    )
    probes = trees.selectExpr(
        "shard", "explode(sequence(part, parts - 1)) AS part", "fingerprints AS probes"
    )
    build_side = (
        F.broadcast(trees) if estimated_bytes(trees) <= MAX_BROADCAST_BYTES else trees
    )
    return probes.join(build_side, ["shard", "part"]).mapInArrow(
        partial(_search_bk_trees, radius), "source long, target long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, radius: int, shingle_words: int, max_tree_size: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint``, ``component_id`` and canonical document key (``keeper``)."""
    fingerprinted = materialize(
        docs.select(
            document_key().alias("doc"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    nulls_last_key = F.struct(F.isnull("doc.doc_id").alias("has_no_id"), "doc")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    )
    edges = materialize(find_near_duplicate_edges(distinct, radius, max_tree_size))
    # Contract as many edges as fit in each task to reduce the number of passes over the full graph.
    n_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    star_edges = materialize(
        edges.repartition(n_partitions).mapInArrow(_contract_edges, edges.schema)
    )
    release(edges)

    components = connected_groups(star_edges).withColumnRenamed("node", "fingerprint")
    labelled = materialize(
        distinct.join(components, "fingerprint", "left").withColumn(
            "group", F.nvl("group", "fingerprint")
        )
    )
    canonical = materialize(
        labelled.groupBy("group").agg(F.min("first")["doc"].alias("keeper"))
    )
    canonical_lookup = lookup(
        labelled, canonical, ["group"], "inner", spread_by=["fingerprint"]
    ).select("fingerprint", "keeper")
    grouped = lookup(
        fingerprinted, canonical_lookup, ["fingerprint"], "inner", spread_by=["doc"]
    )
    return grouped.withColumn("component_id", F.col("keeper.doc_id"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(
        0, 8 * 256, 256, dtype=np.uint16
    )
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _block_pair_masks(n_blocks: int) -> list[int]:
    """Return a signed bitmask for each pair of bit blocks."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array([a | b for a, b in combinations(block_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_bk_trees(fingerprints: pa.Array) -> pa.Array:
    sizes = list_lengths(fingerprints)
    return to_list_array(Forest.grow(list_values(fingerprints), sizes).parents, sizes)


def _search_bk_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TREES_PER_BATCH):
            rows = batch.slice(start, _TREES_PER_BATCH)
            nodes = rows["fingerprints"]
            forest = Forest(
                list_values(nodes), list_values(rows["parents"]), list_lengths(nodes)
            )
            yield _to_star_edges(
                forest.search(
                    list_values(rows["probes"]),
                    lengths_to_parent_indices(list_lengths(rows["probes"])),
                    radius,
                )
            )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["source"], batch["target"]]) for batch in batches]:
        yield _to_star_edges(np.hstack(edges))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce each connected component to a star, with one edge from every other node to its lowest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"source": nodes[is_leaf], "target": nodes[roots[is_leaf]]})
