"""Approximate nearest neighbour search by inner product over a DataFrame of (``vec_id``, ``embedding``).

Rows are hash-partitioned by id into shards of bounded size, and each shard is indexed as a ``pruned_graph``.
Queries are replicated to every shard in blocks of bounded size. Beam search candidates are rescored exactly
and merged across shards.

Rows are excluded from both indexing and querying if the id is null or the vector is null, empty, all zeros,
or has a null or non-finite component. Only vectors of the same dimension are compared. Results are
deduplicated by id, keeping the highest score. Other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    to_list_array,
    lists_to_matrix,
    lengths_to_offsets,
    list_lengths,
    list_values,
    matrix_to_lists,
    concat_ranges,
)
from sluiceway.llm.pruned_graph import BATCH_SIZE, NO_NODE, Graph, GraphSettings
from sluiceway.runtime import materialize

_INDEX_SCHEMA = "width int, shard int, node long, vec_ids array<long>, embedding array<double>, edges array<int>"
_HITS_SCHEMA = "query_id long, vec_id long, score double"
# Above this many (shard, block) pairs, a task processes multiple pairs sequentially.
_MAX_TASKS = 100_000


class VectorIndex:
    """A sharded graph index stored as a DataFrame with one row per node. Write ``nodes`` to storage to save it."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 8192,
        settings: GraphSettings | None = None,
    ) -> "VectorIndex":
        """Index all valid rows, about ``shard_rows`` per shard. Identical vectors within a shard share a node."""
        sharded_df, num_shards = _partition_vectors(vectors, shard_rows, "shard")
        grouped = sharded_df.repartitionById(num_shards, "shard").groupBy(
            "shard", "width"
        )

        def build_shard(shard: pa.Table) -> pa.Table:
            return _build_shard(shard, settings or GraphSettings())

        return cls(materialize(grouped.applyInArrow(build_shard, _INDEX_SCHEMA)))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam_width: int = 96,
        block_rows: int = 8192,
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as (``query_id``, ``rank``, ``vec_id``, ``score``).

        Ranks start at 1, with ties broken by lowest id. The score is the inner product of the original vectors
        in double precision. A larger ``beam_width`` improves recall but takes longer.
        """
        query_df, num_blocks = _partition_vectors(queries, block_rows, "block")
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1

        def replicate(df: DataFrame, column_name: str, num_copies: int) -> GroupedData:
            replicated_df = df.withColumn(
                column_name, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
            )
            tasks_df = replicated_df.withColumn(
                "task", F.col("block") * num_shards + F.col("shard")
            )
            return tasks_df.repartitionById(
                min(num_shards * num_blocks, _MAX_TASKS), "task"
            ).groupBy("task", "width")

        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(nodes, block, k, max(beam_width, k + 1), exclude_self)

        # A node's ids are sorted and share a score, so only the first k are needed, plus one in case of a self-match.
        trimmed_df = self.nodes.withColumn(
            "vec_ids", F.slice(F.array_distinct("vec_ids"), 1, k + 1)
        )
        cogrouped = replicate(trimmed_df, "block", num_blocks).cogroup(
            replicate(query_df, "shard", num_shards)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = cogrouped.applyInArrow(search_shard, _HITS_SCHEMA).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked_df.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int, partition_column: str
) -> tuple[DataFrame, int]:
    """Return the valid rows, with ``width`` and a partition id column added, and the number of partitions."""
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    num_partitions = vectors.count() // rows_per_partition + 1
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    return (
        valid_df.withColumns(
            {"width": F.size("embedding"), partition_column: partition_id}
        ),
        num_partitions,
    )


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    unique_vectors, inverse = np.unique(
        lists_to_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    nodes = np.argsort(permutation)[inverse]
    ids = shard["vec_id"].to_numpy()
    return pa.table(
        {
            "width": shard["width"][: len(vectors)],
            "shard": shard["shard"][: len(vectors)],
            "node": np.arange(len(vectors)),
            "vec_ids": to_list_array(ids[np.lexsort((ids, nodes))], np.bincount(nodes)),
            "embedding": matrix_to_lists(vectors),
            "edges": matrix_to_lists(Graph.build(vectors, settings).edges),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` hits in one shard for each query in the block."""
    results = [
        _top_k_hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k)
    ]
    if len(nodes) and len(block):
        nodes = nodes.sort_by("node")
        vectors = lists_to_matrix(nodes["embedding"])
        queries = lists_to_matrix(block["embedding"])
        graph = Graph(vectors, lists_to_matrix(nodes["edges"]))
        query_ids = block["vec_id"].to_numpy()
        ids = list_values(nodes["vec_ids"])
        id_counts = list_lengths(nodes["vec_ids"])
        for start in range(0, len(queries), BATCH_SIZE):
            beams = graph.search(queries[start : start + BATCH_SIZE], beam_width)
            query_indices, hits = (
                start + np.nonzero(beams != NO_NODE)[0],
                beams[beams != NO_NODE],
            )
            scores = sum(
                queries[query_indices, axis] * vectors[hits, axis]
                for axis in range(vectors.shape[1])
            )
            counts = id_counts[hits]
            hit_query_ids = np.repeat(query_ids[query_indices], counts)
            hit_ids = ids[concat_ranges(lengths_to_offsets(id_counts)[hits], counts)]
            keep_mask = (hit_query_ids != hit_ids) | (not exclude_self)
            results.append(
                _top_k_hits(
                    hit_query_ids[keep_mask],
                    hit_ids[keep_mask],
                    np.repeat(scores, counts)[keep_mask],
                    k,
                )
            )
    top_hits = _top_k_hits(*map(np.concatenate, zip(*results, strict=True)), k)
    return pa.table(list(top_hits), ["query_id", "vec_id", "score"])


def _top_k_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate each query's hits by id, keeping the highest score, and return its top ``k``."""
    order = np.lexsort((-scores, ids, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_indices], ids[top_indices], scores[top_indices]
