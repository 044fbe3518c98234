from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import reports
from sluiceway.llm.neighbours import VectorIndex
from sluiceway.llm.pruned_graph import NO_NODE, Graph, GraphSettings
from tests.llm.corpus import load_sample_rows
from tests.support import assert_rows, make_df, sample_folder

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    rows: list[tuple[int, list[float]]], k: int = 20
) -> list[tuple]:
    neighbours = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        scores = [
            (-np.cumsum(np.multiply(query, candidate))[-1], vec_id)
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, float(-cost))
            for rank, (cost, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def recall(actual: list, expected: list) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def search(spark, rows, shard_rows=8192, **options):
    vectors = make_df(spark, VECTOR_SCHEMA, rows).withColumns(
        dict.fromkeys(["shard", "width", "score", "task"], F.lit("x"))
    )
    return (
        VectorIndex.build(vectors, shard_rows)
        .search(vectors.filter("vec_id % 20 = 0"), **options)
        .collect()
    )


def generate_point_cloud(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(count, 48))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.7, size=(count, 1))
    if kind == "tight clusters":
        points = 0.05 * points + rng.normal(size=(60, 48))[rng.integers(60, size=count)]
    if kind == "a third nearly equal":
        points[::3] = points[0] + 0.01 * points[::3]
    return points


@pytest.mark.parametrize(
    "kind", ["even", "uneven lengths", "tight clusters", "a third nearly equal"]
)
def test_single_graph_reaches_90_percent_recall(kind):
    points = generate_point_cloud(kind, 5_000)
    graph = Graph.build(points, GraphSettings())
    beams = graph.search(points[:200], 96)
    ground_truth = np.argsort(-points[:200] @ points.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, beam).mean()
                for expected, beam in zip(ground_truth, beams, strict=True)
            ]
        )
        >= 0.9
    )
    assert all(
        len(set(row[row != NO_NODE]) - {node}) == (row != NO_NODE).sum()
        for node, row in enumerate(graph.edges)
    )


def test_relaxed_pruning_keeps_more_edges_than_strict_pruning():
    points = np.random.default_rng(6).normal(size=(500, 3))
    strict, relaxed = (
        (Graph.build(points, GraphSettings(alpha=alpha)).edges != NO_NODE).sum()
        for alpha in (1.0, 1.4)
    )
    assert strict < 0.8 * relaxed


def test_merges_results_across_shards_and_query_blocks(spark):
    rows = list(enumerate(generate_point_cloud("uneven lengths", 1_500).tolist()))
    actual = search(spark, rows, shard_rows=400, block_rows=30)
    expected = find_exact_neighbours(rows)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.98


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    rows = [
        (vec_id, [3.0, 4.0] if vec_id % 3 else [1.0, vec_id / 1000])
        for vec_id in range(-40, 900)
    ]
    assert_rows(search(spark, rows, shard_rows=500), find_exact_neighbours(rows))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [1e30, 1e30]),
        (20, [1e-30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        (None, [5.0, 5.0]),
        *[(40 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)],
    ]
    assert_rows(search(spark, rows), find_exact_neighbours(valid_rows))
    assert search(spark, valid_rows[:1]) == search(spark, []) == []


def test_report_meets_recall_target_with_exact_scores(spark):
    expected = find_exact_neighbours(
        [
            (row["vec_id"], row["embedding"])
            for row in load_sample_rows("embeddings", "sf0.1")
        ]
    )
    actual = reports.nearest_vectors(spark, sample_folder("sf0.1")).collect()
    assert recall(actual, expected) >= 0.95
    scores = {(row[0], row[2]): row[3] for row in expected}
    ranks = defaultdict(list)
    for row in sorted(actual, key=lambda row: -row.score):
        assert row.score == scores.get((row.query_id, row.vec_id), row.score)
        ranks[row.query_id].append(row.rank)
    assert all(query_ranks == list(range(1, 21)) for query_ranks in ranks.values())
