import random
from collections import defaultdict
from functools import cache, partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sluiceway import runtime
from sluiceway.operators import graph, lineage
from sluiceway.runtime import materialize
from tests.support import assert_rows, make_df


def make_edges_df(spark, edges):
    return make_df(spark, "source string, target string", sorted(set(edges)))


def reach(edges):
    """Return the hop distance from each node to every reachable node, using breadth-first search."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances = {}
    for origin in {node for edge in edges for node in edge}:
        distances[origin], queue = {origin: 0}, [origin]
        for node in queue:
            for target in set(adjacency[node]) - distances[origin].keys():
                distances[origin][target] = distances[origin][node] + 1
                queue.append(target)
    return distances


@pytest.fixture(scope="module")
def edges():
    """Return the edges of many disjoint random graphs, from sparse and acyclic to dense with nested cycles."""
    rng, all_edges = random.Random(11), []
    for graph_id in range(40):
        size = rng.randrange(2, 16)
        pairs = [
            (rng.randrange(size), rng.randrange(size))
            for _ in range(rng.randrange(1, 2 * size))
        ]
        all_edges += [
            tuple(
                f"{graph_id}-{node}"
                for node in (sorted(pair) if graph_id % 3 == 0 else pair)
            )
            for pair in pairs
        ]
    return all_edges


@pytest.fixture
def passes(monkeypatch):
    """Capture every intermediate DataFrame that a graph algorithm materializes."""
    materialized_dfs = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    return materialized_dfs


def test_hop_distances(spark, edges):
    edges_df = make_edges_df(spark, edges)
    expected = [
        (origin, node, hops)
        for origin, distances in reach(edges).items()
        for node, hops in distances.items()
    ]
    assert_rows(
        graph.compute_hop_distances(edges_df, graph.get_nodes(edges_df)), expected
    )


def expected_blocked_nodes(edges, root_causes):
    causes_by_node = defaultdict(list)
    for cause, distances in reach(edges).items():
        for node, hops in distances.items() if cause in root_causes else ():
            causes_by_node[node].append((hops, cause))
    return [
        (node, *min(candidates)[::-1], len(candidates))
        for node, candidates in causes_by_node.items()
    ]


def assert_blocked_nodes(spark, edges, root_causes):
    causes_df = make_df(spark, "table_name string", [(cause,) for cause in root_causes])
    assert_rows(
        lineage.find_impacted_nodes(make_edges_df(spark, edges), causes_df),
        expected_blocked_nodes(edges, set(root_causes)),
    )


@pytest.mark.parametrize("few_pairs", [0, graph.FEW_PAIRS])
def test_impacted_nodes_report_nearest_root_cause_and_cause_count(
    spark, edges, monkeypatch, few_pairs
):
    monkeypatch.setattr(graph, "FEW_PAIRS", few_pairs)
    nodes = sorted(reach(edges))
    assert_blocked_nodes(spark, edges, random.Random(5).sample(nodes, len(nodes) // 3))


def test_root_causes_without_downstream_nodes_impact_only_themselves(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "FEW_PAIRS", 0)
    assert_blocked_nodes(spark, [("a", "b"), ("c", "c")], ["b", "c", "unknown"])


def test_impact_analysis_avoids_cartesian_product_at_hub(spark, passes, monkeypatch):
    monkeypatch.setattr(graph, "release", lambda *dfs: None)
    edges, root_causes = [], []
    for i in range(400):
        edges += [(f"feed{i}", "hub"), ("hub", f"mart{i}"), (f"healthy{i}", f"mart{i}")]
        edges += [("hub", f"report{i}"), (f"stale{i}", f"report{i}")]
        root_causes += [f"feed{i}", f"stale{i}"]
    assert_blocked_nodes(spark, edges, root_causes)
    assert max(state_df.count() for state_df in passes) < 3 * len(edges)


def test_longest_paths(spark, edges):
    reachable = reach(edges)
    reachable_from_cycle = {
        node
        for a in reachable
        for b in reachable[a]
        if a != b and a in reachable[b]
        for node in reachable[a]
    }

    @cache
    def get_depth(node):
        return max(
            (
                1 + get_depth(source)
                for source, target in edges
                if target == node != source
            ),
            default=0,
        )

    expected = [
        (node, None if node in reachable_from_cycle else get_depth(node))
        for node in reachable
    ]
    assert_rows(graph.longest_paths(make_edges_df(spark, edges)), expected)


def test_connected_components(spark, edges):
    components = reach(edges + [edge[::-1] for edge in edges])
    assert_rows(
        graph.connected_groups(make_edges_df(spark, edges)),
        [(node, min(components[node])) for node in components],
    )


def test_cycle_groups_match_strongly_connected_components(spark, edges):
    reachable = reach(edges)
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(members))
        for node, members in components.items()
        if len(members) > 1 or (node, node) in edges
    ]
    assert_rows(graph.find_cycle_groups(make_edges_df(spark, edges)), expected)


@pytest.fixture(scope="module")
def long_path():
    return [f"{i:04}" for i in random.Random(2).sample(range(1500), 1500)]


def test_longest_paths_converge_quickly_on_deep_chain_with_shared_input(
    spark, long_path, passes
):
    edges_df = make_edges_df(
        spark, [*pairwise(long_path), *[("hub", node) for node in long_path]]
    )
    assert_rows(
        graph.longest_paths(edges_df),
        [(node, depth) for depth, node in enumerate(["hub", *long_path])],
    )
    assert len(passes) < 12


def test_hop_distances_converge_quickly_on_long_path(spark, long_path, passes):
    distances_df = graph.compute_hop_distances(
        make_edges_df(spark, pairwise(long_path)),
        make_df(spark, "node string", [long_path[:1]]),
    )
    assert_rows(
        distances_df,
        [(long_path[0], node, hops) for hops, node in enumerate(long_path)],
    )
    assert len(passes) < 30


def test_hop_distances_avoid_cartesian_product_at_hub(spark, passes, monkeypatch):
    monkeypatch.setattr(graph, "release", lambda *dfs: None)
    edges = [
        edge for i in range(500) for edge in [(f"in{i}", "hub"), ("hub", f"out{i}")]
    ]
    assert (
        graph.compute_hop_distances(
            make_edges_df(spark, edges), make_df(spark, "node string", [("in7",)])
        ).count()
        == 502
    )
    assert max(state_df.count() for state_df in passes) < 3 * len(edges)


def test_only_final_iteration_remains_on_disk(spark, long_path, monkeypatch, tmp_path):
    monkeypatch.setattr(runtime, "shared_folder", lambda session: str(tmp_path))
    graph.longest_paths(make_edges_df(spark, pairwise(long_path[:20])))
    assert len(list(tmp_path.glob("sluiceway/step-*"))) == 1


def test_connected_components_converge_quickly_on_long_path(spark, long_path, passes):
    assert_rows(
        graph.connected_groups(make_edges_df(spark, pairwise(long_path))),
        [(node, "0000") for node in long_path],
    )
    assert len(passes) < 15


def test_cycle_detection_converges_quickly_on_long_cycle(spark, long_path, passes):
    edges_df = make_edges_df(
        spark, [*pairwise([*long_path, long_path[0]]), ("in", "0007"), ("0009", "out")]
    )
    assert_rows(
        graph.find_cycle_groups(edges_df), [(node, "0000") for node in long_path]
    )
    assert len(passes) < 40


@pytest.mark.parametrize(
    "algorithm",
    [
        graph.longest_paths,
        graph.connected_groups,
        lambda df: graph.compute_hop_distances(df, graph.get_nodes(df)),
    ],
)
def test_hub_node_does_not_skew_join_partitions(
    spark, as_if_large, configure, monkeypatch, algorithm
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    max_partition_fractions = []

    def join_and_record_skew(join_fn, *args):
        joined_df = join_fn(*args)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(graph, "lookup", partial(join_and_record_skew, graph.lookup))
    monkeypatch.setattr(graph, "pair_up", partial(join_and_record_skew, graph.pair_up))
    source_expr = "IF(id % 3 = 0, '8', concat('from ', id)) AS source"
    algorithm(
        materialize(
            spark.range(6000).selectExpr(source_expr, "md5(string(id)) AS target")
        )
    )
    # If all of the hub's rows landed in one of the eight partitions, it would hold over 40% of the data.
    assert max(max_partition_fractions) < 0.25
