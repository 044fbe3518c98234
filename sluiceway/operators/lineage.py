"""Record each DAG's declared lineage and analyse the combined graph across DAGs.

Every DAG execution logs a full snapshot of its graph. Edges refer to nodes by name.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluiceway.operators import graph
from sluiceway.operators.ordered import OrderedRows
from sluiceway.operators.skew import lookup
from sluiceway.runtime import materialize
from sluiceway.schemas import LINEAGE_ENTRY

_ENDPOINT_COLUMNS = ("source_name", "target_name")


@dataclass(frozen=True)
class Node:
    """A source, table or model in the lineage graph."""

    node_name: str
    node_type: str
    description: str
    schema_name: str | None = None
    table_name: str | None = None

    @classmethod
    def model(cls, schema_name: str, name: str, description: str) -> "Node":
        """Create a model node backed by a table of the same name."""
        return cls(name, "model", description, schema_name, name)

    @property
    def node_id(self) -> str:
        """``schema.table``, or the node name if it isn't stored in the warehouse."""
        return (
            f"{self.schema_name}.{self.table_name}"
            if self.schema_name and self.table_name
            else self.node_name
        )


@dataclass(frozen=True)
class Edge:
    """A transformation that derives the target node from the source node."""

    source: Node
    target: Node
    transformation: str


def build_lineage_records(
    runs: DataFrame, dag_id: str, edges: Sequence[Edge]
) -> DataFrame:
    """Build the lineage log rows for each run: one per edge and one per distinct endpoint node."""
    nodes = dict.fromkeys(node for edge in edges for node in (edge.source, edge.target))
    entries = [
        {"lineage_type": "node", "node_id": node.node_id, **vars(node)}
        for node in nodes
    ] + [
        {
            "lineage_type": "edge",
            "source_id": edge.source.node_name,
            "target_id": edge.target.node_name,
            "transformation": edge.transformation,
        }
        for edge in edges
    ]
    return runs.select(
        "run_id",
        "dag_execution_id",
        F.lit(dag_id).alias("dag_id"),
        F.inline(F.from_json(F.lit(json.dumps(entries)), ArrayType(LINEAGE_ENTRY))),
        F.col("as_of").alias("recorded_at"),
    )


def resolve_edges(lineage_log: DataFrame) -> DataFrame:
    """Resolve each execution's edge endpoints to node ids, marking edges as resolved, ambiguous or dangling."""
    declared_nodes = lineage_log.filter(
        "lineage_type = 'node' AND node_id IS NOT NULL AND node_name IS NOT NULL"
    )
    node_lookup = declared_nodes.groupBy("dag_execution_id", "node_name").agg(
        F.expr(
            "named_struct('node_id', IF(min(node_id) = max(node_id), min(node_id), NULL)) AS node"
        )
    )
    recorded_edges = _get_recorded_edges(lineage_log, "dag_execution_id")
    edges = recorded_edges.distinct()
    for endpoint in ("source", "target"):
        join_keys = ["dag_execution_id", f"{endpoint}_name"]
        edges = lookup(
            edges,
            node_lookup.toDF(*join_keys, endpoint),
            join_keys,
            "left",
            _ENDPOINT_COLUMNS,
            sized_like=recorded_edges,
        )
    return edges.selectExpr(
        *recorded_edges.columns,
        "source.node_id AS source_node_id",
        "target.node_id AS target_node_id",
        """CASE WHEN source IS NULL OR target IS NULL THEN 'dangling'
                WHEN source.node_id IS NULL OR target.node_id IS NULL THEN 'ambiguous'
                ELSE 'resolved' END AS edge_state""",
    )


def detect_graph_changes(lineage_log: DataFrame) -> DataFrame:
    """Return the edges added or removed between consecutive snapshots of each DAG."""
    snapshot_keys = ["dag_id", "recorded_at"]
    snapshots = OrderedRows(
        lineage_log.select(snapshot_keys).distinct(),
        ["dag_id"],
        ["recorded_at"],
        lineage_log,
    )
    snapshot_pairs = snapshots.add(
        previous={"before": F.col("recorded_at")}
    ).rows.filter("before IS NOT NULL")
    # Each snapshot is the later side of at most one comparison and the earlier side of at most one.
    unpivot_expr = "stack(2, recorded_at, recorded_at, NULL, before, NULL, recorded_at) AS (recorded_at, as_later, as_earlier)"
    comparisons = (
        snapshot_pairs.selectExpr("dag_id", unpivot_expr)
        .groupBy(snapshot_keys)
        .agg(
            F.max("as_later").alias("as_later"), F.max("as_earlier").alias("as_earlier")
        )
    )
    recorded_edges = _get_recorded_edges(lineage_log, *snapshot_keys)
    return (
        lookup(
            recorded_edges.distinct(),
            comparisons,
            snapshot_keys,
            "inner",
            _ENDPOINT_COLUMNS,
            sized_like=recorded_edges,
        )
        .selectExpr(
            "dag_id",
            *_ENDPOINT_COLUMNS,
            "stack(2, as_later, 1, as_earlier, -1) AS (recorded_at, sign)",
        )
        .filter("recorded_at IS NOT NULL")
        .groupBy(recorded_edges.columns)
        .agg(
            F.expr(
                "CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' END AS change_type"
            )
        )
        .filter("change_type IS NOT NULL")
    )


def get_current_edges(lineage_log: DataFrame) -> DataFrame:
    """Return the current warehouse graph: the distinct edges from the latest snapshot of every DAG."""
    latest_snapshots = lineage_log.groupBy("dag_id").agg(
        F.max("recorded_at").alias("recorded_at")
    )
    recorded_edges = _get_recorded_edges(lineage_log, *latest_snapshots.columns)
    last_seen = recorded_edges.groupBy("dag_id", *_ENDPOINT_COLUMNS).agg(
        F.max("recorded_at").alias("recorded_at")
    )
    current_edges = lookup(
        last_seen,
        latest_snapshots,
        latest_snapshots.columns,
        "left_semi",
        _ENDPOINT_COLUMNS,
        sized_like=recorded_edges,
    )
    return materialize(
        current_edges.select(*_ENDPOINT_COLUMNS).distinct().toDF("source", "target")
    )


def _get_recorded_edges(lineage_log: DataFrame, *extra_cols: str) -> DataFrame:
    edges = lineage_log.filter(
        "lineage_type = 'edge' AND source_id IS NOT NULL AND target_id IS NOT NULL"
    )
    return edges.select(*extra_cols, "source_id", "target_id").toDF(
        *extra_cols, *_ENDPOINT_COLUMNS
    )


def compute_downstream_impact(edges: DataFrame) -> DataFrame:
    """Pair each node with every node downstream of it, with the shortest distance in hops."""
    distances = graph.compute_hop_distances(
        edges, edges.selectExpr("source AS node").distinct()
    )
    return distances.filter("hops > 0").selectExpr(
        "origin AS source_name", "node AS affected_name", "hops"
    )


def compute_rebuild_levels(edges: DataFrame) -> DataFrame:
    """Compute each node's topological build level, which is null on or downstream of a cycle."""
    in_degrees = (
        edges.filter("source != target").groupBy(F.col("target").alias("node")).count()
    )
    return (
        graph.longest_paths(edges)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS node_name",
            "coalesce(count, 0) AS input_count",
            "depth AS build_level",
        )
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return the nodes with circular dependencies, grouped by strongly connected component."""
    return graph.with_group_sizes(graph.find_cycle_groups(edges)).toDF(
        "node_name", "cycle_group", "group_size"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign nodes to weakly connected components, each named after its lowest node."""
    return graph.with_group_sizes(graph.connected_groups(edges)).toDF(
        "node_name", "group_name", "group_size"
    )


def find_impacted_nodes(edges: DataFrame, unhealthy_tables: DataFrame) -> DataFrame:
    """Return the nodes in or downstream of ``unhealthy_tables``, each with its nearest cause and cause count."""
    causes = materialize(
        graph.get_nodes(edges).join(
            unhealthy_tables.selectExpr("table_name AS node"), "node", "left_semi"
        )
    )
    return graph.find_nearest_origins(edges, causes).selectExpr(
        "node AS node_name",
        "origin AS nearest_cause",
        "hops",
        "origin_count AS cause_count",
    )
