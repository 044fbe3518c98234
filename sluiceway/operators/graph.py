"""Algorithms for graphs of arbitrary depth, stored as a table of distinct (``source``, ``target``) edges.

Every step is a join followed by a min or max aggregation; a node's neighbours are never collected
into one row. State is materialized to shared storage after each iteration, which truncates query
plans and tolerates executor loss. Each completed iteration releases the previous state.

High-degree nodes (hubs) are pre-aggregated map-side and salted in joins. These hot keys change between
steps, so a large state is materialized and checked for skew before every step. A state small enough
to broadcast needs neither, and runs several steps in one plan.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.skew import lookup, pair_up
from sluiceway.runtime import (
    is_small,
    materialize,
    release,
    run_concurrently,
    union_all,
)

# Joins rows to a table with one row per node; takes the same arguments as ``lookup``.
_Join = Callable[[DataFrame, DataFrame, Sequence[str], str, Sequence[str]], DataFrame]
_Step = Callable[[DataFrame, _Join], DataFrame]

STRIDES_PER_PASS = 3
# Maximum number of rows per graph edge that expanding the neighbourhood table may generate.
MAX_NEIGHBOURHOOD_GROWTH = 32
# Up to this many (origin, node) pairs, enumerating them is cheaper than the extra passes needed to avoid it.
FEW_PAIRS = 1_000_000
_MAX_PARTS = 6
_EACH_PAIR = ["origin", "node"]
_EACH_NODE = ["node"]

# Caps path lengths, which double on every step around a cycle. Any value above all real depths works.
_UNBOUNDED = 2**40


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def compute_hop_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (``origin``, ``node``, ``hops``) for every node reachable from each origin, including itself at 0 hops."""
    return _search(edges, origins, _EACH_PAIR)


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin``, its distance in ``hops`` and the ``origin_count`` for each reachable ``node``.

    ``origin_count`` counts all origins that reach the node. An origin reaches itself, and ties go to the lowest
    origin. All (origin, node) pairs are enumerated only if their number is guaranteed to be small. Otherwise
    the search keeps one row per node and origins are counted separately.
    """
    if is_small(edges) and origins.count() * edges.count() <= FEW_PAIRS:
        return _select_nearest_origin(
            compute_hop_distances(edges, origins), origin_count=F.count("*")
        )
    nearest = _search(edges, origins, _EACH_NODE)
    # After pruning edges from unreachable sources, most nodes have in-degree 1 and need no separate count.
    reachable_edges = materialize(
        lookup(
            edges,
            nearest.selectExpr("node AS source"),
            ["source"],
            "left_semi",
            ["target"],
        )
    )
    counts = _count_reaching_origins(reachable_edges, origins)
    release(reachable_edges)
    return nearest.join(counts, "node")


def _select_nearest_origin(paths: DataFrame, **totals: Column) -> DataFrame:
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    nearest = paths.groupBy("node").agg(
        F.expr("min(struct(hops, origin)) AS best"), *agg_exprs
    )
    return nearest.select("best.origin", "node", "best.hops", *totals)


def _search(edges: DataFrame, origins: DataFrame, group_keys: list[str]) -> DataFrame:
    """Run a multi-source breadth-first search, keeping the shortest path per ``group_keys`` (pair or node).

    Each step advances multiple hops by joining to a table of all pairs within a given radius. The radius doubles
    on every iteration as long as that table stays close to the size of the graph, so long chains are traversed
    quickly while hubs never cause a quadratic blow-up.
    """
    spark = edges.sparkSession
    zero_hop_exprs = ("node AS origin", "node", "0 AS hops")
    links = _drop_self_loops(edges).selectExpr(
        "source AS origin", "target AS node", "1 AS hops"
    )
    nearby, frontier, edge_count = run_concurrently(
        spark,
        partial(materialize, links.union(get_nodes(edges).selectExpr(*zero_hop_exprs))),
        partial(materialize, origins.selectExpr(*zero_hop_exprs)),
        edges.count,
    )
    visited, depth, radius = [frontier], 0, 1
    while not frontier.isEmpty():
        to_release = []
        for _ in range(STRIDES_PER_PASS):
            frontier = _expand_frontier(frontier, depth, nearby, group_keys)
            if not is_small(nearby):
                to_release.append(frontier := materialize(frontier))
            depth += radius
        newly_visited, expanded_nearby = run_concurrently(
            spark,
            partial(
                materialize, frontier.join(union_all(visited), group_keys, "left_anti")
            ),
            partial(
                _double_radius, nearby, radius, MAX_NEIGHBOURHOOD_GROWTH * edge_count
            ),
        )
        if len(visited) == _MAX_PARTS:
            to_release = to_release + visited
            visited = [materialize(union_all(visited))]
        visited.append(newly_visited)
        frontier = newly_visited.filter(F.col("hops") == depth)
        if expanded_nearby is not None:
            to_release.append(nearby)
            nearby, radius = expanded_nearby, 2 * radius
        release(*to_release)
    return union_all(visited)


def _expand_frontier(
    pairs: DataFrame, depth: int, nearby: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Extend the pairs at exactly ``depth`` hops through ``nearby``, passing the other pairs through unchanged.

    The other pairs match a zero-hop transition, so this is an inner join and can be salted on either side.
    """
    frontier_flag_expr = (
        "explode(IF(hops = 0, array(true, false), array(true))) AS is_front"
    )
    transitions = nearby.selectExpr(
        "origin AS node", frontier_flag_expr, "node AS next", "hops AS cost"
    )
    flagged_pairs = pairs.selectExpr("*", f"hops = {depth} AS is_front")
    keys = ["node", "is_front"]
    joined = (
        flagged_pairs.join(transitions, keys)
        if is_small(nearby)
        else pair_up(flagged_pairs, transitions, keys, ["origin"], ["next"])
    )
    paths = joined.selectExpr("origin", "next AS node", "hops + cost AS hops")
    return (
        paths.groupBy(group_keys).agg(F.expr("min(hops) AS hops"))
        if group_keys == _EACH_PAIR
        else _select_nearest_origin(paths)
    )


def _double_radius(nearby: DataFrame, radius: int, max_rows: int) -> DataFrame | None:
    """Return all pairs within twice the radius, or None if the expansion adds nothing or exceeds ``max_rows``."""
    endpoints = nearby.selectExpr(
        f"stack(2, node, int(hops = {radius}), 0, origin, 0, int(hops > 0)) AS (via, ins, outs)"
    )
    (rows,) = (
        endpoints.groupBy("via")
        .agg(F.expr("double(sum(ins)) * sum(outs) AS rows"))
        .agg(F.sum("rows"))
        .first()
    )
    return (
        materialize(_expand_frontier(nearby, radius, nearby, _EACH_PAIR))
        if rows and rows <= max_rows
        else None
    )


def _count_reaching_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (``node``, ``origin_count``) for each reachable node. An origin counts as reaching itself.

    An exact count only needs to distinguish origins where paths merge, so the graph is contracted to its
    *junctions*: the origins and the nodes with in-degree above 1. Every other node has a single nearest
    upstream junction, its ``head``, and inherits that junction's count.
    """
    links = _drop_self_loops(edges)
    merge_nodes = links.groupBy(F.expr("target AS node")).count().filter("count > 1")
    junctions = materialize(
        merge_nodes.select("node").union(origins.select("node")).distinct()
    )
    junction_flags = junctions.selectExpr("node AS target", "true AS into_junction")
    flagged_edges = materialize(
        lookup(links, junction_flags, ["target"], "left", ["source"])
    )
    heads = compute_hop_distances(
        flagged_edges.filter("into_junction IS NULL"), junctions
    ).selectExpr("node", "origin AS head")
    junction_inputs = flagged_edges.filter("into_junction").selectExpr(
        "source AS node", "target"
    )
    junction_edges = lookup(
        junction_inputs, heads, ["node"], "inner", ["target"]
    ).selectExpr("head AS source", "target")
    contracted = materialize(junction_edges.distinct())
    release(junctions, flagged_edges)
    counts = _count_origins_by_search(contracted, origins).withColumnRenamed(
        "node", "head"
    )
    return lookup(heads, counts, ["head"], "inner", ["node"]).select(
        "node", "origin_count"
    )


def _count_origins_by_search(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Count origins per node by BFS, merging origins whose only edge leads to the same node into one weighted seed."""
    endpoints = edges.selectExpr(
        "stack(2, source, target, target, NULL) AS (node, consumer)"
    )
    sole_consumers = endpoints.groupBy("node").agg(
        F.expr("IF(count(*) = 1, max(consumer), NULL) AS consumer")
    )
    origin_consumers = materialize(
        origins.select("node").join(sole_consumers, "node", "left")
    )
    seeds = origin_consumers.groupBy(F.expr("coalesce(consumer, node) AS origin")).agg(
        F.expr("count(*) AS weight")
    )
    reachable = lookup(
        compute_hop_distances(edges, seeds.selectExpr("origin AS node")),
        seeds,
        ["origin"],
        "inner",
        ["node"],
    )
    self_weights = origin_consumers.filter("consumer IS NOT NULL").selectExpr(
        "node", "1L AS weight"
    )
    weights = reachable.select("node", "weight").union(self_weights)
    return weights.groupBy("node").agg(F.expr("sum(weight) AS origin_count"))


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``depth``) with the length of the longest path ending at each node, ignoring self-loops.

    The depth is null for nodes on or downstream of a cycle.

    Each state row is a lower bound: ``target`` is at least ``gap`` deeper than ``source``, where a null
    source represents depth 0. Each step substitutes every node with at most one unresolved input into its
    consumers, which eliminates resolved nodes and halves chains (tree contraction; Miller and Reif, 1985).
    The state never grows larger than the graph.
    """
    links = _drop_self_loops(edges).selectExpr("source", "target", "1L AS gap")
    base_bounds = get_nodes(edges).selectExpr(
        "NULL AS source", "node AS target", "0L AS gap"
    )
    bounds = _iterate_until_converged(
        materialize(links.unionByName(base_bounds)), _substitute_simple_nodes
    )
    depth = F.when(F.count("source") == 0, F.max("gap")).cast("int")
    return bounds.groupBy(F.col("target").alias("node")).agg(depth.alias("depth"))


def _substitute_simple_nodes(bounds: DataFrame, join: _Join) -> DataFrame:
    """Substitute each node with at most one unresolved input into its consumers' bounds.

    Once no resolved node has consumers left, every unresolved node has an unresolved input, so it is on or
    downstream of a cycle.
    """
    simple_nodes = (
        bounds.groupBy(F.col("target").alias("node"))
        .agg(
            F.expr("count(source) AS inputs"),
            F.expr("max(source) AS parent"),
            F.expr("max(gap) FILTER (WHERE source IS NOT NULL) AS parent_gap"),
            F.expr("max(gap) FILTER (WHERE source IS NULL) AS floor"),
        )
        .filter("inputs <= 1")
    )
    # Use the target as the join key when the source is null; null keys would all land in one partition.
    keyed_bounds = bounds.selectExpr(
        "*", "coalesce(source, target) AS node", "source IS NOT NULL AS has_source"
    )
    return (
        join(
            keyed_bounds,
            simple_nodes.withColumn("has_source", F.lit(True)),
            ["node", "has_source"],
            "left",
            ["target"],
        )
        .selectExpr(
            "target",
            "inputs",
            """stack(3, source, IF(inputs IS NULL, gap, NULL),
                        parent, gap + parent_gap,
                        NULL, gap + floor) AS (source, gap)""",
        )
        .filter("gap IS NOT NULL")
        .groupBy("source", "target")
        .agg(
            F.expr(f"least(max(gap), {_UNBOUNDED}) AS gap"),
            F.expr("bool_or(inputs = 0) AS moved"),
        )
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``group``), labelling each weakly connected component with its lowest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never add edges
    and converge in a polylogarithmic number of iterations.
    """
    links = _drop_self_loops(edges).selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    while not _is_star_forest(links):
        links = _run_iteration(links, _large_star, _small_star)
    roots = links.selectExpr("high AS node", "low")
    return (
        get_nodes(edges)
        .join(roots, "node", "left")
        .selectExpr("node", "coalesce(low, node) AS `group`")
    )


def _get_min_neighbours(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(name)).agg(F.expr("min(low) AS lowest"))


def _large_star(links: DataFrame, join: _Join) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    joined = join(links, _get_min_neighbours(links, "low"), ["low"], "left", ["high"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(links: DataFrame, join: _Join) -> DataFrame:
    """Reconnect each node's lower neighbours to its lowest neighbour."""
    joined = join(links, _get_min_neighbours(links, "high"), ["high"], "inner", ["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()


def find_cycle_groups(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``group``) for nodes on a cycle, labelling strongly connected components by lowest node.

    Nodes that are not both downstream and upstream of a cycle are trimmed first, which removes nearly all
    of a healthy warehouse's graph. The remaining nodes are ranked by hash. Nodes with the same node as
    their best-ranked ancestor and descendant form a component. No component spans nodes that differ in
    either label, so each iteration finds some components and partitions the remaining graph.
    """
    spark = edges.sparkSession
    members = [
        edges.filter("source = target").selectExpr(
            "source AS node", "source AS `group`"
        )
    ]
    forward_depths, reverse_depths = run_concurrently(
        spark,
        partial(longest_paths, edges),
        partial(longest_paths, _reverse_edges(edges)),
    )
    candidates = forward_depths.filter("depth IS NULL").join(
        reverse_depths.filter("depth IS NULL"), "node", "left_semi"
    )
    remaining = _filter_intra_partition_edges(
        _drop_self_loops(edges), candidates.withColumn("part", F.lit(0))
    )
    while not remaining.isEmpty():
        ancestors, descendants = run_concurrently(
            spark,
            partial(_find_best_ranked_ancestors, remaining),
            partial(_find_best_ranked_ancestors, _reverse_edges(remaining)),
        )
        labels = ancestors.selectExpr("node", "best.node AS up").join(
            descendants.selectExpr("node", "best.node AS down"), "node"
        )
        resolved = labels.filter("up = down")
        components = resolved.groupBy("up").agg(
            F.expr("min(node) AS `group`"), F.expr("count(*) AS size")
        )
        members.append(
            lookup(
                resolved, components.filter("size > 1"), ["up"], "inner", ["node"]
            ).select("node", "group")
        )
        unresolved = labels.filter("up != down").withColumn(
            "part", F.struct("up", "down")
        )
        previous = remaining
        remaining = _filter_intra_partition_edges(remaining, unresolved)
        release(previous)
    return union_all(members).groupBy("node").agg(F.min("group").alias("group"))


def _find_best_ranked_ancestors(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``best``), where ``best`` has the lowest hash among the node and its ancestors.

    Labels propagate from a node's direct inputs, its current best ancestor and a ``far`` ancestor whose
    distance doubles on every step (pointer jumping), so long paths converge quickly.
    """

    def propagate_labels(labels: DataFrame, join: _Join) -> DataFrame:
        jump_edges = labels.selectExpr(
            "node AS target",
            "stack(3, node, 'own', best.node, '', far, 'far') AS (source, via)",
        )
        all_edges = edges.unionByName(jump_edges, allowMissingColumns=True)
        return (
            join(
                all_edges,
                labels.selectExpr("node AS source", "best", "far"),
                ["source"],
                "inner",
                ["target"],
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.expr("min(best) AS best"),
                F.expr("min(far) FILTER (WHERE via = 'far') AS far"),
                F.expr("min(best) < min(best) FILTER (WHERE via = 'own') AS moved"),
            )
        )

    initial_labels = (
        edges.selectExpr("stack(2, target, source, source, NULL) AS (node, input)")
        .groupBy("node")
        .agg(
            F.expr("struct(xxhash64(node) AS rank, node) AS best"),
            F.expr("coalesce(min(input), node) AS far"),
        )
    )
    return _iterate_until_converged(initial_labels, propagate_labels)


def _filter_intra_partition_edges(edges: DataFrame, parts: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in the same graph partition. ``parts`` maps ``node`` to ``part``."""
    with_source_part = lookup(
        edges,
        parts.selectExpr("node AS source", "part"),
        ["source"],
        "inner",
        ["target"],
    )
    target_parts = parts.selectExpr("node AS target", "part AS target_part")
    with_both_parts = lookup(
        with_source_part,
        target_parts,
        ["target"],
        "inner",
        ["source"],
        sized_like=edges,
    )
    return materialize(
        with_both_parts.filter("part = target_part").select("source", "target")
    )


def with_group_sizes(groups: DataFrame) -> DataFrame:
    """Add ``group_size`` to a table of (``node``, ``group``)."""
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return lookup(groups, sizes, ["group"], "inner", spread_by=["node"]).select(
        "node", "group", "group_size"
    )


def _iterate_until_converged(state: DataFrame, step: _Step) -> DataFrame:
    """Apply ``step`` twice per iteration until no row is flagged as ``moved``."""
    while True:
        state = _run_iteration(state, step, step)
        if state.filter("moved").isEmpty():
            return state


def _run_iteration(state: DataFrame, first: _Step, second: _Step) -> DataFrame:
    """Apply two steps, materialize the result and release the previous state."""
    if is_small(state):
        intermediate = first(state, _join_unsalted)
        join = _join_unsalted
    else:
        intermediate = materialize(first(state, lookup))
        join = lookup
    result = materialize(second(intermediate, join))
    release(state, intermediate)
    return result


def _join_unsalted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, _: Sequence[str]
) -> DataFrame:
    return rows.join(table, list(keys), how)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter("source != target")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target AS source", "source AS target")
