"""DuckDB SQL for the lineage queries. The recursive CTEs favour readability over performance."""

_IS_EDGE = "lineage_type = 'edge' AND source_id IS NOT NULL AND target_id IS NOT NULL"

_GRAPH_CTES = f"""
edges AS MATERIALIZED (
    SELECT DISTINCT source_id AS source, target_id AS target
    FROM (FROM lineage_log QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY dag_id)) WHERE {_IS_EDGE}
),
nodes AS MATERIALIZED (SELECT source AS node FROM edges UNION SELECT target FROM edges),
reach(origin, node, hops) USING KEY (origin, node) AS (
    SELECT node, node, 0 FROM nodes
    UNION ALL
    SELECT DISTINCT r.origin, target, r.hops + 1 FROM reach r JOIN edges ON source = r.node
    ANTI JOIN recurring.reach seen ON seen.origin = r.origin AND seen.node = target
),
mutual AS (
    SELECT a.origin, a.node FROM reach a JOIN reach b ON a.origin = b.node AND a.node = b.origin
)"""

RESOLVED_EDGES = f"""
WITH candidates AS (
    SELECT dag_execution_id, node_name, list(DISTINCT node_id) AS ids
    FROM lineage_log WHERE lineage_type = 'node' AND node_id IS NOT NULL GROUP BY ALL
)
SELECT e.dag_execution_id, source_id AS source_name, target_id AS target_name,
       CASE WHEN len(s.ids) = 1 THEN s.ids[1] END AS source_node_id,
       CASE WHEN len(t.ids) = 1 THEN t.ids[1] END AS target_node_id,
       CASE WHEN s.ids IS NULL OR t.ids IS NULL THEN 'dangling' WHEN len(s.ids) + len(t.ids) > 2 THEN 'ambiguous'
            ELSE 'resolved' END AS edge_state
FROM (SELECT DISTINCT dag_execution_id, source_id, target_id FROM lineage_log WHERE {_IS_EDGE}) e
LEFT JOIN candidates s ON s.dag_execution_id = e.dag_execution_id AND s.node_name = source_id
LEFT JOIN candidates t ON t.dag_execution_id = e.dag_execution_id AND t.node_name = target_id
"""

GRAPH_CHANGES = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY dag_id ORDER BY recorded_at) AS n FROM lineage_log),
later AS (SELECT dag_id, n, source_id, target_id FROM numbered WHERE {_IS_EDGE}),
earlier AS (SELECT * REPLACE (n + 1 AS n) FROM later),
changes AS (
    SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
SELECT dag_id, recorded_at, source_id AS source_name, target_id AS target_name, change_type
FROM changes JOIN (SELECT DISTINCT dag_id, n, recorded_at FROM numbered WHERE n > 1) USING (dag_id, n)
"""

DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_GRAPH_CTES}
SELECT origin AS source_name, node AS affected_name, hops FROM reach WHERE hops > 0
"""

REBUILD_LEVELS = f"""
WITH RECURSIVE {_GRAPH_CTES},
sound AS MATERIALIZED (
    FROM nodes EXCEPT SELECT node FROM reach SEMI JOIN (FROM mutual WHERE origin != node) USING (origin)
),
paths(node, length) AS (
    SELECT node, 0 FROM sound
    UNION
    SELECT target, length + 1 FROM paths JOIN edges ON source = paths.node AND source != target
    SEMI JOIN sound ON sound.node = target
)
SELECT node AS node_name, (SELECT count(*) FROM edges WHERE target = node AND source != target) AS input_count,
       max(length) AS build_level
FROM nodes LEFT JOIN paths USING (node) GROUP BY node
"""

CYCLES = f"""
WITH RECURSIVE {_GRAPH_CTES}
SELECT node AS node_name, min(origin) AS cycle_group, count(*) AS group_size
FROM mutual GROUP BY node HAVING group_size > 1 OR node IN (SELECT source FROM edges WHERE source = target)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
links AS MATERIALIZED (FROM edges UNION SELECT target, source FROM edges),
lowest(node, name) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT target, min(l.name) FROM lowest l JOIN links ON source = l.node
    JOIN recurring.lowest so_far ON so_far.node = target AND l.name < so_far.name GROUP BY target
)
SELECT node AS node_name, name AS group_name, count(*) OVER (PARTITION BY name) AS group_size FROM lowest
"""

IMPACTED_NODES = f"""
WITH RECURSIVE {_GRAPH_CTES},
troubled AS (
    SELECT table_name FROM freshness_log
    QUALIFY checked_at = max(checked_at) OVER (PARTITION BY table_name) AND status != 'FRESH'
    UNION
    SELECT table_name FROM validation_log
    QUALIFY validated_at = max(validated_at) OVER (PARTITION BY table_name) AND blocking_triggered
)
SELECT node AS node_name, first(origin ORDER BY hops, origin) AS nearest_cause, min(hops) AS hops,
       count(*) AS cause_count
FROM reach JOIN troubled ON table_name = origin GROUP BY node
"""
