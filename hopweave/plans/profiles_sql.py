"""DuckDB reference queries for the profiling jobs."""

from hopweave.plans import shared_sql as shared
from hopweave.plans.graphs_sql import MERGED_EDGES

LINK_PROFILE = f"""
WITH edges AS ({MERGED_EDGES})
SELECT (SELECT count(*) FROM graph_links) AS link_rows,
       (SELECT count(*) FROM graph_links WHERE src IS NULL OR dst IS NULL) AS null_end_rows,
       count(*) AS edge_count,
       count(*) FILTER (e.src = e.dst) AS self_loops,
       count(*) FILTER (e.link_count > 1) AS parallel_edges,
       count(*) FILTER (s.id IS NULL OR d.id IS NULL) AS dangling_edges,
       count(*) FILTER (back.src IS NULL) AS one_way_edges,
       one_way_edges = 0 AS is_undirected
FROM edges e
LEFT JOIN edges back ON back.src = e.dst AND back.dst = e.src
LEFT JOIN graph_nodes s ON s.id = e.src
LEFT JOIN graph_nodes d ON d.id = e.dst"""

LINKS_BETWEEN_CLASSES = """
WITH classes AS (
    SELECT id, CASE WHEN test AND val THEN 'both' WHEN test THEN 'test' WHEN val THEN 'val'
                    WHEN NOT test AND NOT val THEN 'train' ELSE 'unflagged' END AS class
    FROM graph_nodes)
SELECT coalesce(s.class, 'unknown') AS src_class, coalesce(d.class, 'unknown') AS dst_class,
       count(*) AS link_count, count(DISTINCT (src, dst)) AS edge_count
FROM graph_links LEFT JOIN classes s ON s.id = src LEFT JOIN classes d ON d.id = dst
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""

DEGREE_DISTRIBUTION = f"""
WITH {shared.ALL_SPLITS},
degrees AS (
    SELECT v.part, id, 'in' AS direction, count(dst) AS degree
    FROM vertices v LEFT JOIN edges e ON e.part = v.part AND dst = id GROUP BY ALL
    UNION ALL
    SELECT v.part, id, 'out', count(src)
    FROM vertices v LEFT JOIN edges e ON e.part = v.part AND src = id GROUP BY ALL)
SELECT part AS split, direction, degree, count(*) AS vertex_count FROM degrees GROUP BY ALL"""

LABEL_AGREEMENT = f"""
WITH {shared.TRAIN_GRAPH},
label_values AS (SELECT id, unnest(labels) AS y, unnest(range(121))::INTEGER AS k FROM vertices),
agreements AS (
    SELECT s.k, avg((s.y = d.y)::DOUBLE) AS agreement
    FROM edges JOIN label_values s ON s.id = src JOIN label_values d ON d.id = dst AND d.k = s.k
    WHERE src != dst GROUP BY ALL)
SELECT k, rate AS positive_rate, pow(rate, 2) + pow(1 - rate, 2) AS chance, agreement
FROM (SELECT k, avg(y) AS rate FROM label_values GROUP BY k) LEFT JOIN agreements USING (k)"""
