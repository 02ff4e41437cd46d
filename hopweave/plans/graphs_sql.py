"""DuckDB reference queries for the graph-building jobs."""

from hopweave.plans import shared_sql as shared

SPLIT_MEMBERS = f"""
WITH {shared.split_members()}
SELECT part AS split, id FROM members
UNION ALL SELECT 'unflagged', id FROM graph_nodes WHERE test IS NULL OR val IS NULL"""

SPLIT_VERTICES = f"""
WITH {shared.ALL_SPLITS}
SELECT part AS split, id, features, labels FROM vertices"""

INPUT_PROBLEMS = f"""
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN test AND val THEN 'two_splits'
             WHEN (test IS NULL OR val IS NULL) AND test IS NOT TRUE AND val IS NOT TRUE
                 THEN 'no_split' END,
        CASE WHEN features IS NULL THEN 'features_missing'
             WHEN len(features) != 50 THEN 'features_length'
             WHEN NOT ({shared.VALID_FEATURES}) THEN 'features_value' END,
        CASE WHEN labels IS NULL THEN 'labels_missing'
             WHEN len(labels) != 121 THEN 'labels_length'
             WHEN NOT ({shared.VALID_LABELS}) THEN 'labels_value' END]) AS problem
    FROM graph_nodes LEFT JOIN node_features USING (id) LEFT JOIN node_labels USING (id))
WHERE problem IS NOT NULL
UNION ALL
SELECT id, 'not_a_node'
FROM (SELECT id FROM node_features UNION SELECT id FROM node_labels)
ANTI JOIN graph_nodes USING (id)"""

INCIDENT_LINKS = f"""
WITH {shared.TRAIN_GRAPH}
SELECT 'src' AS side, src, dst FROM graph_links WHERE src IN (SELECT id FROM vertices)
UNION ALL SELECT 'dst', src, dst FROM graph_links WHERE dst IN (SELECT id FROM vertices)"""

SPLIT_EDGES = f"WITH {shared.ALL_SPLITS} SELECT part AS split, src, dst FROM edges"

SHARED_HELD_OUT_EDGES = f"""
WITH {shared.ALL_SPLITS}
SELECT src, dst FROM edges WHERE part = 'val'
INTERSECT SELECT src, dst FROM edges WHERE part = 'test'"""

MERGED_EDGES = """
SELECT src, dst, count(*) AS link_count FROM graph_links
WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL"""

REVERSED_LINKS = "SELECT l.dst AS src, l.src AS dst, seen_at FROM graph_links l"

SYMMETRIC_EDGES = f"WITH {shared.UNDIRECTED_TRAIN_GRAPH} SELECT src, dst FROM edges"

RECIPROCAL_EDGES = """
SELECT src, dst FROM graph_links WHERE src IS NOT NULL AND dst IS NOT NULL
INTERSECT SELECT dst, src FROM graph_links"""

EDGE_TRIPLETS = f"""
WITH {shared.TRAIN_GRAPH}
SELECT src, dst, s.features AS src_features, d.features AS dst_features
FROM edges JOIN vertices s ON s.id = src JOIN vertices d ON d.id = dst"""

COLLECTION_CONTENTS = """
WITH nodes AS (
    SELECT graph_id, count(*) AS node_count,
           count_if(len(list_filter(features, lambda x: isfinite(x))) = len(features)) AS finite,
           sum(len(list_filter(labels, lambda y: y = 1))) AS positive
    FROM collection_nodes GROUP BY ALL),
edges AS (
    SELECT graph_id, count(*) AS edge_count, count_if(src = dst) AS loops
    FROM collection_edges GROUP BY ALL)
SELECT graph_id, coalesce(node_count, 0) AS node_count, coalesce(edge_count, 0) AS edge_count,
       coalesce(loops, 0)::BIGINT AS self_loop_count,
       coalesce(finite, 0)::BIGINT AS finite_node_count,
       coalesce(positive, 0)::BIGINT AS positive_label_count
FROM nodes FULL JOIN edges USING (graph_id)"""
