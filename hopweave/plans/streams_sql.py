"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from hopweave.plans import shared_sql as shared

DOCUMENT_EDGES = f"""
WITH {shared.DOCUMENTS},{shared.DOCUMENT_LINKS}
SELECT src, dst, count(*) AS link_count, min(shard_id) AS first_shard_id
FROM document_links GROUP BY ALL"""

TIMED_SPLIT_EDGES = f"""
WITH {shared.ALL_SPLITS}
SELECT part AS split, src, dst, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM edges JOIN graph_links USING (src, dst) GROUP BY ALL"""

RUNNING_NEIGHBOR_MEANS = f"""
WITH {shared.FEATURE_GRAPH},{shared.neighbor_means()}
SELECT id, in_degree, mean AS nbr_mean FROM means WHERE in_degree > 0"""

DAILY_LINK_KINDS = """
SELECT (seen_at AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end'
            WHEN s.id IS NULL OR d.id IS NULL THEN 'dangling'
            WHEN (s.test AND d.test) OR (s.val AND d.val)
                 OR NOT (s.test OR s.val OR d.test OR d.val) THEN 'within_split'
            ELSE 'outside_split' END AS kind,
       count(*) AS link_count
FROM graph_links LEFT JOIN graph_nodes s ON s.id = src LEFT JOIN graph_nodes d ON d.id = dst
WHERE seen_at IS NOT NULL GROUP BY ALL"""

UPDATE_PROBABILITIES = f"""
WITH {shared.VALID_VECTORS},
vertices AS (SELECT 0 AS part, * FROM valid_features),
edges AS (SELECT DISTINCT 0 AS part, src, dst FROM graph_links),{shared.neighbor_means()},
inputs AS (
    SELECT update_id AS part, id,
           features || [1::DOUBLE]
               || if(mean IS NULL, repeat([0::DOUBLE], 51), mean || [1::DOUBLE]) AS h
    FROM (SELECT DISTINCT update_id, id, features FROM feature_updates
          WHERE {shared.VALID_FEATURES})
    LEFT JOIN means_found USING (id)),
{shared.scores("'current'")}
SELECT part AS update_id, id, list(p ORDER BY k) AS prob FROM scores GROUP BY part, id"""
