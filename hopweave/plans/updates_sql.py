"""DuckDB SQL reference queries for the update jobs."""

from hopweave.plans import shared_sql as shared

_MERGED = f"""
winners AS (
    SELECT id, features AS new, update_id FROM feature_updates WHERE {shared.VALID_FEATURES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, update_id DESC) = 1),
merged AS (
    SELECT id, coalesce(new, stored.features) AS features, update_id,
           new IS NOT NULL AND new IS DISTINCT FROM stored.features AS changed
    FROM node_features stored FULL JOIN winners USING (id))"""

MERGED_FEATURES = f"WITH {_MERGED} SELECT id, features, update_id FROM merged"

REFRESHED_PROBABILITIES = f"""
WITH {_MERGED},
vertices AS (SELECT 0 AS part, id, features, changed FROM merged WHERE {shared.VALID_FEATURES}),
{shared.induced_edges()},{shared.TWO_BIAS_INPUTS},{shared.scores("'current'")}
SELECT id, changed AS self_changed, list(p ORDER BY k) AS prob
FROM scores JOIN vertices USING (id)
WHERE changed OR id IN (SELECT dst FROM edges JOIN vertices s ON s.id = src WHERE s.changed)
GROUP BY id, changed"""
