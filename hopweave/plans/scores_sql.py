"""DuckDB reference queries for the scoring jobs."""

from hopweave.plans import shared_sql as shared

LINEAR_SCORES = f"""
WITH {shared.TRAIN_GRAPH},{shared.TWO_BIAS_INPUTS},{shared.scores("'current'")}
SELECT id, list(z ORDER BY k) AS z FROM scores GROUP BY id"""

SPLIT_PROBABILITIES = f"""
WITH {shared.ALL_SPLITS},{shared.TWO_BIAS_INPUTS},{shared.scores("'current'")}
SELECT part AS split, id, list(p ORDER BY k) AS prob FROM scores GROUP BY part, id"""

COLLECTION_PROBABILITIES = f"""
WITH {shared.COLLECTION},{shared.ONE_BIAS_INPUTS},{shared.scores("'collection_current'")}
SELECT part AS graph_id, id, list(p ORDER BY k) AS prob FROM scores GROUP BY part, id"""

TEST_PREDICTIONS = f"""
WITH {shared.TEST_GRAPH},{shared.TWO_BIAS_INPUTS},{shared.scores("'current'")}
SELECT id, list((p > 0.5)::INTEGER ORDER BY k) AS predicted,
       count_if(p > 0.5)::INTEGER AS positive_count
FROM scores GROUP BY id"""

UNLABELED_PREDICTIONS = f"""
WITH {shared.VALID_VECTORS},
vertices AS (SELECT 0 AS part, id, features FROM graph_nodes JOIN valid_features USING (id)),
{shared.induced_edges()},{shared.TWO_BIAS_INPUTS},{shared.scores("'current'")}
SELECT id, list(p ORDER BY k) AS prob,
       coalesce(list(k ORDER BY k) FILTER (p > 0.5), []) AS label_indexes
FROM scores ANTI JOIN valid_labels USING (id) GROUP BY id"""

CELL_LOSSES = f"""
WITH {shared.TRAIN_GRAPH},{shared.TWO_BIAS_INPUTS},{shared.cells("'diverged'")}
SELECT id, list(loss ORDER BY k) AS loss FROM cells GROUP BY id"""

CELL_ERRORS = f"""
WITH {shared.TRAIN_GRAPH},{shared.TWO_BIAS_INPUTS},{shared.cells("'diverged'")}
SELECT id, list(delta ORDER BY k) AS delta, count_if(p IN (0, 1))::INTEGER AS saturated_count
FROM cells GROUP BY id"""
